"""Tests for report output files and the command-line interface."""

import csv
import json

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from georec import cli
from georec.jobs import reports
from georec.queries import catalog_sql
from tests.support import assert_matches_sql, rows_of, table


def read_input_records(csv_dir):
    records = []
    for part_path in sorted(csv_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_mean_rating_is_written_when_there_are_no_low_ratings(spark, tmp_path):
    ratings_path = tmp_path / "ratings.csv"
    metadata_path = tmp_path / "meta.json"
    ratings_path.write_text("a,r1,4.0,1\na,r2,5.0,2\n")
    metadata_path.write_text('{"asin": "a", "title": "Hat"}\n')
    assert (
        reports.product_ratings(
            spark, str(ratings_path), str(metadata_path), str(tmp_path)
        ).collect()
        == []
    )
    assert read_input_records(tmp_path / "mean_rating") == [
        {"num_ratings": "2", "mean_rating": "4.5"}
    ]


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    metadata_df = table(spark, "asin string, title string", [("a", ' A "hat",\n')])

    def export(rating_col):
        ratings_df = spark.range(97, 98).select(
            F.char("id").alias("asin"), rating_col.alias("rating")
        )
        return rows_of(
            reports.export_low_ratings(ratings_df, metadata_df, str(tmp_path))
        )

    export(F.lit(1.0))
    assert export(F.lit(2.0)) == [(2.0, ' A "hat",\n')]
    with pytest.raises(PySparkException, match="lost executor"):
        export(F.raise_error("lost executor").cast("double"))
    assert [
        record["rating"] for record in read_input_records(tmp_path / "low_ratings")
    ] == ["2.0"]


def test_cli_loads_files_and_reports_rejected_lines(spark, tmp_path, capsys):
    # The second line is a synthetic truncated record.
    (tmp_path / "places.csv").write_text("1,Cafe,2,,,,,,,,10,,37.6,55.7,\n2,Cut off\n")
    cli.main(["load-places", str(tmp_path / "*.csv"), str(tmp_path / "table")])
    assert "Cafe" in capsys.readouterr().out
    cli.main(["rejected-lines", str(tmp_path / "table")])
    assert f"{tmp_path}/places.csv|2      |2,Cut off|" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError):
        cli.main(["rejected-lines", str(tmp_path / "mistyped")])


def test_cli_runs_query_by_name(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["query", "genre_counts", data_dir, "--save", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), catalog_sql.GENRE_COUNTS, data_dir
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", data_dir])


def test_cli_parses_hyperparameter_grid():
    options = ["--factor-grid", "2", "4", "--reg-grid", "0.5", "--folds", "3"]
    options += ["--train-share", "0.7"]
    args = cli.build_parser().parse_args(["als-tuning", "ratings", *options])
    assert (args.factor_grid, args.reg_grid) == ([2, 4], [0.5])
    assert (args.folds, args.seed, args.train_share) == (3, 42, 0.7)
