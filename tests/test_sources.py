"""Tests for lossless file I/O and the fault tolerance of stored tables."""

import csv
import json
import os
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from georec.sources import filesystem, schemas, stored
from georec.sources.deliveries import read_lines
from georec.sources.geojson import read_zones, with_polygons, write_zones
from georec.sources.stored import StoredTable, keep_max_by, sum_by
from tests.support import assert_same_rows, rows_of, settings, table

EDGE_CASE_TEXTS = [
    'Say "hi", twice ""',
    "  outer spaces ",
    "back\\slash\\",
    'ends in \\"',
    "two\nlines",
    "return\rand\r\nboth",
    "Кириллица 😀",
    "# not a comment",
    '"',
    "NULL",
    " ",
    "x" * 60_000,
    None,
]
COUNT_SCHEMA = schemas.build_schema(key=schemas.TEXT, n=schemas.LONG)


def test_zones_are_written_in_order_to_single_geojson_file(spark, tmp_path):
    rings = [[[0.1 + 0.2, 0.0], [1.0, 0.0], [1.0, 1e-12], [0.1 + 0.2, 0.0]]]
    geometries = [
        {"type": "Polygon", "coordinates": rings},
        {"coordinates": [rings], "type": "MultiPolygon"},
    ]
    rows = [
        (9, 'The "Б" zone', None, json.dumps(geometries[1])),
        (4, "A", None, json.dumps(geometries[0])),
    ]
    write_zones(table(spark, schemas.ZONE_FEATURES, rows), str(tmp_path / "zones"))

    (geojson_path,) = (tmp_path / "zones").glob("part-*")
    assert [
        f["geometry"] for f in json.loads(geojson_path.read_text("utf-8"))["features"]
    ] == geometries
    result_df = with_polygons(read_zones(spark, str(geojson_path))).drop(
        "geometry_json"
    )
    assert sorted(rows_of(result_df)) == [
        (0, "A", [rings]),
        (1, 'The "Б" zone', [rings]),
    ]


def test_lines_are_numbered_across_splits_in_file_arrival_order(spark, tmp_path):
    expected = []
    for filename, mtime in [("z.csv", 1_000), ("a.csv", 2_000), ("b.csv", 2_000)]:
        lines = [
            "" if line_number % 50 == 0 else f"{filename} {line_number}"
            for line_number in range(1, 401)
        ]
        (tmp_path / filename).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / filename, (mtime, mtime))
        expected += [
            (f"file:{tmp_path / filename}", *line) for line in enumerate(lines, start=1)
        ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = sorted(rows_of(read_lines(spark, str(tmp_path))))
    assert [row[1:] for row in actual] == expected
    assert len({row[0] for row in actual}) == len(expected)


def test_upserts_compact_and_keep_earlier_versions_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_PER_COMPACTION", 2)
    counts_table = StoredTable(spark, str(tmp_path), COUNT_SCHEMA, sum_by(["key"]))
    assert rows_of(counts_table.read()) == []
    for value in range(1, 8):
        counts_table.commit(
            table(spark, COUNT_SCHEMA, [("a", value), (None, 1), (None, 1)])
        )
    for version in range(1, 8):
        expected = [("a", sum(range(version + 1))), (None, 2 * version)]
        assert_same_rows(counts_table.read(version), expected)
    assert (
        len({file.rpartition("/")[0] for file in counts_table.read().inputFiles()}) == 3
    )


def test_version_lookup_lists_only_latest_commit_marker_page(
    spark, tmp_path, monkeypatch
):
    counts_table = StoredTable(spark, str(tmp_path), COUNT_SCHEMA)
    for value in range(6):
        # Let the first commit directory exceed the page size, as in a table written without pagination.
        monkeypatch.setattr(stored, "MARKERS_PER_PAGE", 100 if value < 3 else 2)
        counts_table.commit(table(spark, COUNT_SCHEMA, [("a", value)]))
    reopened_table = StoredTable(spark, str(tmp_path), COUNT_SCHEMA)
    assert_same_rows(reopened_table.read(), [("a", value) for value in range(6)])
    assert_same_rows(reopened_table.read(4), [("a", value) for value in range(4)])

    list_names_spy = Mock(wraps=filesystem.list_names)
    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    assert counts_table.version == 6
    list_names_spy.assert_called_once_with(spark, f"{tmp_path}/commits-2")


def test_concurrent_writer_is_detected(spark, tmp_path):
    counts_table = StoredTable(spark, str(tmp_path), COUNT_SCHEMA)
    counts_table.commit(table(spark, COUNT_SCHEMA, [("a", 1)]))
    (tmp_path / "commits" / "0000000001-rival").touch()
    with pytest.raises(RuntimeError, match="two writers"):
        counts_table.read()


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    latest_table = StoredTable(
        spark, str(tmp_path), COUNT_SCHEMA, keep_max_by(["key"], ["n"])
    )
    latest_table.commit(table(spark, COUNT_SCHEMA, [("a", 1), ("a", None)]))
    failing_df = spark.range(1).select(
        F.raise_error("lost executor").cast("int").alias("n")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        latest_table.commit(table(spark, COUNT_SCHEMA, [("a", 9)]), notes=failing_df)
    assert (latest_table.version, rows_of(latest_table.read())) == (1, [("a", 1)])
    latest_table.commit(table(spark, COUNT_SCHEMA, [("a", 2)]))
    assert rows_of(latest_table.read()) == [("a", 2)]
