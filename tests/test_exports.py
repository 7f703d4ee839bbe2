"""Tests for trip and station exports: partition layout, sort order and reruns."""

from datetime import datetime

import pyarrow.parquet as pq

from georec.jobs import exports
from georec.queries import trips_sql
from georec.sources import schemas
from georec.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, rows_of, settings, table


def test_invalid_trips_are_quarantined_and_rerun_overwrites_table(spark, tmp_path):
    early = datetime(2024, 2, 1, 8)
    late = datetime(2024, 2, 2, 19)
    times = [(early, late), (early, late), (late, early), (None, late), (late, late)]
    rows = [{"start_time": start, "stop_time": stop} for start, stop in times]

    def curate(trips):
        zones = table(spark, schemas.ZONE_FEATURES, [])
        curated = exports.curate_trips(
            table(spark, schemas.TRIPS, trips), zones, str(tmp_path)
        )
        return rows_of(curated.select("daypart", "copies"))

    assert_same_rows(curate(rows), [("morning", 2), ("evening", 1)])
    reasons = pq.read_table(tmp_path / "rejected")["reason"].to_pylist()
    assert sorted(reasons) == ["missing_time", "stop_before_start"]
    assert curate(rows[-1:]) == [("evening", 1)]
    assert [path.name for path in tmp_path.glob("trips/*=*")] == [
        "trip_date=2024-02-02"
    ]


def test_station_tables_are_sorted_across_multiple_files(spark, data_dir, tmp_path):
    trips = read_table(spark, data_dir, "trips")
    exports.export_station_tables(trips.limit(5), str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = exports.export_station_tables(trips, str(tmp_path))
    assert len(list(tmp_path.glob("starts/*.parquet"))) > 1
    assert_matches_sql(result, trips_sql.EXPORT_SORTED_STATION_TABLES, data_dir)
