"""Tests for streaming jobs with late data, restarts and replayed batches."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from georec.plans.lineage import get_checkpoint_dir
from georec.sources import schemas
from georec.sources.stored import sum_by
from georec.streaming import ratings, trips
from georec.streaming.live_table import LiveTable
from tests.support import assert_same_rows, rows_of, table

RATING_SCHEMA = "user_id long, item_id long, rating double, rated_at long"


class StreamHarness:
    """Feed a streaming job from a file source, rebuilding it on each run to simulate a restart."""

    def __init__(self, spark, base_dir, schema, job_factory):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.job = job_factory

    def deliver(self, rows):
        table(self.spark, self.schema, rows).write.mode("append").parquet(
            f"{self.folder}/inbox"
        )
        return self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/inbox"
        )
        live_table = self.job(stream_df, f"{self.folder}/job")
        live_table.catch_up(state_partitions=2)
        return live_table.read()


def make_trip(day, minute=0, **overrides):
    route = {"start_station_id": 1, "end_station_id": 2, "start_lat": 0, "start_lon": 0}
    start_time = datetime(2024, 2, day, 8, minute)
    stop_time = datetime(2024, 2, day, 9)
    timestamps = {"start_time": start_time, "stop_time": stop_time}
    return route | timestamps | {"end_lat": 0, "end_lon": 0, "bike_id": 7} | overrides


def simulate_crash_during_write(monkeypatch, harness, rows, after_commit):
    original_store = LiveTable._store

    def failing_store(*args):
        if after_commit:
            original_store(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch:
        patch.setattr(LiveTable, "_store", failing_store)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            harness.deliver(rows)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_commit
):
    harness = StreamHarness(
        spark, tmp_path, "key string, n long", partial(LiveTable, merge=sum_by(["key"]))
    )
    harness.deliver([("a", 1)])
    simulate_crash_during_write(monkeypatch, harness, [("a", 10)], after_commit)
    assert rows_of(harness.deliver([("a", 100)])) == [("a", 111)]


def test_state_survives_batch_replay_and_counts_distinct_dates(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, schemas.TRIPS, trips.daypart_demand)
    assert rows_of(harness.deliver([make_trip(20), make_trip(20), {}])) == [
        (1, "morning", 2, 1, 2.0)
    ]
    simulate_crash_during_write(monkeypatch, harness, [make_trip(1)], after_commit=True)
    assert rows_of(harness.deliver([make_trip(20, 5), make_trip(1, 5)])) == [
        (1, "morning", 5, 2, 2.5)
    ]


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamHarness(spark, tmp_path, "n long", LiveTable).deliver([(1,)])
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("after_commit", [False, True])
def test_redelivered_trips_are_deduplicated(spark, tmp_path, monkeypatch, after_commit):
    harness = StreamHarness(spark, tmp_path, schemas.TRIPS, trips.daily_distance_stats)
    first_df = harness.deliver([make_trip(1), make_trip(1), make_trip(1, end_lat=None)])
    assert rows_of(first_df) == [(date(2024, 2, 1), 1, 0.0, 0.0, None)]
    second_df = harness.deliver([make_trip(1), make_trip(1, user_type="")])
    assert rows_of(second_df) == [(date(2024, 2, 1), 2, 0.0, 0.0, 0.0)]
    simulate_crash_during_write(
        monkeypatch, harness, [make_trip(1), make_trip(1, minute=1)], after_commit
    )
    third_df = harness.deliver([make_trip(1, minute=1)] * 500)
    assert rows_of(third_df) == [(date(2024, 2, 1), 3, 0.0, 0.0, 0.0)]


def test_late_trip_does_not_overwrite_latest_bike_position(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.TRIPS, trips.bike_positions)
    harness.deliver([make_trip(9, end_station_id=None), make_trip(9, end_lat=None)])
    result_df = harness.deliver(
        [make_trip(2, end_station_id=5), make_trip(20, stop_time=None)]
    )
    assert rows_of(result_df) == [(7, datetime(2024, 2, 9, 9), 2, None, 0.0)]


def test_older_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, RATING_SCHEMA, ratings.current_ratings)
    harness.deliver([(1, 1, 2, 50), (1, 2, 5, None)])
    result_df = harness.deliver(
        [(1, 1, 5, 40), (1, 1, None, 60), (1, 2, 1, 3), (1, 2, 1.5, 3)]
    )
    assert_same_rows(result_df, [(1, 1, 2.0, 50), (1, 2, 1.5, 3)])


def test_genre_leaders_drops_outranked_items_and_cleans_up_staging_tables(
    spark, tmp_path
):
    item_rows = [(1, "One", "Drama"), (2, "Two", "Drama")]
    items_df = table(spark, "item_id long, title string, genres string", item_rows)
    harness = StreamHarness(
        spark,
        tmp_path,
        RATING_SCHEMA,
        partial(ratings.genre_leaders, items=items_df, k=1),
    )
    first_df = harness.deliver([(1, 1, 5, 0), (1, 2, 4, 0)] * 11)
    assert rows_of(first_df) == [("Drama", 1, 1, "One", 11, 5.0)]
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    staging_paths = set(checkpoint_dir.glob("*/stage-*"))
    assert rows_of(harness.deliver([(1, 1, 1, 0)] * 11)) == [
        ("Drama", 1, 2, "Two", 11, 4.0)
    ]
    assert set(checkpoint_dir.glob("*/stage-*")) == staging_paths
