"""Tests for lineage truncation, skew handling and scan pushdown."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from georec.operators.ranking import top_k_per_group
from georec.plans.concurrency import run_concurrently
from georec.plans.joins import (
    BROADCAST_THRESHOLD_BYTES,
    TILE_COLUMNS,
    broadcast_if_small,
    lookup_join,
    split_into_tiles,
    tiled_join,
)
from georec.plans.lineage import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    materialize_all,
    materialize_with_metrics,
    materialize_and_clean_up,
    new_checkpoint_path,
    get_checkpoint_dir,
    shuffles_released,
    tables_released,
)
from georec.queries import catalog, places, trips
from tests.support import assert_same_rows, get_physical_plan, rows_of, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_skewed_rows(spark, num_rows):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def is_stored(frame):
    """Return whether all input files of ``frame`` still exist."""
    return all(Path(urlparse(file).path).exists() for file in frame.inputFiles())


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert metrics == {"rows": 10, "total": 45}
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cleanup_scope_deletes_only_its_own_tables(spark):
    df = spark.range(3, numPartitions=1)
    output_path = new_checkpoint_path(spark, "output")
    preexisting_df = materialize(df)
    with pytest.raises(KeyError), tables_released(
        spark
    ), ThreadPoolExecutor() as executor:
        scoped_dfs = [materialize(preexisting_df), *materialize_all(df, df)]
        other_thread_df = executor.submit(materialize, df).result()
        df.write.parquet(output_path)
        assert all(map(is_stored, scoped_dfs))
        raise KeyError
    assert not any(map(is_stored, scoped_dfs))
    for retained_df in (
        preexisting_df,
        other_thread_df,
        spark.read.parquet(output_path),
    ):
        assert_same_rows(retained_df, df)


def test_cleanup_deletes_intermediates_and_retains_result_until_outer_scope_exits(
    spark,
):
    intermediate_dfs = []

    def build_doubled_ids():
        intermediate_dfs.append(materialize(spark.range(3, numPartitions=1)))
        return intermediate_dfs[0].withColumn("id", 2 * F.col("id"))

    with tables_released(spark):
        result_df = materialize_and_clean_up(spark, build_doubled_ids)
        assert not is_stored(intermediate_dfs[0])
        assert_same_rows(result_df, [(0,), (2,), (4,)])
    assert not is_stored(result_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///x"


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = make_skewed_rows(spark, 60_000)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        result_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        assert len(result_df.collect()) == 40_001
        assert "skew=true" in get_physical_plan(result_df)


def test_broadcast_if_small_respects_size_threshold(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with settings(spark, NO_BROADCAST):
        small_plan, large_plan = (
            get_physical_plan(df.join(broadcast_if_small(lookup_df, size_bytes), "id"))
            for size_bytes in (BROADCAST_THRESHOLD_BYTES, BROADCAST_THRESHOLD_BYTES + 1)
        )
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan


def test_tiled_join_bounds_tile_size_and_preserves_all_matches(spark):
    left_df = make_skewed_rows(spark, 600)
    right_df = make_skewed_rows(spark, 300).withColumnRenamed("id", "other")
    left_tiles, right_tiles, match_count = split_into_tiles(
        left_df, right_df, ["key"], side_rows=20
    )
    assert match_count == 200 * 100 + 200
    for tiled_df in (left_tiles, right_tiles):
        assert (
            max(Counter(rows_of(tiled_df.select("key", *TILE_COLUMNS))).values()) < 40
        )
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], side_rows=20),
        left_df.join(right_df, "key"),
    )


def test_group_limit_is_applied_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        top_k_per_group(make_skewed_rows(spark, 100), ["key"], ["id"], 3)
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(trips.station_trip_counts(spark, data_dir))
    assert (
        "start_lat" in plan and "station_name" not in plan and "start_time" not in plan
    )
    plan = get_physical_plan(catalog.genre_movie_stats(spark, data_dir))
    assert "IsNotNull(rating)" in plan and "user_id" not in plan


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(3).count]) == [
        5,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_cross_join_is_detected_when_materializing(spark):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialize(pairs_df)


def test_proximity_report_job_count_is_bounded(spark, data_dir):
    context = spark.sparkContext
    context.setJobGroup("proximity", "counted")
    try:
        places.place_proximity_report(spark, data_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("proximity")) <= 30


def test_shuffle_cleanup_restores_session_config(spark):
    with shuffles_released(spark):
        counts_df = materialize(make_skewed_rows(spark, 30).groupBy("key").count())
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert (counts_df.count(), spark.conf.get(SHUFFLE_CLEANUP_KEY)) == (21, "false")
