"""Skew-resistant window calculations that avoid processing a key's full history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.operators.ranking import Ordering


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    value_col: str,
    time_bucket: Column,
) -> DataFrame:
    """Add a ``previous`` column holding the lag of ``value_col``, partitioned by ``keys``.

    ``time_bucket`` must split the ordering into contiguous buckets, which are sorted separately.
    Only the first and last row of each bucket enter the window that spans all of a key's buckets.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    bucketed_df = df.withColumn("_slice", time_bucket).withColumns(
        {
            "previous": F.lag(value_col).over(bucket_window),
            "_opens": F.lag(F.lit(False), default=True).over(bucket_window),
            "_closes": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    interior_bucket = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_slice"))
    boundary_window = Window.partitionBy(*keys, interior_bucket).orderBy(*order_by)
    previous = F.when(
        F.col("_opens"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col("previous"))
    return bucketed_df.withColumn("previous", previous).drop(
        "_slice", "_opens", "_closes"
    )


def running_balance_range(
    changes: DataFrame, keys: Sequence[str], time_col: str, time_bucket: Column
) -> DataFrame:
    """Compute the range of each key's running balance of ``gains`` minus ``losses``, from 0.

    Returns the total ``gains`` and ``losses`` and the ``lowest`` and ``highest`` balance reached.
    Changes with the same timestamp are applied together. Each ``time_bucket`` is aggregated
    separately and then offset by the net change of the preceding buckets.
    """
    total_aggs = [F.sum("gains").alias("gains"), F.sum("losses").alias("losses")]
    net_change = F.sum(F.col("gains") - F.col("losses"))
    timestamp_totals = (
        changes.groupBy(*keys, time_col)
        .agg(*total_aggs)
        .withColumn("_slice", time_bucket)
    )

    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    bucket_stats = (
        timestamp_totals.withColumn("_balance", net_change.over(bucket_window))
        .groupBy(*keys, "_slice")
        .agg(
            *total_aggs,
            F.min("_balance").alias("lowest"),
            F.max("_balance").alias("highest"),
        )
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucket_stats.withColumn(
            "_opening", F.coalesce(net_change.over(preceding_window), F.lit(0))
        )
        .groupBy(*keys)
        .agg(
            *total_aggs,
            F.least(F.min(F.col("_opening") + F.col("lowest")), F.lit(0)).alias(
                "lowest"
            ),
            F.greatest(F.max(F.col("_opening") + F.col("highest")), F.lit(0)).alias(
                "highest"
            ),
        )
    )
