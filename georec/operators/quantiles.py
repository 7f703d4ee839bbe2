"""Exact medians of groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize

SKETCHES_PER_CORE = 4


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single reducer merges one sketch per partition.

    Uses ``repartition``, whose shuffle carries only the columns needed downstream. ``coalesce``
    would also cap the scan's parallelism, so each task would read more as the input grew.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(
        SKETCHES_PER_CORE * spark.sparkContext.defaultParallelism, shuffle_partitions
    )
    return (
        df.repartition(max_partitions)
        if df.rdd.getNumPartitions() > max_partitions
        else df
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    accuracy: int = 20_000,
) -> DataFrame:
    """Compute ``extra_aggs`` and the exact ``median`` (the value at rank ceil(n/2)) per group.

    Rows with a null ``value_col`` are ignored. A quantile sketch gives lower and upper bounds on
    the median, and values are clamped to those bounds, which does not change the median. Only the
    distinct values within the bounds, about ``4 / accuracy`` of the group, need to be sorted.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    margin = min(2 / accuracy, 0.5)
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], accuracy
    ).alias("_bracket")
    summaries = materialize(
        limit_sketch_partitions(non_null_df)
        .groupBy(*group_cols)
        .agg(bounds, *extra_aggs)
    )

    def with_summary(input_df: DataFrame) -> DataFrame:
        if group_cols:
            return lookup_join(input_df, summaries, group_cols)
        global_summary = summaries.select(F.struct("*")).scalar()
        return input_df.withColumn("_summary", global_summary).select(
            *input_df.columns, "_summary.*"
        )

    clamped = F.greatest(F.col("_bracket")[0], F.least(F.col("_bracket")[1], value_col))
    group_window = Window.partitionBy(*group_cols)
    reaches_median = 2 * F.sum("count").over(group_window.orderBy("median")) >= F.sum(
        "count"
    ).over(group_window)
    medians = (
        with_summary(non_null_df.select(*group_cols, value_col))
        .groupBy(*group_cols, clamped.alias("median"))
        .count()
        .withColumn("_past_half", reaches_median)
        .filter("_past_half")
        .groupBy(*group_cols)
        .agg(F.min("median").alias("median"))
    )
    return with_summary(medians).select(*summaries.drop("_bracket").columns, "median")
