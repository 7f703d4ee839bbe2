"""Partitioning helpers for stages that cost far more than their input size suggests."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return a task count that uses every core and keeps each task within ``work_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Return a bucket ID in ``[0, num_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def group_by_hash_bucket(
    df: DataFrame, key: str | Column, num_tasks: int, min_buckets: int
) -> GroupedData:
    """Group rows into at least ``min_buckets`` hash buckets of ``key``, split evenly over tasks."""
    bucket = hash_bucket(num_tasks * max(1, math.ceil(min_buckets / num_tasks)), key)
    return (
        df.withColumn("bucket", bucket)
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
    )
