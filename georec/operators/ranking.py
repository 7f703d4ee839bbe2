"""Global and per-group top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.functions.columns import as_column
from georec.plans.partitions import hash_bucket

# Rank computed measures at nine decimal places so floating-point error cannot reorder ties.
RANKING_SCALE = 1e9

Ordering = Sequence[Column | str]


def ranking_key(measure: Column | str) -> Column:
    """Return an integer sort key for ``measure``, rounded to nine decimal places."""
    return F.floor(as_column(measure) * RANKING_SCALE + 0.5)


def top_k(
    df: DataFrame, order_by: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows with a 1-based rank. Each task emits at most ``k`` rows."""
    _require_positive(k)
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based rank.

    Spark applies the limit before the shuffle, so a skewed group contributes at most ``k`` rows
    per task. This only applies for ``k`` up to ``windowGroupLimitThreshold``; above that, groups
    are salted and the limit is first applied within each salt bucket.
    """
    _require_positive(k)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = hash_bucket(spark.sparkContext.defaultParallelism, *df.columns)
        df = rank_and_limit(df, *group_cols, salt).drop(rank_col)
    return rank_and_limit(df, *group_cols)


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
