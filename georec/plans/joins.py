"""Skew-resistant joins that stay balanced when one join key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.plans.lineage import materialize_with_metrics
from georec.plans.partitions import hash_bucket, compute_task_count

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
MATCHES_PER_TASK = 20_000_000
TILE_COLUMNS = ["tile_row", "tile_column"]


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast ``df`` if its size is within the threshold; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The join is null-safe. Spark broadcasts either side if it is small enough. Otherwise adaptive
    query execution (AQE) splits the skewed partitions of ``df``, but only if the join shares no
    shuffle with an upstream or downstream aggregation. Null-safe keys are hashed differently from
    plain keys, so this join never shares one and remains eligible for skew handling.

    If ``df`` may have low key cardinality, materialize a computed ``lookup`` first. Spark then
    knows its size before shuffling all of ``df`` into a few partitions.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side_rows: int,
    right_rows: int | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Salt both sides of a many-to-many join, whose cost is not reflected in its input size.

    Each key's rows are split into a grid of tiles with about ``side_rows`` rows per side, so that
    every left-right pair falls in exactly one tile. The salt is a hash of the whole row, so rows
    should be distinct and deterministic. Keys missing from either side are dropped.
    ``right_rows`` overrides the tile size for the right side.

    Returns both sides with ``TILE_COLUMNS`` added, and the number of rows the join will produce.
    """

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*keys, F.lit(is_left).alias("is_left"))

    def explode_salts(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    key_counts = (
        tag_side(left, True)
        .unionByName(tag_side(right, False))
        .groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .filter((F.col("lefts") > 0) & (F.col("rights") > 0))
    )
    key_counts, metrics = materialize_with_metrics(
        key_counts, matches=F.sum(F.col("lefts").cast("double") * F.col("rights"))
    )
    grid_sizes = key_counts.select(
        *keys,
        F.ceil(F.col("lefts") / side_rows).cast("int").alias("_height"),
        F.ceil(F.col("rights") / (right_rows or side_rows)).cast("int").alias("_width"),
    )
    left_tiles = (
        lookup_join(left, grid_sizes, keys)
        .withColumn("tile_row", hash_bucket(F.col("_height"), *left.columns))
        .withColumn("tile_column", explode_salts("_width"))
    )
    right_tiles = (
        lookup_join(right, grid_sizes, keys)
        .withColumn("tile_column", hash_bucket(F.col("_width"), *right.columns))
        .withColumn("tile_row", explode_salts("_height"))
    )
    return (
        left_tiles.drop("_height", "_width"),
        right_tiles.drop("_height", "_width"),
        int(metrics["matches"] or 0),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side_rows: int = 2048
) -> DataFrame:
    """Run a salted many-to-many inner join that balances tasks regardless of key skew."""
    left, right, num_matches = split_into_tiles(left, right, keys, side_rows)
    num_tasks = compute_task_count(left.sparkSession, num_matches, MATCHES_PER_TASK)
    join_keys = [*keys, *TILE_COLUMNS]
    right = right.repartition(num_tasks, *join_keys).hint("merge")
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right, join_keys)
        .drop(*TILE_COLUMNS)
    )


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to all column names except ``keep``, to disambiguate a self-join."""
    return df.toDF(*[name if name in keep else name + suffix for name in df.columns])
