"""Shard documents by Hilbert-curve clustering on their metadata, using only Spark SQL functions.

Rows that are close on the curve are close in every dimension. Each shard, and each file within
it, therefore covers a narrow range of every dimension, so a reader filtering on any of them can
skip most files using min/max statistics.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from georec.functions.columns import as_column
from georec.llm.columns import row_hash, text_or_empty, temp_column_names
from georec.plans.concurrency import run_concurrently
from georec.plans.joins import broadcast_if_small, lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics

# The sort key is the Hilbert index followed by row hash bits, which allow splitting skewed cells.
SORT_KEY_BITS = 63
MAX_CURVE_BITS = 36
MAX_DIMENSION_BITS = 10
BYTES_PER_FILE_ENTRY = 512


def stored_size_bytes() -> Column:
    """Return the UTF-8 size of the text in bytes, plus one byte for its separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str | Column],
    num_shards: int,
    size: Column | None = None,
    bits: int = 6,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write ``docs`` to a new ``output_dir`` as Hilbert-clustered shards and read them back.

    The result adds ``curve_index``, ``shard`` and ``slot``, the zero-based row number within the
    shard in storage order. Boundaries are computed from a narrow projection, so full rows are
    shuffled once and written once.

    Each of the ``dimensions``, which may have any orderable type, is binned by exact quantiles into
    up to ``2**bits`` cells, nulls first. The curve is split into ``num_shards`` ranges so that each
    shard's total ``size`` is within one row of the mean. ``size`` must be positive and defaults to
    ``stored_size_bytes()``. Rows within a cell are ordered by hash, so a skewed cell is spread
    across tasks and shards. Fully duplicate rows stay together, each with its own ``slot``.
    Shards may be empty.
    """
    curve_bits = bits * len(dimensions)
    if (
        num_shards < 1
        or bits > MAX_DIMENSION_BITS
        or not 1 <= curve_bits <= MAX_CURVE_BITS
    ):
        raise ValueError(
            f"cannot cut a curve of {len(dimensions)} x {bits} bits in {num_shards}"
        )
    hash_col, index_col, sort_key_col, partition_col, *cell_cols = temp_column_names(
        docs,
        "tie",
        "index",
        "place",
        "run",
        *(f"cell{n}" for n in range(len(dimensions))),
    )
    dimension_exprs = dict(zip(cell_cols, map(as_column, dimensions), strict=True))
    keyed_docs = docs.withColumns({hash_col: row_hash(), **dimension_exprs})
    weight = stored_size_bytes() if size is None else size
    weighted_keys = materialize(
        keyed_docs.select(hash_col, *cell_cols, weight.alias("weight"))
    )

    value_counts = [weighted_keys.groupBy(cell_col).count() for cell_col in cell_cols]
    cell_bounds = run_concurrently(
        docs.sparkSession,
        [partial(_weighted_range_bounds, df, 2**bits) for df in value_counts],
    )

    def add_sort_key(df: DataFrame) -> DataFrame:
        tiebreaker = F.shiftrightunsigned(hash_col, curve_bits + 1)
        return (
            df.withColumns(
                dict(zip(cell_cols, map(_part, cell_cols, cell_bounds), strict=True))
            )
            .withColumn(index_col, hilbert_index(cell_cols, bits))
            .withColumn(
                sort_key_col,
                F.shiftleft(index_col, SORT_KEY_BITS - curve_bits) + tiebreaker,
            )
            .drop(hash_col, *cell_cols)
        )

    # Split each shard further into equal-sized partitions, one per task.
    partitions_per_shard = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    partition_bounds = _weighted_range_bounds(
        add_sort_key(weighted_keys).select(sort_key_col, "weight"),
        num_shards * partitions_per_shard,
    )
    sorted_docs = (
        add_sort_key(keyed_docs)
        .withColumn(partition_col, _part(sort_key_col, partition_bounds))
        .withColumns(
            {
                "curve_index": F.col(index_col),
                "shard": (F.col(partition_col) / partitions_per_shard).cast("int"),
            }
        )
        .repartitionById(num_shards * partitions_per_shard, partition_col)
        .sortWithinPartitions("shard", sort_key_col)
        .drop(index_col, sort_key_col, partition_col, "slot")
    )
    sorted_docs.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_dir)
    return _with_shard_row_numbers(
        docs.sparkSession.read.schema(sorted_docs.schema).parquet(output_dir)
    )


def hilbert_index(cell_cols: Sequence[str], bits: int) -> Column:
    """Compute the Hilbert index of the point whose ``bits``-bit coordinates are in ``cell_cols``.

    The coordinate bits are interleaved. Starting at the coarsest level, the lower bits are
    reflected or swapped to match their quadrant's orientation, which yields the Gray code of the
    index (Skilling, "Programming the Hilbert curve", 2004).
    """
    num_axes = len(cell_cols)
    interleaved = sum(
        F.shiftleft(
            F.getbit(cell_col, F.lit(level)).cast("long"), level * num_axes + bit_offset
        )
        for level in range(bits)
        for bit_offset, cell_col in enumerate(reversed(cell_cols))
    )
    shift_left = partial(F.call_function, "shiftleft")
    shift_right = partial(F.call_function, "shiftright")

    def orient(code: Column, step: Column) -> Column:
        level = step["level"]
        axis = step["axis"]
        lower_mask = step["lower"]
        should_reflect = F.getbit(code, (level + 1) * num_axes - 1 - axis) == 1
        differing_bits = code.bitwiseXOR(shift_left(code, axis)).bitwiseAND(lower_mask)
        swap_mask = differing_bits.bitwiseOR(shift_right(differing_bits, axis))
        return code.bitwiseXOR(F.when(should_reflect, lower_mask).otherwise(swap_mask))

    steps = [
        F.struct(
            F.lit(level).alias("level"),
            F.lit(axis).alias("axis"),
            F.lit(sum(1 << (n + 1) * num_axes - 1 for n in range(level)))
            .cast("long")
            .alias("lower"),
        )
        for level in reversed(range(bits))
        for axis in range(num_axes)
    ]
    gray_code = F.aggregate(F.array(steps), interleaved, orient)
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts, gray_code, lambda code, shift: code.bitwiseXOR(shift_right(code, shift))
    )


def _weighted_range_bounds(weighted: DataFrame, parts: int) -> list[Row]:
    """Compute bounds that split (value, weight) rows into ``parts`` ranges of near-equal weight.

    Returns the id (``part``) and lower bound (``lowest``) of each non-empty range. Cumulative
    weights are computed within range partitions, so only one total per partition passes through
    the single-task global window.
    """
    partitioned = weighted.toDF("value", "weight").repartitionByRange("value")
    partitioned, metrics = materialize_with_metrics(
        partitioned.withColumn("range", F.spark_partition_id()), total=F.sum("weight")
    )
    partition_totals = partitioned.groupBy("range").agg(F.sum("weight").alias("weight"))
    preceding_weight = F.sum("weight").over(Window.orderBy("range")) - F.col("weight")
    offsets = F.broadcast(
        partition_totals.select("range", preceding_weight.alias("earlier"))
    )

    partition_window = Window.partitionBy("range").orderBy("value")
    midpoint = (
        F.col("earlier") + F.sum("weight").over(partition_window) - F.col("weight") / 2
    )
    part_id = F.least(
        F.floor(midpoint / (metrics["total"] or 1) * parts), F.lit(parts - 1)
    )
    assigned = lookup_join(partitioned, offsets, "range").withColumn("part", part_id)
    return sorted(
        assigned.groupBy("part").agg(F.min("value").alias("lowest")).collect()
    )


def _part(value: str, cuts: list[Row]) -> Column:
    """Binary-search ``cuts``, from ``_weighted_range_bounds``, for the range id of ``value``."""
    if len(cuts) < 2:
        return F.lit(cuts[0].part if cuts else 0)
    lower_bounds = F.lit([bound.lowest for bound in cuts[1:]])

    def advance(index: Column, step: Column) -> Column:
        reaches_bound = F.col(value) >= F.get(lower_bounds, index + step - 1)
        return F.when(reaches_bound, index + step).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(len(cuts).bit_length()))])
    return F.get(
        F.lit([bound.part for bound in cuts]), F.aggregate(steps, F.lit(0), advance)
    )


def _with_shard_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``slot``, the row number within each shard across its files, in write order."""
    file_col, row_col, offset_col = temp_column_names(df, "file", "row", "before")
    metadata = df.metadataColumn("_metadata")
    df = df.withColumns(
        {file_col: metadata["file_name"], row_col: metadata["row_index"]}
    )
    # File names start with the task number, which can vary in width, so sort by length first.
    file_window = Window.partitionBy("shard").orderBy(F.length(file_col), file_col)
    files = df.groupBy("shard", file_col).count()
    files, metrics = materialize_with_metrics(
        files.withColumn(
            offset_col, F.sum("count").over(file_window) - F.col("count")
        ).drop("count")
    )
    files = broadcast_if_small(files, metrics["rows"] * BYTES_PER_FILE_ENTRY)
    with_offsets = lookup_join(df, files, ["shard", file_col])
    return with_offsets.withColumn("slot", F.col(offset_col) + F.col(row_col)).drop(
        file_col, row_col, offset_col
    )
