"""Temperature-based mixing of sources, using only Spark SQL functions.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 keeps the natural mixture and 0 weights all sources equally; the exponent is found by bisection.
Each source is then sampled up to its token budget, using a seeded permutation of its document
blocks for each epoch.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.llm.columns import text_or_empty, temp_column_names, word_count
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics
from georec.plans.partitions import hash_bucket

BISECTION_JOBS = 3
BISECTION_STEPS_PER_JOB = 7


@dataclass(frozen=True)
class MixTarget:
    """Size and balance targets for a mixture.

    The mixture contains ``budget`` times the corpus token count. Its weights are flattened until
    their entropy is ``entropy`` times that of uniform weights, or until a source would exceed
    ``max_epochs`` epochs, whichever comes first. A mixture that is already balanced enough keeps
    its natural weights.
    """

    budget: float = 0.9
    entropy: float = 0.98
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError("need 0 < budget <= max_epochs and an entropy from 0 to 1")


DEFAULT_TARGET = MixTarget()


def source_weights(
    source_sizes: DataFrame, target: MixTarget = DEFAULT_TARGET
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to each source; ``tokens`` must be positive."""
    source_sizes, metrics = materialize_with_metrics(
        source_sizes, total=F.sum("tokens")
    )
    total_tokens = metrics["total"] or 1
    share = F.col("tokens") / total_tokens
    exponent, norm = _bisect_exponent(
        source_sizes.select(share.alias("share")), metrics["rows"], target
    )
    weight = F.pow(share, exponent) / norm
    budget = F.round(weight * target.budget * total_tokens).cast("long")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = DEFAULT_TARGET,
    tokens: Column | None = None,
    seed: int = 0,
    draw: str = "draw",
) -> DataFrame:
    """Resample ``docs`` to the target mixture, returning one row per draw with a ``draw`` struct.

    The struct holds the zero-based ``epoch``, the row's ``tokens``, the source's ``weight``, the
    ``exponent``, and a ``position`` from 0 to 1. Sorting by position interleaves the sources so
    that any contiguous range has the target weights. Each source meets its budget to within half a
    document, and is sampled without replacement within each epoch.

    ``tokens`` defaults to the word count. Rows without tokens are never sampled. A null ``source``
    is treated as a separate source, and duplicate rows as separate documents. In a corpus of ``n``
    rows, each source has about ``sqrt(n)`` blocks. Each sort covers at most the blocks of one
    source or the rows of one block.
    """
    source_col, block_col, size_col, schedule_col = temp_column_names(
        docs, "source", "block", "size", "slot"
    )
    token_count = word_count(text_or_empty()) if tokens is None else tokens.cast("long")
    hash_keys = [F.lit(seed), "doc_id", size_col]
    # Wrapping the source in a struct makes the join null-safe. Filtering via explode avoids
    # evaluating the token count twice.
    rows = docs.withColumn(
        size_col, F.explode(F.filter(F.array(token_count), lambda value: value > 0))
    )
    rows = rows.withColumns(
        {
            source_col: F.struct("source"),
            block_col: hash_bucket(math.isqrt(docs.count()) + 1, *hash_keys),
        }
    )
    blocks = (
        rows.groupBy(source_col, block_col)
        .agg(F.sum(size_col))
        .toDF("source", "block", "size")
    )
    schedule = _schedule_epochs(materialize(blocks), target, seed).toDF(
        source_col, block_col, schedule_col
    )

    epoch = F.col(schedule_col)["epoch"]
    budget = F.col(schedule_col)["budget"]
    block_window = Window.partitionBy(source_col, block_col, epoch).orderBy(
        F.xxhash64(epoch, *hash_keys)
    )
    start = F.col(schedule_col)["start"] + _exclusive_running_sum(
        size_col, block_window
    )
    draw_struct = F.struct(
        epoch.alias("epoch"),
        F.col(size_col).alias("tokens"),
        ((start + F.col(size_col) / 2) / budget).alias("position"),
        F.col(schedule_col)["weight"].alias("weight"),
        F.col(schedule_col)["exponent"].alias("exponent"),
    )
    return (
        rows.join(schedule, [source_col, block_col])
        .withColumn(draw, draw_struct)
        .filter(F.col(draw)["position"] <= 1)
        .drop(source_col, block_col, size_col, schedule_col)
    )


def _schedule_epochs(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return one row per block and epoch whose ``start`` offset is within the source's budget."""
    sources = source_weights(
        blocks.groupBy("source").agg(F.sum("size").alias("tokens")), target
    )
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("budget") / F.col("tokens")).cast("int")
    )
    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    return (
        lookup_join(blocks, sources, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "start",
            F.col("epoch") * F.col("tokens")
            + _exclusive_running_sum("size", epoch_window),
        )
        .filter(F.col("start") < F.col("budget"))
        .select(
            "source",
            "block",
            F.struct("epoch", "start", "budget", "weight", "exponent"),
        )
    )


def _exclusive_running_sum(size_col: str, window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(size_col).over(cumulative_window) - F.col(size_col)


def _bisect_exponent(
    shares: DataFrame, num_sources: int, target: MixTarget
) -> tuple[float, float]:
    """Return the smallest exponent within both limits (1 if none) and its normalising constant.

    Entropy and the maximum epoch count both decrease as the exponent grows. There may be too many
    sources to collect to the driver, so each Spark job evaluates every midpoint that the next few
    bisection steps can reach.
    """
    raw_weight = F.pow("share", "exponent")
    total_weight = F.sum(raw_weight)
    entropy = F.log(total_weight) - F.sum(raw_weight * F.log(raw_weight)) / total_weight
    epochs = target.budget * F.max(raw_weight / F.col("share")) / total_weight
    is_feasible = (entropy <= target.entropy * math.log(num_sources or 1)) & (
        epochs <= target.max_epochs
    )

    low, high, norm = 0.0, 1.0, 1.0
    for _ in range(BISECTION_JOBS if num_sources > 1 else 0):
        steps = F.explode(F.sequence(F.lit(1), F.lit(2**BISECTION_STEPS_PER_JOB - 1)))
        candidates = (
            shares.withColumn("step", steps)
            .withColumn(
                "exponent",
                low + (high - low) * F.col("step") / 2**BISECTION_STEPS_PER_JOB,
            )
            .groupBy("exponent")
            .agg(F.struct(is_feasible.alias("allowed"), total_weight.alias("norm")))
        )
        results = dict(candidates.collect())
        for _ in range(BISECTION_STEPS_PER_JOB):
            midpoint = (low + high) / 2
            if results[midpoint].allowed:
                high, norm = midpoint, results[midpoint].norm
            else:
                low = midpoint
    return high, norm
