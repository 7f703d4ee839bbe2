"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split. The hardest pieces to fit are placed first, each
into the fullest sequence that has room and contains no piece from the same source or duplicate
cluster, so that a model cannot learn to copy from a neighbouring document in its context.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard
therefore has the same mixture as the corpus, and large sources or clusters span all shards.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.columns import normalize_whitespace, text_or_empty, word_count
from georec.plans.lineage import materialize_with_metrics
from georec.plans.partitions import hash_bucket, compute_task_count

CONFLICT_COLUMNS = ["source", "cluster"]
PIECE_ORDER = ["doc_id", "copy", "token_start", *CONFLICT_COLUMNS]
# A source or cluster label is hot if it needs at least this share of the bins all tokens would fill.
HOT_LABEL_SHARE = 0.25
PIECES_PER_TASK = 2**20


@dataclass(order=True, slots=True)
class _Bin:
    """An open sequence, ordered by remaining capacity, with bitmasks of its sources and clusters."""

    room: int
    number: int
    sources: int = field(default=0, compare=False)
    clusters: int = field(default=0, compare=False)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokens: Column | None = None,
    source: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its sequence and offset.

    A piece is the ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It is placed at
    ``pack_offset`` in sequence ``pack_id``, which holds at most ``capacity`` tokens.

    ``tokens`` defaults to the word count, ``source`` to the column of that name, and ``cluster`` to
    a hash of the whitespace-normalised text, which keeps exact duplicates apart. Source and cluster
    are returned as strings, and nulls never conflict: pass a null ``source`` for a single-source
    corpus. A document without tokens gets one row with a null ``pack_id``. Duplicate rows are all
    packed and numbered by ``copy``. Pieces of equal length are placed in id order, and equally full
    sequences are tried oldest first, so the result does not depend on the input partitioning.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be at least 1")
    tokens = word_count(text_or_empty()) if tokens is None else tokens
    source = F.col("source") if source is None else source
    cluster = (
        F.md5(normalize_whitespace(text_or_empty())) if cluster is None else cluster
    )

    items = docs.select(
        F.col("doc_id").cast("long"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens"),
    )
    length = F.col("tokens")
    last_index = F.greatest(F.col("tokens") - 1, F.lit(0))
    items, metrics = materialize_with_metrics(
        items.groupBy(*items.columns).agg(F.count("*").alias("copies")),
        pieces=F.sum(F.col("copies") * (F.floor(last_index / capacity) + 1)),
    )
    num_shards = math.ceil((metrics["pieces"] or 1) / shard_pieces)
    num_tasks = compute_task_count(
        docs.sparkSession, num_shards * shard_pieces, PIECES_PER_TASK
    )
    pieces = (
        items.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn(
            "token_start", F.explode(F.sequence(F.lit(0), last_index, F.lit(capacity)))
        )
        .select(*PIECE_ORDER, F.least(length - F.col("token_start"), F.lit(capacity)))
        .toDF(*PIECE_ORDER, "n_tokens")
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, pack_id long, pack_offset long"
    return (
        pieces.withColumn("shard", hash_bucket(num_shards, *PIECE_ORDER))
        .repartitionById(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, capacity, num_shards), schema)
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Place items of positive size in the given order and return each item's (bin, offset).

    Bins with enough remaining capacity are scanned from fullest to emptiest, and the first whose
    bitmasks show no conflict is chosen.
    """
    open_bins: list[_Bin] = []
    placements, num_bins = [], 0
    for size, source_mask, cluster_mask in zip(
        sizes, _label_bitmasks(sources), _label_bitmasks(clusters), strict=True
    ):
        for index in range(bisect_left(open_bins, _Bin(size, 0)), len(open_bins)):
            target_bin = open_bins[index]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                del open_bins[index]
                break
        else:
            target_bin = _Bin(capacity, num_bins)
            num_bins = num_bins + 1
        placements.append((target_bin.number, capacity - target_bin.room))
        target_bin.room -= size
        target_bin.sources |= source_mask
        target_bin.clusters |= cluster_mask
        if target_bin.room:
            insort(open_bins, target_bin)
    return placements


def _count_duplicate_labels(labels: Sequence[Hashable]) -> Counter:
    """Return counts of the non-null labels that occur more than once."""
    counts = Counter(label for label in labels if label is not None)
    return Counter({label: count for label, count in counts.items() if count > 1})


def _label_bitmasks(labels: Sequence[Hashable]) -> list[int]:
    mask_by_label = {
        label: 1 << index for index, label in enumerate(_count_duplicate_labels(labels))
    }
    return [mask_by_label.get(label, 0) for label in labels]


def _sort_for_packing(pieces: pa.Table, capacity: int) -> pa.Table:
    """Sort pieces by descending length, with hot-label pieces first and empty pieces last.

    Pieces that share a hot label each need a separate bin. If placed last, the short ones would
    find the existing bins full and open new bins with no pieces left to fill them.
    """
    sizes = pieces["n_tokens"].to_numpy()
    hot_label_counts = np.zeros_like(sizes)
    for name in CONFLICT_COLUMNS:
        labels = pieces[name].to_pylist()
        counts = _count_duplicate_labels(labels)
        hot_label_counts = np.maximum(
            hot_label_counts, [counts[label] for label in labels]
        )
    hot_label_counts[
        (hot_label_counts < HOT_LABEL_SHARE * sizes.sum() / capacity) | (sizes == 0)
    ] = 0
    sort_keys = [("crowd", "descending"), ("n_tokens", "descending")]
    sort_keys += [(name, "ascending") for name in PIECE_ORDER]
    return (
        pieces.append_column("crowd", [hot_label_counts])
        .sort_by(sort_keys)
        .drop_columns("crowd")
    )


def _pack_shard(pieces: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    shard_id = pieces["shard"][0].as_py()
    pieces = _sort_for_packing(pieces.drop_columns("shard"), capacity)
    sizes = [size for size in pieces["n_tokens"].to_pylist() if size]
    sources, clusters = (
        pieces[name][: len(sizes)].to_pylist() for name in CONFLICT_COLUMNS
    )
    placements = best_fit(sizes, sources, clusters, capacity)

    null_padding = [None] * (len(pieces) - len(placements))
    pack_ids = pa.array(
        [bin_id * num_shards + shard_id for bin_id, _ in placements] + null_padding,
        pa.int64(),
    )
    offsets = pa.array([offset for _, offset in placements] + null_padding, pa.int64())
    return pieces.append_column("pack_id", pack_ids).append_column(
        "pack_offset", offsets
    )
