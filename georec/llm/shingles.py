"""Compute the word shingles of each distinct text and rank them by document frequency."""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.buffers import (
    to_list_array,
    changes,
    flatten_to_bytes,
    mix64,
    lengths_to_offsets,
    find_true_runs,
    hash_spans,
    iter_text_slices,
)
from georec.llm.columns import WORD_PATTERN
from georec.operators.arrays import flatten_lists
from georec.plans.partitions import hash_bucket, compute_task_count

# Target bytes of text per shingling block and per counting shard.
BLOCK_BYTES = 2 * 2**20
SHARD_BYTES = 8 * 2**20
# Above this corpus size both targets grow, up to a cap, so each block-to-shard list stays long.
GROWTH_THRESHOLD_BYTES = 2**36
MAX_GROWTH_FACTOR = 32
HALF_HASH_BITS = np.uint64(32)


def text_digest() -> Column:
    """Return the SHA-256 of ``text``, the join key for the ``digest`` column of ``ranked_sets``."""
    return F.unhex(F.sha2("text", 256))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's tokens: the sorted 64-bit hashes of its distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single token for all of them, and a text with no words yields none.
    """
    token_sets = []
    for rows in iter_text_slices(texts):
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts[rows]))
        starts, ends = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        word_hashes = hash_spans(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        remaining_words = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(word_hashes)
        )
        hashes = mix64(word_hashes)
        for step in range(1, width):
            hashes = np.where(
                remaining_words > step,
                mix64(hashes + np.roll(word_hashes, -step)),
                hashes,
            )
        for start, stop in pairwise(bounds.tolist()):
            tokens = np.sort(hashes[start:stop][: max(stop - start - width + 1, 1)])
            token_sets.append(tokens[changes(tokens)])
    return token_sets


def ranked_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build token sets for prefix filtering, one row per distinct text that contains words.

    Each row has a ``node`` id, the text's ``digest`` and its set ``size``. ``shared`` counts the
    tokens that also occur in other texts. If there are enough to reach ``threshold``, ``tokens``
    holds the full set and ``prefix`` holds enough of the rarest shared tokens that the prefixes of
    any two similar texts overlap. Otherwise both arrays are empty. ``typicality`` increases with
    the document frequency of the text's rarest tokens.

    Frequencies are counted over all texts without exploding to one row per token. Each block of
    texts sends one token array to each counting shard and receives one byte per token in response.
    """
    spark = docs.sparkSession
    texts = docs.select("text").filter(F.col("text").rlike(WORD_PATTERN))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    growth_factor = min(
        max(math.sqrt(total_bytes / GROWTH_THRESHOLD_BYTES), 1), MAX_GROWTH_FACTOR
    )
    num_blocks, num_shards = (
        compute_task_count(spark, total_bytes, growth_factor * target)
        for target in (BLOCK_BYTES, SHARD_BYTES)
    )

    # Deduplicate map-side, before the shuffle, so that a very frequent text does not cause skew.
    texts_by_block = (
        texts.groupBy(hash_bucket(num_blocks, "text").alias("block"))
        .agg(F.collect_set("text").alias("texts"))
        .select("block", F.explode("texts").alias("text"))
        .groupBy("block")
    )
    token_counts = texts_by_block.applyInArrow(
        lambda block: _count_block_tokens(block, width, num_shards),
        "asker int, shard int, keys array<int>, counts array<int>",
    )
    frequencies = token_counts.groupBy("shard").applyInArrow(
        _lookup_token_frequencies, "asker int, shard int, levels array<byte>"
    )
    return texts_by_block.cogroup(frequencies.groupBy("asker")).applyInArrow(
        lambda block, frequencies: _rank_block_tokens(
            block, frequencies, width, threshold
        ),
        "node long, digest binary, size long, shared long, typicality double, "
        "tokens array<long>, prefix array<long>",
    )


def _count_block_tokens(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    """Count a block's tokens, sharded by their upper 32 bits and keyed by their lower 32 bits.

    Tokens that collide on both shard and key are counted together, which can only overestimate
    their frequency.
    """
    token_sets = shingle_sets(block["text"], width)
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    shard_ids = (
        (tokens >> HALF_HASH_BITS) * np.uint64(num_shards) >> HALF_HASH_BITS
    ).astype(np.int32)
    shard_starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(shard_starts, len(tokens))
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shard_ids[shard_starts],
            "keys": to_list_array(tokens.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _lookup_token_frequencies(questions: pa.Table) -> pa.Table:
    """Return ``ceil(log2(total count))`` for each requested key; 0 means only one text has it."""
    _, key_indices = np.unique(flatten_lists(questions["keys"]), return_inverse=True)
    log_counts = np.ceil(
        np.log2(np.bincount(key_indices, flatten_lists(questions["counts"])))
    ).astype(np.int8)
    offsets = lengths_to_offsets(pc.list_value_length(questions["keys"]).to_numpy())
    responses = questions.select(["asker", "shard"])
    return responses.append_column(
        "levels", to_list_array(log_counts[key_indices], offsets)
    )


def _rank_block_tokens(
    block: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    texts = block["text"].sort()
    token_sets = shingle_sets(texts, width)
    offsets = lengths_to_offsets([len(tokens) for tokens in token_sets])
    _, token_indices = np.unique(np.concatenate(token_sets), return_inverse=True)
    log_counts = flatten_lists(frequencies.sort_by("shard")["levels"])[token_indices]
    shared_counts = np.add.reduceat(log_counts > 0, offsets[:-1], dtype=np.int64)

    candidate_sets = [[]] * len(token_sets)
    prefixes = [[]] * len(token_sets)
    typicality = np.zeros(len(token_sets))
    for row, tokens in enumerate(token_sets):
        min_overlap = math.ceil(threshold * len(tokens))
        if shared_counts[row] >= min_overlap:
            row_log_counts = log_counts[offsets[row] : offsets[row + 1]]
            rarest = np.argsort(row_log_counts, kind="stable")[
                : len(tokens) - min_overlap + 1
            ]
            candidate_sets[row], typicality[row] = (
                tokens.view(np.int64),
                row_log_counts[rarest].mean(),
            )
            prefixes[row] = candidate_sets[row][rarest[row_log_counts[rarest] > 0]]

    digests = [
        hashlib.sha256(text).digest() for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.table(
        {
            "node": (block["block"][0].as_py() << 32) + np.arange(len(token_sets)),
            "digest": digests,
            "size": np.diff(offsets),
            "shared": shared_counts,
            "typicality": typicality,
            "tokens": pa.array(candidate_sets, pa.list_(pa.int64())),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
