"""Suffix array construction by bucket-pointer refinement, for one task's bounded slice of a corpus.

Implements Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007),
vectorized with NumPy to refine many buckets at once.
"""

from itertools import pairwise

import numpy as np

from georec.llm.buffers import changes, sliding_uint64

GRAM_BYTES = 4
# A symbol is the byte value plus one, or zero past the end. A gram and its position fit in 64 bits.
SYMBOL_BITS = np.uint64(9)
POSITION_BITS = np.uint64(28)
SUFFIX_BATCH_SIZE = 2**14


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of ``data``, including the empty one, by at least ``depth`` leading bytes.

    Returns the suffix array and the bucket pointers, indexed by suffix start position. A bucket is
    a run of suffixes that are still tied, and its pointer is its first index in the suffix array.
    Suffixes with the same pointer share a prefix of at least ``depth`` bytes.

    Suffixes are initially bucketed by q-gram. A bucket with a common prefix of ``n`` bytes is
    sorted by the pointers of the suffixes starting ``n`` bytes later, and its sub-buckets are
    refined the same way. Pointers are updated in place, so each step reuses all earlier refinement:
    a bucket that points into a fully sorted bucket is resolved in a single step.
    """
    suffix_array, buckets = _gram_buckets(data)
    pointers = np.empty_like(suffix_array)
    pointers[suffix_array] = buckets
    prefix_lengths = np.full(len(suffix_array), GRAM_BYTES)

    def refine(indices: np.ndarray, bucket_ids: np.ndarray) -> None:
        is_bucket_start = changes(bucket_ids)
        while True:
            is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
            needs_refinement = ~is_singleton & (prefix_lengths[bucket_ids] < depth)
            indices = indices[needs_refinement]
            bucket_ids = bucket_ids[needs_refinement]
            if not len(indices):
                return
            suffixes = suffix_array[indices]
            offsets = prefix_lengths[bucket_ids]
            next_pointers = pointers[suffixes + offsets]
            sort_keys = bucket_ids * len(suffix_array) + next_pointers
            sort_order = np.argsort(sort_keys, kind="stable")
            is_bucket_start = changes(sort_keys[sort_order])
            bucket_ids = np.maximum.accumulate(indices * is_bucket_start)
            prefix_lengths[bucket_ids] = (
                offsets + prefix_lengths[next_pointers[sort_order]]
            )
            suffix_array[indices] = suffixes = suffixes[sort_order]
            pointers[suffixes] = bucket_ids

    for start, stop in pairwise(
        [*np.unique(buckets[::SUFFIX_BATCH_SIZE]), len(suffix_array)]
    ):
        refine(np.arange(start, stop), buckets[start:stop])
    return suffix_array, pointers


def mark_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position in ``is_start`` whose ``length``-byte window duplicates an earlier one."""
    suffix_array, pointers = sort_suffixes(data, length)
    suffix_array = suffix_array[np.append(is_start, False)[suffix_array]]
    is_bucket_start = changes(pointers[suffix_array])

    # Refinement may compare more than ``length`` bytes, so adjacent buckets can share a window.
    matches = np.flatnonzero(is_bucket_start)[1:]
    chunks = sliding_uint64(data)
    for offset in [length - 8, *range(0, length - 8, 8)]:
        matches = matches[
            chunks[suffix_array[matches] + offset]
            == chunks[suffix_array[matches - 1] + offset]
        ]
    is_bucket_start[matches] = False

    is_duplicate = is_start.copy()
    is_duplicate[np.minimum.reduceat(suffix_array, np.flatnonzero(is_bucket_start))] = (
        False
    )
    return is_duplicate


def _gram_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by leading q-gram, and the start index of each one's bucket."""
    num_suffixes = len(data) + 1
    if num_suffixes > 1 << int(POSITION_BITS):
        raise ValueError(f"cannot sort the suffixes of {len(data)} bytes at once")
    symbols = np.concatenate([data + np.uint64(1), np.zeros(GRAM_BYTES, np.uint64)])
    grams = np.zeros(num_suffixes, np.uint64)
    for shift in range(GRAM_BYTES):
        grams = grams << SYMBOL_BITS | symbols[shift : shift + num_suffixes]
    packed = np.sort(grams << POSITION_BITS | np.arange(num_suffixes, dtype=np.uint64))
    grams = packed >> POSITION_BITS
    suffix_array = (packed - (grams << POSITION_BITS)).view(np.int64)
    return suffix_array, np.maximum.accumulate(np.arange(num_suffixes) * changes(grams))
