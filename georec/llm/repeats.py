"""Exact substring deduplication across a corpus, using suffix arrays.

A window is a substring of ``length`` bytes. It is a duplicate if an identical window starts
earlier. A corpus-wide suffix array would be many times larger than the corpus, so suffix arrays
are built only over candidate duplicates:

1. Bucket each window by its minimizer, the q-gram with the smallest hash. Identical windows share
   a minimizer, and adjacent windows usually do, so the buckets need few rows.
2. Drop single-member buckets. Shuffle the remaining windows by the smallest passage id in their
   bucket, so a copied passage is shuffled once, contiguously, and co-located with its original.
3. Each task builds a suffix array by bucket-pointer refinement and uses it to find duplicates.
   Hashes only determine partitioning; matches are confirmed by comparing bytes.

Skewed buckets are salted across several tasks. Each task removes its local duplicates and leaves
the rest for another pass with longer q-grams. Group sizes therefore do not grow with the corpus,
however frequent a passage is.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.buffers import (
    SLICE_BYTES,
    changes,
    sliding_uint64,
    flatten_to_bytes,
    find_true_runs,
    split_batches,
    hash_spans,
)
from georec.llm.columns import (
    doc_id_nulls_last,
    bind_once,
    text_or_empty,
    temp_column_names,
)
from georec.llm.suffix_array import mark_repeated_windows
from georec.operators.arrays import concat_ranges
from georec.plans.joins import lookup_join
from georec.plans.lineage import (
    materialize,
    materialize_with_metrics,
    shuffles_released,
)

WINDOWS_PER_PASSAGE = 8192
MIN_GRAM_BYTES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CORPUS_ORDER = ["doc", "version", "start"]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_bucket: int = 128
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings may overlap, never span documents, and are matched against the original input.
    Adds the following columns:

    - ``removed_spans``: the maximal removed runs, as ``(start, end)`` offsets into the UTF-8 text.
    - ``kept_bytes``: the remaining bytes. A span boundary may split a multi-byte character.
    - ``kept_text``: ``kept_bytes`` as a string, with partial characters replaced by U+FFFD.

    Nothing is removed from null or short texts. Different texts with the same id, including a null
    id, are ordered by hash. Rows with the same id and text count as one document and get the same
    result. ``max_bucket`` is the approximate maximum number of occurrences of a passage that one
    task sorts together; it affects partitioning only, not the result.
    """
    if length < MIN_GRAM_BYTES or max_bucket < 4:
        raise ValueError(
            f"length must be at least {MIN_GRAM_BYTES} and max_bucket at least 4"
        )
    doc_col, version_col, spans_col = temp_column_names(docs, "doc", "version", "found")
    keyed_docs = docs.withColumns(
        {doc_col: doc_id_nulls_last(), version_col: F.xxhash64(text_or_empty())}
    )
    content = text_or_empty().cast("binary")

    passages = keyed_docs.filter(F.octet_length("text") >= length).select(
        F.col(doc_col).alias("doc"),
        F.col(version_col).alias("version"),
        _split_into_passages(content, length),
    )
    with shuffles_released(docs.sparkSession):
        duplicates = _find_duplicate_spans(passages, length, max_bucket)
    spans = duplicates.groupBy("doc", "version").agg(
        _merge_spans(F.collect_set(F.struct("start", "end")))
    )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return (
        lookup_join(
            keyed_docs,
            spans.toDF(doc_col, version_col, spans_col),
            [doc_col, version_col],
            "left",
        )
        .withColumn("removed_spans", F.coalesce(spans_col, empty_spans))
        .withColumn(
            "kept_bytes",
            bind_once(content, partial(_remove_spans, spans=F.col("removed_spans"))),
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .drop(doc_col, version_col, spans_col)
    )


def _find_duplicate_spans(
    passages: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    """Return the byte range (``start``, ``end``) covered by each run of duplicate windows."""
    resolve_duplicates = partial(_resolve_local_duplicates, length=length)
    slack = length - max(length // 3, MIN_GRAM_BYTES)
    span_dfs = []
    while True:
        passages = passages.withColumn("passage", F.xxhash64(*CORPUS_ORDER))
        routes = materialize(
            _route_candidate_windows(passages, length, length - slack, max_bucket)
        )
        results, metrics = materialize_with_metrics(
            _extract_routed_bytes(lookup_join(passages, routes, "passage"), length)
            .repartition("meeting")
            .distinct()
            .sortWithinPartitions("meeting")
            .mapInArrow(
                resolve_duplicates,
                "doc long, version long, start long, end long, text binary",
            ),
            undecided=F.count("text"),
        )
        span_dfs.append(results.filter(F.col("text").isNull()).drop("text"))
        if not metrics["undecided"]:
            return reduce(DataFrame.unionByName, span_dfs)
        passages = results.filter(F.col("text").isNotNull()).drop("end")
        slack //= 10


def _route_candidate_windows(
    passages: DataFrame, length: int, gram: int, max_bucket: int
) -> DataFrame:
    """Return each passage's runs of candidate windows, with their partition key (``meeting``)."""
    bucket_members = passages.select("passage", "text").mapInArrow(
        partial(_bucket_windows, length=length, gram=gram),
        "bucket long, passage long, start int, end int",
    )
    candidate_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("passage").alias("host"))
        .filter(F.col("size") > 1)
    )
    # Round up to a power of two so a passage's buckets are salted alike despite differing sizes.
    num_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("size") / max_bucket)))).cast(
        "long"
    )
    route = F.struct(
        "start",
        "end",
        F.xxhash64("host", F.pmod("passage", num_salts)).alias("meeting"),
        (num_salts > 1).alias("crowded"),
    )
    routes = _merge_spans(F.collect_set(route), "meeting", "crowded").alias("routes")
    return (
        lookup_join(bucket_members, candidate_buckets, "bucket")
        .groupBy("passage")
        .agg(routes)
    )


def _split_into_passages(content: Column, length: int) -> Column:
    """Explode text into overlapping ``(start, text)`` rows, with each window in exactly one."""

    def build_passages(text_bytes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.length(text_bytes) - length, F.lit(WINDOWS_PER_PASSAGE)
        )
        return F.transform(
            starts,
            lambda start: F.struct(
                start.cast("long").alias("start"),
                F.substring(
                    text_bytes, start + 1, WINDOWS_PER_PASSAGE + length - 1
                ).alias("text"),
            ),
        )

    return F.inline(bind_once(content, build_passages))


def _extract_routed_bytes(routed_passages: DataFrame, length: int) -> DataFrame:
    """Explode passages into one row per route, containing the bytes that route covers."""

    def extract_excerpt(route: Column) -> Column:
        num_bytes = route["end"] - route["start"] + length - 1
        return F.struct(
            route["meeting"].alias("meeting"),
            route["crowded"].alias("crowded"),
            (F.col("start") + route["start"]).alias("start"),
            F.substring(F.col("text"), route["start"] + 1, num_bytes).alias("text"),
        )

    return routed_passages.select(
        "doc", "version", F.inline(F.transform("routes", extract_excerpt))
    )


def _merge_spans(spans: Column, *match_fields: str) -> Column:
    """Sort spans and merge overlapping or adjacent ones with equal ``match_fields``.

    Assumes that no span is nested inside another.
    """

    def is_boundary(left: Column, right: Column) -> Column:
        touches = right["start"] <= left["end"]
        can_merge = reduce(
            Column.__and__,
            [left[name] == right[name] for name in match_fields],
            touches,
        )
        return ~F.coalesce(can_merge, F.lit(False))

    def merge(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda span, i: is_boundary(F.get(sorted_spans, i - 1), span)
        )
        last_spans = F.filter(
            sorted_spans, lambda span, i: is_boundary(span, F.get(sorted_spans, i + 1))
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind_once(F.sort_array(spans), merge)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, which must be sorted."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(content))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share a minimizer, with the minimizer's hash as the bucket key."""
    for batch in split_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        windows = _window_starts(offsets, length)
        minimizers = _minimizer_positions(data, length, gram)[windows]
        run_starts = np.flatnonzero(changes(minimizers))
        starts = windows[run_starts]
        gram_starts = minimizers[run_starts].astype(np.int64)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        starts -= offsets[rows]
        yield pa.record_batch(
            {
                "bucket": hash_spans(data, gram_starts, gram_starts + gram).view(
                    np.int64
                ),
                "passage": batch["passage"].take(rows),
                "start": starts.astype(np.int32),
                "end": (starts + np.diff(run_starts, append=len(windows))).astype(
                    np.int32
                ),
            }
        )


def _minimizer_positions(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return the start position of each window's minimizer, taking the leftmost on ties."""
    hashes = sliding_uint64(data) * HASH_MULTIPLIER
    covered = 8
    while covered < gram:
        step = min(covered, gram - covered)
        mixed = hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        hashes = (mixed + hashes[step:]) * HASH_MULTIPLIER
        covered = covered + step

    position_bits = np.uint64(32)
    min_keys = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < (grams_per_window := length - gram + 1):
        step = min(covered, grams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.astype(np.uint32)


def _window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)


def _resolve_local_duplicates(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and unresolved spans within a partition.

    Confirmed duplicates have a null ``text``. Unresolved spans may still have a match in another
    partition, so they keep their ``text`` for the next pass.
    """
    for excerpts in _rebatch_by_bucket(batches):
        excerpts = excerpts.sort_by([(name, "ascending") for name in CORPUS_ORDER])
        data, offsets = flatten_to_bytes(excerpts["text"])
        is_start = np.zeros(len(data), bool)
        is_start[_window_starts(offsets, length)] = True
        is_duplicate = mark_repeated_windows(data, is_start, length)
        is_salted = np.repeat(excerpts["crowded"].to_numpy(), np.diff(offsets))

        for mask, is_unresolved in (
            (is_duplicate, False),
            (is_start & is_salted & ~is_duplicate, True),
        ):
            starts, ends = find_true_runs(mask, offsets)
            ends += length - 1
            rows = np.searchsorted(offsets, starts, side="right") - 1
            shift = excerpts["start"].to_numpy()[rows] - offsets[rows]
            spans = zip(starts, ends, strict=True)
            texts = [
                data[start:end].tobytes() if is_unresolved else None
                for start, end in spans
            ]
            yield pa.record_batch(
                {
                    "doc": excerpts["doc"].to_numpy()[rows],
                    "version": excerpts["version"].to_numpy()[rows],
                    "start": starts + shift,
                    "end": ends + shift,
                    "text": pa.array(texts, pa.binary()),
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``meeting`` into tables of about ``SLICE_BYTES``.

    Rows with the same ``meeting`` key are never split across tables.
    """
    pending, pending_bytes, current_key = [], 0, None
    for batch in batches:
        slice_start = 0
        lengths = pc.binary_length(batch["text"]).to_pylist()
        for row, key in enumerate(batch["meeting"].to_pylist()):
            if pending_bytes >= SLICE_BYTES and key != current_key:
                yield pa.Table.from_batches([*pending, batch[slice_start:row]])
                pending, pending_bytes, slice_start = [], 0, row
            pending_bytes = pending_bytes + lengths[row]
            current_key = key
        pending.append(batch[slice_start:])
    if pending_bytes:
        yield pa.Table.from_batches(pending)
