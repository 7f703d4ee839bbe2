"""Tests for suffix sorting and duplicate substring removal against brute-force references."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from georec.llm import queries, repeats
from georec.llm.repeats import remove_duplicate_substrings
from georec.llm.suffix_array import mark_repeated_windows, sort_suffixes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query

fragments = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcabcab"])
repetitive_bytes = st.lists(fragments, min_size=30)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
        ]
        spans = [(run[0], run[-1] + 1) for is_removed, run in runs if is_removed]
        yield spans, b"".join(
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        )


def collect_spans_and_bytes(df):
    rows = df.orderBy(df["doc_id"].asc_nulls_last()).collect()
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(repetitive_bytes.map(b"".join))
def test_full_depth_sort_produces_suffix_array(data):
    order, _ = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 1)
    assert order.tolist() == sorted(
        range(len(data) + 1), key=lambda start: data[start:]
    )


def test_multi_pass_refinement_sorts_suffixes_to_requested_depth():
    rng = random.Random(1)
    data = "".join(
        rng.choices([random_text(seed, 12, "ab") for seed in range(9)], k=900)
    ).encode()
    order, bucket_ids = sort_suffixes(np.frombuffer(data, np.uint8), 50)
    assert sorted(order) == list(range(len(data) + 1))
    for a, b in pairwise(order):
        assert data[a : a + 50] <= data[b : b + 50]
        assert bucket_ids[a] != bucket_ids[b] or data[a : a + 50] == data[b : b + 50]


@settings(deadline=None, database=None)
@given(repetitive_bytes.map(b"".join), st.integers(8, 20))
def test_marks_windows_with_earlier_occurrence(data, length):
    is_start = np.arange(len(data)) <= len(data) - length
    expected = [
        is_start[start] and data.find(data[start:][:length]) < start
        for start in range(len(data))
    ]
    assert (
        mark_repeated_windows(np.frombuffer(data, np.uint8), is_start, length).tolist()
        == expected
    )


@pytest.mark.parametrize(("length", "max_bucket"), [(100, 512), (100, 8), (9, 512)])
def test_substring_removal_matches_brute_force(spark, length, max_bucket):
    boilerplate = random_text(1, 60)
    long_text = random_text(2, 30_000)
    window = random_text(3, 40)[:100]
    texts = [
        *(None, "", "short", "x" * 99, "y" * 100, "z" * 101, "ab" * 9_000),
        *(f"<{window}>", f"[{window}]", f"({window[:99]})", window[:50], window[50:]),
        *(
            f"{random_text(10 + n, 20)} {boilerplate} {random_text(90 + n, n)}"
            for n in range(40)
        ),
        *[random_text(4, 50)] * 30,
        *(
            long_text,
            f"{long_text[8_000:8_400]}|{long_text[100_000:130_000]}",
            random_text(5, 40) * 3,
        ),
        *(f"{random_text(6, 40, 'äöü€')}é", f"{random_text(6, 40, 'äöü€')}è 😀"),
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, texts).repartition(5), length, max_bucket
    )
    assert collect_spans_and_bytes(result) == list(
        brute_force_remove_repeats(texts, length)
    )


def test_frequent_passage_does_not_skew_buckets(spark):
    docs = make_documents(
        spark, (f"{random_text(n, 30)} {random_text(-1, 40)}" for n in range(2, 402))
    )
    passages = docs.selectExpr("xxhash64(doc_id) AS passage", "binary(text) AS text")
    routes = repeats._route_candidate_windows(
        passages, length=100, gram=33, max_bucket=16
    )
    bucket_assignments = routes.selectExpr(
        "passage", "explode(routes.meeting) AS meeting"
    ).distinct()
    assert (
        max(
            row["count"]
            for row in bucket_assignments.groupBy("meeting").count().collect()
        )
        < 100
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = random_text(1, 40)
    rows = [(None, f"{text}!"), (7, text), (7, text), (9, f"?{text}")]
    text_length = len(text)
    assert collect_spans_and_bytes(
        remove_duplicate_substrings(documents(spark, rows))
    ) == [
        ([], text.encode()),
        ([], text.encode()),
        ([(1, text_length + 1)], b"?"),
        ([(0, text_length)], b"!"),
    ]


def test_preserves_extra_columns_and_replaces_split_utf8_character(spark):
    docs = make_documents(spark, [f"{random_text(1, 40)}é", f"{random_text(1, 40)}è!"])
    rows = (
        remove_duplicate_substrings(with_conflicting_columns(docs, "kept_bytes"))
        .orderBy("doc_id")
        .collect()
    )
    assert_extra_columns_preserved(rows)
    assert (bytes(rows[1].kept_bytes), rows[1].kept_text) == (b"\xa8!", "\ufffd!")


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = run_duckdb_query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir
    )
    results = brute_force_remove_repeats([text for _, text in rows], 100)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(rows, results, strict=True)
        for size in [len(text.encode())]
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
