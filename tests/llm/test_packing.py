"""Tests for best-fit packing: comparison with a brute-force reference, and output invariants."""

from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from georec.llm import queries
from georec.llm.packing import best_fit, pack_documents
from tests.llm.corpora import (
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query

labels = st.none() | st.integers(0, 4)


def assert_valid_packs(rows, capacity):
    packs = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.pack_offset
    ):
        packs[row.pack_id].append(row)
    for chunks in packs.values():
        *offsets, total = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert [chunk.pack_offset for chunk in chunks] == offsets
        assert total <= capacity
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return packs


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), labels, labels), min_size=1, max_size=60))
def test_best_fit_selects_tightest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(other[0] for other in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(other[0] for other in bin_items) + size <= 10
            and (source is None or source not in [other[1] for other in bin_items])
            and (cluster is None or cluster not in [other[2] for other in bin_items])
        ]
        negative_load, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        expected.append((bin_index, -negative_load))
    assert best_fit(*zip(*items, strict=True), 10) == expected


def test_spreads_skewed_source_and_cluster_without_losing_tokens(spark):
    texts = [
        random_text(n, 1 + n % 90) if n % 3 else "same  text" for n in range(1_500)
    ]
    rows = [
        (n, text, None, f"s{n % 20}" if n % 3 < 2 else "hot")
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows)
    packed_rows = pack_documents(docs, capacity=64, shard_pieces=300).collect()
    packs = assert_valid_packs(packed_rows, 64)
    tokens_by_doc = Counter()
    for row in packed_rows:
        tokens_by_doc[row.doc_id] += row.n_tokens
    assert tokens_by_doc == {row[0]: len(row[1].split()) for row in rows}
    assert tokens_by_doc.total() / (64 * len(packs)) > 0.75
    assert_same_rows(
        pack_documents(docs.repartition(7), capacity=64, shard_pieces=300), packed_rows
    )


def test_handles_null_empty_duplicate_and_oversized_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b c"),
        (3, "b c"),
        (4, "w " * 250_001),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "cluster", "tokens", "pack_id", "shard"
    )
    packed_rows = pack_documents(docs, capacity=100_000).collect()
    assert len(assert_valid_packs(packed_rows, 100_000)) == 4
    assert_same_rows(
        [
            (r.doc_id, r["copy"], r.token_start, r.n_tokens, r.pack_id is None)
            for r in packed_rows
        ],
        [
            *((1, 0, 0, 0, True), (2, 0, 0, 0, True), (None, 0, 0, 1, False)),
            *((3, 0, 0, 2, False), (3, 1, 0, 2, False), (4, 0, 0, 100_000, False)),
            *((4, 0, 100_000, 100_000, False), (4, 0, 200_000, 50_001, False)),
        ],
    )


def test_custom_size_and_cluster_expressions(spark):
    docs = documents(spark, [(n, "xxxxx", None, "only") for n in range(8)])
    packed_df = pack_documents(
        docs, 20, F.length("text"), F.lit(None), F.col("doc_id") % 4
    )
    assert len(assert_valid_packs(packed_df.collect(), 20)) == 2


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_query_packs_all_tokens_with_high_utilization(spark, data_dir):
    sql = (
        r"SELECT sum(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))) FROM documents"
    )
    total_tokens = run_duckdb_query(sql, data_dir)[0][0]
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert sum(row.n_tokens for row in packed_rows) == total_tokens
    assert total_tokens / (1024 * len(assert_valid_packs(packed_rows, 1024))) > 0.98
