"""Tests that source mixing respects the target entropy, epoch limit and token budgets."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from georec.llm import queries
from georec.llm.mixing import MixTarget, mix_sources, source_weights
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query, table

SOURCE_SIZES = {"web": 90_000, "books": 9_000, None: 1_000}


def collect_source_weights(spark, target):
    sizes = table(spark, "source string, tokens long", SOURCE_SIZES.items())
    return source_weights(sizes, target).collect()


def make_skewed_documents(spark):
    """Create documents of 5, 10 and 15 words whose per-source totals match ``SOURCE_SIZES``."""
    sources = [
        source for source, tokens in SOURCE_SIZES.items() for _ in range(tokens // 10)
    ]
    lengths = [5, 10, 15, 10]
    return documents(
        spark, [(n, "w " * lengths[n % 4], None, s) for n, s in enumerate(sources)]
    )


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(
        spark, MixTarget(budget=1, entropy=0.8, max_epochs=100)
    )
    entropy = -sum(row.weight * math.log(row.weight) for row in rows)
    assert entropy / math.log(3) == pytest.approx(0.8, abs=1e-5)
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [value / sum(raw_weights) for value in raw_weights]
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(budget=1, entropy=1, max_epochs=3))
    assert max(row.budget / row.tokens for row in rows) == pytest.approx(3, abs=1e-3)


def test_mixture_above_target_entropy_is_unchanged(spark):
    rows = collect_source_weights(spark, MixTarget(budget=1, entropy=0.1))
    assert {row.source: row.budget for row in rows} == SOURCE_SIZES


def test_sampling_meets_budgets_with_full_epochs_and_even_interleaving(spark):
    target = MixTarget(budget=0.8, entropy=0.9, max_epochs=3.5)
    budgets = {row.source: row.budget for row in collect_source_weights(spark, target)}
    sampled_rows = (
        mix_sources(make_skewed_documents(spark), target)
        .select("doc_id", "source", "draw.*")
        .collect()
    )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, budget in budgets.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert sum(row.tokens for row in source_rows) == pytest.approx(budget, abs=7.5)
        assert sum(r.tokens for r in source_rows if r.position < 0.5) == pytest.approx(
            budget / 2, abs=7.5
        )
        for epoch in range(budget // SOURCE_SIZES[source]):
            assert (
                sum(row.tokens for row in source_rows if row.epoch == epoch)
                == SOURCE_SIZES[source]
            )

    repartitioned_df = mix_sources(make_skewed_documents(spark).repartition(7), target)
    assert_same_rows(
        repartitioned_df.select("doc_id", "source", "draw.*"), sampled_rows
    )
    reseeded_rows = mix_sources(make_skewed_documents(spark), target, seed=1).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in sampled_rows}


def test_single_source_with_edge_case_rows(spark):
    rows = [(None, "a b"), (1, None), (2, " "), (3, "c"), (3, "c"), (4, "w " * 200_000)]
    docs = with_conflicting_columns(documents(spark, rows), "draw", "epoch", "tokens")
    sampled_rows = mix_sources(docs, MixTarget(budget=2)).collect()
    assert_extra_columns_preserved(sampled_rows)
    assert Counter(row.doc_id for row in sampled_rows) == {None: 2, 3: 4, 4: 2}


def test_empty_input_and_infeasible_target(spark):
    assert (
        mix_sources(make_documents(spark, []), tokens=F.length("text")).collect() == []
    )
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=5, max_epochs=4)


def test_query_meets_token_budget(spark, data_dir):
    sql = (
        r"SELECT sum(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))) FROM documents"
    )
    sampled_tokens = sum(
        row.tokens for row in queries.source_mixture(spark, data_dir).collect()
    )
    assert sampled_tokens == pytest.approx(
        0.9 * run_duckdb_query(sql, data_dir)[0][0], rel=0.02
    )
