"""Tests for text quality metrics and empirical Bayes shrinkage of per-host failure rates."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from georec.llm import host_rules, queries, queries_sql
from georec.llm.host_rules import (
    apply_host_rules,
    extract_domain,
    compute_host_quality,
    add_text_metrics,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_documents(spark, counts_by_host):
    """Create documents from a mapping of host to ``(num_valid, num_short)`` document counts."""
    rows = [
        (random_text(n, 30) if n < num_valid else "too short", None, host)
        for host, (num_valid, num_short) in counts_by_host.items()
        for n in range(num_valid + num_short)
    ]
    return documents(spark, [(n, *row) for n, row in enumerate(rows)])


def test_text_metrics_match_brute_force(spark):
    ngram = random_text(1, 8)
    texts = [
        *(
            None,
            "",
            " \n\t",
            "a\xa0b 😀 <#>\v%",
            "a\n \n \na\na \na\r\na",
            ngram,
            "a " * 8,
        ),
        *(
            "a " * 9,
            f"{ngram}\n{ngram}",
            f"x {ngram} y z {ngram} {ngram[:-1]}",
            "a b " * 30_000,
        ),
        *(" ".join(random.Random(seed).choices("ab", k=40)) for seed in range(30)),
        f"{ngram} {random_text(2, 60_000)} {ngram}",
    ]
    expected = [(n, *brute_force_counts(text or "")) for n, text in enumerate(texts)]
    assert_same_rows(
        add_text_metrics(make_documents(spark, texts)).select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_drops_low_quality_host_but_shrinks_small_hosts_toward_prior(spark):
    hosts = {f"fine{n}": (19, 1) for n in range(60)} | {
        "bad": (3, 37),
        "new": (1, 2),
        None: (1, 9),
    }
    metrics_df = add_text_metrics(
        with_conflicting_columns(make_host_documents(spark, hosts), "kept", "n_words")
    )
    rows = apply_host_rules(metrics_df).collect()
    assert_extra_columns_preserved(rows)
    kept_counts = Counter(row.source for row in rows if row.kept)
    assert kept_counts == {
        host: num_valid for host, (num_valid, _) in hosts.items() if host != "bad"
    }

    host_stats = {row.host: row for row in compute_host_quality(metrics_df).collect()}
    assert (host_stats["bad"].documents, host_stats["bad"].short_failures) == (40, 37)
    assert 1 / 20 < host_stats["fine0"].any_rate < host_stats["new"].any_rate < 0.5
    assert 0.5 < host_stats["bad"].any_rate < 37 / 40


def test_fit_beta_prior_recovers_true_parameters():
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(20_000)]
    hosts = [(size, rng.betavariate(2, 8)) for size in sizes]
    failures = [sum(rng.random() < rate for _ in range(size)) for size, rate in hosts]
    sums = {
        "rows": len(sizes),
        "documents": sum(sizes),
        "squares": sum(size**2 for size in sizes),
        "any": sum(failures),
        "any_squares": sum(f * f / n for f, n in zip(failures, sizes, strict=True)),
    }
    assert host_rules._fit_beta_prior(sums, "any") == pytest.approx((0.2, 10), rel=0.05)


def test_single_host_with_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [(None, random_text(1, 30), None, "only")] * 2)
    assert [row.kept for row in apply_host_rules(add_text_metrics(docs)).collect()] == [
        True,
        True,
    ]
    assert apply_host_rules(add_text_metrics(docs.limit(0))).collect() == []


def test_extract_domain(spark):
    urls = make_documents(
        spark, ["https://WWW.Example.org/a?b#c", "http://m.x.example.net", "a b", None]
    )
    actual = urls.orderBy("doc_id").select(extract_domain(F.col("text"))).collect()
    assert [row[0] for row in actual] == ["example.org", "x.example.net", None, None]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.quality_filter_results(spark, data_dir)
    assert_matches_sql(
        result.drop("kept", "host_rate"), queries_sql.QUALITY_COUNTS, data_dir
    )
    assert all(
        r.kept == (not r.base_failed and r.host_rate <= 0.5) for r in result.collect()
    )
