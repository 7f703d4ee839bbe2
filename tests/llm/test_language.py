"""Tests for language identification against a naive Bayes reference and held-out documents."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from georec.llm import language, queries
from georec.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query

# Two synthetic languages with overlapping alphabets.
EXAMPLES = [
    (0, random_text(1, 60, "abc"), "aa"),
    (1, random_text(2, 60, "bcé"), "bb"),
    (2, "Cab cab", "aa"),
]


def char_ngrams(text):
    padded = f" {text} ".lower()
    return [
        padded[start : start + n]
        for n in (1, 2)
        for start in range(len(padded) - n + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(3, None, "cc"), (4, "123", "cc"), (None, "xyz", None)]
    return fit_language_model(
        documents(spark, EXAMPLES + invalid_examples), longest_gram=2
    )


def test_scores_match_naive_bayes_without_hashing(spark, model):
    def unnormalized_posterior(text, lang):
        lang_examples = [example for _, example, label in EXAMPLES if label == lang]
        counts = Counter(
            ngram for example in lang_examples for ngram in char_ngrams(example)
        )
        total = counts.total() + 0.5 * 2**17
        log_likelihood = sum(
            math.log((counts[ngram] + 0.5) / total) for ngram in char_ngrams(text)
        )
        return math.exp(log_likelihood / 2) * len(lang_examples)

    texts = ["b", "bc cb", "AB", "éb", "aé", "zzz"]
    expected = []
    for text in texts:
        scores = {lang: unnormalized_posterior(text, lang) for lang in ("aa", "bb")}
        expected.append(
            (max(scores, key=scores.get), max(scores.values()) / sum(scores.values()))
        )
    actual = (
        identify_language(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual] == [lang for lang, _ in expected]
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-4
    )


def test_chunking_preserves_all_ngrams(monkeypatch):
    def count_ngrams():
        chunks = language._hash_ngrams(
            pa.array(["", random_text(1, 9), None, "😀 x"]), 4, 17
        )
        return Counter(
            pair for rows, hashes in chunks for pair in zip(rows, hashes, strict=True)
        )

    expected = count_ngrams()
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 5)
    assert count_ngrams() == expected


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    long_text = f"{random_text(3, 20_000, 'abc')} {random_text(4, 200_000, 'bcé')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, long_text),
        (4, "aaa"),
        (4, "aaa"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    actual = identify_language(docs, model).collect()
    assert_extra_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.lang_pred, round(row.score)) for row in actual],
        [
            (None, "und", 0),
            (1, "und", 0),
            (2, "und", 0),
            (3, "bb", 1),
            (4, "aa", 1),
            (4, "aa", 1),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(3,), (4,), (4,)])


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    tied_model = fit_language_model(docs)
    assert_same_rows(
        identify_language(docs, tied_model).select("lang_pred", "score"),
        [("aa", 0.5)] * 2,
    )
    assert filter_by_language_score(docs, tied_model).collect() == []


def test_empty_training_set(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, ["word", "1"])
    assert identify_language(docs.limit(0), empty_model).collect() == []
    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    assert [
        row.text for row in filter_by_language_score(docs, empty_model).collect()
    ] == ["word"]


def test_raises_when_model_exceeds_size_limit(spark):
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(documents(spark, EXAMPLES), hash_bits=25)


def test_held_out_accuracy(spark, data_dir):
    true_labels = dict(run_duckdb_query("SELECT doc_id, lang FROM documents", data_dir))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
