"""Tests for exact deduplication on identical, near-identical and shared-prefix texts."""

import re

import pytest

from georec.llm import exact_dedup, queries, queries_sql
from georec.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_duplicate_groups_match_brute_force(spark, filter_words):
    long_text = random_text(1, 100_000)
    texts = [
        *(None, "", " ", "\t\r\n\v\f", "a b", "a \n b", " a b", "A b", "a\xa0b", "a c"),
        *(
            f"{long_text}x",
            f"{long_text}y",
            f"{long_text}x",
            *["hot"] * 50,
            *map(str, range(300)),
        ),
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    keep_ids = [normalized.index(text) for text in normalized]
    expected = [
        (n, keep_id, keep_ids.count(keep_id), keep_id == n)
        for n, keep_id in enumerate(keep_ids)
    ]
    marked = mark_exact_duplicates(
        make_documents(spark, texts), filter_words=filter_words
    )
    assert_same_rows(marked.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_duplicate_candidates_share_length_and_prefix(spark):
    docs = make_documents(spark, ["same a", "same b", "else a", "same but longer"])
    assert_same_rows(
        exact_dedup._duplicate_candidates(docs, 4).select("doc_id"), [(0,), (1,)]
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    marked = mark_exact_duplicates(docs).collect()
    assert_extra_columns_preserved(marked)
    assert_same_rows(
        [
            (row.doc_id, row.text, row.keep_id, row.group_size)
            for row in marked
            if row.kept
        ],
        [
            (3, "a", 3, 3),
            (3, "b", 3, 1),
            (None, "c", None, 2),
            (None, "alone", None, 1),
        ],
    )
    assert len(marked) == len(rows)

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("text", "kept"),
        [(t, "mine") for t in ("a", "b", "c", "alone")],
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        queries_sql.EXACT_DUPLICATES,
        data_dir,
    )
