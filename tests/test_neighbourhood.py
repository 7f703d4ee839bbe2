"""Tests for collaborative filtering, baselines and train/test splits."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from georec.queries.neighbours import rating_train_test_split
from georec.recommend import ratings
from tests.support import assert_same_rows, rows_of, run_duckdb_query, table

RATING_SCHEMA = "user_id long, item_id long, rating double"
TRAIN = [
    (1, 10, 4),
    (1, 20, 2),
    (2, 10, 5),
    (2, 30, 3),
    (3, 20, 4),
    (3, 30, 1),
    (4, 40, 2),
    (4, 40, 4),
]
EXPECTED_PREDICTIONS = {
    (1, 30, 3.0): (2.277396, "neighbours"),
    (1, 10, 4.0): (4.434058, "neighbours"),
    (1, 40, 3.0): (3.0, "item_mean"),
    (9, 10, 5.0): (4.5, "item_mean"),
    (1, 99, 2.0): (3.0, "user_mean"),
    (9, 99, 3.0): (3.125, "global_mean"),
}


def round_column(df, column):
    return df.withColumn(column, F.round(column, 6))


def test_holdout_split_does_not_overflow_on_large_ids(spark):
    rows = [(2**63 - 1 - n, 2**62 + 7 * n, 1.0) for n in range(200)]
    train, test = ratings.holdout_split(
        table(spark, RATING_SCHEMA, [*rows, (1, 1, None)])
    )
    held_out = [
        row for row in rows if (7919 * row[0] + 104729 * row[1]) % 1000003 % 10 >= 8
    ]
    assert_same_rows(test, held_out)
    assert_same_rows(train, set(rows) - set(held_out))


def test_random_split_is_complete_balanced_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(ratings, "COPIES_PER_TASK", 700)
    rows = [(n % 7, n, None if n % 50 == 0 else 4.0) for n in range(6000)] + [
        (8, 8, 1.0)
    ] * 3000
    df = table(spark, RATING_SCHEMA, rows)
    labelled = rows_of(ratings.add_split_label(df))
    assert_same_rows([row[:3] for row in labelled], rows)

    train_counts = Counter(row[0] for row in labelled if row[3] == "train")
    for user, count in Counter(row[0] for row in rows).items():
        assert abs(train_counts[user] - 0.8 * count) <= 3 * count**0.5
    reordered_df = table(spark, RATING_SCHEMA, rows[::-1]).repartition(5)
    assert_same_rows(ratings.add_split_label(reordered_df), labelled)
    assert Counter(rows_of(ratings.add_split_label(df, seed=1))) != Counter(labelled)


def test_split_query_is_balanced_per_user_movie_and_rating(spark, data_dir):
    labelled = rows_of(rating_train_test_split(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in labelled], run_duckdb_query("FROM movie_ratings", data_dir)
    )
    for key in (slice(0), slice(0, 1), slice(1, 2), slice(2, 3)):
        train_counts = Counter(row[key] for row in labelled if row[4] == "train")
        for value, count in Counter(row[key] for row in labelled).items():
            assert abs(train_counts[value] - 0.8 * count) <= 3 * count**0.5


def test_split_by_keys_keeps_groups_together(spark):
    df = table(spark, RATING_SCHEMA, [(n % 100, n, 3.0) for n in range(1000)])
    train, test = map(rows_of, ratings.train_test_split(df, keys=["user_id"]))
    assert test and len(train) + len(test) == 1000
    assert not {row[0] for row in train} & {row[0] for row in test}


def test_cold_start_split_selects_users_with_first_rating_after_cutoff(spark):
    day = 86_400
    rows = [
        (1, 1, 3, 0),
        (1, 2, 3, 20 * day),
        (2, 1, 3, 10 * day),
        (3, 1, 3, 10 * day + 1),
    ]
    rows += [(3, 2, 3, None), (4, 1, 3, None), (5, 1, None, 99 * day)]
    df = table(spark, f"{RATING_SCHEMA}, rated_at long", rows)
    warm_df, cold_df = ratings.cold_start_split(df, days=10)
    assert sorted(row.user_id for row in warm_df.collect()) == [1, 1, 2, 4]
    assert sorted(row.user_id for row in cold_df.collect()) == [3, 3]
