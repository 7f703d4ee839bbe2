"""Tests for matrix factorization on synthetic low-rank ratings and accuracy on the test data."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from georec.queries.neighbours_sql import HOLDOUT, USER_CF_PREDICTIONS
from georec.queries.streams import stream_als_scoring
from georec.recommend.ratings import holdout_split
from tests.support import assert_same_rows, rows_of, run_duckdb_query, table

RATING_SCHEMA = "user_id long, item_id long, rating double"

# A rank-2 rating matrix whose IDs would all collide if truncated to 32 bits.
LOW_RANK_RATINGS = [
    (user << 32, item << 32, 1 + (user % 5) * (item % 4) / 3)
    for user in range(60)
    for item in range(40)
]
EDGE_CASE_ROWS = [*LOW_RANK_RATINGS[:30], (0, 0, None), (None, 0, 3.0), (77, 77, None)]

IS_WARM = "user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"


def solve_ridge(vectors, ratings, reg):
    vectors = np.array(vectors)
    penalty = reg * len(ratings) * np.eye(vectors.shape[1])
    return np.linalg.solve(vectors.T @ vectors + penalty, vectors.T @ ratings)


def solve_user_factors(rows, items, reg=0.1):
    histories = defaultdict(list)
    for user, item, rating in rows:
        if item in items:
            histories[user].append((items[item], rating))
    return {
        user: solve_ridge(*zip(*history, strict=True), reg)
        for user, history in histories.items()
    }


def compute_rmse(ratings, predictions):
    return np.sqrt(np.mean((np.array(ratings) - predictions) ** 2))


def relative_fit_error(rows, users, items):
    fitted = [
        (r, np.dot(users[u], items[i])) for u, i, r in rows if u in users and i in items
    ]
    ratings, predictions = zip(*fitted, strict=True)
    return compute_rmse(ratings, predictions) / np.std(ratings)


def collect_factors_by_kind(factors_df):
    factors_by_kind = defaultdict(dict)
    for kind, entity_id, _, factors in rows_of(factors_df):
        factors_by_kind[kind][entity_id] = factors
    return factors_by_kind


@pytest.fixture(scope="module")
def split(spark):
    return holdout_split(table(spark, RATING_SCHEMA, LOW_RANK_RATINGS + EDGE_CASE_ROWS))


@pytest.fixture(scope="module")
def all_ratings(data_dir):
    sql = "SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL"
    return run_duckdb_query(sql, data_dir)


@pytest.fixture(scope="module")
def training_rows(data_dir):
    return run_duckdb_query(
        f"WITH {HOLDOUT} SELECT user_id, movie_id, rating FROM train", data_dir
    )


@pytest.fixture(scope="module")
def warm_rows(data_dir):
    sql = f"WITH {HOLDOUT} SELECT user_id, movie_id, rating FROM test WHERE {IS_WARM}"
    return run_duckdb_query(sql, data_dir)


@pytest.fixture(scope="module")
def baseline_error(training_rows, warm_rows):
    return compute_rmse(
        [row[2] for row in warm_rows], np.mean([row[2] for row in training_rows])
    )


def test_stream_scoring_falls_back_to_global_mean_on_cold_start(
    spark, data_dir, training_rows, warm_rows, baseline_error
):
    rows = rows_of(stream_als_scoring(spark, data_dir))
    model_rows = [row for row in rows if row[3] == "model"]
    assert_same_rows([row[:3] for row in model_rows], warm_rows)
    assert (
        compute_rmse([row[2] for row in model_rows], [row[4] for row in model_rows])
        < 0.9 * baseline_error
    )
    sql = f"WITH {HOLDOUT} SELECT user_id, movie_id, rating FROM test WHERE NOT ({IS_WARM})"
    global_mean = np.mean([row[2] for row in training_rows]).item()
    expected_cold = [
        (*row, "global_mean", global_mean) for row in run_duckdb_query(sql, data_dir)
    ]
    assert_same_rows([row for row in rows if row[3] != "model"], expected_cold)


def check_recommendations(recommendations, known_ratings):
    """Assert that each user gets ten unseen items, each with more than ten ratings.

    Return the average item mean of the recommendations minus the global mean rating.
    """
    ratings_by_item = defaultdict(list)
    for _, item, rating in known_ratings:
        ratings_by_item[item].append(rating)
    assert not set(recommendations) & {row[:2] for row in known_ratings}
    assert set(Counter(user for user, _ in set(recommendations)).values()) == {10}
    assert all(len(ratings_by_item[item]) > 10 for _, item in recommendations)
    item_means = {item: np.mean(ratings) for item, ratings in ratings_by_item.items()}
    return np.mean([item_means[item] for _, item in recommendations]) - np.mean(
        [row[2] for row in known_ratings]
    )
