"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from georec.analytics import genres, trips
from georec.queries import catalog, places
from georec.queries import trips as trip_queries
from georec.queries.places_sql import PAIRS
from georec.queries.shared_sql import MOVIE_GENRES, RATING_TIME
from georec.queries.trips_sql import DISTANCE_SUMMARY, JOURNEYS
from georec.sources import schemas
from tests.support import assert_same_rows, rows_of, run_duckdb_query, table

FROM_TRIPS_WITH_DISTANCE = "FROM journeys WHERE distance_m IS NOT NULL"
SORTED_DISTANCES = "list(distance_m ORDER BY distance_m)"
METRES_PER_DEGREE = 111_194.926644559


def rank_error(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value - 1e-6) + 1
    max_rank = bisect_right(sorted_values, value + 1e-6)
    assert min_rank <= max_rank, f"{value} is not one of the values"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def make_northbound_trips(spark, end_lats):
    route = {"start_station_id": 1, "end_station_id": 2}
    route |= {"start_lat": 0, "start_lon": 0, "end_lon": 0}
    excluded_trips = [
        route,
        route | {"end_lat": 9, "end_station_id": 1},
        route | {"end_station_id": None},
    ]
    return table(
        spark,
        schemas.TRIPS,
        [*excluded_trips, *[route | {"end_lat": lat} for lat in end_lats]],
    )


def test_distance_report_is_within_error_bound(spark, data_dir):
    sql = f"WITH {JOURNEYS} SELECT {DISTANCE_SUMMARY}, {SORTED_DISTANCES} {FROM_TRIPS_WITH_DISTANCE}"
    ((*expected, sorted_distances),) = run_duckdb_query(sql, data_dir)
    ((*actual, median),) = rows_of(trip_queries.trip_distance_report(spark, data_dir))
    assert actual == pytest.approx(expected)
    assert (
        rank_error(sorted_distances, median, 0.5) <= len(sorted_distances) / 10_000 + 1
    )


@pytest.mark.parametrize("exact", [False, True])
def test_median_of_small_sample_is_not_interpolated(spark, exact):
    def compute_stats(*end_lats):
        return trips.trip_distance_stats(make_northbound_trips(spark, end_lats), exact)

    one_degree_m = METRES_PER_DEGREE
    assert rows_of(compute_stats()) == [(0, None, None, None, None)]
    assert_same_rows(
        compute_stats(1), [(1, one_degree_m, one_degree_m, None, one_degree_m)]
    )
    assert compute_stats(1, 2, 3, 4).first().median_m == pytest.approx(2 * one_degree_m)


def test_station_quantiles_are_within_error_bound(spark, data_dir):
    sql = f"WITH {JOURNEYS} SELECT start_station_id, {SORTED_DISTANCES} {FROM_TRIPS_WITH_DISTANCE} GROUP BY ALL"
    distances = dict(run_duckdb_query(sql, data_dir))
    rows = rows_of(trip_queries.approx_station_distance_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        key: len(v) for key, v in distances.items()
    }
    for station, count, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert rank_error(distances[station], value, quantile) <= count / 1000 + 1


def test_station_quantiles_skip_trips_without_distance(spark):
    result = trips.station_distance_quantiles(
        make_northbound_trips(spark, [1] * 60 + [2] * 35 + [3] * 5)
    )
    assert_same_rows(
        result, [(1, 100, *[degrees * METRES_PER_DEGREE for degrees in (1, 2, 3)])]
    )


def test_genre_audiences_are_within_error_bound(spark, data_dir):
    sql = f"""
    WITH {MOVIE_GENRES}
    SELECT genre, year({RATING_TIME}) AS rating_year, count(*), count(DISTINCT user_id)
    FROM movie_genres JOIN movie_ratings USING (movie_id)
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY genre, ROLLUP (rating_year)"""
    exact = {row[:3]: row[3] for row in run_duckdb_query(sql, data_dir)}
    estimates = {
        row[:3]: row[3]
        for row in rows_of(catalog.approx_genre_audiences(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_large_audience_counts_returning_users_once(spark):
    ratings = spark.range(200_000).select(
        (F.col("id") % 150_000 * 2**32).alias("user_id"),
        F.least(F.col("id") + 1, F.lit(1)).alias("item_id"),
        F.lit(3.0).alias("rating"),
        F.when(F.col("id") < 100_000, 0).otherwise(40_000_000).alias("rated_at"),
    )
    items = table(spark, "item_id int, genres string", [(1, "Drama|Drama"), (2, None)])
    estimates = {
        row[1:3]: row[3] for row in rows_of(genres.genre_audiences(ratings, items))
    }
    exact = {
        (1970, 100_000): 100_000,
        (1971, 100_000): 100_000,
        (None, 200_000): 150_000,
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_pair_distance_profile_is_within_error_bound(spark, data_dir):
    rows = rows_of(places.approx_pair_distance_profile(spark, data_dir))
    assert [row[0] for row in rows] == [1, 2, 5, 10, 20, 100, 1000, 5000]
    for threshold_km, all_pairs, estimate in rows:
        sql = f"WITH {PAIRS} SELECT count(*), count(*) FILTER (distance_km <= {threshold_km}) FROM pairs"
        ((total, exact),) = run_duckdb_query(sql, data_dir)
        assert all_pairs == total
        assert estimate == pytest.approx(exact, rel=0.05, abs=total / 1000)
