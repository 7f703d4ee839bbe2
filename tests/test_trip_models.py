"""Check station and trip models against simple baselines and synthetic patterns."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from georec.analytics import trip_models
from georec.queries import trips as queries
from georec.queries.shared_sql import LEGS
from georec.queries.trips_sql import JOURNEYS
from georec.sources import schemas
from tests.support import assert_same_rows, rows_of, run_duckdb_query, table

MONDAY = datetime(2024, 2, 5)


def make_trip(station_id, day, hour, km=1.0, seconds=600, **overrides):
    return {
        "start_station_id": station_id,
        "end_station_id": 0,
        "start_time": MONDAY + timedelta(days=day, hours=hour),
        "start_lat": 0.0,
        "start_lon": 0.0,
        "end_lat": km / 111.194927,
        "end_lon": 0.0,
        "trip_duration": seconds,
    } | overrides


def test_clustering_recovers_synthetic_usage_patterns(spark):
    rows = [make_trip(s, 0, 6 * (s % 4)) for s in range(1, 17) for _ in range(20 + s)]
    rows += [make_trip(s, 0, 6 * ((s + 1) % 4)) for s in range(1, 17)]
    rows += [make_trip(99, 0, 0)] * 10 + [
        make_trip(None, 0, 0),
        make_trip(1, 0, 0, start_time=None),
    ] * 20
    assignments = trip_models.station_usage_clusters(
        table(spark, schemas.TRIPS, rows)
    ).collect()
    assert {row.station_id: row.legs for row in assignments} == {
        s: 21 + s for s in range(1, 17)
    }
    pattern_cluster_pairs = {
        (row.station_id % 4, row.cluster_id) for row in assignments
    }
    assert sorted(cluster_id for _, cluster_id in pattern_cluster_pairs) == [0, 1, 2, 3]


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [make_trip(1, 0, 0), make_trip(2, 0, 0), make_trip(3, 0, 12)] * 11
    result_df = trip_models.station_usage_clusters(table(spark, schemas.TRIPS, rows))
    assert_same_rows(
        result_df.select("station_id", "cluster_id"), [(1, 1), (2, 1), (3, 0)]
    )


def test_station_clusters_have_low_within_cluster_variance(spark, data_dir):
    rows = queries.station_usage_clusters(spark, data_dir).collect()
    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.cluster_id for r in rows])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    sql = f"""WITH {LEGS} SELECT station_id, side, daypart, count(*) FROM legs
              WHERE moment IS NOT NULL GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in run_duckdb_query(sql, data_dir)}
    feature_keys = list(
        product(["start", "end"], ["night", "morning", "day", "evening"])
    )
    expected_profiles = [
        [counts.get((r.station_id, *key), 0) / r.legs for key in feature_keys]
        for r in rows
    ]
    np.testing.assert_allclose(profiles, expected_profiles)
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].mean()
        < 0.75 * profiles.var(axis=0).sum()
    )


def test_forecast_excludes_holdout_week_from_training(spark):
    commute_trips = [
        make_trip(1, day, 8) for day in range(14) if day % 7 < 5 for _ in range(3)
    ]
    holdout_trips = [make_trip(1, 20, 13)] * 50 + [
        make_trip(2, 15, 8),
        make_trip(None, 30, 8),
    ]
    result_df = trip_models.station_demand_forecast(
        table(spark, schemas.TRIPS, commute_trips + holdout_trips)
    )
    rows = result_df.collect()
    assert len(rows) == 28 and sum(row.actual for row in rows) == 50
    for row in rows:
        is_commute = row.daypart == "morning" and row.trip_date.weekday() < 5
        assert row.forecast == pytest.approx(3 if is_commute else 0)


def test_forecast_error_is_comparable_to_station_mean_baseline(spark, data_dir):
    sql = f"""
    WITH {LEGS},
    departures AS (SELECT *, isodow(moment) >= 6 AS weekend FROM legs
                   WHERE side = 'start' AND station_id IS NOT NULL),
    train AS (FROM departures WHERE leg_date <= (SELECT max(leg_date) - 7 FROM departures))
    SELECT station_id, weekend, daypart, count(*) / any_value(dates)
    FROM train JOIN (SELECT weekend, count(DISTINCT leg_date) AS dates FROM train GROUP BY ALL)
         USING (weekend)
    GROUP BY ALL"""
    means = {row[:3]: row[3] for row in run_duckdb_query(sql, data_dir)}
    rows = queries.station_demand_forecast(spark, data_dir).collect()
    assert len(rows) == 28 * len({key[0] for key in means})
    baseline = [
        means.get((r.station_id, r.trip_date.weekday() >= 5, r.daypart), 0)
        for r in rows
    ]
    actual, forecast = np.array([(row.actual, row.forecast) for row in rows]).T
    sql = f"""WITH {LEGS} SELECT station_id, leg_date, daypart, count(*) FROM legs
              WHERE side = 'start' GROUP BY ALL"""
    departure_counts = {row[:3]: row[3] for row in run_duckdb_query(sql, data_dir)}
    assert all(row.actual == departure_counts.get(row[:3], 0) for row in rows)
    assert (forecast >= 0).all()
    assert np.linalg.norm(actual - forecast) <= 1.1 * np.linalg.norm(actual - baseline)


def test_duration_model_learns_pace_by_user_type_and_ignores_multi_day_rentals(spark):
    paces = {"Subscriber": 240, "Customer": 360, None: 240}
    rows = [
        make_trip(1, day, hour, km, km * pace, user_type=user_type, birth_year=-(2**31))
        for day in range(14)
        for hour, km in [(3, 1), (8, 2), (8, 4), (14, 3), (20, 1)]
        for user_type, pace in paces.items()
    ]
    rows += [make_trip(1, 2, 8, seconds=400_000)] * 20
    rows += [make_trip(1, 2, 8, seconds=-5), make_trip(1, 30, 8, km=0)]
    rows += [make_trip(1, 20, 8, 2, 1, user_type=user_type) for user_type in paces]
    result_df = trip_models.predict_trip_durations(table(spark, schemas.TRIPS, rows))
    predicted = dict(rows_of(result_df.select("user_type", "predicted_seconds")))
    assert predicted == pytest.approx(
        {user_type: 2 * pace for user_type, pace in paces.items()}, rel=0.01
    )


@pytest.mark.parametrize(("count", "tolerance"), [(20, 0.06), (2_000, 0.001)])
def test_duration_model_fits_small_and_large_training_sets(spark, count, tolerance):
    paces = {"Subscriber": 240, "Customer": 360}
    rows = [
        make_trip(1, day, 8, seconds=pace, user_type=user_type)
        for day in [0] * (count // 2) + [14]
        for user_type, pace in paces.items()
    ]
    result_df = trip_models.predict_trip_durations(table(spark, schemas.TRIPS, rows))
    predicted = dict(rows_of(result_df.select("user_type", "predicted_seconds")))
    assert predicted == pytest.approx(paces, rel=tolerance)


def test_duration_model_fits_single_training_trip(spark):
    rows = [make_trip(1, 0, 8, seconds=500), make_trip(1, 14, 20, km=2)]
    result_df = trip_models.predict_trip_durations(table(spark, schemas.TRIPS, rows))
    assert result_df.first().predicted_seconds == pytest.approx(1_000)


def test_duration_error_is_comparable_to_median_pace_baseline(spark, data_dir):
    sql = f"""
    WITH {JOURNEYS},
    usable AS (FROM journeys WHERE start_time IS NOT NULL AND distance_m > 0 AND trip_duration > 0),
    marked AS (SELECT *, start_time::DATE > max(start_time::DATE) OVER () - 7 AS test FROM usable)
    SELECT median(trip_duration / distance_m) FILTER (NOT test), count(*) FILTER (test)
    FROM marked"""
    ((median_pace, num_test_trips),) = run_duckdb_query(sql, data_dir)
    rows = rows_of(queries.trip_duration_predictions(spark, data_dir))
    seconds, metres, predicted = np.array([row[-3:] for row in rows]).T
    assert len(rows) == num_test_trips and (predicted > 0).all()
    assert np.median(abs(predicted - seconds)) <= 1.1 * np.median(
        abs(metres * median_pace - seconds)
    )
