"""Tests for station, zone, genre and product analytics using handwritten rows."""

import json
import math
from datetime import datetime, timedelta

import pytest

from georec.analytics import genres, places, products, stations, zones
from georec.analytics.trips import hourly_bikes_in_use, trip_distance_stats
from georec.sources import schemas
from tests.support import assert_same_rows, rows_of, table

RENTALS = [
    ("2019-02-01 08:00", 10, 1, 2),
    ("2019-02-01 09:00", 10, 1, 2),
    ("2019-03-01 08:00", 10, 1, 2),
    ("2019-02-03 01:00", 10, 1, 3),
    ("2019-02-03 23:50", 20, 2, 1),
    ("2019-02-06 12:00", 10, None, None),
]


@pytest.fixture
def trips(spark):
    rows = [
        {
            "start_time": datetime.fromisoformat(start),
            "stop_time": datetime.fromisoformat(start) + timedelta(minutes=minutes),
            "start_station_id": origin,
            "end_station_id": destination,
            "start_lat": origin or 1,
            "start_lon": origin or 1,
            "end_lat": destination,
            "end_lon": destination,
        }
        for start, minutes, origin, destination in RENTALS
    ]
    relocated_station_trip = {"start_station_id": 2, "start_lat": 6, "start_lon": 6}
    return table(spark, schemas.TRIPS, [*rows, relocated_station_trip])


def test_daily_means_by_date_and_by_day_of_month(trips):
    assert_same_rows(
        stations.station_daily_means(trips), [(1, 4 / 3, 1.0), (2, 1.0, 1.5)]
    )
    by_day_of_month = stations.station_daily_means(trips, day="dayofmonth")
    assert_same_rows(by_day_of_month, [(1, 2.0, 1.0), (2, 1.0, 3.0)])


def test_daypart_means_repeat_per_station_location_and_build_heatmap(trips):
    means = stations.station_daypart_means(trips, "start")
    assert_same_rows(
        means.drop("side", "lon"),
        [
            (1, "night", 1.0, 1.0),
            (1, "morning", 1.0, 1.5),
            (2, "evening", 2.0, 1.0),
            (2, "evening", 6.0, 1.0),
            (None, "day", None, 1.0),
        ],
    )
    frames = stations.heatmap_frames(means)
    assert sorted(row.frame for row in frames.collect()) == [0, 1, 3, 3]
    assert rows_of(stations.heatmap_center(frames)) == [(2.5, 2.5)]


def test_arrival_after_midnight_uses_start_weekday(trips):
    assert rows_of(stations.station_weekday_profile(trips)) == [
        (1, 1, "night", 1.0, 1.0)
    ]


def test_zone_counts_depend_on_coordinates_only(spark, trips):
    ring = [[0, 0], [3, 0], [3, 3], [0, 3], [0, 0]]
    geometry = json.dumps({"type": "Polygon", "coordinates": [ring]})
    features = table(spark, schemas.ZONE_FEATURES, [(0, "Centre", None, geometry)])
    arrivals = zones.zone_trip_counts(trips, features, "end")
    assert rows_of(arrivals) == [("end", "Centre", 4), ("end", None, 3)]
    assert rows_of(zones.zone_traffic(trips, features)) == [
        ("Centre", 6, 4, 10),
        (None, 1, 3, 4),
    ]
    with pytest.raises(ValueError, match="side"):
        zones.zone_trip_counts(trips, features, "middle")


def test_pairwise_distances_skip_invalid_coordinates(spark):
    rows = [
        (1, "a", 0, 0),
        (2, None, 0, 180),
        (3, "c", 0, 0),
        (4, "d", 91, 0),
        (5, "e", None, 0),
    ]
    schema = "place_id long, place_name string, latitude double, longitude double"
    places_df = table(spark, schema, rows)
    antipodal_km = 20015.086796020572
    expected = [
        (1, 2, "a", None, antipodal_km),
        (1, 3, "a", "c", 0.0),
        (2, 3, None, "c", antipodal_km),
    ]
    assert_same_rows(
        places.pairwise_distances(places_df, within_km=antipodal_km), expected
    )
    assert_same_rows(places.closest_pairs(places_df, 1), [(1, *expected[1])])
    assert_same_rows(places.farthest_pairs(places_df, 1), [(1, *expected[0])])


def test_genre_rankings_limit_by_row_number_and_ties_share_rank(spark):
    counts = {item: 11 for item in range(12)} | {20: 10, 30: 15}
    rows = [
        (item, 5.0 if item == 30 else 3.0)
        for item, n in counts.items()
        for _ in range(n)
    ]
    ratings = table(spark, "item_id long, rating double", [*rows, (20, None)])
    catalog = [(item, "title", "Drama|Drama|") for item in counts]
    items = table(spark, "item_id long, title string, genres string", catalog)
    stats = genres.genre_item_stats(ratings, items, ["Drama"])

    def collect_ranks(rank_fn):
        return rows_of(rank_fn(stats).orderBy("list_pos").select("item_id", "rank"))

    bottom_ranks = [(item, 1) for item in range(10)]
    top_ranks = [(30, 1), *[(item, 2) for item in range(9)]]
    assert (
        collect_ranks(genres.least_rated_per_genre)
        == collect_ranks(genres.worst_rated_per_genre)
        == bottom_ranks
    )
    assert (
        collect_ranks(genres.most_rated_per_genre)
        == collect_ranks(genres.best_rated_per_genre)
        == top_ranks
    )
    assert rows_of(genres.genre_counts(items)) == [("", 14), ("Drama", 14)]
    assert rows_of(genres.genre_counts(items, ["Drama", "War"])) == [("Drama", 14)]


def test_lowest_rated_items_rank_individual_ratings(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]
    rows += [("", 1), (None, 2), ("a", None)]
    ratings = table(spark, "asin string, rating double", rows)
    titles = [
        ("a", "Hat"),
        ("a", "Hat"),
        ("b", ""),
        ("c", None),
        ("", "Empty"),
        (None, "Null"),
    ]
    result = products.lowest_rated_items(
        ratings, table(spark, "asin string, title string", titles)
    )
    assert rows_of(result) == [(1, 1.0, "Hat"), (2, 1.0, None), (3, 2.0, "Hat")]
    assert rows_of(products.mean_rating(ratings)) == [(8, 1.5)]


def test_distance_stats_skip_null_and_non_finite_coordinates(spark):
    route = {"start_station_id": 1, "end_station_id": 2, "start_lat": 0, "start_lon": 0}
    rows = [
        route | {"end_lat": 0, "end_lon": lon} for lon in (1, math.nan, -math.inf, None)
    ]
    stats = trip_distance_stats(table(spark, schemas.TRIPS, rows)).first()
    assert (stats.trips, stats.max_m) == (1, pytest.approx(111_194.927))


def test_bikes_in_use_counts_overlapping_trips_once_across_dst_change(spark):
    midnight = datetime(2024, 3, 10)
    intervals = [
        (1, 90, 180),
        (1, 100, 110),
        (1, 90, 180),
        (2, 60, 90),
        (2, 130, 145),
        (3, 70, 70),
    ]
    rows = [
        (bike, *(midnight + timedelta(minutes=m) for m in bounds))
        for bike, *bounds in intervals
    ]
    trips = table(
        spark, "bike_id long, start_time timestamp_ntz, stop_time timestamp_ntz", rows
    )
    expected = [
        (midnight.replace(hour=1), 2, 1, 1.0),
        (midnight.replace(hour=2), 2, 2, 1.25),
    ]
    assert_same_rows(hourly_bikes_in_use(trips), expected)
