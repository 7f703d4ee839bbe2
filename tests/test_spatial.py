"""Check the pruned spatial searches against brute-force all-pairs results."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from georec.operators.spatial import extremes, far_tiles
from georec.operators.spatial.clusters import linkage_clusters
from georec.operators.spatial.extremes import (
    closest_pairs,
    extreme_pairs,
    farthest_pairs,
)
from georec.operators.spatial.nearest import nearest_neighbours
from georec.operators.spatial.pair_counts import estimate_pairs_within
from georec.operators.spatial.radius import find_pairs_within_radius, sum_within_radius
from tests.support import assert_same_rows, rows_of, table


def random_point_cloud(rng, count, lat, lon, spread):
    lats = np.clip(lat + rng.normal(0, spread, count), -90, 90)
    return np.column_stack(
        [lats, (lon + rng.normal(0, 2 * spread, count) + 180) % 360 - 180]
    )


def make_edge_case_coordinates():
    """Return points covering a city, duplicates, the antimeridian, a pole, antipodes and outliers."""
    rng = np.random.default_rng(7)
    point_sets = [
        random_point_cloud(rng, 300, 55.75, 37.62, 0.006),
        np.tile([55.751, 37.621], (200, 1)),
        random_point_cloud(rng, 60, -17, 180, 0.001),
        np.column_stack([90 - rng.uniform(0, 0.002, 30), rng.uniform(-180, 180, 30)]),
        [
            [90, 0],
            [90, 77],
            [-17, 180],
            [-17, -180],
            [0, 0],
            [-55.7, -142.3],
            [37.62, 55.75],
        ],
    ]
    return rng.permutation(np.concatenate(point_sets))


def haversine_matrix(a, b):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    h = np.sin((lat2 - lat1) / 2) ** 2 + lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def make_points(spark, coordinates):
    rows = [
        (point_id, *point)
        for point_id, point in enumerate(np.asarray(coordinates, float).tolist())
    ]
    return table(spark, "id long, lat double, lon double", rows)


def brute_force_top_pairs(coordinates, k, sort_sign, ids=None):
    distances = haversine_matrix(coordinates, coordinates).tolist()
    pairs = combinations(ids or range(len(coordinates)), 2)
    ranked_pairs = sorted(
        pairs,
        key=lambda pair: (sort_sign * round(distances[pair[0]][pair[1]], 9), pair),
    )
    return [
        (rank, a, b, distances[a][b])
        for rank, (a, b) in enumerate(ranked_pairs[:k], start=1)
    ]


def brute_force_clusters(coordinates, threshold_km):
    adjacency = haversine_matrix(coordinates, coordinates) <= threshold_km
    labels = np.arange(len(coordinates))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return np.column_stack(
        [np.arange(len(labels)), labels, np.bincount(labels)[labels]]
    ).tolist()


EDGE_CASE_COORDINATES = make_edge_case_coordinates()
DISTANCE_MATRIX = haversine_matrix(EDGE_CASE_COORDINATES, EDGE_CASE_COORDINATES)


@pytest.fixture(params=["one tile", "many tiles", "subdivided cells"])
def far_method(request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(far_tiles, "TILE_POINTS", 60)
    elif request.param == "subdivided cells":
        monkeypatch.setattr(extremes, "MAX_POINTS_IN_TILES", 0)


@pytest.mark.parametrize("radius_km", [0.0, 0.1, 3000.0])
def test_find_pairs_within_radius(spark, radius_km):
    result_df = find_pairs_within_radius(
        make_points(spark, EDGE_CASE_COORDINATES), radius_km
    ).select("id_a", "id_b", "distance_km")
    expected_pairs = np.argwhere(np.triu(DISTANCE_MATRIX <= radius_km, 1)).tolist()
    assert_same_rows(
        result_df, [(a, b, DISTANCE_MATRIX[a, b].item()) for a, b in expected_pairs]
    )


def test_sum_within_radius(spark):
    points_df = make_points(spark, EDGE_CASE_COORDINATES)
    result_df = sum_within_radius(
        points_df, points_df.withColumn("one", F.lit(1)), 0.5, ["one", "id"]
    )
    expected = {
        (*point, int(in_radius.sum()), int(np.flatnonzero(in_radius).sum()))
        for point, in_radius in zip(
            EDGE_CASE_COORDINATES.tolist(), DISTANCE_MATRIX <= 0.5, strict=True
        )
    }
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("crowded_cell", [40, 16_384])
def test_nearest_neighbours(spark, crowded_cell):
    origins = np.unique(
        np.concatenate([EDGE_CASE_COORDINATES, [[-80, 10], [20, -100], [55.9, 37.6]]]),
        axis=0,
    )
    result_df = nearest_neighbours(
        make_points(spark, origins),
        make_points(spark, EDGE_CASE_COORDINATES),
        5,
        crowded_cell,
    )
    expected = [
        (*origin, rank, neighbour_id, distances[neighbour_id].item())
        for origin, distances in zip(
            origins.tolist(),
            haversine_matrix(origins, EDGE_CASE_COORDINATES),
            strict=True,
        )
        for rank, neighbour_id in enumerate(
            np.argsort(distances.round(9), stable=True)[:5].tolist(), start=1
        )
    ]
    assert_same_rows(result_df, expected)


def test_returns_all_results_when_k_exceeds_point_count(spark, far_method):
    coordinates = np.array([[0.0, 0.0], [0.0, 0.0], [-40.0, 170.0]])
    points_df = make_points(spark, coordinates)
    assert nearest_neighbours(points_df, points_df, 10).count() == 2 * 3
    expected = [
        ("closest", *pair) for pair in brute_force_top_pairs(coordinates, 10, 1)
    ]
    expected += [
        ("farthest", *pair) for pair in brute_force_top_pairs(coordinates, 10, -1)
    ]
    assert_same_rows(extreme_pairs(points_df, 10), expected)


@pytest.mark.parametrize(
    "coordinates",
    [EDGE_CASE_COORDINATES, np.unique(EDGE_CASE_COORDINATES, axis=0)],
    ids=["tied", "distinct"],
)
def test_closest_pairs(spark, coordinates):
    result_df = closest_pairs(make_points(spark, coordinates), 12)
    assert_same_rows(result_df, brute_force_top_pairs(coordinates, 12, 1))


def test_farthest_pairs_when_all_points_are_on_convex_hull(spark, far_method):
    angles = np.random.default_rng(8).uniform(0, 2 * np.pi, 500)
    ring = np.column_stack([0.1 * np.sin(angles) + 3, 0.1 * np.cos(angles) + 3])
    assert_same_rows(
        farthest_pairs(make_points(spark, ring), 10),
        brute_force_top_pairs(ring, 10, -1),
    )


def test_extreme_pairs_within_groups(spark, far_method):
    group_key = F.when(F.col("id") == 0, "alone").otherwise(
        (F.col("id") % 3).cast("string")
    )
    result_df = extreme_pairs(
        make_points(spark, EDGE_CASE_COORDINATES).withColumn("chain", group_key),
        2,
        "chain",
    )
    expected = [
        (kind, str(first_id % 3), *pair)
        for kind, sort_sign in (("closest", 1), ("farthest", -1))
        for first_id in (1, 2, 3)
        for pair in brute_force_top_pairs(
            EDGE_CASE_COORDINATES,
            2,
            sort_sign,
            range(first_id, len(EDGE_CASE_COORDINATES), 3),
        )
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("direct_pairs", [1, 1024])
def test_linkage_clusters(spark, direct_pairs):
    result_df = linkage_clusters(
        make_points(spark, EDGE_CASE_COORDINATES), 0.1, direct_pairs
    )
    assert_same_rows(result_df, brute_force_clusters(EDGE_CASE_COORDINATES, 0.1))


@pytest.mark.parametrize("count", [0, 1, 2, 50, 51])
def test_pair_counts_are_exact_for_small_inputs(spark, count):
    distances = DISTANCE_MATRIX[:count, :count][np.triu_indices(count, 1)]
    result_df = estimate_pairs_within(
        make_points(spark, EDGE_CASE_COORDINATES[:count]), [1, 5000]
    )
    assert rows_of(result_df) == [
        (radius_km, len(distances), (distances <= radius_km).sum())
        for radius_km in (1, 5000)
    ]


def test_sampled_pair_counts_are_within_tolerance(spark):
    rng = np.random.default_rng(9)
    coordinates = np.concatenate(
        [
            random_point_cloud(rng, 2400, 55, 37, 0.05),
            random_point_cloud(rng, 1600, 60, 180, 0.02),
        ]
    )
    distances = haversine_matrix(coordinates, coordinates)[
        np.triu_indices(len(coordinates), 1)
    ]
    estimates = rows_of(
        estimate_pairs_within(make_points(spark, coordinates), [1, 2, 5, 20, 100, 9000])
    )
    for radius_km, total_pairs, estimated_count in estimates:
        exact_count = (distances <= radius_km).sum()
        assert total_pairs == len(distances)
        assert abs(estimated_count - exact_count) <= max(
            0.05 * exact_count, total_pairs / 1000
        )
