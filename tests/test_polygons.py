"""Tests for strict point-in-polygon containment with holes, islands and overlaps."""

import json

import pytest

from georec.operators.spatial import polygons
from georec.operators.spatial.polygons import assign_zones
from georec.sources import schemas
from tests.support import assert_same_rows, get_physical_plan, settings, table


def square(low, high):
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


FEATURES = [
    (3, "A", "Polygon", [square(0, 4), square(1, 2)]),
    (5, "B", "MultiPolygon", [[square(3, 6)], [square(8, 9)]]),
    (8, "A", "Polygon", [[[-4, 0], [-2, -2], [-1, 0], [-2, 2], [-4, 0]]]),
    (9, "enclave", "Polygon", [square(1.25, 1.375)]),
]

# Maps (longitude, latitude) to the position of the first containing feature, or None.
EXPECTED_ZONES = {
    (0.5, 0.5): 3,
    (0.5, 1.0): 3,
    (1.5, 1.5): None,
    (1.0, 1.5): None,
    (0.0, 2.0): None,
    (2.0, 0.0): None,
    (2.0, 4.0): None,
    (0.0, 0.0): None,
    (3.5, 3.5): 3,
    (4.0, 3.5): 5,
    (8.5, 8.5): 5,
    (7.0, 7.0): None,
    (-3.0, 0.0): 8,
    (-3.0, 1.0): None,
    (-3.0, 2.0): None,
    (-2.0, 2.0): None,
    (1.3, 1.3): 9,
    (None, 1.0): None,
    (1e300, -1e300): None,
}


def make_zones(spark, step=1):
    def orient_rings(coordinates):
        is_ring = not isinstance(coordinates[0][0], list)
        return (
            coordinates[::step]
            if is_ring
            else [orient_rings(part) for part in coordinates]
        )

    rows = [
        (
            position,
            name,
            None,
            json.dumps({"coordinates": orient_rings(rings), "type": geometry_type}),
        )
        for position, name, geometry_type, rings in reversed(FEATURES)
    ]
    return table(spark, schemas.ZONE_FEATURES, rows)


def check_zone_assignments(spark, zones):
    zone_names = {position: name for position, name, _, _ in FEATURES}
    assigned_df = assign_zones(
        table(spark, "lon double, lat double", [*EXPECTED_ZONES] * 2), zones
    )
    expected = [
        (*point, position, zone_names.get(position))
        for point, position in EXPECTED_ZONES.items()
    ]
    assert_same_rows(assigned_df, expected * 2)
    return assigned_df


@pytest.mark.parametrize("step", [1, -1], ids=["anticlockwise", "clockwise"])
def test_assigns_first_strictly_containing_feature(spark, step):
    assert "BroadcastHashJoin" in get_physical_plan(
        check_zone_assignments(spark, make_zones(spark, step))
    )


def test_assignments_are_unchanged_when_index_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(polygons, "BYTES_PER_EDGE", 2**30)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_physical_plan(
            check_zone_assignments(spark, make_zones(spark))
        )


def test_empty_zones_produce_null_assignments(spark):
    points_df = table(spark, "lon double, lat double", [(1, 1)])
    assert_same_rows(
        assign_zones(points_df, make_zones(spark).limit(0)), [(1.0, 1.0, None, None)]
    )
