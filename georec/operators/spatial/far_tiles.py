"""Farthest-pair candidate generation using bounding-box pruning within tasks.

This needs one shuffle, whereas cell subdivision needs several per level. However, each point is
replicated once per tile of its group, so it is best suited to groups with few tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from georec.operators.spatial import grid
from georec.operators.spatial.grid import AXES, TOLERANCE_KM
from georec.plans.joins import TILE_COLUMNS, split_into_tiles, add_column_suffix

TILE_POINTS = 4096
POINT = ["id", "lat", "lon"]


def far_pair_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return a superset of the ``k`` farthest pairs per ``scope`` and ties, with ``id_a < id_b``."""
    points = points.select("scope", *POINT, "xyz.*", grid.z_order_key().alias("curve"))
    left, right, _ = split_into_tiles(points, points, ["scope"], TILE_POINTS)
    # toDF gives each side distinct attribute IDs, avoiding ambiguous column references.
    left, right = (
        side.toDF(*side.columns).groupBy("scope", *TILE_COLUMNS)
        for side in (left, right)
    )
    point_schemas = [
        add_column_suffix(points.select(POINT), suffix).schema.toNullable()
        for suffix in ("_a", "_b")
    ]
    schema = ", ".join(
        struct.toDDL()
        for struct in (points.select("scope").schema.toNullable(), *point_schemas)
    )
    return left.cogroup(right).applyInArrow(lambda a, b: _search_tile(a, b, k), schema)


def _search_tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Bisect Z-order segments down to single points, pruning pairs that cannot reach the top k.

    The first points of two segments are a valid pair, which appears at most twice (once in each
    order). The ``2k``-th largest of those distances is therefore a lower bound.
    """
    left, right = left.sort_by("curve"), right.sort_by("curve")
    xyz_a, xyz_b = (
        np.column_stack([side[axis] for axis in AXES]) for side in (left, right)
    )
    i = j = np.zeros(1, int)
    for level in reversed(range(max(len(xyz_a), len(xyz_b)).bit_length())):
        stride = 2**level
        i = np.add.outer(i, [0, 0, stride, stride]).ravel()
        j = np.add.outer(j, [0, stride, 0, stride]).ravel()
        in_bounds = (i < len(xyz_a)) & (j < len(xyz_b))
        i, j = i[in_bounds], j[in_bounds]
        distances = np.linalg.norm(xyz_a[i] - xyz_b[j], axis=1)
        if len(distances) >= 2 * k:
            (low_a, high_a), (low_b, high_b) = _bounding_boxes(
                xyz_a, i, stride
            ), _bounding_boxes(xyz_b, j, stride)
            upper_bounds = np.linalg.norm(
                np.maximum(high_a - low_b, high_b - low_a), axis=1
            )
            is_candidate = (
                upper_bounds >= np.partition(distances, -2 * k)[-2 * k] - TOLERANCE_KM
            )
            i, j = i[is_candidate], j[is_candidate]

    is_canonical = left["id"].to_numpy()[i] < right["id"].to_numpy()[j]
    left_points = left.take(i[is_canonical])
    right_points = right.take(j[is_canonical])
    sides = {"_a": left_points, "_b": right_points}
    pair_columns = {
        name + suffix: side[name] for suffix, side in sides.items() for name in POINT
    }
    return pa.table({"scope": left_points["scope"], **pair_columns})


def _bounding_boxes(
    points: np.ndarray, starts: np.ndarray, segment_size: int
) -> list[np.ndarray]:
    """Return the min and max bounding-box corners of the segments beginning at ``starts``."""
    offsets = np.arange(0, len(points), segment_size)
    return [
        ufunc.reduceat(points, offsets)[starts // segment_size]
        for ufunc in (np.minimum, np.maximum)
    ]
