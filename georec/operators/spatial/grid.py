"""A 3D grid index whose cubic cells serve as spatial join keys.

Positions are Cartesian coordinates in kilometres, so the poles and the antimeridian need no
special handling. A chord is never longer than its arc, so filtering by chord distance never drops
a match by great-circle distance.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.functions.columns import ColumnLike, as_column
from georec.functions.geo import EARTH_RADIUS_KM, haversine

AXES = ("x", "y", "z")

# Padding for every search radius; exceeds floating-point error and the tolerance for ties.
TOLERANCE_KM = 1e-8


class Box(NamedTuple):
    """An axis-aligned bounding box, defined by the names of its two corner columns."""

    low: str
    high: str

    @classmethod
    def at(cls, point_col: str) -> "Box":
        """Create a zero-size box at a single position."""
        return cls(point_col, point_col)

    @classmethod
    def of_cell(cls, suffix: str = "") -> "Box":
        """Create a box from the columns produced by ``bounding_box_aggs``."""
        return cls(f"low{suffix}", f"high{suffix}")

    def gap(self, other: "Box") -> Column:
        """Return the minimum chord distance between the two boxes."""
        return _euclidean_norm(
            f"greatest({self.low}.{a} - {other.high}.{a}, {other.low}.{a} - {self.high}.{a}, 0)"
            for a in AXES
        )

    def span(self, other: "Box") -> Column:
        """Return the maximum chord distance between the two boxes."""
        return _euclidean_norm(
            f"greatest({self.high}.{a} - {other.low}.{a}, {other.high}.{a} - {self.low}.{a})"
            for a in AXES
        )


def position(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Convert latitude and longitude to a Cartesian struct of ``x``, ``y`` and ``z``."""
    lat_rad = F.radians(lat_col)
    lon_rad = F.radians(lon_col)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def with_xyz(points: DataFrame) -> DataFrame:
    """Add an ``xyz`` column with the Cartesian position of ``lat`` and ``lon``."""
    return points.withColumn("xyz", position())


def chord_distance(col_a: str, col_b: str) -> Column:
    """Return the Euclidean distance in kilometres between two positions."""
    return _euclidean_norm(f"{col_a}.{axis} - {col_b}.{axis}" for axis in AXES)


def pair_distance() -> Column:
    """Return the great-circle distance in kilometres between a pair's ``_a`` and ``_b`` points."""
    return haversine("lat_a", "lon_a", "lat_b", "lon_b")


def bounding_box_aggs() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` bounding-box corners of a group's ``xyz``."""
    return [
        F.struct(*[agg_func(f"xyz.{axis}").alias(axis) for axis in AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def grid_cell_id(point_col: str, width: ColumnLike) -> Column:
    """Return a string id for the point's grid cell, unique among cells of the same width."""
    return F.concat_ws(",", *_grid_cell_index(point_col, width))


def grid_cell_key(point_col: str, width: ColumnLike) -> Column:
    """Return a hashed join key for the point's grid cell; collisions only add candidates."""
    return F.xxhash64(
        as_column(width).cast("double"), *_grid_cell_index(point_col, width)
    )


def explode_covering_cells(
    df: DataFrame, point_col: str, radius: ColumnLike, width: ColumnLike
) -> DataFrame:
    """Explode to one row per ``cell`` (a ``grid_cell_key``) within ``radius`` on every axis."""
    width = as_column(width).cast("double")
    padded_radius = as_column(radius) + TOLERANCE_KM
    exploded_df = df
    for axis in AXES:
        centre = F.col(f"{point_col}.{axis}")
        cell_indices = F.sequence(
            F.floor((centre - padded_radius) / width),
            F.floor((centre + padded_radius) / width),
        )
        exploded_df = exploded_df.withColumn(f"_step_{axis}", F.explode(cell_indices))
    cell_key = F.xxhash64(width, *[f"_step_{axis}" for axis in AXES])
    return exploded_df.select(*df.columns, cell_key.alias("cell"))


def z_order_key() -> Column:
    """Return the Z-order (Morton) code of ``lat`` and ``lon``, a locality-preserving sort key."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor(fraction * (2**31 - 1))), 4, 10).cast("long")

    return spread_bits((F.col("lat") + 90) / 180) * 2 + spread_bits(
        (F.col("lon") + 180) / 360
    )


def _grid_cell_index(point_col: str, width: ColumnLike) -> list[Column]:
    return [F.floor(F.col(f"{point_col}.{axis}") / as_column(width)) for axis in AXES]


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"pow({component}, 2)" for component in components))
    )
