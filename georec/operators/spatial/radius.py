"""Fixed-radius spatial joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.functions.geo import chord_to_arc_km
from georec.operators.spatial import grid
from georec.operators.spatial.grid import TOLERANCE_KM, Box
from georec.plans.joins import add_column_suffix, tiled_join
from georec.plans.lineage import materialize

# A power of two, so that subcells (the ``patch`` column) nest exactly within cells.
SUBCELLS_PER_CELL_SIDE = 32


def find_pairs_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Return every pair with ``id_a < id_b`` at most ``radius_km`` apart, with ``distance_km``.

    All columns of ``points`` are included for both sides. Only points in the same or adjacent
    cells are compared, so the cost is proportional to the input and output sizes.
    """
    cell_width = _cell_width(radius_km)
    points_xyz = grid.with_xyz(points)
    probes = grid.explode_covering_cells(
        add_column_suffix(points_xyz, "_a"), "xyz_a", radius_km, cell_width
    )
    indexed_points = add_column_suffix(points_xyz, "_b").withColumn(
        "cell", grid.grid_cell_key("xyz_b", cell_width)
    )
    candidates = tiled_join(probes, indexed_points, ["cell"]).filter(
        F.col("id_a") < F.col("id_b")
    )
    return filter_within_radius(candidates, radius_km).drop("cell", "xyz_a", "xyz_b")


def sum_within_radius(
    origins: DataFrame,
    points: DataFrame,
    radius_km: float,
    value_columns: Sequence[str],
) -> DataFrame:
    """Sum ``value_columns`` over the points within ``radius_km`` of each origin's ``(lat, lon)``.

    Origins with no points in range are omitted. Points are pre-aggregated into subcells. A subcell
    fully inside the radius contributes one row, and only boundary subcells are expanded to their
    points, so a dense interior is never enumerated per origin.
    """
    cell_width = _cell_width(radius_km)
    sum_exprs = [F.sum(column).alias(column) for column in value_columns]
    locations = grid.with_xyz(points.groupBy("lat", "lon").agg(*sum_exprs))
    locations = materialize(
        locations.withColumn(
            "patch", grid.grid_cell_id("xyz", cell_width / SUBCELLS_PER_CELL_SIDE)
        )
    )
    subcells = locations.groupBy("patch").agg(*sum_exprs, *grid.bounding_box_aggs())
    subcells = subcells.withColumn("cell", grid.grid_cell_key("low", cell_width))

    origins_xyz = add_column_suffix(
        grid.with_xyz(origins.select("lat", "lon").distinct()), "_a"
    )
    origin_box = Box.at("xyz_a")
    subcell_box = Box.of_cell()
    is_boundary = (
        chord_to_arc_km(subcell_box.span(origin_box) + TOLERANCE_KM) >= radius_km
    )
    partial_sums = materialize(
        tiled_join(
            grid.explode_covering_cells(origins_xyz, "xyz_a", radius_km, cell_width),
            subcells,
            ["cell"],
        )
        .filter(subcell_box.gap(origin_box) <= radius_km + TOLERANCE_KM)
        .groupBy(
            *origins_xyz.columns, F.when(is_boundary, F.col("patch")).alias("patch")
        )
        .agg(*sum_exprs)
    )

    boundary_subcells = partial_sums.filter(F.col("patch").isNotNull()).drop(
        *value_columns
    )
    boundary_pairs = tiled_join(
        boundary_subcells,
        add_column_suffix(locations, "_b", keep=["patch", *value_columns]),
        ["patch"],
    )
    return (
        filter_within_radius(boundary_pairs, radius_km)
        .unionByName(
            partial_sums.filter(F.col("patch").isNull()), allowMissingColumns=True
        )
        .groupBy(F.col("lat_a").alias("lat"), F.col("lon_a").alias("lon"))
        .agg(*sum_exprs)
    )


def filter_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep pairs at most ``radius_km`` apart, prefiltering by chord distance to limit trig calls."""
    candidates = pairs.filter(
        grid.chord_distance("xyz_a", "xyz_b") <= radius_km + TOLERANCE_KM
    )
    with_distance = candidates.withColumn("distance_km", grid.pair_distance())
    return with_distance.filter(F.col("distance_km") <= radius_km)


def _cell_width(radius_km: float) -> float:
    if radius_km < 0:
        raise ValueError(f"the radius must not be negative, but is {radius_km}")
    return 2 * (radius_km + TOLERANCE_KM)
