"""Branch-and-bound search for point pairs by pruning pairs of grid cells."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.functions.geo import chord_to_arc_km
from georec.operators.spatial import grid
from georec.operators.spatial.grid import TOLERANCE_KM, Box
from georec.plans.joins import lookup_join, add_column_suffix, tiled_join
from georec.plans.lineage import materialize, materialize_with_metrics
from georec.plans.partitions import compute_task_count

COMPARISONS_PER_POINT = 16
COMPARISONS_PER_TASK = 5_000_000
# Bounds on the subdivisions per cell radius; more are used when few cell pairs remain.
MIN_CUTS, MAX_CUTS = 3, 6


def summarise_cells(points: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each cell's point count (``members``), bounding box and anchor ``id, lat, lon``.

    The anchor is the point with the lowest id. All points are within ``radius`` kilometres of it.
    """
    anchor_aggs = [
        F.min("id").alias("id"),
        *[F.min_by(c, "id").alias(c) for c in ("lat", "lon")],
    ]
    cells = points.groupBy(*keys).agg(
        F.count("*").alias("members"), *anchor_aggs, *grid.bounding_box_aggs()
    )
    radius = chord_to_arc_km(Box.of_cell().span(Box.at("xyz")))
    return grid.with_xyz(cells).withColumn("radius", radius).drop("xyz")


def refine_to_point_pairs(
    points: DataFrame,
    pairs: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
    initial_width_km: float,
    point_count: int,
) -> DataFrame:
    """Iteratively subdivide and prune cell pairs, then return the remaining point pairs.

    ``points`` must have ``xyz`` and a string ``cell``. ``pairs`` must have ``cell_a`` and
    ``cell_b``; its other columns are passed through. ``prune`` receives cell pairs with the
    ``summarise_cells`` columns of both sides and returns those that may contain a matching point
    pair. Subdivision stops once the remaining comparisons are proportional to ``point_count``.
    """
    passthrough_cols = [
        name for name in pairs.columns if name not in ("cell_a", "cell_b")
    ]
    max_comparisons = COMPARISONS_PER_POINT * point_count
    can_split = F.greatest("radius_a", "radius_b") > TOLERANCE_KM
    comparisons = F.sum(
        F.when(can_split, F.col("members_a").cast("double") * F.col("members_b"))
    )
    points = points.select(
        "id", "lat", "lon", "xyz", "cell", F.lit(initial_width_km).alias("width")
    )
    while True:
        subcell_id = F.concat_ws("/", "cell", grid.grid_cell_id("xyz", "width"))
        points = points.withColumn("parent", F.col("cell")).withColumn(
            "cell", subcell_id
        )
        subcells = materialize(summarise_cells(points, "parent", "cell"))
        pairs = pairs.select(*passthrough_cols, "cell_a", "cell_b").toDF(
            *passthrough_cols, "parent_a", "parent_b"
        )
        for suffix in ("_a", "_b"):
            pairs = lookup_join(
                pairs, add_column_suffix(subcells, suffix), f"parent{suffix}"
            )
        is_canonical = (F.col("parent_a") != F.col("parent_b")) | (
            F.col("cell_a") <= F.col("cell_b")
        )
        pairs, metrics = materialize_with_metrics(
            prune(pairs.filter(is_canonical)), comparisons=comparisons
        )

        # A surface cell has about splits**2 subcells, so each pair expands to about splits**4.
        splits = min(
            max((max_comparisons / max(metrics["rows"], 1)) ** 0.25, MIN_CUTS), MAX_CUTS
        )
        cell_radii = pairs.select("cell_a", "radius_a").union(
            pairs.select("cell_b", "radius_b")
        )
        width = F.greatest(F.col("radius_a"), F.lit(TOLERANCE_KM)) / splits
        active_cells = (
            cell_radii.select("cell_a", width).toDF("cell", "width").distinct()
        )
        points = materialize(
            lookup_join(points.drop("parent", "width"), active_cells, "cell")
        )
        if (metrics["comparisons"] or 0) <= max_comparisons:
            break
        num_partitions = compute_task_count(
            pairs.sparkSession, metrics["rows"] * splits**4, COMPARISONS_PER_TASK
        )
        pairs = pairs.repartition(num_partitions, "cell_a", "cell_b")

    points = points.drop("width")
    pairs = pairs.select(*passthrough_cols, "cell_a", "cell_b")
    left_points = lookup_join(add_column_suffix(points, "_a"), pairs, "cell_a")
    is_canonical = (F.col("cell_a") != F.col("cell_b")) | (
        F.col("id_a") < F.col("id_b")
    )
    return tiled_join(left_points, add_column_suffix(points, "_b"), ["cell_b"]).filter(
        is_canonical
    )
