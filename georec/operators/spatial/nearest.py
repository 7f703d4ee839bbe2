"""Exact k-nearest-neighbour join between origins and points, with no distance limit.

1. Origins and points are sorted together along a Z-order curve. The points adjacent to an origin
   in that order give a search radius guaranteed to contain k points.
2. Each origin probes the grid whose cell width matches its search radius, so the number of
   candidates does not depend on the local density.
3. A remote origin's search radius may overlap a dense area such as a city. Dense cells are
   therefore subdivided until they hold few points, keeping only the subcells still in range.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georec.functions.geo import EARTH_RADIUS_KM, haversine
from georec.operators.ranking import ranking_key, top_k_per_group
from georec.operators.spatial import grid
from georec.operators.spatial.grid import AXES, TOLERANCE_KM, Box
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics

# Prefer wide cells: comparing a candidate is much cheaper than shuffling a probe row.
RADII_PER_CELL = 3
MIN_CELL_KM = 4.0**-7
SUBDIVISION_FACTOR = 16


def nearest_neighbours(
    origins: DataFrame, points: DataFrame, k: int, max_cell_points: int = 16_384
) -> DataFrame:
    """Find the ``k`` nearest points to each distinct ``(lat, lon)`` in ``origins``.

    Returns ``lat``, ``lon``, ``rank``, ``id`` and ``distance_km``. Ties are broken by ascending
    ``id``, so only the ``k`` lowest ids at any location can appear in the result.
    """
    candidate_points = top_k_per_group(
        points.select("id", "lat", "lon"), ["lat", "lon"], ["id"], k
    )
    targets, target_metrics = materialize_with_metrics(
        grid.with_xyz(candidate_points.drop("rank"))
    )

    # Round widths up to a power of four to limit the number of grid resolutions.
    min_width = F.greatest(RADII_PER_CELL * F.col("radius"), F.lit(MIN_CELL_KM))
    width = F.pow(4.0, F.ceil(F.log(4.0, min_width)))
    search_areas, search_metrics = materialize_with_metrics(
        _with_search_radius(origins, targets, k).withColumn("width", width),
        widths=F.collect_set("width"),
    )
    probes = grid.explode_covering_cells(search_areas, "centre", "radius", "width")
    widths = set(search_metrics["widths"])
    if widths and target_metrics["rows"] > max_cell_points:
        probes, widths = _subdivide_dense_cells(
            probes, targets, widths, k, max_cell_points
        )

    candidates = (
        probes.join(_assign_grid_cells(targets, widths).hint("merge"), "cell")
        .filter(grid.chord_distance("centre", "xyz") <= F.col("radius") + TOLERANCE_KM)
        .select(
            F.col("origin_lat").alias("lat"),
            F.col("origin_lon").alias("lon"),
            "id",
            haversine("origin_lat", "origin_lon", "lat", "lon").alias("distance_km"),
        )
    )
    ranked = top_k_per_group(
        candidates, ["lat", "lon"], [ranking_key("distance_km"), "id"], k
    )
    return ranked.select("lat", "lon", "rank", "id", "distance_km")


def _with_search_radius(origins: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return each origin's position (``centre``) and a chord ``radius`` covering ``k`` targets."""
    distinct_origins = grid.with_xyz(origins.select("lat", "lon").distinct())
    return (
        distinct_origins.withColumn("is_origin", F.lit(True))
        .unionByName(targets.drop("id").withColumn("is_origin", F.lit(False)))
        .select("lat", "lon", "xyz.*", "is_origin", grid.z_order_key().alias("curve"))
        .sort("curve")
        .mapInArrow(
            partial(_kth_neighbour_radii, k=k),
            "origin_lat double, origin_lon double, radius double",
        )
        .withColumn("centre", grid.position("origin_lat", "origin_lon"))
    )


def _kth_neighbour_radii(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each origin's k-th smallest chord distance to the targets near it in sort order."""
    max_window_size = 4 * k
    targets = np.empty((0, len(AXES)))
    for batch in batches:
        xyz = np.column_stack([batch[axis].to_numpy() for axis in AXES])
        is_origin = batch["is_origin"].to_numpy(zero_copy_only=False)
        previous_targets = targets[-max_window_size:]
        targets = np.concatenate([previous_targets, xyz[~is_origin]])
        radius = np.full(is_origin.sum(), 2 * EARTH_RADIUS_KM)
        if len(targets) >= k:
            window_size = min(max_window_size, len(targets))
            num_preceding = len(previous_targets) + np.cumsum(~is_origin)[is_origin]
            window_starts = np.clip(
                num_preceding - window_size // 2, 0, len(targets) - window_size
            )
            offsets = (
                targets[window_starts[:, None] + np.arange(window_size)]
                - xyz[is_origin, None]
            )
            radius = np.partition(np.linalg.norm(offsets, axis=2), k - 1, axis=1)[
                :, k - 1
            ]
        origin_rows = batch.filter(is_origin)
        yield pa.record_batch(
            {
                "origin_lat": origin_rows["lat"],
                "origin_lon": origin_rows["lon"],
                "radius": radius,
            }
        )


def _assign_grid_cells(targets: DataFrame, widths: Iterable[float]) -> DataFrame:
    """Explode each target to one row per grid ``width``, with its ``cell`` key in that grid."""
    exploded_widths = F.explode(F.lit(sorted(widths)).cast("array<double>"))
    return targets.withColumn("width", exploded_widths).withColumn(
        "cell", grid.grid_cell_key("xyz", "width")
    )


def _subdivide_dense_cells(
    probes: DataFrame,
    targets: DataFrame,
    widths: set[float],
    k: int,
    max_cell_points: int,
) -> tuple[DataFrame, set[float]]:
    """Replace dense-cell probes with subcell probes; return the probes and all widths in use."""
    is_dense = (F.col("members") > max_cell_points) & (F.col("width") > TOLERANCE_KM)
    cell_counts = (
        _assign_grid_cells(targets, widths)
        .groupBy("cell", "width")
        .agg(F.count("*").alias("members"))
    )
    dense_cells = materialize(cell_counts.filter(is_dense).select("cell"))
    final_probes = lookup_join(probes, dense_cells, "cell", "left_anti")
    pending_probes, metrics = materialize_with_metrics(
        lookup_join(probes, dense_cells, "cell", "left_semi"),
        open_widths=F.collect_set("width"),
    )

    subcell_box = Box.of_cell()
    origin_box = Box.at("centre")
    radius_bound = F.when(F.col("members") >= k, subcell_box.span(origin_box))
    min_radius_bound = F.min(radius_bound).over(
        Window.partitionBy("origin_lat", "origin_lon")
    )
    while metrics["open_widths"]:
        widths = widths | {
            width / SUBDIVISION_FACTOR for width in metrics["open_widths"]
        }
        subcells = (
            _assign_grid_cells(targets, metrics["open_widths"])
            .groupBy(
                "cell",
                grid.grid_cell_key("xyz", F.col("width") / SUBDIVISION_FACTOR).alias(
                    "part"
                ),
            )
            .agg(F.count("*").alias("members"), *grid.bounding_box_aggs())
        )
        subcell_probes = (
            lookup_join(pending_probes, subcells, "cell")
            .withColumns(
                {"cell": F.col("part"), "width": F.col("width") / SUBDIVISION_FACTOR}
            )
            .withColumn("radius", F.least("radius", min_radius_bound))
            .filter(subcell_box.gap(origin_box) <= F.col("radius") + TOLERANCE_KM)
            .select(*probes.columns, "members")
        )
        subcell_probes, metrics = materialize_with_metrics(
            subcell_probes, open_widths=F.collect_set(F.when(is_dense, F.col("width")))
        )
        final_probes = final_probes.unionByName(
            subcell_probes.filter(~is_dense).drop("members")
        )
        pending_probes = subcell_probes.filter(is_dense).drop("members")
    return final_probes, widths
