"""Single-linkage clustering of points without enumerating all linked pairs.

Grid cells are small enough that all points in a cell are linked, so clustering operates on cells
(Gan and Tao, "DBSCAN Revisited", 2015). Most neighbouring cells are merged by comparing anchor
points alone. Individual points are compared only for nearby cells still in different clusters.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.functions.geo import EARTH_RADIUS_KM, HALF_CIRCUMFERENCE_KM
from georec.operators.graphs import connected_components
from georec.operators.spatial import grid
from georec.operators.spatial.cell_pairs import refine_to_point_pairs, summarise_cells
from georec.operators.spatial.grid import TOLERANCE_KM, Box
from georec.operators.spatial.radius import filter_within_radius
from georec.plans.joins import lookup_join, add_column_suffix
from georec.plans.lineage import materialize, materialize_with_metrics


def linkage_clusters(
    points: DataFrame, threshold_km: float, max_direct_pairs: int = 1024
) -> DataFrame:
    """Assign each ``id`` a ``cluster_id`` (the lowest id in its cluster) and ``cluster_size``.

    Two points are linked if they are at most ``threshold_km`` apart. Cell pairs with up to
    ``max_direct_pairs`` point pairs are compared directly; denser ones are subdivided first.
    """
    if not 2 * TOLERANCE_KM < threshold_km <= HALF_CIRCUMFERENCE_KM:
        raise ValueError(
            f"the step must be a positive distance on the globe, not {threshold_km}"
        )
    threshold_chord = (
        2 * EARTH_RADIUS_KM * math.sin(threshold_km / (2 * EARTH_RADIUS_KM))
    )
    width = (threshold_chord - TOLERANCE_KM) / math.sqrt(3)
    indexed_points = grid.with_xyz(points.select("id", "lat", "lon"))
    indexed_points = indexed_points.withColumn("cell", grid.grid_cell_id("xyz", width))
    indexed_points, point_metrics = materialize_with_metrics(indexed_points)
    cells = materialize(summarise_cells(indexed_points, "cell"))

    neighbour_pairs = materialize(_neighbouring_cell_pairs(cells, width, threshold_km))
    anchor_links = neighbour_pairs.filter("anchors_link").select("cell_a", "cell_b")
    labels = _merge_labels(
        cells.select("cell", "id", "members", F.col("cell").alias("label")),
        anchor_links,
    )
    labels = materialize(labels)

    unresolved_pairs = neighbour_pairs.filter(~F.col("anchors_link"))
    for suffix in ("_a", "_b"):
        unresolved_pairs = lookup_join(
            unresolved_pairs, add_column_suffix(labels, suffix), f"cell{suffix}"
        )
    is_dense = F.col("members_a").cast("double") * F.col("members_b") > max_direct_pairs
    unresolved_pairs, pair_metrics = materialize_with_metrics(
        unresolved_pairs.filter(F.col("label_a") != F.col("label_b")),
        full=F.count_if(is_dense),
    )

    pair_cols = ["label_a", "label_b", "cell_a", "cell_b"]
    candidates = unresolved_pairs.filter(~is_dense).select(pair_cols)
    for suffix in ("_a", "_b"):
        candidates = lookup_join(
            add_column_suffix(indexed_points, suffix), candidates, f"cell{suffix}"
        )
    if pair_metrics["full"]:
        refined_candidates = refine_to_point_pairs(
            indexed_points,
            unresolved_pairs.filter(is_dense).select(pair_cols),
            lambda pairs: _prune_links(pairs, threshold_km),
            width / 4,
            point_metrics["rows"],
        )
        candidates = candidates.unionByName(refined_candidates)
    labels = _merge_labels(
        labels,
        filter_within_radius(candidates, threshold_km).select("label_a", "label_b"),
    )

    clusters = labels.groupBy("label").agg(
        F.min("id").alias("cluster_id"), F.sum("members").alias("cluster_size")
    )
    cell_clusters = lookup_join(
        labels.select("cell", "label"), materialize(clusters), "label"
    )
    return lookup_join(indexed_points, cell_clusters, "cell").select(
        "id", "cluster_id", "cluster_size"
    )


def _neighbouring_cell_pairs(
    cells: DataFrame, width: float, threshold_km: float
) -> DataFrame:
    """Find cell pairs with bounding boxes within ``threshold_km``; only a few dozen per cell."""
    search_radius = threshold_km + width
    probes = grid.explode_covering_cells(
        add_column_suffix(cells, "_a"), "low_a", search_radius, 2 * search_radius
    )
    indexed_cells = add_column_suffix(cells, "_b").withColumn(
        "cell", grid.grid_cell_key("low_b", 2 * search_radius)
    )
    return (
        probes.join(indexed_cells.hint("merge"), "cell")
        .filter(F.col("id_a") < F.col("id_b"))
        .filter(Box.of_cell("_a").gap(Box.of_cell("_b")) <= threshold_km + TOLERANCE_KM)
        .select(
            "cell_a",
            "cell_b",
            (grid.pair_distance() <= threshold_km).alias("anchors_link"),
        )
    )


def _prune_links(pairs: DataFrame, threshold_km: float) -> DataFrame:
    """Drop out-of-range cell pairs; for clusters with a confirmed link, keep one linking pair."""
    label_cols = ["label_a", "label_b"]
    cell_pair = F.struct("cell_a", "cell_b")
    in_range_pairs = pairs.filter(
        Box.of_cell("_a").gap(Box.of_cell("_b")) <= threshold_km + TOLERANCE_KM
    )
    linked_pairs = in_range_pairs.filter(grid.pair_distance() <= threshold_km)
    confirmed_links = materialize(
        linked_pairs.groupBy(*label_cols).agg(F.min(cell_pair).alias("proof"))
    )
    return lookup_join(in_range_pairs, confirmed_links, label_cols, "left").filter(
        F.col("proof").isNull() | (F.col("proof") == cell_pair)
    )


def _merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all cells whose labels are connected by ``links``."""
    components = connected_components(links.toDF("source", "target")).toDF(
        "label", "merged"
    )
    relabelled = lookup_join(labels, components, "label", "left")
    return relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
