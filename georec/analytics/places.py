"""Proximity queries on the places table. Places without valid coordinates are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.functions.geo import haversine, is_valid_point
from georec.operators.ranking import ranking_key, top_k
from georec.operators.spatial import extremes
from georec.operators.spatial.clusters import linkage_clusters
from georec.operators.spatial.nearest import nearest_neighbours
from georec.operators.spatial.pair_counts import estimate_pairs_within
from georec.operators.spatial.radius import find_pairs_within_radius
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize

# Default query point for proximity reports, as (latitude, longitude).
CITY_CENTRE = (55.751244, 37.618423)
PROFILE_DISTANCES_KM = (1, 2, 5, 10, 20, 100, 1000, 5000)


def to_valid_points(places: DataFrame, *extra_cols: str) -> DataFrame:
    """Return places with an id and valid coordinates as ``id, lat, lon`` plus ``extra_cols``."""
    return (
        places.filter(is_valid_point("latitude", "longitude"))
        .select("place_id", "latitude", "longitude", *extra_cols)
        .toDF("id", "lat", "lon", *extra_cols)
        .filter(F.col("id").isNotNull())
    )


def nearest_places(places: DataFrame, lat: float, lon: float, k: int = 10) -> DataFrame:
    """Return the ``k`` places nearest a point as ``rank, place_id, place_name, distance_km``."""
    distances = to_valid_points(places, "place_name").select(
        F.col("id").alias("place_id"),
        "place_name",
        haversine("lat", "lon", lat, lon).alias("distance_km"),
    )
    ranked = top_k(distances, [ranking_key("distance_km"), "place_id"], k)
    return ranked.select("rank", *distances.columns)


def pairwise_distances(places: DataFrame, within_km: float) -> DataFrame:
    """Return ids, names and ``distance_km`` for all pairs at most ``within_km`` apart.

    Each pair appears once, with ``id_a < id_b``. Output size is quadratic in the number of places
    within the radius.
    """
    points = to_valid_points(places, "place_name").withColumnRenamed(
        "place_name", "name"
    )
    return find_pairs_within_radius(points, within_km).select(
        "id_a", "id_b", "name_a", "name_b", "distance_km"
    )


def closest_pairs(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` closest pairs as ``rank, id_a, id_b, name_a, name_b, distance_km``."""
    return _with_names(extremes.closest_pairs(to_valid_points(places), k), places)


def farthest_pairs(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` farthest pairs as ``rank, id_a, id_b, name_a, name_b, distance_km``."""
    return _with_names(extremes.farthest_pairs(to_valid_points(places), k), places)


def extreme_pairs(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` closest and farthest pairs, labelled by ``kind``; a pair may be in both."""
    return _with_names(extremes.extreme_pairs(to_valid_points(places), k), places)


def chain_extreme_pairs(places: DataFrame) -> DataFrame:
    """Return the closest and farthest pair of outlets for each chain with at least two outlets."""
    chain_col = "operating_company"
    outlets = to_valid_points(places, chain_col).filter(F.col(chain_col) != "")
    outlet_counts = outlets.groupBy(chain_col).agg(F.count("*").alias("outlets"))
    pairs = extremes.extreme_pairs(outlets, 1, chain_col).join(outlet_counts, chain_col)
    return pairs.select(chain_col, "kind", "outlets", "id_a", "id_b", "distance_km")


def closest_sites(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` closest pairs of distinct locations, each keyed by its lowest place id."""
    sites = materialize(
        to_valid_points(places)
        .groupBy("lat", "lon")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    pairs = _join_pair_attribute(
        extremes.closest_pairs(sites, k), sites.select("id", "n"), "places"
    )
    pairs = pairs.withColumnsRenamed({"id_a": "site_a", "id_b": "site_b"})
    return pairs.select(
        "rank", "site_a", "site_b", "places_a", "places_b", "distance_km"
    )


def place_neighbours(places: DataFrame, k: int = 10) -> DataFrame:
    """Return ``place_id, rank, neighbour_id, distance_km`` for each place's ``k`` nearest places.

    The search runs once per distinct location and fetches ``k + 1`` neighbours so that
    self-matches can be dropped.
    """
    points = to_valid_points(places)
    neighbour = F.struct("rank", F.col("id").alias("neighbour_id"), "distance_km")
    neighbour_lists = (
        nearest_neighbours(points, points, k + 1)
        .groupBy("lat", "lon")
        .agg(F.sort_array(F.collect_list(neighbour)).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour_id"] != F.col("id")), 1, k
    )
    return (
        lookup_join(points, neighbour_lists, ["lat", "lon"])
        .select("id", F.posexplode(neighbours).alias("position", "other"))
        .select("id", F.col("position") + 1, "other.neighbour_id", "other.distance_km")
        .toDF("place_id", "rank", "neighbour_id", "distance_km")
    )


def place_clusters(places: DataFrame, step_km: float = 0.1) -> DataFrame:
    """Cluster places by single linkage with a distance threshold of ``step_km``.

    Output columns: ``place_id, cluster_id, cluster_size``.
    """
    return linkage_clusters(to_valid_points(places), step_km).withColumnRenamed(
        "id", "place_id"
    )


def pair_distance_profile(
    places: DataFrame, distances_km: Sequence[float] = PROFILE_DISTANCES_KM
) -> DataFrame:
    """Estimate the number of place pairs within each distance."""
    return estimate_pairs_within(to_valid_points(places), distances_km)


def _join_pair_attribute(
    top_pairs: DataFrame, attributes: DataFrame, prefix: str
) -> DataFrame:
    """Join an attribute to both ids of each pair in one scan, broadcasting the small top-k list."""
    endpoints = top_pairs.withColumn("id", F.explode(F.array("id_a", "id_b")))
    side_aggs = [
        F.max(F.when(F.col("id") == F.col(f"id_{side}"), F.col("fact"))).alias(
            f"{prefix}_{side}"
        )
        for side in ("a", "b")
    ]
    joined = attributes.toDF("id", "fact").join(F.broadcast(endpoints), "id")
    return joined.groupBy(*top_pairs.columns).agg(*side_aggs)


def _with_names(top_pairs: DataFrame, places: DataFrame) -> DataFrame:
    named_pairs = _join_pair_attribute(
        top_pairs, places.select("place_id", "place_name"), "name"
    )
    return named_pairs.select(
        *top_pairs.columns[:-1], "name_a", "name_b", "distance_km"
    )
