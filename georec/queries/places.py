"""Queries on the food venue (places) dataset."""

from pyspark.sql import DataFrame, SparkSession

from georec.analytics import places, quality, stations
from georec.jobs import reports
from georec.queries.staging import lay_out
from georec.sources.files import AS_WRITTEN
from georec.sources.tables import read_table, read_tables


def place_proximity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most central places and the closest and farthest pairs, using CSV input."""
    return reports.place_proximity(
        spark, *lay_out(spark, data_dir, "places"), records=AS_WRITTEN
    )


def place_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places with missing, out-of-range or duplicate coordinates per area."""
    return quality.audit_places(read_table(spark, data_dir, "places"))


def place_pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of places at most 100 metres apart."""
    return places.pairwise_distances(
        read_table(spark, data_dir, "places"), within_km=0.1
    )


def closest_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest location pairs, deduplicated so co-located places do not dominate."""
    return places.closest_sites(read_table(spark, data_dir, "places"))


def place_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each place."""
    return places.place_neighbours(read_table(spark, data_dir, "places"))


def chain_extreme_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest and farthest pair of outlets for each chain."""
    return places.chain_extreme_pairs(read_table(spark, data_dir, "places"))


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into connected components, linking those at most 100 metres apart."""
    return places.place_clusters(read_table(spark, data_dir, "places"))


def approx_pair_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of place pairs within each of eight distance thresholds."""
    return places.pair_distance_profile(read_table(spark, data_dir, "places"))


def station_nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places nearest to each bike station."""
    return stations.station_nearest_places(
        *read_tables(spark, data_dir, "trips", "places")
    )


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike station's traffic and the number of places and seats within 500 metres."""
    return stations.station_catchments(*read_tables(spark, data_dir, "trips", "places"))
