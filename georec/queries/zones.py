"""Queries on trips and places by city zone."""

from pyspark.sql import DataFrame, SparkSession

from georec.analytics import zones
from georec.jobs import exports, reports
from georec.plans.lineage import new_checkpoint_path
from georec.queries.staging import lay_out
from georec.sources.files import AS_WRITTEN
from georec.sources.tables import read_tables


def zone_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per zone and write rankings and map data, using CSV and GeoJSON input."""
    inputs = lay_out(spark, data_dir, "trips", "zone_features")
    return reports.zone_traffic(
        spark, *inputs, new_checkpoint_path(spark, "traffic"), records=AS_WRITTEN
    )


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and their total per zone, sorted by total descending."""
    return zones.zone_traffic(*read_tables(spark, data_dir, "trips", "zone_features"))


def zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by departures and by arrivals, with one row per zone and ``side``."""
    return zones.zone_trip_counts(
        *read_tables(spark, data_dir, "trips", "zone_features")
    )


def curate_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid, deduplicated trips with zones, distance and daypart, partitioned by date."""
    tables = read_tables(spark, data_dir, "trips", "zone_features")
    return exports.curate_trips(*tables, new_checkpoint_path(spark, "curated"))


def assign_place_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to the zone that contains it."""
    return zones.place_zones(*read_tables(spark, data_dir, "places", "zone_features"))


def zone_places_and_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place count, seat count and bike traffic for each zone."""
    tables = read_tables(spark, data_dir, "places", "trips", "zone_features")
    return zones.zone_supply_and_traffic(*tables)


def zone_choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feature's geometry to its zone's traffic for a choropleth map."""
    trips_df, features_df = read_tables(spark, data_dir, "trips", "zone_features")
    return zones.choropleth_table(
        zones.zone_traffic(trips_df, features_df), features_df
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and mean distance for each origin-destination zone pair."""
    return zones.zone_flows(*read_tables(spark, data_dir, "trips", "zone_features"))


def zone_daypart_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures and arrivals per zone and daypart, for workdays and weekends."""
    return zones.zone_daypart_means(
        *read_tables(spark, data_dir, "trips", "zone_features")
    )


def busiest_stations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations in each zone and their share of its traffic."""
    return zones.busiest_stations(
        *read_tables(spark, data_dir, "trips", "zone_features")
    )
