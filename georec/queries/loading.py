"""Queries that ingest raw files into persisted tables and return those tables."""

from pyspark.sql import DataFrame, SparkSession

from georec.jobs import ingest
from georec.plans.lineage import new_checkpoint_path
from georec.queries.staging import lay_out
from georec.sources.deliveries import infer_file_schemas, split_into_batches
from georec.sources.tables import read_table, read_tables

DELIVERIES = 2


def load_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw place lines into a typed table, also copying malformed lines to quarantine."""
    lines = read_table(spark, data_dir, "place_lines")
    return ingest.load_places(lines, new_checkpoint_path(spark, "places"))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips, partitioned by start date, also copying malformed lines to quarantine."""
    lines = read_table(spark, data_dir, "trip_lines")
    return ingest.load_trips(lines, new_checkpoint_path(spark, "trips")).drop(
        "start_date"
    )


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON product lines into a typed table, also copying malformed lines to quarantine."""
    lines = read_table(spark, data_dir, "product_lines")
    return ingest.load_products(lines, new_checkpoint_path(spark, "products"))


def load_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a GeoJSON file into the zone table and return each feature's size and bounding box."""
    (geojson_path,) = lay_out(spark, data_dir, "zone_features")
    zones = ingest.load_zones(spark, geojson_path, new_checkpoint_path(spark, "zones"))
    return zones.drop("geometry").withColumnRenamed("feature_pos", "feature_index")


def infer_rating_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw rating file to detect schema drift before loading."""
    return infer_file_schemas(read_table(spark, data_dir, "rating_lines"))


def merge_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of rating files and return the latest rating per user and movie."""
    history, lines = read_tables(spark, data_dir, "movie_ratings", "rating_lines")
    table_path = new_checkpoint_path(spark, "ratings")
    for batch in split_into_batches(lines, DELIVERIES):
        latest_ratings = ingest.merge_ratings(history, batch, table_path)
    return latest_ratings


def merge_movie_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated movies and return the resulting catalog."""
    catalog, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    return ingest.merge_movies(catalog, lines, new_checkpoint_path(spark, "catalog"))


def refresh_station_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily departure and arrival counts per station from new trip files."""
    history, lines = read_tables(spark, data_dir, "trips", "trip_lines")
    table_path = new_checkpoint_path(spark, "station-days")
    for batch in split_into_batches(lines, DELIVERIES):
        counts = ingest.refresh_station_days(history, batch, table_path)
    return counts
