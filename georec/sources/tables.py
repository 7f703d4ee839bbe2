"""Readers for input tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from georec.sources import schemas

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "zone_features": schemas.ZONE_FEATURES,
    "places": schemas.PLACES,
    "movies": schemas.MOVIES,
    "movie_ratings": schemas.MOVIE_RATINGS,
    "product_meta": schemas.PRODUCT_META,
    "product_ratings": schemas.PRODUCT_RATINGS,
    "trip_lines": schemas.DELIVERED_LINES,
    "place_lines": schemas.DELIVERED_LINES,
    "movie_lines": schemas.DELIVERED_LINES,
    "rating_lines": schemas.DELIVERED_LINES,
    "product_lines": schemas.DELIVERED_LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema when available to avoid a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, folder, name) for name in names]


def as_items(movie_rows: DataFrame) -> DataFrame:
    """Rename ``movie_id`` to ``item_id``, as expected by the rankings and recommenders."""
    return movie_rows.withColumnRenamed("movie_id", "item_id")


def as_movies(item_rows: DataFrame) -> DataFrame:
    """Rename ``item_id`` back to ``movie_id``."""
    return item_rows.withColumnRenamed("item_id", "movie_id")
