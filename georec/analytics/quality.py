"""Data quality audits for records that the reports exclude or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.functions.columns import sum_where
from georec.functions.geo import is_valid_point
from georec.functions.times import calendar_date


def audit_trips(trips: DataFrame) -> DataFrame:
    """Count incomplete, implausible and duplicate trips per start date."""

    def any_null(*cols: str) -> Column:
        return F.greatest(*[F.col(name).isNull() for name in cols])

    checks = {
        "missing_time": any_null("start_time", "stop_time"),
        "missing_station": any_null("start_station_id", "end_station_id"),
        "missing_point": any_null("start_lat", "start_lon", "end_lat", "end_lon"),
        "round_trips": F.col("start_station_id") == F.col("end_station_id"),
        "stop_before_start": F.col("stop_time") < F.col("start_time"),
    }
    return (
        trips.groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(calendar_date("start_time").alias("trip_date"))
        .agg(
            F.sum("copies").alias("trips"),
            *[
                sum_where("copies", condition).alias(name)
                for name, condition in checks.items()
            ],
            F.sum(F.col("copies") - 1).alias("surplus_copies"),
        )
    )


def audit_places(places: DataFrame) -> DataFrame:
    """Count places with missing, out-of-range or duplicate coordinates per administrative area.

    Proximity searches exclude the first two kinds and match the third at distance 0.
    ``sharing_a_point`` counts places with the same valid coordinates as another in the same area.
    """
    is_missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    is_valid = is_valid_point("latitude", "longitude")
    checks = {
        "missing_point": is_missing,
        "out_of_range": ~is_missing & ~is_valid,
        "sharing_a_point": is_valid & (F.col("count") > 1),
    }
    check_aggs = [
        sum_where("count", condition).alias(name) for name, condition in checks.items()
    ]
    point_counts = places.groupBy("adm_area", "latitude", "longitude").count()
    return point_counts.groupBy("adm_area").agg(
        F.sum("count").alias("places"), *check_aggs
    )


def audit_ratings(
    ratings: DataFrame, catalog: DataFrame, user_col: str, item_col: str
) -> DataFrame:
    """Count missing values, ratings of unknown items, duplicates and conflicting user-item pairs.

    Returns a single row. Ratings are aggregated per distinct row, then per user-item pair, then
    per item before the catalog join.
    """

    def is_missing(key: str) -> Column:
        return F.coalesce(F.col(key).cast("string"), F.lit("")) == ""

    has_missing_key = is_missing(user_col) | is_missing(item_col)
    has_conflict = F.min("rating") < F.max("rating")
    pair_counts = (
        ratings.groupBy(*ratings.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(user_col, item_col)
        .agg(
            F.sum("copies").alias("total_rows"),
            sum_where("copies", has_missing_key).alias("missing_key"),
            sum_where("copies", F.col("rating").isNull()).alias("missing_rating"),
            sum_where("copies", ~is_missing(item_col)).alias("unlisted"),
            F.sum(F.col("copies") - 1).alias("surplus_copies"),
            (~has_missing_key & has_conflict).cast("int").alias("conflicting_pairs"),
        )
    )
    sum_aggs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in pair_counts.columns[2:]
    ]
    catalog_items = catalog.select(item_col, F.lit(True).alias("is_listed")).distinct()
    return (
        pair_counts.groupBy(item_col)
        .agg(*sum_aggs)
        .join(catalog_items, item_col, "left")
        .withColumn("unlisted", F.when(F.col("is_listed").isNull(), F.col("unlisted")))
        .agg(*sum_aggs)
    )
