"""Incremental ingestion of source files into stored tables.

Each load writes the accepted rows, rejected lines and source file names in a single commit. Files
that were already ingested are skipped, so loads are idempotent and safe to retry after an
interruption. Every loader returns the table's current rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from georec.analytics.stations import station_day_counts
from georec.analytics.trips import ROUTE_COLUMNS
from georec.analytics.zones import zone_geometries
from georec.functions.times import calendar_date
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize
from georec.sources import schemas
from georec.sources.deliveries import (
    LINE_COLUMNS,
    parse_csv_lines,
    parse_product_lines,
    read_lines,
)
from georec.sources.filesystem import publish
from georec.sources.geojson import read_zones
from georec.sources.schemas import LONG, TEXT, build_schema
from georec.sources.stored import StoredTable, keep_max_by, sum_by

Transform = Callable[[DataFrame], DataFrame]

# Valid movie ratings: 0.5 to 5 in steps of 0.5.
RATING_SCALE = [step / 2 for step in range(1, 11)]

RATING_KEY = ["user_id", "movie_id"]
FILE_NAMES_SCHEMA = build_schema(file_name=TEXT)
STATION_DAYS_SCHEMA = build_schema(
    station_id=LONG, trip_date=DateType(), departures=LONG, arrivals=LONG
)


def read_new_lines(spark: SparkSession, files_path: str, folder: str) -> DataFrame:
    """Read lines from files under ``files_path`` not yet ingested into the table in ``folder``."""
    ingested_files = StoredTable(spark, folder, FILE_NAMES_SCHEMA).read_attachment(
        "files", FILE_NAMES_SCHEMA
    )
    return read_lines(spark, files_path, skip=ingested_files)


def load_places(lines: DataFrame, folder: str) -> DataFrame:
    """Append headerless place records; malformed ones are flagged and keep any parsable fields."""
    table = StoredTable(lines.sparkSession, folder, _parsed_schema(schemas.PLACES))
    _ingest(table, lines, partial(parse_csv_lines, schema=schemas.PLACES, header=False))
    return table.read()


def load_trips(lines: DataFrame, folder: str) -> DataFrame:
    """Append trip records to a table partitioned by ``start_date``; malformed ones are flagged."""
    schema = _parsed_schema(schemas.TRIPS).add("start_date", DateType())
    table = StoredTable(
        lines.sparkSession, folder, schema, partition_by=("start_date",)
    )
    start_date = calendar_date("start_time")
    _ingest(
        table,
        lines,
        _parse_trips,
        lambda trips: trips.withColumn("start_date", start_date),
    )
    return table.read()


def load_products(lines: DataFrame, folder: str) -> DataFrame:
    """Append JSON product records; malformed ones are flagged and have null fields."""
    table = StoredTable(
        lines.sparkSession, folder, _parsed_schema(schemas.PRODUCT_META)
    )
    _ingest(table, lines, parse_product_lines)
    return table.read()


def load_zones(spark: SparkSession, zones_path: str, output_dir: str) -> DataFrame:
    """Write GeoJSON features, with geometry and bounding box, to ``<output_dir>/zones``."""
    geometries = zone_geometries(read_zones(spark, zones_path))
    publish(spark, output_dir, "zones", geometries.write.parquet)
    return spark.read.schema(geometries.schema).parquet(f"{output_dir}/zones")


def merge_ratings(history: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert valid rating records, keyed by user and movie.

    A new table is initialized from ``history``. The latest rating is kept, with ties broken by the
    highest rating. ``status`` marks each row as inserted, updated or unchanged relative to the
    initial version.
    """
    keep_latest = keep_max_by(RATING_KEY, ["rated_at", "rating"])
    table = StoredTable(lines.sparkSession, folder, schemas.MOVIE_RATINGS, keep_latest)
    if not table.version:
        table.commit(history.dropna(subset=schemas.MOVIE_RATINGS.names))

    def parse(new_lines: DataFrame) -> DataFrame:
        parsed = _parse_with_required_fields(
            new_lines, schemas.MOVIE_RATINGS, schemas.MOVIE_RATINGS.names
        )
        is_invalid_rating = ~F.col("rating").isin(RATING_SCALE)
        return parsed.withColumn(
            "is_malformed", F.col("is_malformed") | is_invalid_rating
        )

    _ingest(table, lines, parse, _drop_malformed)
    return _with_change_status(table, RATING_KEY, ["rating", "rated_at"])


def merge_movies(catalog: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert valid catalog records, keeping the last one received for each movie.

    A new table is initialized from ``catalog``. ``status`` marks each row as inserted, updated or
    unchanged relative to the initial version.
    """
    schema = StructType([*schemas.MOVIES, *build_schema(line_id=LONG)])
    table = StoredTable(
        lines.sparkSession, folder, schema, keep_max_by(["movie_id"], ["line_id"])
    )
    if not table.version:
        table.commit(catalog.withColumn("line_id", F.lit(None).cast(LONG)))
    parse = partial(
        _parse_with_required_fields,
        schema=schemas.MOVIES,
        required=["movie_id", "title"],
    )
    _ingest(table, lines, parse, _drop_malformed)
    return _with_change_status(table, ["movie_id"], ["title", "genres"])


def refresh_station_days(
    history: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update daily station counts with new trips, including late-arriving ones.

    A new table is initialized from the trips in ``history``, which is not read on later runs.
    """
    sum_counts = sum_by(["station_id", "trip_date"])
    table = StoredTable(lines.sparkSession, folder, STATION_DAYS_SCHEMA, sum_counts)
    if not table.version:
        table.commit(station_day_counts(history))

    def parse(new_lines: DataFrame) -> DataFrame:
        has_wrong_field_count = (F.col("field_count") != len(schemas.TRIPS)).alias(
            "is_malformed"
        )
        selected_cols = [*LINE_COLUMNS, "start_time", "stop_time", *ROUTE_COLUMNS]
        return _parse_trips(new_lines).select(*selected_cols, has_wrong_field_count)

    _ingest(
        table, lines, parse, lambda trips: station_day_counts(_drop_malformed(trips))
    )
    return table.read()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected while loading the table in ``folder``, with their raw text."""
    table = StoredTable(spark, folder, schemas.DELIVERED_LINES)
    if not table.version:
        raise FileNotFoundError(f"no table has been loaded in {folder}")
    return table.read_attachment("rejects", schemas.DELIVERED_LINES)


def _ingest(
    table: StoredTable,
    lines: DataFrame,
    parse: Transform,
    transform: Transform | None = None,
) -> None:
    new_lines = lookup_join(
        lines,
        table.read_attachment("files", FILE_NAMES_SCHEMA),
        "file_name",
        "left_anti",
    )
    raw_if_rejected = F.when(F.col("is_malformed"), F.col("raw_line"))
    parsed = materialize(parse(new_lines).withColumn("raw_line", raw_if_rejected))
    table.commit(
        transform(parsed) if transform else parsed,
        rejects=parsed.filter("is_malformed").select(LINE_COLUMNS),
        files=new_lines.select("file_name").distinct(),
    )


def _parsed_schema(schema: StructType) -> StructType:
    return StructType(
        [
            *build_schema(line_id=LONG),
            *schema,
            *build_schema(is_malformed=BooleanType()),
        ]
    )


def _parse_trips(lines: DataFrame) -> DataFrame:
    return parse_csv_lines(lines, schemas.TRIPS, header=True, null_word_in_text=True)


def _parse_with_required_fields(
    lines: DataFrame, schema: StructType, required: list[str]
) -> DataFrame:
    """Parse CSV lines with a header, also flagging rows with a null required field as malformed."""
    malformed_conditions = [
        F.col("is_malformed"),
        *[F.col(name).isNull() for name in required],
    ]
    parsed = parse_csv_lines(lines, schema, header=True)
    return parsed.withColumn("is_malformed", F.greatest(*malformed_conditions))


def _drop_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_malformed"))


def _with_change_status(
    table: StoredTable, keys: list[str], value_cols: list[str]
) -> DataFrame:
    baseline = table.read(version=1).select(
        *keys, F.struct(*value_cols).alias("at_start")
    )
    status = (
        F.when(F.col("at_start").isNull(), "inserted")
        .when(F.col("at_start") == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(baseline, keys, "left")
        .select(*keys, *value_cols, status.alias("status"))
    )
