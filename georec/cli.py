"""Command-line interface: ``python -m georec <command> --help``.

Each command is a function in this module or in ``georec.jobs``. Required parameters become
positional arguments and parameters with defaults become options.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from georec.jobs import exports, ingest, reports
from georec.plans.lineage import tables_released
from georec.queries.registry import all_queries
from georec.session import build_session
from georec.sources.deliveries import infer_file_schemas, read_lines
from georec.sources.files import Records
from georec.sources.geojson import read_zones


def load_places(spark: SparkSession, files_path: str, table_dir: str) -> DataFrame:
    """Append new place files from a directory to a stored table."""
    return ingest.load_places(
        ingest.read_new_lines(spark, files_path, table_dir), table_dir
    )


def load_trips(spark: SparkSession, files_path: str, table_dir: str) -> DataFrame:
    """Append new trip files from a directory to a stored table."""
    return ingest.load_trips(
        ingest.read_new_lines(spark, files_path, table_dir), table_dir
    )


def load_products(spark: SparkSession, files_path: str, table_dir: str) -> DataFrame:
    """Append new product files from a directory to a stored table."""
    return ingest.load_products(
        ingest.read_new_lines(spark, files_path, table_dir), table_dir
    )


def merge_ratings(
    spark: SparkSession, history: str, files_path: str, table_dir: str
) -> DataFrame:
    """Upsert new rating files into a stored table initialized from historical Parquet data."""
    lines = ingest.read_new_lines(spark, files_path, table_dir)
    return ingest.merge_ratings(spark.read.parquet(history), lines, table_dir)


def merge_movies(
    spark: SparkSession, catalog: str, files_path: str, table_dir: str
) -> DataFrame:
    """Upsert new catalog files into a stored table initialized from a Parquet catalog."""
    lines = ingest.read_new_lines(spark, files_path, table_dir)
    return ingest.merge_movies(spark.read.parquet(catalog), lines, table_dir)


def refresh_counts(
    spark: SparkSession, history: str, files_path: str, table_dir: str
) -> DataFrame:
    """Add new trip files to stored daily station counts initialized from historical Parquet data."""
    lines = ingest.read_new_lines(spark, files_path, table_dir)
    return ingest.refresh_station_days(spark.read.parquet(history), lines, table_dir)


def curate_trips(
    spark: SparkSession, trips: str, zones_path: str, output_dir: str
) -> DataFrame:
    """Deduplicate Parquet trips, enrich them with zones, distance and daypart, and publish them."""
    zones = read_zones(spark, zones_path)
    return exports.curate_trips(spark.read.parquet(trips), zones, output_dir)


def export_stations(spark: SparkSession, trips: str, output_dir: str) -> DataFrame:
    """Publish station demand tables built from Parquet trips, sorted by station and daypart."""
    return exports.export_station_tables(spark.read.parquet(trips), output_dir)


def infer_schemas(spark: SparkSession, files_path: str) -> DataFrame:
    """Infer the schema of each CSV file in a directory."""
    return infer_file_schemas(read_lines(spark, files_path))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query against a directory of Parquet tables."""
    return all_queries()[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "place-proximity": reports.place_proximity,
    "product-ratings": reports.product_ratings,
    "similar-movies": reports.similar_movies,
    "zone-traffic": reports.zone_traffic,
    "trip-distance": reports.trip_distance,
    "station-demand": reports.station_demand,
    "genre-rankings": reports.genre_rankings,
    "user-cf-evaluation": reports.user_cf_evaluation,
    "als-tuning": reports.als_tuning,
    "recommender-comparison": reports.recommender_comparison,
    "curate-trips": curate_trips,
    "export-stations": export_stations,
    "load-places": load_places,
    "load-trips": load_trips,
    "load-products": load_products,
    "load-zones": ingest.load_zones,
    "merge-ratings": merge_ratings,
    "merge-movies": merge_movies,
    "refresh-counts": refresh_counts,
    "rejected-lines": ingest.rejected_lines,
    "infer-schemas": infer_schemas,
    "query": query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="georec")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=200, help="rows to print (default: 200)"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write Parquet instead of printing"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print or save its result, then delete its intermediate tables."""
    args = vars(build_parser().parse_args(argv))
    command, num_rows, save_path = (
        args.pop(name) for name in ("command", "show", "save")
    )
    spark = build_session(f"georec {command}")
    with tables_released(spark):
        result = COMMANDS[command](spark, **args)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is inspect.Parameter.empty:
        choices = sorted(all_queries()) if parameter.name == "name" else None
        parser.add_argument(parameter.name, choices=choices)
        return
    if parameter.annotation is Records:
        parser.add_argument(
            "--split-files",
            help="also split CSV files that have text columns; they must not hold line breaks",
            dest=parameter.name,
            action="store_const",
            const=Records(multi_line=False),
            default=parameter.default,
        )
        return
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(parameter.annotation) is Sequence:
        kwargs = {"nargs": "+", "type": typing.get_args(parameter.annotation)[0]}
    elif parameter.default is None:
        kwargs = {"type": typing.get_args(parameter.annotation)[0]}
    else:
        kwargs = {"type": parameter.annotation}
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **kwargs
    )
