"""Test helpers for building small DataFrames, querying test data and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def get_data_folder(name: str) -> str:
    """Return the directory of the named test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts; columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``frame`` has been collected."""
    # Same output as ``explain``, but bypasses stdout, which concurrent tests share.
    sql_utils = frame.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(frame._jdf.queryExecution(), "formatted")


def list_shuffle_files(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of a local session's current shuffle files, keyed by file name."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirs():
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes


def get_new_shuffle_sizes(
    spark: SparkSession, existing_files: dict[str, int]
) -> list[int]:
    """Return the total bytes on disk per shuffle, excluding ``existing_files``."""
    sizes = Counter()
    for name, size in list_shuffle_files(spark).items():
        if name not in existing_files:
            sizes[name.split("_")[1]] += size
    return list(sizes.values())


def reject_unscalable_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Fail writes and collects that use a Cartesian or nested loop join or a row-wise Python UDF."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(frame: DataFrame) -> object:
            plan = frame._jdf.queryExecution().executedPlan().toString()
            violations = [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            assert not violations, f"the plan uses {violations}:\n{plan}"
            return action(frame)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a list of plain tuples."""
    return [tuple(row) for row in frame.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point error."""
    left, right = (
        sorted(
            rows_of(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``frame`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [SPARK_TYPES[str(column_type)] for column_type in relation.types]
        assert frame.dtypes == list(zip(relation.columns, types, strict=True))
        assert_same_rows(frame, relation.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.10g}") for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
