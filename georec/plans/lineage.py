"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from georec.plans.concurrency import run_concurrently
from georec.sources import filesystem

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Minimum interval between forced garbage collections, and the maximum fraction of time they take.
CLEANUP_INTERVAL_SECONDS = 5
CLEANUP_TIME_FRACTION = 0.05

# Paths materialized by this module within the innermost ``tables_released`` block.
_materialized_paths: ContextVar[list[str]] = ContextVar("written")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="georec-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory so that iterative Spark ML algorithms can truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a Parquet table in the checkpoint directory and return a scan of it.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column
    pruning for each consumer.
    """
    path = new_checkpoint_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    return _read_materialized(frame, path)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it wrote."""
    path = new_checkpoint_path(spark, "stage")
    with tables_released(spark):
        frame = build_fn()
        frame.write.parquet(path)
    return _read_materialized(frame, path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame``, collecting its row count (``rows``) and ``metrics`` in one pass."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
    ]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(materialize, frame) for frame in frames]
    )


@contextmanager
def tables_released(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit, even if an exception is raised.

    DataFrames that read them cannot be used afterwards. Earlier tables, tables from other threads
    and directories written by the caller are not affected.
    """
    paths: list[str] = []
    token = _materialized_paths.set(paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in paths:
            fs, hadoop_path = filesystem.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each action's shuffle files as soon as it completes.

    They would otherwise remain until the next garbage collection, so a job with many materialized
    steps would need disk space for all of its shuffles instead of just the largest.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def shuffles_swept(spark: SparkSession) -> Iterator[None]:
    """Within the block, periodically force GC to free unreferenced shuffles and cached blocks.

    ``shuffles_released`` does not cover Spark ML's shuffles. Spark's ContextCleaner frees them
    after a garbage collection, which may not occur for half an hour on a mostly idle driver JVM.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_seconds = 0.0
        while not stop_event.wait(
            max(CLEANUP_INTERVAL_SECONDS, gc_seconds / CLEANUP_TIME_FRACTION)
        ):
            gc.collect()
            start = time.monotonic()
            spark._jvm.java.lang.System.gc()
            gc_seconds = time.monotonic() - start

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def _read_materialized(frame: DataFrame, path: str) -> DataFrame:
    """Read ``frame`` back from ``path``, registering it with any active ``tables_released``."""
    _materialized_paths.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
