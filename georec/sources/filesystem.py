"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    if not len(paths):
        return []
    # Serialize the array as "{a,b}" in the JVM to avoid a Py4J round trip per path.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parent directories."""
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve_path(spark, file)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def publish(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging directory, then rename that directory to ``<parent>/<name>``.

    Any existing output is archived under ``<parent>/_earlier``, so a rerun never loses data.
    """
    run_id = uuid.uuid4().hex
    staging_dir = f"{parent}/draft-{name}-{run_id}"
    target = f"{parent}/{name}"
    write(staging_dir)
    if name in list_names(spark, parent):
        create_folder(spark, f"{parent}/_earlier")
        move(spark, target, f"{parent}/_earlier/{name}-{run_id}")
    move(spark, staging_dir, target)


def resolve_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
