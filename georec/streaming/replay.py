"""Backfill by replaying a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.plans.lineage import new_checkpoint_path
from georec.plans.partitions import compute_task_count
from georec.sources import filesystem
from georec.streaming.live_table import LiveTable

ROWS_PER_STATE_PARTITION = 20_000_000


def replay(
    df: DataFrame, job: Callable[[DataFrame, str], LiveTable], num_batches: int = 3
) -> DataFrame:
    """Feed ``df`` to ``job(stream, folder)`` in ``num_batches`` file batches and return the result.

    Rows are assigned round-robin, so every batch spans the full history. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    base_dir = new_checkpoint_path(spark, "replay")
    staging_dir = f"{base_dir}/staging"
    input_dir = f"{base_dir}/inbox"
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    state_partitions = compute_task_count(spark, df.count(), ROWS_PER_STATE_PARTITION)

    filesystem.create_folder(spark, input_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    live_table = job(stream, f"{base_dir}/job")
    for name in filesystem.list_names(spark, staging_dir):
        if name.startswith("delivery="):
            filesystem.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
            live_table.catch_up(state_partitions)
    return live_table.read()
