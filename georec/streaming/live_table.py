"""Exactly-once streaming sink backed by a stored table."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from georec.sources.stored import MergeFn, StoredTable, empty_frame, keep_max_by

BatchTransform = Callable[[DataFrame], DataFrame]

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def keep_latest_batch(*keys: str) -> MergeFn:
    """Return a merge function that keeps each key's row from the latest micro-batch.

    Intended for streaming aggregations, where each batch emits complete values for its keys.
    """
    return keep_max_by(keys, ["batch_id"])


@dataclass(frozen=True)
class LiveTable:
    """A table built from the ``changes`` stream and stored in ``folder`` with its checkpoint.

    Each micro-batch is transformed by ``per_batch`` and then upserted using ``merge``, or appended
    if ``merge`` is unset. ``publish`` derives the reader-facing result from the full table after
    each batch.

    Batch n is written as commit n + 1, so batches that Spark replays after a restart are detected.
    """

    changes: DataFrame
    folder: str
    merge: MergeFn | None = None
    per_batch: BatchTransform | None = None
    publish: BatchTransform | None = None

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions. It cannot be changed
        after the first start, and each partition adds a small overhead to every micro-batch.
        """
        spark = self.changes.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes.writeStream.outputMode("update" if self.merge else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store)
        )
        with _QUERY_START_LOCK, _temporary_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch."""
        if self.publish is None:
            return self._table.read().drop("batch_id")
        schema = self.publish(empty_frame(self._table.spark, self._table.schema)).schema
        return self._table.read_attachment("published", schema, latest=True)

    @cached_property
    def _table(self) -> StoredTable:
        spark = self.changes.sparkSession
        schema = self._rows(empty_frame(spark, self.changes.schema), 0).schema
        return StoredTable(spark, f"{self.folder}/table", schema, self.merge)

    def _rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        rows = self.per_batch(batch_df) if self.per_batch else batch_df
        return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table
        version = table.version
        if version == batch_id + 1:
            # This batch is already committed, but Spark only commits its state if the batch runs.
            batch_df.write.format("noop").mode("append").save()
        elif version != batch_id:
            raise RuntimeError(
                f"{self.folder}: batch {batch_id} cannot follow {version} commits"
            )
        elif self.publish is None:
            table.commit(self._rows(batch_df, batch_id))
        else:
            rows = self._rows(batch_df, batch_id).persist()
            try:
                # Populate the cache so the stateful plan runs once, before the concurrent writes.
                rows.write.format("noop").mode("append").save()
                table.commit(rows, published=self.publish(table.preview(rows)))
            finally:
                rows.unpersist()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
