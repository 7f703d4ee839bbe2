"""Versioned Parquet tables with atomic commits, so a job can resume after failing at any point.

A commit writes its datasets to ``<folder>/<dataset>/commit=<name>`` and then creates the marker
``<folder>/commits/<name>``. Readers ignore data without a marker, and nothing is ever overwritten.
A single writer is assumed. The commit log is paginated: when ``commits`` is full, markers roll over
to ``commits-1`` and so on, so a long-running job only has to re-list the latest page.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from georec.plans.concurrency import run_concurrently
from georec.sources import filesystem

MergeFn = Callable[[DataFrame], DataFrame]

COMMITS_PER_COMPACTION = 8
MARKERS_PER_PAGE = 512


def keep_max_by(keys: Sequence[str], order: Sequence[str]) -> MergeFn:
    """Return a merge function that keeps each key's max row by ``order``; nulls sort lowest."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in (*keys, *order)]
        max_rows = rows.groupBy(*keys).agg(
            F.max(F.struct(*order, *value_cols)).alias("winner")
        )
        return max_rows.select(*keys, "winner.*").select(rows.columns)

    return merge


def sum_by(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that sums all non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*sums).select(rows.columns)

    return merge


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).filter(F.lit(False))


@dataclass(frozen=True)
class StoredTable:
    """A versioned table whose commits append rows, or upsert them if ``merge`` is set.

    Upserts are merge-on-read: a commit writes only its own rows, and readers merge them with
    earlier commits. Every 8th commit compacts the previous 7, every 64th the previous 63, and so
    on. This keeps the number of commits to read small and write amplification logarithmic.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    merge: MergeFn | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def version(self) -> int:
        """The number of completed commits."""
        return len(self._commits())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        live_commits = self._live(self._commits()[:version])
        rows = self._scan("rows", self.schema, live_commits)
        return self.merge(rows) if self.merge and len(live_commits) > 1 else rows

    def preview(self, rows: DataFrame) -> DataFrame:
        """Return the snapshot that committing ``rows`` would produce, without writing it."""
        rows = self._scan("rows", self.schema, self._live(self._commits())).unionByName(
            rows
        )
        return self.merge(rows) if self.merge else rows

    def read_attachment(
        self, name: str, schema: StructType, latest: bool = False
    ) -> DataFrame:
        """Read an attached dataset from all commits that include it, or only the ``latest``."""
        commit_dirs = set(filesystem.list_names(self.spark, f"{self.folder}/{name}"))
        commits = [
            commit for commit in self._commits() if f"commit={commit}" in commit_dirs
        ]
        return self._scan(name, schema, commits[-1:] if latest else commits)

    def commit(self, rows: DataFrame, **attachments: DataFrame) -> None:
        """Atomically commit ``rows`` together with any attached datasets."""
        previous_commits = self._commits()
        version = len(previous_commits) + 1
        commit_name = f"{version:010d}-{uuid.uuid4().hex}"
        marker_path = f"{self._page(len(self._full_pages))}/{commit_name}"
        rows = rows.select(self.schema.names)
        if self.merge:
            commits_to_compact = self._live(
                previous_commits, after=version - _commit_span(version)
            )
            if commits_to_compact:
                rows = rows.unionByName(
                    self._scan("rows", self.schema, commits_to_compact)
                )
            rows = self.merge(rows)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)

        def write(
            dataset: str, df: DataFrame, partition_by: Sequence[str] = ()
        ) -> None:
            df.write.partitionBy(*partition_by).parquet(
                self._path(dataset, commit_name)
            )

        writes = [partial(write, dataset, df) for dataset, df in attachments.items()]
        run_concurrently(
            self.spark, [partial(write, "rows", rows, self.partition_by), *writes]
        )
        filesystem.create_marker(self.spark, marker_path)

    @cached_property
    def _full_pages(self) -> dict[int, list[str]]:
        """Cache of the marker names in each full commit log page, keyed by page number."""
        return {}

    def _page(self, page: int) -> str:
        return f"{self.folder}/commits-{page}" if page else f"{self.folder}/commits"

    def _commits(self) -> list[str]:
        commits, page = [], 0
        while True:
            names = self._full_pages.get(page) or self._markers(
                page, first=len(commits) + 1
            )
            commits += names
            if len(names) < MARKERS_PER_PAGE:
                return commits
            self._full_pages[page] = names
            page += 1

    def _markers(self, page: int, first: int) -> list[str]:
        names = filesystem.list_names(self.spark, self._page(page))
        if any(
            int(name.partition("-")[0]) != version
            for version, name in enumerate(names, first)
        ):
            raise RuntimeError(
                f"{self.folder} lacks a commit, or two writers made the same one"
            )
        return names

    def _live(self, commits: list[str], after: int = 0) -> list[str]:
        """Return the commits newer than version ``after`` that no compaction has superseded."""
        live_commits, version = [], len(commits)
        while version > after:
            live_commits.append(commits[version - 1])
            version -= _commit_span(version) if self.merge else 1
        return live_commits

    def _path(self, dataset: str, commit: str) -> str:
        return f"{self.folder}/{dataset}/commit={commit}"

    def _scan(self, dataset: str, schema: StructType, commits: list[str]) -> DataFrame:
        if not commits:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{dataset}"
        )
        return reader.parquet(*[self._path(dataset, name) for name in commits]).select(
            schema.names
        )


def _commit_span(version: int) -> int:
    """Return the number of commits compacted into the upsert at ``version``, including itself."""
    span = 1
    while version % (span * COMMITS_PER_COMPACTION) == 0:
        span *= COMMITS_PER_COMPACTION
    return span
