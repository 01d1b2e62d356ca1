"""Storage for streaming tables, with atomic, exactly-once batch commits across all tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from posixpath import basename, splitext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.clustering import (
    CLUSTER_KEY_COLUMN,
    cluster_rows,
    prune_by_cluster_key,
    with_cluster_key,
)
from forecourt.operators.joins import split_by_bloom_filter
from forecourt.operators.sizing import is_small
from forecourt.schemas import ID, Table
from forecourt.sources.releases import OUTPUT_GLOB, ReleaseStore
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import read_folders

# Folders are named <table>.<level>. Batches write level 0, and compaction writes the next level up.
# A folder supersedes all lower-level folders directly before it; a full snapshot supersedes all.
_FULL_SNAPSHOT_LEVEL = 99

# Parquet data skipping works at page granularity.
_PAGE_ROWS = 2000


@dataclass(frozen=True, eq=False)
class StreamTable(Table):
    """A merge-on-read table that micro-batches append to.

    `merge` reduces appended rows to their current state and only combines rows with the same `key`.
    It must also be valid on any subset of the history. `place` is the optional cluster key.
    """

    key: Sequence[str] = field(default=(), repr=False)
    merge: Callable[[DataFrame], DataFrame] = field(default=lambda df: df, repr=False)
    place: str = field(default="0L", repr=False)

    def open(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of this table, including the cluster key column."""
        return read_folders(
            spark, folders, Table(self.name, {**self.types, CLUSTER_KEY_COLUMN: ID})
        )


def _compaction_level(folder: str) -> int:
    return int(splitext(folder)[1][1:])


class StreamStore:
    """The tables and checkpoint of a single stream, stored under `location`.

    Each batch writes only its own changes, which are merged on read. Once a level has more than
    `compact_after` folders, they are compacted into one at the next level, which keeps write
    amplification logarithmic.
    """

    def __init__(
        self, spark: SparkSession, location: str, compact_after: int = 16
    ) -> None:
        self.spark = spark
        self.releases = ReleaseStore(spark, location)
        self.compact_after = compact_after

    def _all_folders(self) -> dict[str, list[str]]:
        active_folders: dict[str, list[str]] = defaultdict(list)
        for folder in self.releases.outputs(OUTPUT_GLOB):
            table_folders = active_folders[splitext(basename(folder))[0]]
            level = _compaction_level(folder)
            while table_folders and (
                level == _FULL_SNAPSHOT_LEVEL
                or _compaction_level(table_folders[-1]) < level
            ):
                table_folders.pop()
            table_folders.append(folder)
        return active_folders

    def folders(self, table_name: str) -> list[str]:
        """Return a table's active folders, oldest and largest first."""
        return self._all_folders()[table_name]

    def superseded_folders(self) -> list[str]:
        """Return the folders that no table references any more, for the caller to clean up."""
        return self.releases.unused(list(chain(*self._all_folders().values())))

    def read(self, table: StreamTable) -> DataFrame:
        """Read the table as of the last committed batch. Only changed keys need to be merged."""
        folders = self.folders(table.name)
        base_df = table.conform(table.open(self.spark, folders[:1]))
        changes_df = table.conform(table.open(self.spark, folders[1:]))
        if len(folders) < 2 or not table.key:
            return base_df.union(changes_df)
        if is_small(base_df):
            return table.conform(table.merge(base_df.union(changes_df)))
        affected_df, unchanged_df = split_by_bloom_filter(
            base_df, changes_df, table.key
        )
        return unchanged_df.union(
            table.conform(table.merge(affected_df.union(changes_df)))
        )

    def apply(self, job: StreamJob, messages: DataFrame, batch_id: int) -> None:
        """Run `job` on one micro-batch and commit all of its writes under `batch_id`.

        Spark replays the last batch after a restart. If it was already committed, it is skipped;
        otherwise, no output from the first attempt is visible.
        """
        last_batch_id = self.releases.last_number()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.releases.root} is at batch {last_batch_id}, ahead of its checkpoint"
            )
        if batch_id > last_batch_id:
            with scratch_scope(self.spark), self.releases.new(batch_id) as release:
                job(messages, BatchContext(self, release, self._all_folders()))

    def start(
        self, job: StreamJob, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume `job`, triggering every `interval`, or with availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            messages.writeStream.foreachBatch(
                lambda df, batch_id: self.apply(job, df, batch_id)
            )
            .option("checkpointLocation", f"{self.releases.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class BatchContext:
    """A job's view of the store, for reading committed data and writing this batch's changes."""

    store: StreamStore
    release: str
    folders: Mapping[str, list[str]]

    def earlier_rows(
        self, table: StreamTable, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged rows that previous batches wrote to the table.

        If `keys_df` is given, skip the parts of each file that contain none of its cluster keys.
        """
        df = table.open(self.store.spark, self.folders[table.name])
        return (
            df.drop(CLUSTER_KEY_COLUMN)
            if keys_df is None
            else prune_by_cluster_key(df, keys_df, table.place)
        )

    def add(self, table: StreamTable, df: DataFrame) -> DataFrame:
        """Append `df`, whose own rows must already be merged, and return the rows as written."""
        sorted_df = with_cluster_key(
            table.conform(df), table.place
        ).sortWithinPartitions(CLUSTER_KEY_COLUMN)
        folders_to_compact = [self._write(table, sorted_df, 0)]
        level, existing_folders = 0, self.folders[table.name]
        while (
            len(
                level_folders := [
                    f for f in existing_folders if _compaction_level(f) == level
                ]
            )
            >= self.store.compact_after
        ):
            folders_to_compact, level = folders_to_compact + level_folders, level + 1
        if level:
            compacted_df = table.merge(
                table.conform(table.open(self.store.spark, folders_to_compact))
            )
            self._write(
                table, cluster_rows(table.conform(compacted_df), table.place), level
            )
        return table.conform(table.open(self.store.spark, folders_to_compact[:1]))

    def replace(self, table: StreamTable, df: DataFrame) -> None:
        """Overwrite the table with `df` as a full snapshot."""
        self._write(
            table,
            with_cluster_key(table.conform(df), table.place),
            _FULL_SNAPSHOT_LEVEL,
        )

    def _write(self, table: StreamTable, df: DataFrame, level: int) -> str:
        folder = f"{self.release}/{table.name}.{level:02d}"
        df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(folder)
        return folder


# Processes one micro-batch of messages and writes the results.
StreamJob = Callable[[DataFrame, BatchContext], None]
