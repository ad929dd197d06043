"""A Parquet table with one row per key and upsert support."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.frames import union_all
from orderlake.operators.merge import deduplicate_by_key, merge_rows, signed_changes
from orderlake.operators.tuning import (
    estimated_bytes,
    session_settings,
    limit_task_size,
    repartition_small_input,
)
from orderlake.settings import PART_BYTES, TASK_BYTES
from orderlake.sources.batches import Batch, BatchStore, conform_to_schema, empty_frame
from orderlake.sources.filesystem import Folder

# Compaction is worthwhile once the changes reach this fraction of the snapshot's size.
_SNAPSHOT_SHARE = 0.1

# Every version is retained until it expires, so favor compression ratio over codec speed.
_COMPRESSION = {"compression": "zstd"}

_COMPACTION_FOLDER_THRESHOLD = 16
_MAX_PARTS = 65_536
_PART_COLUMNS = ("parts", "part")

# Up to this many partitions, every task writes one file per partition. Above that the files would
# be too small, so rows are shuffled by partition first.
_PARTS_WITHOUT_SHUFFLE = 32

# Approximate file limit per partition. Each snapshot that reuses the partitioning adds more files.
_FILES_PER_PART = 64


class _Folders(NamedTuple):
    """A point-in-time listing of a table's snapshots and change batches, oldest first."""

    snapshots: list[Batch]
    changes: list[Batch]

    @property
    def version(self) -> int:
        return max((batch.number for batch in self.snapshots + self.changes), default=0)

    def current(self) -> "_Folders":
        """Return the latest snapshot and any later change batches not superseded by compaction."""
        base_version = max((s.number for s in self.snapshots), default=0)
        changes = []
        for batch in reversed(self.changes):
            if base_version < batch.number and (
                not changes or batch.number < changes[0].first
            ):
                changes.insert(0, batch)
        return _Folders(self.snapshots[-1:], changes)


class KeyedTable:
    """A single-writer, merge-on-read table made of a snapshot and subsequent change batches.

    Plain Parquet cannot be updated in place, and rewriting a large table on every load would cost
    far more than the load itself. Each upsert therefore writes only its own rows, as an atomic
    batch whose number becomes the new table version. All state is persisted, so the table can be
    reopened from its path alone.

    For duplicate keys, the row with the greatest ``precedence`` values is kept regardless of write
    order. This makes upserts idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        precedence: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self._key = key
        self._precedence = precedence
        self._snapshots = BatchStore(
            spark, f"{path}/snapshots", schema, options=_COMPRESSION
        )
        self._changes = BatchStore(
            spark, f"{path}/changes", schema, options=_COMPRESSION
        )

    @property
    def version(self) -> int:
        """The version of the latest upsert, or 0 for a newly created table."""
        return self._list().version

    def exists(self) -> bool:
        return bool(self._snapshots.finished())

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeding it with ``initial_df``.

        Missing columns are filled with nulls. A null or duplicate key raises ``ValueError``.
        """
        if self.exists():
            return
        snapshot_df = empty_frame(self.spark, self._snapshots.schema)
        if initial_df is not None:
            counts_df = initial_df.groupBy(self._key).count()
            with limit_task_size(initial_df):
                invalid_keys = counts_df.filter(
                    F.isnull(self._key) | (F.col("count") > 1)
                ).take(1)
            for key, count in invalid_keys:
                raise ValueError(f"The {self._key} of {count} opening rows is {key!r}.")
            snapshot_df = union_all([snapshot_df, repartition_small_input(initial_df)])
        self._add_snapshot(snapshot_df, 0)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table version. Later upserts do not affect the returned DataFrame.

        If ``near`` is given, the snapshot is pruned to the partitions containing its keys, so rows
        with other keys may be missing.
        """
        snapshots, changes = self._list().current()
        return self._merged(self._snapshot_rows(snapshots, near), changes)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Atomically insert or replace rows by key, creating the table if it does not exist.

        ``version`` defaults to the next version. To limit the number of folders readers must scan,
        an upsert periodically compacts the preceding small batches into its own.
        """
        key = F.coalesce(self._key, F.raise_error(f"A row has no {self._key}."))
        valid_df = conform_to_schema(updates_df, self._changes.schema).withColumn(
            self._key, key
        )
        folders = self._list().current()
        if not folders.snapshots:
            self._add_snapshot(
                deduplicate_by_key(valid_df, [self._key], self._precedence),
                version or 0,
            )
            return
        to_compact = _select_batches_to_compact(folders.changes)
        batch_df = (
            valid_df.unionByName(self._changes.load(to_compact))
            if to_compact
            else valid_df
        )
        with limit_task_size(batch_df):
            self._changes.add(
                deduplicate_by_key(batch_df, [self._key], self._precedence),
                version or folders.version + 1,
                first=to_compact[0].first if to_compact else None,
            )
        if to_compact:
            self.compact_if_worthwhile()

    def compact(self) -> None:
        """Write the merged table as a new snapshot, with one row per key."""
        self.compact_if_worthwhile(share=0)

    def compact_if_worthwhile(self, share: float = _SNAPSHOT_SHARE) -> None:
        """Write a new snapshot if the changes are at least ``share`` times the current one's size.

        Unchanged rows stay in their partitions, so they need no shuffle regardless of volume. The
        table is repartitioned only once it has doubled in size or accumulated too many files.
        """
        snapshots, changes = self._list().current()
        if not changes:
            return
        base_df = self._snapshot_rows(snapshots)
        base_bytes, change_bytes = map(
            estimated_bytes, (base_df, self._changes.load(changes))
        )
        if change_bytes < share * base_bytes:
            return
        current = self._parts_of(snapshots[0])
        target = self._parts_for(base_bytes + change_bytes)
        in_place = (
            target < 2 * current
            and len(base_df.inputFiles()) <= _FILES_PER_PART * current
        )
        num_parts = current if in_place else target
        self._write_parts(
            self._merged(base_df, changes, num_parts),
            changes[-1].number,
            num_parts,
            in_place,
        )

    def written_since(self, version: int) -> DataFrame:
        """Return an unmerged superset of the current rows written after ``version``."""
        snapshots, changes = self._list().current()
        base_df = self._snapshot_rows(
            [batch for batch in snapshots if batch.number > version]
        )
        return base_df.unionByName(
            self._changes.load(c for c in changes if c.number > version)
        )

    def changes_between(self, version: int, end_version: int) -> DataFrame:
        """Return the ``signed_changes`` between two versions, reading only affected partitions."""
        folders = self._list()
        as_of_version = (
            [batch for batch in group if batch.number <= version] for group in folders
        )
        baseline = _Folders(*as_of_version).current()
        new_batches = [
            batch for batch in folders.changes if version < batch.number <= end_version
        ]
        if not baseline.snapshots or baseline.version + len(new_batches) != end_version:
            raise FileNotFoundError(
                f"Folders of {self.path} since version {version} have expired."
            )
        changes_df = self._changes.load(new_batches)
        base_df = self._snapshot_rows(baseline.snapshots, near=changes_df)
        before_df = base_df.unionByName(self._changes.load(baseline.changes))
        return signed_changes(before_df, changes_df, self._key, self._precedence)

    def superseded_folders(self) -> list[str]:
        """List folders the current version no longer needs, which a retention policy can expire."""
        folders = self._list()
        active_batches = {batch for group in folders.current() for batch in group}
        return [
            batch.path
            for group in folders
            for batch in group
            if batch not in active_batches
        ]

    def _list(self) -> _Folders:
        changes, snapshots = (
            list(b.finished().values()) for b in (self._changes, self._snapshots)
        )
        if changes and not snapshots:
            raise FileNotFoundError(
                f"{self.path} has changes, but no snapshot to apply them to."
            )
        return _Folders(snapshots, changes)

    def _merged(
        self, base_df: DataFrame, changes: list[Batch], num_parts: int = 1
    ) -> DataFrame:
        """Merge change batches into the snapshot rows.

        Keys are unique within a batch, so changes distribute evenly without pre-aggregation.
        """
        if not changes:
            return base_df
        changes_df = self._changes.load(changes)
        num_tasks = self._merge_tasks(changes_df, num_parts)
        return merge_rows(base_df, changes_df, self._key, self._precedence, num_tasks)

    def _merge_tasks(self, changes_df: DataFrame, num_parts: int) -> int | None:
        """Return a task count that lets each task sort its changes in memory.

        The count is a multiple of ``num_parts``, so all keys in a task belong to one partition.
        Returns ``None`` for a small merge, leaving the choice to Spark.
        """
        num_tasks = math.ceil(estimated_bytes(changes_df) / TASK_BYTES.get(self.spark))
        if max(num_tasks, num_parts) < 2:
            return None
        return num_parts * math.ceil(
            max(num_tasks, self.spark.sparkContext.defaultParallelism) / num_parts
        )

    def _add_snapshot(self, df: DataFrame, version: int) -> None:
        self._write_parts(
            df, version, self._parts_for(estimated_bytes(df)), in_place=False
        )

    def _write_parts(
        self, df: DataFrame, version: int, num_parts: int, in_place: bool
    ) -> None:
        """Write a snapshot, hash-partitioned by key if it is large (e.g. ``parts=64/part=17``).

        ``in_place`` skips the shuffle because each task already covers only a few partitions.
        """
        if num_parts < 2:
            self._snapshots.add(df, version)
            return
        partitioned_df = df.withColumns(
            {"parts": F.lit(num_parts), "part": self._part(num_parts)}
        )
        if num_parts > _PARTS_WITHOUT_SHUFFLE and not in_place:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        # Letting a task keep all its output files open avoids a sort by partition.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": _PARTS_WITHOUT_SHUFFLE + 1
        }
        with session_settings(df.sparkSession, writer_conf):
            self._snapshots.add(partitioned_df, version, partition_by=_PART_COLUMNS)

    def _snapshot_rows(
        self, snapshots: list[Batch], near: DataFrame | None = None
    ) -> DataFrame:
        df = self._snapshots.load(snapshots)
        if near is not None and "part" in df.columns:
            part_ids = (
                near.select(self._part(self._parts_of(snapshots[0])))
                .distinct()
                .collect()
            )
            df = df.filter(F.col("part").isin([part_id for (part_id,) in part_ids]))
        return df.drop(*_PART_COLUMNS)

    def _parts_of(self, snapshot: Batch) -> int:
        partition_dirs = Folder(self.spark, snapshot.path).find("parts=*")
        return int(partition_dirs[0].rpartition("=")[2]) if partition_dirs else 1

    def _parts_for(self, size_bytes: int) -> int:
        return max(min(size_bytes // PART_BYTES.get(self.spark), _MAX_PARTS), 1)

    def _part(self, num_parts: int) -> Column:
        return F.pmod(F.hash(self._key), F.lit(num_parts))


def _select_batches_to_compact(changes: list[Batch]) -> list[Batch]:
    """Select the recent change batches to compact once the folder count reaches the threshold.

    Scans newest first, stopping at a batch that covers more upserts than all newer ones combined,
    including the incoming upsert. A row is therefore only rewritten into a batch that covers at
    least twice as many upserts.
    """
    if len(changes) < _COMPACTION_FOLDER_THRESHOLD:
        return []
    to_compact = []
    for batch in reversed(changes):
        if batch.number - batch.first > changes[-1].number - batch.number:
            break
        to_compact.insert(0, batch)
    return to_compact
