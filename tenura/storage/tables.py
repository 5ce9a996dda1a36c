"""Parquet tables for four write modes: full overwrite, append, partition overwrite and upsert.

Each write has a batch ID and is atomic (see `parts`). Appending or merging the last batch again is idempotent,
which makes reruns and stream restarts safe. Out-of-order batch IDs are rejected where batch order matters.
"""

from collections.abc import Mapping, Sequence
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenura.operators.joins import filter_new_rows
from tenura.operators.ranking import top_per_group
from tenura.operators.relations import local_table, union_relations, drop_null_rows
from tenura.storage.parts import Audit, Commit, PartFolder

MAX_PARTS = 16


class StoredTable:
    """Base class for tables stored as committed batches under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = PartFolder(spark, path)

    def exists(self, before: int | None = None) -> bool:
        """Whether anything has been written; with `before`, by an earlier batch than that."""
        return bool(self._folder.latest(before))

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 0 for a new table."""
        last_commit = self._folder.latest()
        return last_commit.batch + 1 if last_commit else 0

    def _is_replay(self, batch: int) -> bool:
        last_commit = self._folder.latest()
        if last_commit and batch < last_commit.batch:
            raise ValueError(
                f"{self._folder.path} has batch {last_commit.batch} already, so batch {batch} is out of order."
            )
        return bool(last_commit) and batch == last_commit.batch

    def _commit(self, before: int | None = None) -> Commit:
        if commit := self._folder.latest(before):
            return commit
        raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")


class SnapshotTable(StoredTable):
    """A table that is fully overwritten on every write."""

    def replace(
        self, df: DataFrame, batch: int | None = None, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot. The last batch may be rewritten."""
        return self._folder.read(
            self._folder.write(
                df, self.next_batch() if batch is None else batch, audit=audit
            )
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._folder.read(self._commit(before))

    def location(self) -> str:
        """Return the plain Parquet directory containing the current snapshot."""
        return f"{self._folder.path}/{self._commit().parts[0]}"


class PartitionedTable(StoredTable):
    """A table with dynamic partition overwrite: a write replaces only the partitions present in its input."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace_partitions(self, df: DataFrame, batch: int | None = None) -> None:
        existing_parts = self._commit().parts if self.exists() else ()
        self._folder.write(
            df,
            self.next_batch() if batch is None else batch,
            existing_parts,
            self.column,
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self._scan(
            {
                name: part
                for part in self._commit().parts
                for name in self._partitions(part)
            }
        )

    def read_as_written(self, batch_by_partition: Mapping[object, int]) -> DataFrame:
        """Read each given partition as written by its specified batch, which may have had no rows for it."""
        part_by_batch = {
            commit.batch: commit.parts[-1] for commit in self._folder.commits()
        }
        part_by_partition = {
            f"{self.column}={value}": part_by_batch[batch]
            for value, batch in batch_by_partition.items()
        }
        return self._scan(
            {
                name: part
                for name, part in part_by_partition.items()
                if name in self._partitions(part)
            }
        )

    def _partitions(self, part: str) -> list[str]:
        return [
            name
            for name in self._folder.files.folders_in(f"{self._folder.path}/{part}")
            if "=" in name
        ]

    def _scan(self, part_by_partition: Mapping[str, str]) -> DataFrame:
        commit = self._commit()
        scans = [local_table(self.spark, [], StructType.fromJson(commit.schema))]
        for part in sorted(set(part_by_partition.values())):
            partition_dirs = [
                f"{part}/{name}"
                for name in part_by_partition
                if part_by_partition[name] == part
            ]
            scans.append(
                self._folder.read(
                    commit, partition_dirs, basePath=f"{self._folder.path}/{part}"
                )
            )
        return union_relations(scans)


class IncrementalTable(StoredTable):
    """A table that adds one part per batch and compacts older parts so readers open at most `max_parts`."""

    def __init__(self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS):
        super().__init__(spark, path)
        self.max_parts = max(max_parts, 2)

    def _add(self, df: DataFrame, batch: int) -> Commit:
        last_commit = self._folder.latest()
        parts = last_commit.parts if last_commit else []
        if len(parts) >= self.max_parts:
            # To limit write amplification, compact an older part only once later parts total at least half its size.
            sizes = [
                self._folder.files.size(f"{self._folder.path}/{part}") for part in parts
            ]
            start = next(
                (
                    i
                    for i in range(len(parts) - 2)
                    if sizes[i] <= 2 * sum(sizes[i + 1 :])
                ),
                len(parts) - 2,
            )
            parts = [
                *parts[:start],
                self._folder.store(self._combined(last_commit, parts[start:])),
            ]
        return self._folder.write(df, batch, parts)

    def _combined(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        return self._folder.read(commit, parts)


class AppendTable(IncrementalTable):
    """An append-only table."""

    def append(
        self, df: DataFrame, batch: int | None = None, once_per: str | None = None
    ) -> DataFrame:
        """Append rows, skipping those whose `once_per` sequence number already exists, and return the written batch."""
        batch = self.next_batch() if batch is None else batch
        if not self._is_replay(batch):
            self._add(
                (
                    filter_new_rows(df, self.read(), once_per)
                    if once_per and self.exists()
                    else df
                ),
                batch,
            )
        commit = self._commit()
        return self._folder.read(commit, commit.parts[-1:])

    def read(self, before: int | None = None) -> DataFrame:
        return self._folder.read(self._commit(before))


class UpsertTable(IncrementalTable):
    """A merge-on-read table that upserts and deletes rows by key. Each merge writes only its own changes.

    Reads return each key's row from the latest batch. With `order`, they return the row with the highest values in
    those columns instead, or the lowest if `earliest`; batches may then use any ID and be replayed freely.
    The first batch may contain duplicate or null keys with null order values, kept until a later batch has that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
        order: Sequence[str] = (),
        earliest: bool = False,
    ):
        super().__init__(spark, path, max_parts)
        self.keys, self.order = list(keys), order
        self._precedence = [
            (F.asc if earliest else F.desc)(column)
            for column in order or ("_batch", "_present")
        ]

    def merge(
        self,
        df: DataFrame,
        batch: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `withdrawn`, then upsert `df`, which must have at most one row per key."""
        batch = self.next_batch() if batch is None else batch
        if not self.order and self._is_replay(batch):
            return
        changes = df.withColumn("_present", F.lit(True))
        if withdrawn is not None:
            tombstones = withdrawn.select(*self.keys, F.lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes.withColumn("_batch", F.lit(batch).cast("bigint")), batch)

    def replace(self, df: DataFrame, batch: int) -> None:
        """Overwrite the table as if `df` were its first batch, discarding all superseded row versions."""
        self._folder.write(
            df.withColumns(
                {"_present": F.lit(True), "_batch": F.lit(batch).cast("bigint")}
            ),
            batch,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state just prior to batch `before` if given."""
        commit = self._commit(before)
        return self._visible(self._combined(commit, commit.parts))

    def read_all_versions(self, before: int | None = None) -> DataFrame:
        """Scan current rows and uncompacted older versions without merging. Use only where stale rows are harmless."""
        return self._visible(self._folder.read(self._commit(before)))

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows upserted by the given batch."""
        commits = dropwhile(
            lambda commit: commit.batch != batch, self._folder.commits()
        )
        parts = [
            commit.parts[-1]
            for commit in takewhile(lambda commit: commit.batch == batch, commits)
        ]
        return self._visible(self._combined(self._commit(), parts[::-1]))

    def _combined(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        """Merge parts, ranking only keys in the deltas so the usually much larger base part is just filtered."""
        base = self._folder.read(commit, parts[:1])
        if len(parts) == 1:
            return base
        candidates = deltas = self._folder.read(commit, parts[1:])
        if self.order:
            candidates = deltas.unionByName(
                drop_null_rows(base, self.order[0]).join(deltas, self.keys, "left_semi")
            )
        deduplicated = top_per_group(
            candidates, self.keys, self._precedence, 1, "_rank"
        ).drop("_rank")
        # Tombstones are needed only while an earlier part may still contain their keys.
        deduplicated = (
            deduplicated.filter("_present")
            if parts[0] == commit.parts[0]
            else deduplicated
        )
        return (
            base.join(deltas, self.keys, "left_anti")
            .selectExpr(*base.columns)
            .unionByName(deduplicated)
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter("_present").drop("_present", "_batch")
