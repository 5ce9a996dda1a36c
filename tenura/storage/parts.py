"""Immutable Parquet directories (parts) and the commit log underlying all tables.

Spark's overwrite mode deletes old files before the new ones exist, and its append mode duplicates a retried
batch. Here each write goes to a new directory that becomes visible only once a numbered commit file references
it. Failed writes stay invisible, nothing is overwritten or deleted, and readers never list historical files.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenura.storage.files import FileSystem

# Write-audit-publish hook: validates written rows before they become visible and raises to abort the commit.
Audit = Callable[[DataFrame], None]


class Commit(NamedTuple):
    """Table state after a write. The last entry in `parts` is the part added by that write."""

    batch: int
    parts: Sequence[str]
    schema: dict


class PartFolder:
    """Manages the parts and commit log under a path on any Spark-supported file system. Single writer only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.absolute(path)
        self._commits_seen = 0

    def commit_count(self) -> int:
        """Count commits by exponential search from the cached count, to avoid listing a growing commit log."""
        step = 1
        while step:
            found = self.files.exists(self._commit_file(self._commits_seen + step - 1))
            self._commits_seen += step * found
            step = step * 2 if found else step // 2
        return self._commits_seen

    def commits(self) -> Iterator[Commit]:
        """Lazily yield commits, newest first."""
        for version in reversed(range(self.commit_count())):
            yield Commit(**json.loads(self.files.read(self._commit_file(version))))

    def latest(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, optionally restricted to batch IDs less than `before`."""
        return next(
            (
                commit
                for commit in self.commits()
                if before is None or commit.batch < before
            ),
            None,
        )

    def store(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write a new part without committing it, and return its name."""
        part = f"part_{self.commit_count()}_{uuid.uuid4().hex[:8]}"
        rows.write.parquet(
            f"{self.path}/{part}", partitionBy=partition_by, compression="zstd"
        )
        return part

    def write(
        self,
        rows: DataFrame,
        batch: int,
        keep: Sequence[str] = (),
        partition_by: str | None = None,
        audit: Audit | None = None,
    ) -> Commit:
        """Write a new part, audit it, and commit it together with the existing parts in `keep`."""
        commit = Commit(
            batch, [*keep, self.store(rows, partition_by)], rows.schema.jsonValue()
        )
        if audit:
            audit(self.read(commit, commit.parts[-1:]))
        self.files.create_whole(
            self._commit_file(self.commit_count()), json.dumps(commit._asdict())
        )
        return commit

    def read(
        self, commit: Commit, parts: Sequence[str] | None = None, **options: str
    ) -> DataFrame:
        """Read the given parts in a single scan, defaulting to all parts in the commit."""
        reader = self.spark.read.schema(StructType.fromJson(commit.schema)).options(
            **options
        )
        return reader.parquet(
            *(
                f"{self.path}/{part}"
                for part in (commit.parts if parts is None else parts)
            )
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"


def obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """List the parts of all tables under `root` that are not needed by new readers or a replay of the last batch.

    A retention job can delete them once in-flight queries have finished.
    """
    folder = PartFolder(spark, root)
    names = sorted(folder.files.folders_in(root))
    commit_count = folder.commit_count()
    last_commit = folder.latest()
    if not last_commit:
        return [
            path
            for name in names
            for path in obsolete_folders(spark, f"{folder.path}/{name}")
        ]
    retained_parts = set()
    for commit in folder.commits():
        retained_parts.update(commit.parts)
        if commit.batch != last_commit.batch:
            break
    candidate_parts = (
        name
        for name in names
        if name.startswith("part_") and int(name.split("_")[1]) < commit_count
    )
    return [
        f"{folder.path}/{name}"
        for name in candidate_parts
        if name not in retained_parts
    ]
