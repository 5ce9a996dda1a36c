"""Scratch directories on shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenura.storage.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediates: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("intermediates")


@cache
def _process_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tenura-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return Path(_process_folder().name).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tenura-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates lineage, avoids recomputation across branches of a plan, and gives the optimizer
    accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    _intermediates.get([]).append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the directories `materialize` created in this context. Write or collect all results first."""
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _intermediates.set(scratch_dirs)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for spark, path in scratch_dirs:
            FileSystem(spark, path).remove_folder(path)
