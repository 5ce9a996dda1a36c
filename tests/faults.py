"""Helpers for injecting write failures to simulate cluster loss, and for recording a job's writes."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tenura.storage.parts import PartFolder


@contextmanager
def stopped_at(table: str, after: int = 0):
    """Inject a failure between writing and committing the table's files, and expect the enclosed job to raise it.

    The first `after` writes to that table succeed.
    """
    original_write, attempts = PartFolder.write, []

    def failing_audit(_df):
        raise RuntimeError("stopped for the test")

    def faulty_write(folder, rows, *args, **kwargs):
        if folder.path.endswith(f"/{table}"):
            attempts.append(folder.path)
            if len(attempts) > after:
                kwargs["audit"] = failing_audit
        return original_write(folder, rows, *args, **kwargs)

    with patch.object(PartFolder, "write", faulty_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def recorded_writes():
    """Yield a list that records the DataFrame passed to each table write."""
    original_write, written_dfs = PartFolder.write, []

    def recording_write(folder, rows, *args, **kwargs):
        written_dfs.append(rows)
        return original_write(folder, rows, *args, **kwargs)

    with patch.object(PartFolder, "write", recording_write):
        yield written_dfs
