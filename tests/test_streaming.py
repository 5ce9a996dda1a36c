"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import shutil
from datetime import timedelta

import pytest

from tenura.plans.inputs import read_customers
from tenura.project.jobs import STREAM_JOBS
from tenura.sources.parquet import stream_table
from tenura.sources.schemas import CHANGE_FEED, SUBSCRIBERS
from tenura.specs import load_spec
from tenura.storage.tables import MAX_PARTS
from tenura.streaming.churn_events import ChurnEvents
from tenura.streaming.early_churn import EarlyChurn
from tenura.streaming.sessions import EditSessions
from tests.builders import (
    START,
    edge_case_tables,
    change,
    make_dataframe,
    append_parquet_file,
)
from tests.compare import assert_same_rows, input_folders, run_sql, values
from tests.faults import recorded_writes, stopped_at

# The table that each job writes last in a batch.
LAST_WRITTEN_TABLES = {
    "customer_upsert": "customers",
    "churn_events": "spells",
    "revenue_summary": "summary",
    "daily_feed_health": "days",
    "risk_alerts": "alerts",
    "edit_sessions": "sessions",
    "early_churn": "clock",
    "csv_ingest": "ledger",
}
MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_out_of_order_stream_with_restarts_matches_batch_result(spark, tmp_path, name):
    tables = edge_case_tables(seed=11)
    data_dir = str(tmp_path / "data")
    source = STREAM_JOBS[name].source
    append_parquet_file(data_dir, SUBSCRIBERS, tables["subscribers"])
    rows_by_file = [tables[source.name][start::4] for start in range(4)]

    def run_job(fail_after_batch=None):
        job = STREAM_JOBS[name](spark, str(tmp_path / "job"))
        job.chunk_rows, original_process = 10, job.process

        def process_with_injected_failure(batch_df, batch_id):
            original_process(batch_df, batch_id)
            assert batch_id != fail_after_batch, "died before saving its progress"

        job.process = process_with_injected_failure
        if hasattr(job, "start_from"):
            job.start_from(read_customers(spark, data_dir))
        return job.catch_up(stream_table(spark, data_dir, source, files_per_batch=1))

    for rows in rows_by_file[:3]:
        append_parquet_file(data_dir, source, rows)
    with stopped_at(LAST_WRITTEN_TABLES[name], after=1):
        run_job()
    with pytest.raises(Exception, match="died before saving its progress"):
        run_job(fail_after_batch=2)
    append_parquet_file(data_dir, source, rows_by_file[3])
    assert_same_rows(run_job(), run_sql(data_dir, load_spec(f"stream_{name}")))


def test_start_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path):
    EditSessions(spark, f"{tmp_path}/job").catch_up(
        stream_table(spark, awkward_dir, CHANGE_FEED)
    )
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(RuntimeError, match="saved progress"):
        EditSessions(spark, f"{tmp_path}/restored").start(
            stream_table(spark, awkward_dir, CHANGE_FEED)
        )


def collect_results_per_batch(job, batches, *columns):
    """Process the batches in order and return the job's result after each one."""
    results = []
    for batch_id, changes in enumerate(batches):
        job.process(
            job.prepare(make_dataframe(job.spark, CHANGE_FEED, changes)), batch_id
        )
        results.append(values(job.read(), *columns))
    return results


def test_late_changes_backdate_split_and_close_churn_events(spark, empty_dir, tmp_path):
    job = ChurnEvents(spark, str(tmp_path))
    job.start_from(read_customers(spark, empty_dir))
    batches = [
        [change(1, 10, churn="Yes"), change(2, 30, churn="Yes")],
        [change(3, 5, churn="Yes")],
        [change(4, 20)],
    ]
    assert collect_results_per_batch(job, batches, "change_id", "won_back_at") == [
        [(1, None)],
        [(3, None)],
        [(2, None), (3, START + timedelta(minutes=20))],
    ]


def test_late_change_merges_sessions_and_duplicate_is_ignored(spark, tmp_path):
    batches = [
        [change(1, 0), change(2, 60), change(3, 90), change(4, 121)],
        [change(5, 30), change(2, 60)],
    ]
    columns = ("first_change_id", "last_change_id", "n_changes")
    assert collect_results_per_batch(
        EditSessions(spark, str(tmp_path)), batches, *columns
    ) == [[(2, 3, 2)], [(1, 3, 4)]]


def test_early_churn_handles_late_signups_and_closes_expired_windows(spark, tmp_path):
    batches = [
        [change(1, 90 * MINUTES_PER_DAY, "A", churn="Yes")],
        [change(2, 0, "A", "insert"), change(3, 1, "B", "insert")],
        [change(4, 90 * MINUTES_PER_DAY + 1, None)],
    ]
    assert collect_results_per_batch(
        EarlyChurn(spark, str(tmp_path)), batches, "customer_id", "outcome"
    ) == [
        [],
        [("A", "churned"), ("B", "open")],
        [("A", "churned"), ("B", "stayed")],
    ]


def test_input_folder_count_per_batch_stays_bounded(spark, tmp_path):
    job = EditSessions(spark, str(tmp_path))
    num_batches = 40
    with recorded_writes() as written_dfs:
        for batch_id in range(num_batches):
            changes = [
                change(batch_id, 20 * batch_id),
                change(batch_id // 2, 20 * (batch_id // 2)),
            ]
            job.process(
                job.prepare(make_dataframe(spark, CHANGE_FEED, changes)), batch_id
            )
    for table in ("changes", "sessions"):
        assert (
            max(
                sum(f"/{table}/" in folder for folder in input_folders(df))
                for df in written_dfs
            )
            <= MAX_PARTS
        )
    assert values(job.read(), "first_change_id", "last_change_id", "n_changes") == [
        (0, num_batches - 1, num_batches)
    ]
