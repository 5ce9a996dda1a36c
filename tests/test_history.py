"""Check that incremental jobs match a full rebuild regardless of batching, arrival order or interruptions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tenura.history.erasure import PURGED_LAYER, publish_purged_copies
from tenura.history.live_dimension import LiveDimension
from tenura.history.live_segments import LiveSegmentReport
from tenura.history.monthly import MonthlyDimension
from tenura.history.plan_periods import build_plan_periods, get_plans_as_of
from tenura.history.versions import CustomerHistory
from tenura.plans.customers import DIMENSION_COLUMNS
from tenura.plans.inputs import read_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import CHANGE_FEED, MONTHLY_EXTRACTS
from tenura.specs import load_spec
from tenura.storage.tables import AppendTable
from tenura.storage.warehouse import Model
from tests.builders import (
    START,
    account,
    change,
    extract_row,
    make_dataframe,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    input_folders,
    count_shuffled_rows,
    run_sql,
    values,
)
from tests.faults import recorded_writes, stopped_at

MINUTES_PER_DAY = 24 * 60


def month(number):
    return date(2025, number, 1)


def test_change_batches_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, CHANGE_FEED)
    quarantine = AppendTable(spark, f"{tmp_path}/without_id")
    newer_changes = changes.filter("changed_at > '2025-09-01'")
    older_changes = changes.filter("changed_at <= '2025-09-01'")
    dimension = LiveDimension(spark, f"{tmp_path}/customers", without_id=quarantine)
    dimension.start_from(read_customers(spark, awkward_dir))
    dimension.apply(newer_changes, batch=5)
    with stopped_at("customers"):
        dimension.apply(older_changes, batch=2)
    dimension.apply(older_changes, batch=2)
    dimension.apply(newer_changes, batch=1)
    dimension.apply(older_changes, batch=9)
    assert_same_rows(quarantine.read(), changes.filter("customerid IS NULL").distinct())
    merged = dimension.customers().selectExpr(
        *DIMENSION_COLUMNS, "change_id AS last_change_id"
    )
    assert_same_rows(merged, run_sql(awkward_dir, load_spec("merge_changes_into_dim")))


def test_late_update_does_not_restore_deleted_customer_after_compaction(
    spark, tmp_path
):
    dimension = LiveDimension(spark, str(tmp_path), ["has_churned"])
    dimension.table.max_parts = 2
    for event in (change(1, 0), change(2, 10, op="delete"), change(3, 5)):
        dimension.apply(make_dataframe(spark, CHANGE_FEED, [event]))
    assert (
        len(input_folders(dimension.customers())) == 2
        and dimension.customers().isEmpty()
    )


def test_merges_batch_without_reading_stored_customers(spark, awkward_dir, tmp_path):
    dimension = LiveDimension(spark, str(tmp_path), ["has_churned"])
    dimension.start_from(read_customers(spark, awkward_dir))
    with recorded_writes() as writes:
        for n in range(2):
            dimension.apply(make_dataframe(spark, CHANGE_FEED, [change(n, n)]))
    assert [input_folders(df) for df in writes] == [set(), set()]


@pytest.mark.parametrize("table", ["totals", "customers"])
def test_interrupted_catch_up_preserves_committed_months_and_resumes(
    spark, awkward_dir, tmp_path, table
):
    changes = read_table(spark, awkward_dir, CHANGE_FEED)
    report = LiveSegmentReport(spark, str(tmp_path))
    report.start_from(read_customers(spark, awkward_dir))
    with stopped_at(table, after=3):
        report.catch_up(changes)
    rebuild_sql = load_spec("refresh_segments_from_changes")
    resumed = LiveSegmentReport(spark, str(tmp_path))
    assert_same_rows(
        resumed.read(),
        run_sql(awkward_dir, f"FROM ({rebuild_sql}) WHERE batch_month < '{month(9)}'"),
    )
    assert resumed.catch_up(changes)[0] >= month(8)
    assert_same_rows(resumed.read(), run_sql(awkward_dir, rebuild_sql))


def test_segment_report_handles_mid_month_batch_boundaries(spark, sample_dir, tmp_path):
    changes = read_table(spark, sample_dir, CHANGE_FEED)
    report = LiveSegmentReport(spark, str(tmp_path))
    report.start_from(read_customers(spark, sample_dir))
    before_mid_sep, before_mid_oct = (
        F.col("captured_at") < datetime(2025, number, 15, tzinfo=UTC)
        for number in (9, 10)
    )
    for batch_filter in (before_mid_sep, before_mid_oct, ~before_mid_oct):
        report.catch_up(changes.filter(batch_filter))
    assert_same_rows(
        report.read(), run_sql(sample_dir, load_spec("refresh_segments_from_changes"))
    )


def test_shuffles_account_columns_only_for_duplicate_changes(spark, tmp_path):
    feed = [change(n, n, f"C{n % 40}") for n in range(100)]
    write_tables(tmp_path, subscriber_changes=[*feed, feed[-1]])
    with recorded_writes() as writes:
        LiveDimension(spark, f"{tmp_path}/customers").apply(
            read_table(spark, tmp_path, CHANGE_FEED)
        )
    assert values(writes[0], "change_id") == [(n,) for n in range(60, 100)]
    assert count_shuffled_rows(writes[0], "paymentmethod") == 1


def test_high_volume_month_does_not_read_superseded_versions(spark, tmp_path):
    feed = [
        change(n, n // 2 * 31 * MINUTES_PER_DAY, "AB"[n % 2], tenure=10 * n)
        for n in range(8)
    ]
    write_tables(
        tmp_path, subscribers=[account(name) for name in "ABC"], subscriber_changes=feed
    )
    report = LiveSegmentReport(spark, f"{tmp_path}/report")
    report.start_from(read_customers(spark, tmp_path))
    with recorded_writes() as writes:
        report.catch_up(read_table(spark, tmp_path, CHANGE_FEED))
    stored_versions = LiveDimension(
        spark, f"{tmp_path}/report/customers"
    ).table.read_all_versions()
    assert values(stored_versions, "customer_id", "change_id") == [
        ("A", 6),
        ("B", 7),
        ("C", None),
    ]
    assert (
        max(
            sum("/customers/" in folder for folder in input_folders(df))
            for df in writes
        )
        == 1
    )
    assert_same_rows(
        report.read(), run_sql(tmp_path, load_spec("refresh_segments_from_changes"))
    )


def test_handles_alternating_large_and_small_batches_within_month(spark, tmp_path):
    accounts = [
        account(name, tenure=n) for n, name in enumerate([*"AABBCCDDEFGH", None, None])
    ]
    batches = [
        [change(1, 10, "A", churn="Yes")],
        [
            change(2, 5, "A"),
            change(3, 20, "B", "delete"),
            *(change(n, 20, "E", tenure=n) for n in range(4, 9)),
        ],
        [change(9, 15, "B"), change(10, 30, "C", contract="Two year")],
        [
            change(11, 31 * MINUTES_PER_DAY, "A", tenure=60),
            change(12, 31 * MINUTES_PER_DAY, "B"),
            change(13, 31 * MINUTES_PER_DAY, None),
        ],
    ]
    write_tables(
        tmp_path,
        subscribers=accounts,
        subscriber_changes=[row for batch in batches for row in batch],
    )
    report = LiveSegmentReport(spark, f"{tmp_path}/report")
    report.start_from(read_customers(spark, tmp_path))
    for batch in batches:
        report.catch_up(make_dataframe(spark, CHANGE_FEED, batch))
    assert_same_rows(
        report.read(), run_sql(tmp_path, load_spec("refresh_segments_from_changes"))
    )


def test_backfill_builds_only_incomplete_and_corrected_months(spark, tmp_path):
    dimension = MonthlyDimension(spark, str(tmp_path))
    rows = [
        extract_row(1, 1),
        extract_row(2, 2),
        extract_row(3, 3),
        extract_row(4, 2, customerid=None),
    ]
    with stopped_at("customers", after=1):
        dimension.backfill(
            make_dataframe(spark, MONTHLY_EXTRACTS, rows), months_per_step=1
        )
    assert dimension.backfill(make_dataframe(spark, MONTHLY_EXTRACTS, rows)) == [
        month(2),
        month(3),
    ]
    original_files = set(dimension.customers.read().inputFiles())

    rows.append(extract_row(0, 2, days_late=40, tenure=21))
    assert dimension.backfill(make_dataframe(spark, MONTHLY_EXTRACTS, rows)) == [
        month(2)
    ]
    assert dimension.backfill(make_dataframe(spark, MONTHLY_EXTRACTS, rows)) == []
    assert all(
        "2025-02" in path
        for path in original_files ^ set(dimension.customers.read().inputFiles())
    )
    assert values(
        dimension.customers.read(), "row_id", "tenure_months", "n_records"
    ) == [
        (0, 21, 2),
        (1, 20, 1),
        (3, 20, 1),
    ]
    assert values(dimension.without_id.read(), "row_id") == [(4,)]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_incremental_history_merge_matches_full_rebuild(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    extracts = read_table(spark, data_dir, MONTHLY_EXTRACTS)
    history = CustomerHistory(spark, str(tmp_path))
    for months in ([], [1], [2], [2], [3], [4, 5], [6]):
        history.merge(extracts.filter(F.month("snapshot_month").isin(months)))
    assert_same_rows(
        history.read(), run_sql(data_dir, load_spec("customer_history_snapshots"))
    )


@pytest.mark.parametrize(
    ("tables", "arrivals"),
    [
        (
            "sample_dir",
            [
                "loaded_at < '2025-04-05'",
                "loaded_at < '2025-06-10'",
                "loaded_at >= '2025-06-10'",
            ],
        ),
        ("awkward_dir", ["row_id % 3 = 2", "row_id % 3 = 0", "row_id % 3 = 1"]),
    ],
)
def test_late_arriving_rows_correct_history(spark, request, tables, arrivals, tmp_path):
    data_dir = request.getfixturevalue(tables)
    extracts = read_table(spark, data_dir, MONTHLY_EXTRACTS)
    history = CustomerHistory(spark, str(tmp_path))
    for batch_filter in arrivals:
        history.merge(extracts.filter(batch_filter))
    assert_same_rows(
        history.read(), run_sql(data_dir, load_spec("customer_history_snapshots"))
    )


def test_chunking_hot_keys_does_not_change_plan_periods(spark, awkward_dir):
    periods = build_plan_periods(
        read_table(spark, awkward_dir, CHANGE_FEED), chunk_rows=10
    )
    assert_same_rows(
        periods, run_sql(awkward_dir, load_spec("plan_history_from_changes"))
    )


def test_point_in_time_lookups(spark):
    feed = [
        change(1, 0),
        change(2, 10, contract="Two year"),
        change(3, 20, op="delete"),
        change(4, 30),
    ]
    periods = build_plan_periods(make_dataframe(spark, CHANGE_FEED, feed))
    actual = [
        values(
            get_plans_as_of(periods, F.lit(START + timedelta(minutes=offset))),
            "change_id",
        )
        for offset in (9, 10, 20, 99)
    ]
    assert actual == [[(1,)], [(2,)], [], [(4,)]]


def test_erasure_retains_null_ids_and_reactivated_customers(spark, warehouse):
    purged_rows = [
        change(1, 0, "gone"),
        change(2, 5, "gone", "delete"),
        change(9, 1, "gone"),
    ]
    retained_rows = [
        change(3, 0, "back", "delete"),
        change(4, 0, "back"),
        change(5, 0, None, "delete"),
        change(6, 0, "GONE"),
    ]
    feed = make_dataframe(spark, CHANGE_FEED, purged_rows + retained_rows)
    assert values(publish_purged_copies(warehouse, {"feed": feed}, feed)) == [
        ("feed", 7, 3, 4, 1)
    ]
    assert_same_rows(
        warehouse.read(Model("feed", PURGED_LAYER)),
        make_dataframe(spark, CHANGE_FEED, retained_rows),
    )
