"""Tests that data quality checks detect injected defects and that the quarantine and gate jobs handle them safely."""

from datetime import date

from tenura.operators.relations import local_table
from tenura.plans import build
from tenura.plans.inputs import read_enriched
from tenura.quality import queries, suites
from tenura.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    References,
    Unique,
)
from tenura.quality.evaluation import run_suite
from tenura.quality.gate import MonthlyGate
from tenura.quality.quarantine import build_from_valid_accounts
from tenura.sources.schemas import MONTHLY_EXTRACTS, SUBSCRIBERS
from tests.builders import account, extract_row, make_dataframe
from tests.compare import values
from tests.faults import stopped_at

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_each_check_type_reports_expected_failure_count(spark):
    child_rows = [
        ("a", 0),
        ("a", 10),
        ("a", 11),
        ("b", 11),
        ("b", -1),
        ("", None),
        (None, 5),
        (None, 5),
    ]
    relations = {
        "child": local_table(spark, child_rows, "key string, amount int"),
        "parent": local_table(spark, [("a",), ("a",), (None,)], "name string"),
    }
    foreign_key_check = References("key", "parent", "name")
    checks = [
        Unique("key"),
        NotNull("key"),
        AcceptedValues("key", ["a", None]),
        AcceptedRange("amount", 0, 10),
    ]
    results_df = run_suite(
        {"child": [*checks, foreign_key_check, Unique("amount", scope="key = 'a'")]},
        relations,
    )
    assert values(results_df, "column_name", "check_name", "failures", "passed") == [
        ("amount", "accepted_range", 3, False),
        ("amount", "unique", 0, True),
        ("key", "accepted_values", 2, False),
        ("key", "not_null", 2, False),
        ("key", "relationships", 3, False),
        ("key", "unique", 2, False),
    ]
    assert values(foreign_key_check.failing_rows(relations["child"], relations)) == [
        ("", None),
        ("b", -1),
        ("b", 11),
    ]


def test_scoped_check_failing_rows_match_failure_counts(spark, awkward_dir):
    customers_df = read_enriched(spark, awkward_dir)
    failure_counts = {
        name: check.failing_rows(customers_df).count()
        for name, check in suites.SCOPED_CHECKS.items()
    }
    assert failure_counts == dict(
        values(queries.check_scoped(spark, awkward_dir), "check_name", "failures")
    )
    assert all(failure_counts.values())


def test_quarantine_lists_all_failed_checks_and_marts_receive_valid_rows(
    spark, warehouse
):
    accounts = [
        account("sound", churn="Yes"),
        *[account("twice")] * 2,
        account("money", totalcharges="$12", monthlycharges=1e12),
        account(None, gender="?"),
    ]
    rejected_df = build_from_valid_accounts(
        warehouse, make_dataframe(spark, SUBSCRIBERS, accounts)
    )
    assert values(
        rejected_df.select("customer_id", "raw.totalcharges", "failed_checks")
    ) == [
        (
            "money",
            "$12",
            "monthly_charges:malformed,monthly_charges:not_null,total_charges:malformed",
        ),
        *[("twice", "1000", "customer_id:unique")] * 2,
        (None, "1000", "customer_id:not_null,gender:accepted_values"),
    ]
    assert values(warehouse.read(build.CHURN_FACT), "customer_id") == [("sound",)]

    assert build_from_valid_accounts(
        warehouse, make_dataframe(spark, SUBSCRIBERS, accounts[:2])
    ).isEmpty()
    assert values(warehouse.read(build.REVENUE_REPORT), "total_customers") == [(2,)]


def make_monthly_extract(month, failing, first_row_id=0, days_late=0):
    tenures = [-1] * failing + [5] * (10 - failing)
    return [
        extract_row(
            first_row_id + 10 * month + i,
            month,
            f"C{i}",
            days_late,
            tenure=tenure,
            churn="Yes",
        )
        for i, tenure in enumerate(tenures)
    ]


def get_snapshot_months(df):
    return [month for (month,) in values(df.select("snapshot_month").distinct())]


def test_quality_gate_blocks_failing_month_until_corrected(spark, tmp_path):
    gate = MonthlyGate(spark, str(tmp_path))
    rows = make_monthly_extract(1, failing=1) + make_monthly_extract(2, failing=2)
    gate.run(make_dataframe(spark, MONTHLY_EXTRACTS, rows))
    assert values(gate.decisions(), "snapshot_month", "published", "served_month") == [
        (JANUARY, True, JANUARY),
        (FEBRUARY, False, JANUARY),
    ]
    assert values(gate.held_rows(), "snapshot_month", "customer_id") == [
        (FEBRUARY, "C0"),
        (FEBRUARY, "C1"),
    ]

    rows += make_monthly_extract(
        2, failing=0, first_row_id=100, days_late=3
    ) + make_monthly_extract(3, failing=0)
    with stopped_at("decisions"):
        gate.run(make_dataframe(spark, MONTHLY_EXTRACTS, rows))
    assert (
        get_snapshot_months(gate.dimension())
        == get_snapshot_months(gate.churn_fact())
        == [JANUARY]
        == [gate.served_month()]
    )

    gate.run(make_dataframe(spark, MONTHLY_EXTRACTS, rows))
    assert gate.dimension().count() == gate.churn_fact().count() == 30
    assert gate.served_month() == MARCH and gate.held_rows().isEmpty()
