"""Tests for analytics queries on small datasets with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from tenura.analytics import queries
from tenura.learning.classifier import area_under_curve
from tenura.operators.relations import local_table
from tenura.streaming.queries import stream_churn_events
from tests.builders import START, account, change, extract_row, write_tables
from tests.compare import values

MINUTES_PER_DAY = 24 * 60


def test_win_back_requires_active_to_churned_transition(spark, tmp_path):
    changes = [
        *(
            change(1, MINUTES_PER_DAY, "closed before", churn="Yes"),
            change(2, 2 * MINUTES_PER_DAY, "closed before"),
        ),
        *(
            change(3, 0, "in time", churn="Yes"),
            change(4, MINUTES_PER_DAY, "in time", churn="Yes"),
            change(5, 60 * MINUTES_PER_DAY, "in time"),
        ),
        *(
            change(6, 0, "too late", churn="Yes", monthlycharges=30.0),
            change(7, 60 * MINUTES_PER_DAY + 1, "too late"),
        ),
        change(8, 100 * MINUTES_PER_DAY, "never left"),
    ]
    data_dir = write_tables(
        tmp_path,
        subscribers=[account("closed before", churn="Yes")],
        subscriber_changes=changes,
    )
    assert values(queries.win_back_rates(spark, data_dir)) == [
        ("one year", 2, 1, 80, 50, 50)
    ]
    assert values(
        stream_churn_events(spark, data_dir), "change_id", "monthly_revenue_lost"
    ) == [(3, 50), (6, 30)]


def test_expansion_revenue_counts_in_net_but_not_gross_retention(spark, tmp_path):
    january_rows = [
        extract_row(record_id, 1, customer_id)
        for record_id, customer_id in enumerate(
            ["grows", "shrinks", "leaves", "vanishes"]
        )
    ]
    february_rows = [
        extract_row(5, 2, "grows", monthlycharges=80.0),
        extract_row(6, 2, "shrinks", monthlycharges=40.0),
        extract_row(7, 2, "leaves", churn="Yes"),
        extract_row(8, 2, "new"),
    ]
    retention_df = queries.revenue_retention(
        spark, write_tables(tmp_path, subscriber_months=january_rows + february_rows)
    )
    assert values(retention_df) == [
        (date(2025, 2, 1), "one year", 4, 200, 90, 120, 45, 60)
    ]


def test_renewals_are_due_at_end_of_current_contract_term(spark, tmp_path):
    accounts = [
        account("safe", tenure=20),
        account("risky", tenure=8, monthlycharges=90.0),
        account("longer", tenure=20, contract="Two year"),
        account("gone", tenure=20, churn="Yes"),
    ]
    renewals_df = queries.contract_renewals_due(
        spark, write_tables(tmp_path, subscribers=accounts)
    )
    assert values(renewals_df) == [
        ("one year", 4, 2, 1, 140, 90),
        ("two year", 4, 1, 0, 50, 0),
    ]


def test_billing_reconciliation_accepts_previous_or_current_charge(spark, tmp_path):
    total_charges = {
        "old": "1050",
        "new": "1060",
        "over": "1061",
        "under": "1040",
        "blank": " ",
    }
    january_rows = [
        extract_row(record_id, 1, customer_id)
        for record_id, customer_id in enumerate(total_charges)
    ]
    february_rows = [
        extract_row(
            record_id,
            2,
            customer_id,
            tenure=21,
            monthlycharges=60.0,
            totalcharges=total,
        )
        for record_id, (customer_id, total) in enumerate(
            total_charges.items(), start=10
        )
    ]
    findings_df = queries.reconcile_billing(
        spark, write_tables(tmp_path, subscriber_months=january_rows + february_rows)
    )
    expected = [
        ("blank", "unverifiable", None),
        ("over", "over_billed", 1),
        ("under", "under_billed", -10),
    ]
    assert values(findings_df, "customer_id", "finding", "gap") == expected


def test_campaign_lift_uses_latest_record_per_customer(spark, tmp_path):
    observations = [
        ("A", "treated", True),
        ("A", "treated", False),
        ("B", "control", True),
        ("C", "control", False),
    ]
    outcomes = [
        {
            "record_id": record_id,
            "recorded_at": START,
            "offer": "gift",
            "arm": arm,
            "left_next_month": churned,
        }
        | account(customer_id)
        for record_id, (customer_id, arm, churned) in enumerate(observations)
    ]
    lift_df = queries.campaign_lift(
        spark, write_tables(tmp_path, campaign_outcomes=outcomes)
    )
    assert values(lift_df)[0] == (
        "gift",
        "all",
        1,
        2,
        0,
        0.5,
        0,
        50,
        0.5,
        pytest.approx(math.sqrt(0.125)),
    )


def test_point_in_time_features_exclude_late_change_until_next_cutoff(spark, tmp_path):
    late_price_increase = change(2, 20 * MINUTES_PER_DAY, monthlycharges=60.0) | {
        "captured_at": START + timedelta(days=40)
    }
    changes = [
        change(1, 10 * MINUTES_PER_DAY),
        late_price_increase,
        change(3, 70 * MINUTES_PER_DAY, churn="Yes"),
        change(4, 95 * MINUTES_PER_DAY, None),
    ]
    features_df = queries.point_in_time_features(
        spark, write_tables(tmp_path, subscriber_changes=changes)
    )
    actual = values(
        features_df,
        "as_of_date",
        "monthly_charges",
        "recent_changes",
        "price_rises",
        "churned_next",
    )
    assert actual == [
        (date(2025, 8, 1), 50, 1, 0, False),
        (date(2025, 9, 1), 60, 2, 1, True),
    ]


def test_auc_distinguishes_nearly_equal_scores(spark):
    scores_df = local_table(
        spark,
        [(0.5, False), (0.5 + 1e-12, True), (0.9, True), (0.9, False)],
        "p double, left boolean",
    )
    assert values(area_under_curve(scores_df, ["p"], "left")) == [("p", 2.5 / 4)]
