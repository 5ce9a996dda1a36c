"""Tests that the build and all downstream jobs use the same risk thresholds."""

import pytest

from tenura.functions.risk import RiskThresholds
from tenura.plans.customers import derive_customers
from tenura.plans.reports import revenue_summary
from tenura.project.jobs import Project
from tenura.sources.parquet import stream_table, table_relation
from tenura.sources.schemas import CHANGE_FEED, SUBSCRIBERS
from tenura.storage.settings import ThresholdMismatchError
from tests.builders import account, change, make_dataframe, write_tables
from tests.compare import assert_same_rows, values

THRESHOLDS = RiskThresholds(high_monthly_charges=80)


@pytest.fixture
def project(warehouse, tmp_path):
    """Return a project with a published dimension of two customers.

    Both score 4 at a monthly charge of 75, or 6 under the default thresholds. Only B's charge changes in the feed.
    """
    accounts = [account(customer_id, monthlycharges=75.0) for customer_id in "AB"]
    changes = [
        change(1, 0, "A", monthlycharges=75.0),
        change(2, 0, "B", monthlycharges=85.0),
    ]
    write_tables(tmp_path, subscribers=accounts, subscriber_changes=changes)
    project = Project(warehouse, THRESHOLDS)
    project.publish_dimension(table_relation(tmp_path, SUBSCRIBERS))
    return project


def test_streams_use_same_thresholds_as_published_dimension(spark, project, tmp_path):
    feed_df = stream_table(spark, tmp_path, CHANGE_FEED)
    assert values(
        project.stream("risk_alerts", f"{tmp_path}/alerts").catch_up(feed_df),
        "customer_id",
    ) == [("B",)]
    current_df = make_dataframe(
        spark,
        SUBSCRIBERS,
        [account("A", monthlycharges=75.0), account("B", monthlycharges=85.0)],
    )
    streamed_summary_df = project.stream(
        "revenue_summary", f"{tmp_path}/revenue"
    ).catch_up(feed_df)
    assert_same_rows(
        streamed_summary_df, revenue_summary(derive_customers(current_df, THRESHOLDS))
    )
    assert values(streamed_summary_df, "mrr_at_risk") == [(85,)]


def test_jobs_reject_mismatched_thresholds(spark, project, tmp_path):
    default_project = Project(project.warehouse)
    feed_df = stream_table(spark, tmp_path, CHANGE_FEED)
    with pytest.raises(ThresholdMismatchError, match="was not built under"):
        default_project.segment_report(f"{tmp_path}/segments")
    project.stream("customer_upsert", f"{tmp_path}/states").catch_up(feed_df)
    with pytest.raises(ThresholdMismatchError, match="high charge 80"):
        default_project.stream("customer_upsert", f"{tmp_path}/states").start(feed_df)
