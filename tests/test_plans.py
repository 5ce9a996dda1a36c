"""Regression tests for query plan scalability."""

import re

import pytest

from tenura.analytics.feature_table import build_monthly_features
from tenura.analytics.plan_changes import churn_after_plan_changes, win_back_rates
from tenura.catalogue import all_queries
from tenura.plans import build, customers, reports
from tenura.plans.inputs import read_customers, sandbox_with_dimension
from tenura.quality.checks import AcceptedRange, Unique
from tenura.quality.evaluation import run_suite
from tenura.sources.parquet import read_table
from tenura.sources.schemas import CHANGE_FEED
from tenura.specs import load_spec
from tests.compare import assert_same_rows, physical_plan, run_sql, values


def get_scanned_columns(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {
        name
        for index in range(scans.size())
        for name in scans.apply(index).schema().fieldNames()
    }


@pytest.fixture(scope="module")
def dimension(spark, sample_dir):
    return sandbox_with_dimension(spark, sample_dir).read(build.DIMENSION)


def test_dimension_is_single_codegen_stage_within_jit_size_limit(
    spark, sample_dir, capsys
):
    customers_df = read_customers(spark, sample_dir)
    assert not re.search("Exchange|Python", physical_plan(customers_df))
    customers_df.explain("codegen")
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_size) < 8000


def test_churn_fact_uses_predicate_pushdown(dimension):
    plan = physical_plan(customers.churn_events(dimension))
    assert "EqualTo(has_churned,true)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("report", "width"),
    [
        (reports.segment_report, 10),
        (reports.revenue_summary, 5),
        (reports.service_adoption, 11),
    ],
)
def test_reports_scan_once_and_aggregate_before_expand_or_shuffle(
    dimension, report, width
):
    plan = physical_plan(report(dimension))
    first_stage = plan.rpartition("Exchange")[2]
    assert (
        plan.count("FileScan") == 1
        and len(get_scanned_columns(report(dimension))) == width
    )
    assert "HashAggregate" in first_stage and "Expand" not in first_stage


def test_monthly_analyses_prune_columns_before_applying_corrections(spark, sample_dir):
    required_columns = {
        "row_id",
        "snapshot_month",
        "loaded_at",
        "customerid",
        "monthlycharges",
        "churn",
    }
    assert (
        get_scanned_columns(all_queries()["mrr_bridge"](spark, sample_dir))
        == required_columns
    )


def test_relationship_check_aggregates_before_join(spark, sample_dir):
    plan = physical_plan(all_queries()["check_relationships"](spark, sample_dir))
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "churn_after_plan_change",
        "daily_active_mrr",
        "expected_remaining_revenue",
        "next_service_offer",
        "peer_price_gap",
        "revenue_deciles",
        "risk_score_backtest",
        "risk_threshold_scenarios",
        "segment_drift",
        "service_bundles",
    ],
)
def test_analyses_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, awkward_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        physical_plan(all_queries()[name](spark, awkward_dir)),
    )


def test_churn_after_plan_changes_matches_spec_with_chunked_hot_keys(
    spark, awkward_dir
):
    rates_df = churn_after_plan_changes(
        read_table(spark, awkward_dir, CHANGE_FEED), chunk_rows=10
    )
    assert_same_rows(
        rates_df, run_sql(awkward_dir, load_spec("churn_after_plan_change"))
    )


def test_win_back_rates_match_spec_with_chunked_hot_keys(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, CHANGE_FEED)
    rates_df = win_back_rates(
        read_customers(spark, awkward_dir), changes_df, chunk_rows=10
    )
    assert_same_rows(rates_df, run_sql(awkward_dir, load_spec("win_back_rates")))


def test_monthly_features_match_spec_with_chunked_hot_keys(spark, awkward_dir):
    features_df = build_monthly_features(
        read_table(spark, awkward_dir, CHANGE_FEED), chunk_rows=10
    )
    assert_same_rows(
        features_df, run_sql(awkward_dir, load_spec("point_in_time_features"))
    )


def test_range_checks_on_three_layers_share_one_scan(spark, sample_dir):
    assert (
        physical_plan(all_queries()["check_accepted_range"](spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_row_checks_share_one_expand_projection(spark):
    checks = [
        *(AcceptedRange("id", highest=bound) for bound in range(10)),
        Unique("id"),
    ]
    results_df = run_suite({"numbers": checks}, {"numbers": spark.range(10)})
    (projections,) = re.findall(r"Expand \[\[(.*?)\]\]", physical_plan(results_df))
    assert projections.count("], [") == 1 and values(results_df, "failures") == [
        (0,),
        *((n,) for n in range(10)),
    ]
