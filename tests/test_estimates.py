"""Check that sketch and bootstrap estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tenura.analytics import queries, sketches
from tenura.analytics.uncertainty import churned_share_intervals
from tenura.plans.inputs import read_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import CHANGE_FEED
from tenura.specs import load_spec
from tests.compare import records, run_sql, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT snapshot_month, contract_type, list(monthly_charges ORDER BY monthly_charges)
        FROM ({load_spec("monthly_dim_customers")}) WHERE NOT has_churned AND monthly_charges IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, contract): charges
        for month, contract, charges in values(run_sql(data_dir, exact_sql))
    }
    estimates = values(queries.approx_charge_quantiles(spark, data_dir))
    assert len(estimates) == len(groups) * len(sketches.PERCENTILES)
    for month, contract, percentile, customer_count, charge in estimates:
        charges = groups[month, contract]
        lower_rank = bisect_left(charges, charge)
        upper_rank = bisect_right(charges, charge)
        assert customer_count == len(charges) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.005) * customer_count
            and upper_rank >= (percentile / 100 - 0.005) * customer_count
        )


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = "SELECT changed_at::DATE, list(customerid) FROM subscriber_changes WHERE customerid NOTNULL GROUP BY ALL"
    daily_ids, last_seen = values(run_sql(data_dir, exact_sql)), {}
    for (day, ids), row in zip(
        daily_ids,
        values(queries.approx_distinct_customers(spark, data_dir)),
        strict=True,
    ):
        last_seen |= dict.fromkeys(ids, day.toordinal())
        distinct_30d = sum(
            seen_day > day.toordinal() - 30 for seen_day in last_seen.values()
        )
        assert row[:2] == (day, len(ids))
        assert row[2:] == pytest.approx(
            (len(set(ids)), distinct_30d, len(last_seen)), rel=0.05
        )


def test_daily_sketches_support_date_range_queries(spark, awkward_dir):
    daily_sketches = sketches.daily_customer_sketches(
        read_table(spark, awkward_dir, CHANGE_FEED)
    )
    exact_sql = "SELECT count(DISTINCT customerid) FROM subscriber_changes WHERE month(changed_at) = 8"
    estimate = sketches.count_changed_customers_between(
        daily_sketches, date(2025, 8, 1), date(2025, 8, 31)
    )
    assert [(estimate,)] == values(run_sql(awkward_dir, exact_sql))
    assert (
        sketches.count_changed_customers_between(
            daily_sketches, date(2020, 1, 1), date(2020, 1, 2)
        )
        == 0
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_accounts(spark, data_dir):
    exact_sql = "SELECT customerid, count(*) FROM subscriber_changes WHERE customerid NOTNULL GROUP BY ALL"
    counts = dict(values(run_sql(data_dir, exact_sql)))
    total = sum(counts.values())
    heavy_hitters = values(queries.heavy_hitter_accounts(spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= {
        customer for customer, count in counts.items() if count >= 0.002 * total
    }
    for customer, estimate, total_rows in heavy_hitters:
        assert (
            counts[customer] >= 0.001 * total >= abs(estimate - counts[customer])
            and total_rows == total
        )


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir
):
    exact_sql = f"""
        SELECT contract_type, churn_risk_label, list((monthly_charges::DOUBLE, has_churned)::STRUCT(c DOUBLE, y INT))
        FROM ({load_spec("dim_customers")}) WHERE monthly_charges > 0 AND monthly_charges <= 200 GROUP BY ALL"""
    groups = {(row[0], row[1]): row[2] for row in values(run_sql(data_dir, exact_sql))}
    intervals = queries.revenue_confidence_intervals(spark, data_dir).toArrow()
    assert intervals.num_rows == len(groups)
    for row in records(intervals):
        customers = [
            (customer["c"], customer["y"])
            for customer in groups[row["contract_type"], row["churn_risk_label"]]
        ]
        revenue = sum(charge for charge, _ in customers)
        churned_count = sum(has_churned for _, has_churned in customers)
        share = sum(charge * has_churned for charge, has_churned in customers) / revenue
        std_error = (
            math.hypot(
                *(charge * (has_churned - share) for charge, has_churned in customers)
            )
            / revenue
        )
        bounds = (row["share_low"], row["share_high"])
        assert (row["customers"], row["churned_mrr_share"]) == (
            len(customers),
            pytest.approx(share),
        )
        assert 0 <= bounds[0] <= bounds[1] <= 1
        if min(churned_count, len(customers) - churned_count) >= 50 or std_error == 0:
            assert bounds == pytest.approx(
                (share - 1.96 * std_error, share + 1.96 * std_error),
                abs=0.6 * std_error,
            )
    assert values(
        churned_share_intervals(read_customers(spark, data_dir).repartition(5))
    ) == values(intervals)
