"""Segment, revenue and service adoption reports built on the customer dimension.

Each report scans the dimension once and shuffles only partial aggregates. The segment and revenue reports are
computed in two steps: additive totals, then the ratios derived from them. This lets change feed consumers update
the totals incrementally and still produce exactly the same results as a full rebuild.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.keys import NULL_KEY_PLACEHOLDER, surrogate_key
from tenura.functions.numeric import MONEY_TOTAL_TYPE, exact_ratio, percentage
from tenura.functions.risk import IS_AT_RISK
from tenura.functions.services import SERVICE_FLAGS, SERVICES, service_indicator
from tenura.functions.sql import Sql, select_list

SEGMENT_DIMENSIONS = (
    "contract_type",
    "tenure_segment",
    "internet_service_type",
    "monthly_charges_tier",
    "payment_method",
    "churn_risk_label",
)
SEGMENT_KEYS = ("segment_dimension", "segment_value")

SEGMENT_MEASURES = {
    "charges": "monthly_charges",
    "tenure": "tenure_months",
    "services": "total_services_subscribed",
}
REVENUE_MEASURES = {
    "active_charges": "if(has_churned, NULL, monthly_charges)",
    "churned_charges": "if(has_churned, monthly_charges, NULL)",
    "at_risk_charges": f"if({IS_AT_RISK}, monthly_charges, 0)",
    "active_lifetime": "if(has_churned, NULL, total_charges_imputed)",
    "churned_lifetime": "if(has_churned, total_charges_imputed, NULL)",
    "active_tenure": "if(has_churned, NULL, tenure_months)",
    "churned_tenure": "if(has_churned, tenure_months, NULL)",
}


def customer_totals(
    customers: DataFrame,
    by: Sequence[str | Column],
    quantities: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Compute per-group `customers` and `churned` counts, plus each measure's `_sum` and non-null `_count`."""
    agg_exprs = {"customers": "count(*)", "churned": "count_if(has_churned)"}
    for name, expr in (quantities or {}).items():
        agg_exprs[f"{name}_sum"] = (
            f"cast(coalesce(sum({expr}), 0) AS {MONEY_TOTAL_TYPE})"
        )
        agg_exprs[f"{name}_count"] = f"count({expr})"
    return customers.groupBy(*by).agg(*map(F.expr, select_list(agg_exprs)))


def sum_totals(
    totals: DataFrame, by: Sequence[str], sign: str | None = None
) -> DataFrame:
    """Sum each measure column per group, preserving its type. Rows with -1 in the `sign` column are subtracted."""
    sign_prefix = f"{sign} * " if sign else ""
    agg_exprs = {
        column: f"cast(sum({sign_prefix}{column}) AS {data_type})"
        for column, data_type in totals.dtypes
        if column not in (*by, sign)
    }
    return totals.groupBy(*by).agg(*map(F.expr, select_list(agg_exprs)))


def _sum_and_count(*quantities: str) -> tuple[Column, Column]:
    total, count = (
        " + ".join(f"{name}_{suffix}" for name in quantities)
        for suffix in ("sum", "count")
    )
    return F.expr(total), F.expr(count)


def _total(*quantities: str) -> Column:
    """Return the combined sum of the measures, or null if they have no non-null values."""
    total, count = _sum_and_count(*quantities)
    return F.when(count > 0, total).cast(MONEY_TOTAL_TYPE)


def _mean(*quantities: str, precision: int = 10, scale: int = 2) -> Column:
    """Return the combined mean of the measures, or null if they have no non-null values."""
    return exact_ratio(*_sum_and_count(*quantities), precision, scale)


def segment_totals(
    customers: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    quantities: Mapping[str, Sql] = SEGMENT_MEASURES,
) -> DataFrame:
    """Compute `customer_totals` for each value of each dimension, with the values cast to string.

    Customers are pre-aggregated by all dimensions together, so the unpivot to one row per dimension expands
    a small set of aggregates rather than every customer row.
    """
    aggregated_df = customer_totals(customers, [*by, *dimensions], quantities)
    id_columns = [
        column for column in aggregated_df.columns if column not in dimensions
    ]
    cast_df = aggregated_df.selectExpr(
        *id_columns, *(f"string({column}) AS {column}" for column in dimensions)
    )
    return sum_totals(
        cast_df.unpivot(id_columns, list(dimensions), *SEGMENT_KEYS),
        [*by, *SEGMENT_KEYS],
    )


def segment_report_from_totals(
    totals: DataFrame, keep: Sequence[str] = (), null_text: str = NULL_KEY_PLACEHOLDER
) -> DataFrame:
    """Compute rates and averages per segment. Churn metrics are null rather than 0 for segments with no churn."""
    no_internet = (F.col("segment_dimension") == "internet_service_type") & F.col(
        "segment_value"
    ).isNull()
    labelled_df = totals.withColumn(
        "segment_value", F.when(no_internet, "none").otherwise(F.col("segment_value"))
    )
    churned_count = F.nullifzero("churned")
    churn_rate = percentage(churned_count, "customers")
    return labelled_df.select(
        *keep,
        F.expr(surrogate_key(*SEGMENT_KEYS, null_text=null_text)).alias("segment_sk"),
        *SEGMENT_KEYS,
        F.col("customers").alias("total_customers"),
        churned_count.alias("churned_customers"),
        (F.col("customers") - churned_count).alias("retained_customers"),
        churn_rate.alias("churn_rate_pct"),
        (100 - churn_rate).cast("decimal(5,2)").alias("retention_rate_pct"),
        _mean("charges").alias("avg_monthly_charges"),
        _mean("tenure", precision=12, scale=1).alias("avg_tenure_months"),
        _mean("services", precision=5).alias("avg_services"),
    )


def segment_report(
    customers: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    null_text: str = NULL_KEY_PLACEHOLDER,
) -> DataFrame:
    """Compute churn, retention and averages for each value of each dimension."""
    return segment_report_from_totals(
        segment_totals(customers, dimensions=dimensions), null_text=null_text
    )


def order_segments(report: DataFrame) -> DataFrame:
    """Sort segments by dimension, then by churn rate descending with nulls first."""
    return report.orderBy(
        "segment_dimension", F.desc_nulls_first("churn_rate_pct"), "segment_value"
    )


def revenue_totals(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `customer_totals` for the revenue summary measures."""
    return customer_totals(customers, by, REVENUE_MEASURES)


def revenue_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the revenue summary. If there are no customers, every measure except `total_customers` is null."""
    churned_count = F.when(F.col("customers") > 0, F.col("churned"))
    summary = totals.select(
        F.col("customers").alias("total_customers"),
        churned_count.alias("total_churned"),
        (F.col("customers") - churned_count).alias("total_active"),
        _total("active_charges", "churned_charges").alias("gross_mrr"),
        _total("active_charges").alias("active_mrr"),
        _total("churned_charges").alias("churned_mrr"),
        _total("at_risk_charges").alias("mrr_at_risk"),
        percentage(_total("at_risk_charges"), _total("active_charges"), 20).alias(
            "pct_mrr_at_risk"
        ),
        _mean("active_lifetime", "churned_lifetime").alias("avg_ltv"),
        _mean("churned_lifetime").alias("avg_churned_ltv"),
        _mean("active_lifetime").alias("avg_active_ltv"),
        percentage("churned", "customers").alias("overall_churn_rate_pct"),
        _mean("active_tenure", "churned_tenure", precision=12, scale=1).alias(
            "avg_tenure_months"
        ),
        _mean("churned_tenure", precision=12, scale=1).alias(
            "avg_churned_tenure_months"
        ),
    )
    # Use the two rounded values so that readers can reproduce the rate from the report itself.
    monthly_rate = exact_ratio("overall_churn_rate_pct", "avg_tenure_months", 10, 4)
    return summary.withColumn("approx_monthly_churn_rate_pct", monthly_rate)


def revenue_summary(customers: DataFrame) -> DataFrame:
    """Return a single-row summary of customer counts, MRR, revenue at risk, lifetime value and churn rates."""
    return revenue_summary_from_totals(revenue_totals(customers))


def service_rows(customers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot each row into nine with the `keep` columns, `service_name` and `has_service` (see `service_indicator`)."""
    indicators_df = customers.selectExpr(
        *keep, *select_list({name: service_indicator(name) for name in SERVICES})
    )
    return indicators_df.unpivot(
        list(keep), list(SERVICES), "service_name", "has_service"
    )


def service_totals(
    customers: DataFrame,
    by: Sequence[str] = (),
    quantities: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Compute per-service `customers` and `customer_totals` for subscribers (`with_`) and non-subscribers (`without_`)."""
    flag_columns = list(SERVICE_FLAGS.values())
    aggregated_df = customer_totals(customers, [*by, *flag_columns], quantities)
    measures = [
        column for column in aggregated_df.columns if column not in (*by, *flag_columns)
    ]
    agg_exprs = {"customers": "sum(customers)"}
    for prefix, indicator in (("with", 1), ("without", 0)):
        agg_exprs |= {
            f"{prefix}_{name}": f"sum(if(has_service = {indicator}, {name}, 0))"
            for name in measures
        }
    grouped_by_service = service_rows(aggregated_df, [*by, *measures]).groupBy(
        *by, "service_name"
    )
    return grouped_by_service.agg(*map(F.expr, select_list(agg_exprs)))


def service_adoption(customers: DataFrame) -> DataFrame:
    """Compute each service's adoption rate, and churn and charges for customers with and without it.

    A negative churn rate delta means subscribers churn less than non-subscribers.
    """
    subscriber_count = F.expr(
        "if(with_customers + without_customers > 0, with_customers, NULL)"
    )
    churn_rate_with = percentage("with_churned", "with_customers")
    churn_rate_without = percentage("without_churned", "without_customers")
    return service_totals(customers, quantities={"charges": "monthly_charges"}).select(
        "service_name",
        F.col("customers").alias("total_customers"),
        subscriber_count.alias("customers_with_service"),
        percentage(subscriber_count, "customers").alias("adoption_rate_pct"),
        churn_rate_with.alias("churn_rate_with_service_pct"),
        churn_rate_without.alias("churn_rate_without_service_pct"),
        (churn_rate_with - churn_rate_without)
        .cast("decimal(5,2)")
        .alias("churn_rate_delta_pct"),
        _mean("with_charges").alias("avg_monthly_charges_with_service"),
        _mean("without_charges").alias("avg_monthly_charges_without_service"),
    )


def order_services(report: DataFrame) -> DataFrame:
    """Sort services by churn rate delta ascending with nulls last."""
    return report.orderBy(F.asc_nulls_last("churn_rate_delta_pct"), "service_name")
