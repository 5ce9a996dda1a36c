"""Churn analysis by customer attribute: monthly trends, cube aggregates and association statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.numeric import sum_money, percentage, share
from tenura.history.monthly import SNAPSHOT_MONTH, previous_month_value
from tenura.plans.reports import (
    REVENUE_MEASURES,
    SEGMENT_DIMENSIONS,
    SEGMENT_KEYS,
    customer_totals,
    segment_totals,
)

PROFILE_ATTRIBUTES = (
    "gender",
    "is_senior_citizen",
    "household_type",
    "tenure_segment",
    "contract_type",
    "is_paperless_billing",
    "payment_method",
    "internet_service_type",
    "has_online_security",
    "has_tech_support",
    "total_services_subscribed",
    "monthly_charges_tier",
)

_CHARGE_MEASURES = {
    name: REVENUE_MEASURES[name] for name in ("active_charges", "churned_charges")
}


def churn_trend(monthly: DataFrame) -> DataFrame:
    """Compute monthly churn per segment and the change in churn rate from the previous calendar month."""
    rates = segment_totals(
        monthly, by=[SNAPSHOT_MONTH], quantities=_CHARGE_MEASURES
    ).select(
        SNAPSHOT_MONTH,
        *SEGMENT_KEYS,
        F.col("customers").alias("total_customers"),
        F.col("churned").alias("churned_customers"),
        F.col("churned_charges_sum").alias("churned_mrr"),
        percentage("churned", "customers").alias("churn_rate_pct"),
    )
    rate = F.col("churn_rate_pct")
    rate_change = rate - previous_month_value(rate, *SEGMENT_KEYS)
    return rates.withColumn("change_pct_points", rate_change.cast("decimal(5,2)"))


def churn_cube(
    customers: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Aggregate churn and revenue for every subset of the dimensions.

    `rolled_up` is the grouping ID: a bit is set for each rolled-up dimension, with the first dimension as the
    most significant bit. It distinguishes subtotals from nulls in the data.
    """
    totals = (
        customer_totals(customers, dimensions, _CHARGE_MEASURES)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("customers").alias("total_customers"),
            F.sum("churned").alias("churned_customers"),
            percentage(F.sum("churned"), F.sum("customers")).alias("churn_rate_pct"),
            sum_money("active_charges_sum").alias("active_mrr"),
            sum_money("churned_charges_sum").alias("churned_mrr"),
        )
    )
    return totals.select("rolled_up", *totals.drop("rolled_up").columns)


def association_with_churn(
    customers: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and churn, treating null as a category.

    With a binary outcome, a category's two cells deviate equally and together contribute deviation^2 / (n p (1 - p)).
    """
    attribute_window = Window.partitionBy("segment_dimension")
    overall_rate = share(
        F.sum("churned").over(attribute_window),
        F.sum("customers").over(attribute_window),
    )
    term = "try_divide(pow(churned - customers * overall, 2), customers * overall * (1 - overall))"
    chi_square = F.expr(f"if(count(*) > 1, coalesce(sum({term}), 0), 0)")
    return (
        segment_totals(customers, dimensions=attributes, quantities={})
        .withColumn("overall", overall_rate)
        .groupBy(F.col("segment_dimension").alias("column_name"))
        .agg(
            F.count("*").alias("n_values"),
            chi_square.alias("chi_square"),
            F.least(F.sqrt(chi_square / F.sum("customers")), F.lit(1.0)).alias(
                "cramers_v"
            ),
        )
    )
