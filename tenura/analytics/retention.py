"""Customer retention analysis: cohorts, tenure funnel, survival curves and expected remaining revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.features import MAX_TENURE_MONTHS, TENURE_STAGES
from tenura.functions.numeric import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percentage,
    sum_or_zero,
)
from tenura.functions.sql import literal
from tenura.history.monthly import SNAPSHOT_MONTH
from tenura.operators.joins import null_safe_join
from tenura.plans.reports import customer_totals
from tenura.storage.scratch import materialize


def cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute each sign-up cohort's retention for every snapshot since it first appeared, even if no members remain.

    The sign-up month is derived from the tenure in a customer's earliest row. Customers whose tenure in that row is
    null or out of range are excluded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(SNAPSHOT_MONTH)
    tenure = F.col("tenure_months")
    signup_month = F.when(
        tenure.between(0, MAX_TENURE_MONTHS), F.add_months(SNAPSHOT_MONTH, -tenure)
    )
    is_active = ~F.col("has_churned")
    cohort_totals = (
        snapshots.withColumns(
            {
                "cohort_month": F.first(signup_month).over(customer_window),
                "nth": F.row_number().over(customer_window),
            }
        )
        .groupBy("cohort_month", SNAPSHOT_MONTH)
        .agg(
            F.count_if(F.col("nth") == 1).alias("first_seen"),
            F.count_if(is_active).alias("active"),
            F.count_if("has_churned").alias("churned"),
            sum_money("monthly_charges", is_active).alias("mrr"),
        )
    )
    cohort_totals = materialize(cohort_totals, "cohort-months")

    snapshot_months = cohort_totals.agg(F.collect_set(SNAPSHOT_MONTH)).scalar()
    month_spine = (
        cohort_totals.groupBy("cohort_month")
        .agg(F.min(SNAPSHOT_MONTH).alias("appeared"))
        .withColumn(SNAPSHOT_MONTH, F.explode(snapshot_months))
        .filter(F.col(SNAPSHOT_MONTH) >= F.col("appeared"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy(SNAPSHOT_MONTH)
    return (
        cohort_totals.unionByName(month_spine, allowMissingColumns=True)
        .filter("cohort_month IS NOT NULL")
        .groupBy("cohort_month", SNAPSHOT_MONTH)
        .agg(
            F.sum(sum_or_zero("first_seen"))
            .over(cohort_window)
            .alias("cohort_customers"),
            sum_or_zero("active").alias("active_customers"),
            sum_or_zero("churned").alias("churned_customers"),
            sum_money("mrr").alias("active_mrr"),
        )
        .withColumn("retention_pct", percentage("active_customers", "cohort_customers"))
    )


def tenure_funnel(customers: DataFrame) -> DataFrame:
    """Count the customers who reached, churned in, or are still active in each tenure stage, per contract type."""
    stage_exprs = []
    for stage_no, (stage, first_month) in enumerate(TENURE_STAGES.items(), start=1):
        in_stage = f"tenure_segment = {literal(stage)}"
        stage_exprs.append(f"""struct(
                {stage_no} AS stage_no,
                {literal(stage)} AS tenure_segment,
                count_if(tenure_months >= {first_month}) AS reached,
                count_if({in_stage} AND has_churned) AS churned_in_stage,
                count_if({in_stage} AND NOT has_churned) AS active_in_stage,
                sum(monthly_charges) FILTER (WHERE {in_stage} AND has_churned) AS mrr_lost
            )""")
    return (
        customers.filter("tenure_months >= 0")
        .groupBy("contract_type")
        .agg(F.expr(f"array({', '.join(stage_exprs)})").alias("stages"))
        .select("contract_type", F.inline("stages"))
        .withColumn("mrr_lost", F.zeroifnull("mrr_lost").cast(MONEY_TOTAL_TYPE))
        .withColumn("drop_off_pct", percentage("churned_in_stage", "reached"))
    )


def survival_curves(customers: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves per contract type, treating customers who have not churned as censored.

    The window functions run over one row per distinct tenure month rather than one row per customer.
    """
    contract_window = Window.partitionBy("contract_type")
    log_survival = F.sum(F.log1p(-F.col("hazard"))).over(
        contract_window.orderBy("tenure_months")
    )
    return (
        customer_totals(
            customers.filter("tenure_months >= 0"), ["contract_type", "tenure_months"]
        )
        .withColumn(
            "at_risk",
            F.sum("customers").over(contract_window.orderBy(F.desc("tenure_months"))),
        )
        .selectExpr(
            "contract_type",
            "tenure_months",
            "at_risk",
            "churned",
            "customers - churned AS censored",
            "churned / at_risk AS hazard",
        )
        .withColumn(
            "survival", F.when(F.col("hazard") < 1, F.exp(log_survival)).otherwise(0.0)
        )
    )


def expected_remaining_revenue(
    customers: DataFrame, horizon_months: int = 24
) -> DataFrame:
    """Estimate each active customer's remaining months and revenue within the horizon."""
    curve_window = Window.partitionBy("contract_type").orderBy("start")
    # Survival is constant between observed tenures, so weight each step by its number of months within the horizon.
    months_in_horizon = f"least(step.stop, start + {horizon_months} + 1) - greatest(step.start, start + 1)"
    area_under_curve = f"aggregate(steps, 0D, (total, step) -> total + step.survival / survival * ({months_in_horizon}))"
    steps = F.collect_list(F.struct("start", "stop", "survival")).over(
        curve_window.rangeBetween(0, horizon_months)
    )
    forecast = (
        survival_curves(customers)
        .withColumn("start", F.col("tenure_months").cast("bigint"))
        .withColumn("stop", F.lead("start").over(curve_window))
        .withColumn("steps", steps)
        .filter("censored > 0")
        .selectExpr(
            "contract_type",
            "tenure_months",
            f"least({area_under_curve}, {horizon_months}) AS expected_months",
        )
    )
    active = customers.filter("NOT has_churned AND tenure_months >= 0")
    # Materialize the forecast so Spark knows its size and can broadcast it instead of shuffling the customers.
    forecast = materialize(forecast, "tenure-outlook")
    return null_safe_join(
        active, forecast, ["contract_type", "tenure_months"]
    ).selectExpr(
        "customer_id",
        "contract_type",
        "tenure_months",
        "monthly_charges",
        "expected_months",
        "expected_months * monthly_charges AS expected_revenue",
    )
