"""Analysis of the randomised retention trial (A/B test)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.cleaning import normalize_text
from tenura.functions.numeric import sum_money, share, sum_or_zero
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.operators.ranking import latest_per_key
from tenura.operators.relations import drop_null_rows
from tenura.plans.customers import derive_customers

ARMS = ("treated", "control")
ALL_LABELS = "all"


def trial_participants(
    outcomes: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the latest record for each account, with the customer dimension's columns.

    Accounts whose latest record lacks an offer, a valid arm or an outcome are dropped.
    """
    latest = latest_per_key(
        drop_null_rows(outcomes, "customerid"),
        ["customerid"],
        ["recorded_at", "record_id"],
    )
    cleaned = latest.withColumns(
        {column: F.expr(normalize_text(column)) for column in ("offer", "arm")}
    )
    valid_records = cleaned.filter(F.col("arm").isin(*ARMS)).dropna(
        subset=["offer", "left_next_month"]
    )
    return derive_customers(
        valid_records, thresholds, keep=["offer", "arm", "left_next_month"]
    )


def offer_lift(participants: DataFrame) -> DataFrame:
    """Compute per-arm metrics and lift (the absolute reduction in churn rate) by offer and risk label.

    The label 'all' holds each offer's overall result. `lift` and `standard_error` are null if either arm is empty.
    """
    churned = F.col("left_next_month")
    arm_totals = participants.groupBy("offer", "churn_risk_label", "arm").agg(
        F.count("*").alias("customers"),
        F.count_if(churned).alias("left"),
        sum_money("monthly_charges", churned).alias("lost"),
    )
    in_arm = {arm: F.col("arm") == arm for arm in ARMS}
    sizes = {arm: sum_or_zero("customers", in_arm[arm]) for arm in ARMS}
    rates = {arm: share(sum_or_zero("left", in_arm[arm]), sizes[arm]) for arm in ARMS}
    return (
        arm_totals.withColumn(
            "churn_risk_label",
            F.explode(F.array("churn_risk_label", F.lit(ALL_LABELS))),
        )
        .groupBy("offer", "churn_risk_label")
        .agg(
            *(sizes[arm].alias(f"{arm}_customers") for arm in ARMS),
            *(rates[arm].alias(f"{arm}_churn_rate") for arm in ARMS),
            *(sum_money("lost", in_arm[arm]).alias(f"{arm}_mrr_lost") for arm in ARMS),
            (rates["control"] - rates["treated"]).alias("lift"),
            F.sqrt(
                sum(share(rates[arm] * (1 - rates[arm]), sizes[arm]) for arm in ARMS)
            ).alias("standard_error"),
        )
    )
