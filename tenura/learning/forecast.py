"""Next-month churn forecasts and retention offer uplift, trained on the monthly snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.history.monthly import (
    SNAPSHOT_MONTH,
    next_month_value,
    previous_month_value,
)
from tenura.learning.attributes import CUSTOMER_PROFILE, MONTHLY_PROFILE
from tenura.learning.churn_model import ChurnModel, sigmoid
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable

# Retention offers for month-to-month customers, each mapped to (attribute to change, target level).
OFFERS = {
    "one_year": ("contract_type", "one year"),
    "two_year": ("contract_type", "two year"),
    "auto_pay": ("payment_method", "automatic"),
}


def active_customer_months(monthly_df: DataFrame) -> DataFrame:
    """Return the monthly rows of active customers, encoded with `MONTHLY_PROFILE`.

    `churned_next` is the next month's churn label, or null if the customer has no row for that month.
    `months_ago` is relative to the latest snapshot.
    """
    charge = F.col("monthly_charges")
    lag_lead_cols = {
        "charge_change": charge - previous_month_value(charge, "customer_id"),
        "churned_next": next_month_value(F.col("has_churned"), "customer_id"),
    }
    base_cols = (
        SNAPSHOT_MONTH,
        "customer_id",
        "has_churned",
        "churn_risk_score",
        "contract_type",
        "monthly_charges",
    )
    df = (
        monthly_df.selectExpr(
            *base_cols,
            f"{MONTHLY_PROFILE.encode(CUSTOMER_PROFILE.attributes)} AS own_levels",
        )
        .withColumns(lag_lead_cols)
        .selectExpr(
            *base_cols,
            "churned_next",
            f"own_levels + {MONTHLY_PROFILE.encode(['charge_change'])} AS profile",
        )
    )
    df = materialize(df, "customer-months")
    latest = F.lit(df.agg(F.max(SNAPSHOT_MONTH)).first()[0]).cast("date")
    return df.filter("NOT has_churned").withColumn(
        "months_ago", F.months_between(latest, SNAPSHOT_MONTH).cast("int")
    )


def backtest_forecast(monthly_df: DataFrame, path: str) -> DataFrame:
    """Forecast the latest month's churn using data available a month earlier, returning predictions and actuals.

    Writes the model to `<path>/model` and the forecasts to `<path>/forecasts`.
    """
    spark = monthly_df.sparkSession
    active_df = active_customer_months(monthly_df)
    train_df = active_df.filter("months_ago > 1 AND churned_next IS NOT NULL")
    model = ChurnModel.fit(train_df, MONTHLY_PROFILE, "churned_next")
    model.save(spark, f"{path}/model")
    forecasts_df = active_df.filter("months_ago = 1").select(
        "customer_id",
        "churn_risk_score",
        "churned_next",
        sigmoid(model.log_odds()).alias("churn_probability"),
    )
    return SnapshotTable(spark, f"{path}/forecasts").replace(forecasts_df)


def offer_uplift(monthly_df: DataFrame) -> DataFrame:
    """Estimate how much each offer reduces next-month churn probability for current month-to-month customers.

    Each customer is scored as is and counterfactually with the offer accepted, all else equal. This controls for
    the model's attributes but not for unobserved confounders, so validate the result with a control group.
    `best_offer` is null if no offer has positive uplift; `expected_mrr_saved` is its uplift times the monthly charge.
    """
    active_df = active_customer_months(monthly_df)
    model = ChurnModel.fit(
        active_df.filter("churned_next IS NOT NULL"), MONTHLY_PROFILE, "churned_next"
    )
    log_odds = F.col("log_odds")
    uplift_cols, candidates = [], []
    for offer, (name, level) in OFFERS.items():
        counterfactual_log_odds = log_odds + (
            model.effects[name][level] - model.effect(name)
        )
        uplift_cols.append(
            (sigmoid(log_odds) - sigmoid(counterfactual_log_odds)).alias(
                f"{offer}_uplift"
            )
        )
        candidates.append(
            F.struct(
                F.col(f"{offer}_uplift").alias("uplift"), F.lit(offer).alias("offer")
            )
        )
    best = F.greatest(*candidates)
    return (
        active_df.filter("months_ago = 0 AND contract_type = 'month-to-month'")
        .withColumn("log_odds", model.log_odds())
        .select(
            "customer_id",
            "monthly_charges",
            sigmoid(log_odds).alias("churn_probability"),
            *uplift_cols,
        )
        .withColumn("best_offer", F.when(best["uplift"] > 0, best["offer"]))
        .withColumn(
            "expected_mrr_saved",
            F.greatest(best["uplift"], F.lit(0.0)) * F.col("monthly_charges"),
        )
    )
