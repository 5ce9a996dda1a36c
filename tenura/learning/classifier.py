"""Train the churn model on the customer dimension, evaluate it on a holdout set and explain its predictions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.numeric import share
from tenura.learning.attributes import CUSTOMER_PROFILE
from tenura.learning.churn_model import ChurnModel, sigmoid
from tenura.operators.ranking import filter_unique_keys
from tenura.operators.running import with_running_total
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable

# The surrogate key is a hash, so its first hex digit gives a deterministic 25% holdout split.
IS_HELD_OUT = "left(customer_sk, 1) IN ('0', '1', '2', '3')"
# Score buckets only distribute the work; the ranking is still exact.
BANDS_PER_UNIT = 65_536

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    model: ChurnModel
    held_out: DataFrame
    auc: dict[str, float | None]


def area_under_curve(
    scored_df: DataFrame, score_cols: list[str], label_col: str
) -> DataFrame:
    """Compute the ROC AUC of each score column, giving half credit to tied churned/active pairs."""
    counts = (
        scored_df.select(
            label_col, *(F.col(score_col).cast("double") for score_col in score_cols)
        )
        .unpivot(label_col, score_cols, "score", "value")
        .groupBy("score", "value")
        .agg(
            F.count_if(label_col).cast("double").alias("left"),
            F.count_if(~F.col(label_col)).alias("stayed"),
        )
    )
    ranked = with_running_total(
        counts,
        ["score"],
        ["value"],
        F.floor(F.col("value") * BANDS_PER_UNIT),
        F.col("stayed"),
    )
    concordant_pairs = F.col("left") * (F.col("weight_before") + F.col("stayed") / 2)
    return ranked.groupBy("score").agg(
        share(F.sum(concordant_pairs), F.sum("left") * F.sum("stayed")).alias("auc")
    )


def train_and_evaluate(customers: DataFrame, path: str) -> EvaluationResult:
    """Train on 75% of the customers with a unique `customer_id` and score the remaining 25%.

    Writes the model to `<path>/model`, and the holdout AUC of the model and the rule-based score to `<path>/auc`.
    """
    spark = customers.sparkSession
    labelled_df = customers.selectExpr(
        "customer_id",
        "has_churned",
        "churn_risk_score",
        f"{IS_HELD_OUT} AS is_held_out",
        f"{CUSTOMER_PROFILE.encode()} AS profile",
    )
    labelled_df = materialize(
        filter_unique_keys(labelled_df, "customer_id"), "unambiguous-customers"
    )
    model = ChurnModel.fit(
        labelled_df.filter("NOT is_held_out"), CUSTOMER_PROFILE, "has_churned"
    )
    model.save(spark, f"{path}/model")
    holdout_df = labelled_df.filter("is_held_out").select(
        "customer_id",
        "has_churned",
        "churn_risk_score",
        sigmoid(model.log_odds()).alias("churn_probability"),
    )
    auc_df = area_under_curve(
        holdout_df, ["churn_probability", "churn_risk_score"], "has_churned"
    )
    auc = dict(SnapshotTable(spark, f"{path}/auc").replace(auc_df).collect())
    log.info("Held-out AUC: %s", auc)
    return EvaluationResult(model, holdout_df, auc)


def train_on_full_dataset(customers: DataFrame) -> ChurnModel:
    """Train on all customers. Use this after validating the model with `train_and_evaluate`."""
    train_df = customers.selectExpr(
        "has_churned", f"{CUSTOMER_PROFILE.encode()} AS profile"
    )
    return ChurnModel.fit(train_df, CUSTOMER_PROFILE, "has_churned")


def explain_scores(
    customers: DataFrame, model: ChurnModel, num_reasons: int = 3
) -> DataFrame:
    """Return each customer's churn probability and the attributes that raise it most above the baseline.

    `reason_<n>_lift` is the drop in probability if that attribute had its average effect. The model is
    additive in the log-odds, so the ranking matches that of the exact Shapley values. Unused reasons are null.
    """
    encoder = model.profile
    contributions = (
        F.struct(
            model.effect(name).alias("effect"),
            F.expr(
                encoder.translate(
                    name, {level: f"{name}: {level}" for level in attribute.levels}
                )
            ).alias("reason"),
        )
        for name, attribute in encoder.attributes.items()
    )
    scored_df = customers.withColumn("profile", F.expr(encoder.encode())).select(
        "customer_id",
        "has_churned",
        model.log_odds().alias("log_odds"),
        F.sort_array(
            F.filter(F.array(*contributions), lambda x: x["effect"] > 0), asc=False
        ).alias("ranked"),
    )
    log_odds = F.col("log_odds")
    columns = {"churn_probability": sigmoid(log_odds)}
    for rank in range(1, num_reasons + 1):
        contribution = F.get("ranked", rank - 1)
        columns[f"reason_{rank}"] = contribution["reason"]
        columns[f"reason_{rank}_lift"] = sigmoid(log_odds) - sigmoid(
            log_odds - contribution["effect"]
        )
    return scored_df.withColumns(columns).drop("log_odds", "ranked")
