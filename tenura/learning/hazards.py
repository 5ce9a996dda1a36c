"""Cox proportional hazards model of the joint effect of contract, services and payment method on churn."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.sql import bit_mask
from tenura.learning.newton import minimize_with_ridge, unpack_masks
from tenura.operators.relations import local_table
from tenura.operators.running import with_running_total
from tenura.plans.reports import customer_totals
from tenura.storage.scratch import materialize, releasing_intermediates

HAZARD_TERMS = {
    "month_to_month": "contract_type = 'month-to-month'",
    "one_year": "contract_type = 'one year'",
    "fiber_optic": "internet_service_type = 'fiber optic'",
    "senior": "is_senior_citizen = 1",
    **{
        flag: flag
        for flag in (
            "is_auto_pay",
            "is_paperless_billing",
            "has_online_security",
            "has_tech_support",
        )
    },
}
NUM_COMBINATIONS = 2 ** len(HAZARD_TERMS)
TENURES_PER_BAND = 4096


@releasing_intermediates()
def hazard_ratios(customers: DataFrame) -> DataFrame:
    """Estimate each covariate's hazard ratio, using Breslow's method for tied tenures and a ridge penalty.

    Active customers are right-censored at their tenure. Risk sets are aggregated in Spark for any number of tenures;
    only the totals per covariate combination, the loss, the gradient and the Hessian are collected to the driver.
    """
    mask = F.expr(bit_mask(HAZARD_TERMS.values())).alias("terms")
    agg_df = materialize(
        customer_totals(
            customers.filter("tenure_months >= 0"), ["tenure_months", mask]
        ),
        "cox-cells",
    )
    totals = np.zeros((2, NUM_COMBINATIONS), np.int64)
    for combination, *counts in (
        agg_df.groupBy("terms").sum("customers", "churned").collect()
    ):
        totals[:, combination] = counts
    design = unpack_masks(np.arange(NUM_COMBINATIONS), len(HAZARD_TERMS))
    customers_per_term, events_per_term = totals @ design.astype(int)

    risk_sets = materialize(_build_risk_sets(agg_df), "risk-sets")
    objective = partial(_negative_log_likelihood, risk_sets, design, events_per_term)
    coefficients = minimize_with_ridge(objective, penalty=np.ones(len(HAZARD_TERMS)))
    rows = zip(HAZARD_TERMS, customers_per_term, np.exp(coefficients), strict=True)
    return local_table(
        customers.sparkSession,
        rows,
        "term string, customers bigint, hazard_ratio double",
    )


def _build_risk_sets(agg_df: DataFrame) -> DataFrame:
    """Return one row per tenure with churn events, with an `at_risk` array of counts per covariate combination."""
    tenures_df = agg_df.groupBy("tenure_months").agg(
        F.sum("churned").alias("departures"),
        F.map_from_entries(F.collect_list(F.struct("terms", "customers"))).alias(
            "sizes"
        ),
    )
    grid_df = tenures_df.withColumn(
        "terms", F.explode(F.sequence(F.lit(0), F.lit(NUM_COMBINATIONS - 1)))
    )
    grid_df = grid_df.withColumn(
        "size", F.zeroifnull(F.try_element_at("sizes", "terms"))
    ).drop("sizes")
    bucket = -F.floor(F.col("tenure_months") / TENURES_PER_BAND)
    cumulative_df = with_running_total(
        grid_df, ["terms"], [F.desc("tenure_months")], bucket, F.col("size")
    )
    at_risk = F.sort_array(
        F.collect_list(
            F.struct("terms", (F.col("weight_before") + F.col("size")).alias("count"))
        )
    )
    by_event_time = cumulative_df.filter("departures > 0").groupBy(
        "tenure_months", "departures"
    )
    return by_event_time.agg(at_risk["count"].alias("at_risk"))


def _negative_log_likelihood(
    risk_sets: DataFrame,
    design: np.ndarray,
    departed_with_term: np.ndarray,
    coefficients: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    hazards = np.exp(design @ coefficients)
    dim = len(coefficients)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = batch["departures"].to_numpy()
            weights = (
                batch["at_risk"].flatten().to_numpy().reshape(-1, len(hazards))
                * hazards
            )
            probabilities = weights / weights.sum(axis=1, keepdims=True)
            expected = events @ probabilities
            mean_terms = probabilities @ design
            hessian = (design.T * expected) @ design - (
                mean_terms.T * events
            ) @ mean_terms
            values = np.concatenate(
                [
                    [events @ np.log(weights.sum(axis=1))],
                    expected @ design,
                    hessian.ravel(),
                ]
            )
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = np.zeros(1 + dim + dim**2)
    partial_sums_df = risk_sets.mapInArrow(
        compute_partial_sums, "place long, value double"
    )
    for index, value in partial_sums_df.groupBy("place").sum("value").collect():
        sums[index] = value
    loss, gradient, hessian = np.split(sums, [1, 1 + dim])
    return (
        loss[0] - departed_with_term @ coefficients,
        gradient - departed_with_term,
        hessian.reshape(dim, dim),
    )
