"""Refit the weights of the risk score's signals against observed churn."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds, risk_signals
from tenura.functions.sql import bit_mask
from tenura.learning.newton import minimize_with_ridge, unpack_masks
from tenura.operators.relations import local_table
from tenura.plans.reports import customer_totals

_RESULT_SCHEMA = "term string, rule_points int, customers bigint, odds_ratio double"


def refit_rule_weights(
    customers: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Fit a ridge logistic regression on the eight risk signals and return their odds ratios and manual points.

    The fit needs only the counts per signal combination (at most 256). Returns an empty DataFrame unless both
    classes are present, because the loss has no optimum otherwise.
    """
    signals = risk_signals(thresholds)
    signal_mask = F.expr(
        bit_mask(signal.condition for signal in signals.values())
    ).alias("signs")
    counts = customer_totals(customers, [signal_mask]).toArrow().sort_by("signs")
    masks, total, churned = (column.to_numpy() for column in counts.columns)
    if not 0 < churned.sum() < total.sum():
        return local_table(customers.sparkSession, [], _RESULT_SCHEMA)
    design = np.column_stack([unpack_masks(masks, len(signals)), np.ones(len(masks))])

    def logistic_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = design @ coefficients
        softplus = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - softplus)
        loss = total @ softplus - churned @ log_odds
        return (
            loss,
            (total * probs - churned) @ design,
            (design.T * (total * probs * (1 - probs))) @ design,
        )

    coefficients = minimize_with_ridge(
        logistic_loss, penalty=np.append(np.ones(len(signals)), 0)
    )
    rule_points = {
        **{name: signal.points for name, signal in signals.items()},
        "intercept": None,
    }
    rows = zip(
        rule_points,
        rule_points.values(),
        total @ design.astype(int),
        np.exp(coefficients),
        strict=True,
    )
    return local_table(customers.sparkSession, rows, _RESULT_SCHEMA)
