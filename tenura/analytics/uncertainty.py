"""Bootstrap confidence intervals for the share of recurring revenue that is lost to churn."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.features import MAX_MONTHLY_CHARGE

_GROUP_KEYS = ["contract_type", "churn_risk_label"]
_RESULT_SCHEMA = (
    "contract_type string, churn_risk_label string, customers bigint, "
    "churned_mrr_share double, share_low double, share_high double"
)


def churned_share_intervals(
    customers: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the churned revenue share and its percentile bootstrap interval by contract type and risk label.

    Sampling a group's customers with replacement is equivalent to a multinomial draw over its distinct
    (charge, outcome) pairs. Spark counts those pairs, at most 40,000 within the valid charge range, so resampling
    costs the same for a billion customers as for a million and does not depend on row order.
    """
    tail_probability = (1 - confidence) / 2

    def bootstrap_group(pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by([("cents", "ascending"), ("lost_cents", "ascending")])
        counts, cents, lost_cents = (
            pairs[column].to_numpy() for column in ("count", "cents", "lost_cents")
        )
        sample_size = counts.sum()
        rng = np.random.default_rng(seed)
        probabilities = counts / sample_size
        draws = (
            rng.multinomial(sample_size, probabilities) for _ in range(n_resamples)
        )
        low, high = np.quantile(
            [(x @ lost_cents) / (x @ cents) for x in draws],
            [tail_probability, 1 - tail_probability],
        )
        stats = {
            "customers": [sample_size],
            "churned_mrr_share": [(counts @ lost_cents) / (counts @ cents)],
            "share_low": [low],
            "share_high": [high],
        }
        return pa.table(
            {**{column: pairs[column][:1] for column in _GROUP_KEYS}, **stats}
        )

    cents = (F.col("monthly_charges") * 100).cast("bigint")
    return (
        customers.filter(
            f"monthly_charges > 0 AND monthly_charges <= {MAX_MONTHLY_CHARGE}"
        )
        .groupBy(
            *_GROUP_KEYS,
            cents.alias("cents"),
            (cents * F.col("has_churned").cast("int")).alias("lost_cents"),
        )
        .count()
        .groupBy(*_GROUP_KEYS)
        .applyInArrow(bootstrap_group, _RESULT_SCHEMA)
    )
