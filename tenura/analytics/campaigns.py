"""Customer selection for retention campaigns."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.risk import IS_AT_RISK
from tenura.operators.ranking import filter_unique_keys, top_per_group
from tenura.operators.running import with_running_total
from tenura.storage.scratch import materialize

# Sampling hashes are uniformly distributed, so a three-digit hex prefix splits any stratum into 4096 even buckets.
_BAND_DIGITS = 3


def get_contactable_at_risk_customers(customers: DataFrame) -> DataFrame:
    """Return active customers at high or critical risk who are uniquely identified by their `customer_id`."""
    return filter_unique_keys(customers, "customer_id").filter(IS_AT_RISK)


def build_call_list(customers: DataFrame, calls_per_contract: int = 100) -> DataFrame:
    """Return the top customers to call per contract type, ranked by highest risk score, then highest charge."""
    order_by = [
        F.desc("churn_risk_score"),
        F.desc_nulls_last("monthly_charges"),
        F.asc("customer_id"),
    ]
    calls = top_per_group(
        get_contactable_at_risk_customers(customers),
        ["contract_type"],
        order_by,
        calls_per_contract,
        "call_order",
    )
    return calls.select(
        "customer_id",
        "contract_type",
        "call_order",
        "churn_risk_score",
        "churn_risk_label",
        "monthly_charges",
        "tenure_months",
    )


def sample_control_group(
    customers: DataFrame, campaign: str, fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Sample exactly `fraction` (rounded up) of the at-risk customers in each contract type and risk label stratum.

    Customers with the lowest MD5 of '<campaign>:<customer id>' are selected, so the sample is reproducible and
    auditable.
    """
    strata = ["contract_type", "churn_risk_label"]
    sample_hash = F.md5(F.concat(F.lit(f"{campaign}:"), "customer_id"))
    candidates = get_contactable_at_risk_customers(customers).select(
        "customer_id", *strata, sample_hash.alias("ticket")
    )
    ranked = with_running_total(
        materialize(candidates, "campaign-tickets"),
        strata,
        ["ticket", "customer_id"],
        band=F.substring("ticket", 1, _BAND_DIGITS),
        weight=F.lit(1),
    )
    sample_size = f"(group_weight * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    return ranked.filter(f"weight_before < {sample_size}").selectExpr(
        "customer_id",
        *strata,
        "group_weight AS stratum_customers",
        f"{sample_size} AS sampled_customers",
    )
