"""Transform raw accounts into the customer dimension and the churn fact table.

Every step is a projection or a filter, so there is no shuffle. Duplicate rows and null IDs are preserved for
the data quality checks to detect.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import cleaning, features
from tenura.functions.keys import NULL_KEY_PLACEHOLDER, surrogate_key
from tenura.functions.risk import (
    DEFAULT_THRESHOLDS,
    RiskThresholds,
    points_by_rule,
    risk_label,
    risk_score,
)
from tenura.functions.services import ADD_ONS, SERVICE_FLAGS, service_count
from tenura.functions.sql import Sql, select_list

AMOUNTS = {
    "monthly_charges": cleaning.Money.from_number("monthlycharges"),
    "total_charges": cleaning.Money.from_text("totalcharges"),
}

STAGED_COLUMNS: dict[str, Sql] = {
    "customer_id": "string(customerid)",
    "gender": cleaning.normalize_text("gender"),
    "is_senior_citizen": "int(seniorcitizen)",
    "has_partner": cleaning.yes_flag("partner"),
    "has_dependents": cleaning.yes_flag("dependents"),
    "tenure_months": "int(tenure)",
    "contract_type": cleaning.normalize_text("contract"),
    "is_paperless_billing": cleaning.yes_flag("paperlessbilling"),
    "payment_method": cleaning.normalize_text("paymentmethod"),
    **{column: amount.strict for column, amount in AMOUNTS.items()},
    "has_phone_service": cleaning.yes_flag("phoneservice"),
    "has_multiple_lines": cleaning.yes_no_unknown_flag("multiplelines"),
    "internet_service_type": cleaning.product_type("internetservice"),
    "has_internet_service": cleaning.has_product("internetservice"),
    **{
        SERVICE_FLAGS[name]: cleaning.add_on_flag(
            name.replace("_", ""), "internetservice"
        )
        for name in ADD_ONS
    },
    "has_churned": cleaning.yes_flag("churn"),
}

DIMENSION_COLUMNS = (
    *("customer_sk", "customer_id"),
    *("gender", "is_senior_citizen", "has_partner", "has_dependents", "household_type"),
    *("tenure_months", "tenure_segment"),
    *("contract_type", "contract_length_months", "contract_term_label"),
    *("is_paperless_billing", "payment_method", "is_auto_pay"),
    *(
        "has_phone_service",
        "has_multiple_lines",
        "has_internet_service",
        "internet_service_type",
    ),
    *(SERVICE_FLAGS[name] for name in ADD_ONS),
    "total_services_subscribed",
    *("monthly_charges", "total_charges", "total_charges_imputed", "avg_monthly_spend"),
    *("monthly_charges_tier", "implied_annual_discount"),
    *("churn_risk_score", "churn_risk_label", "has_churned"),
)

_CHURN_CONTEXT = (
    *("total_services_subscribed", "has_internet_service", "internet_service_type"),
    *("churn_risk_score", "churn_risk_label", "payment_method", "is_auto_pay"),
    *("gender", "is_senior_citizen", "household_type"),
)
CHURN_FACT_COLUMNS: dict[str, Sql] = {
    "customer_sk": "customer_sk",
    "customer_id": "customer_id",
    "months_before_churn": "tenure_months",
    "tenure_segment_at_churn": "tenure_segment",
    "contract_at_churn": "contract_type",
    "monthly_charges_at_churn": "monthly_charges",
    "lifetime_revenue": "total_charges_imputed",
    "monthly_revenue_lost": "monthly_charges",
    "estimated_contract_revenue_lost": features.remaining_term_revenue(
        "monthly_charges", "contract_length_months", "tenure_months"
    ),
    "annualised_ltv": features.annualised_value(
        "total_charges_imputed", "tenure_months"
    ),
    **{column: column for column in _CHURN_CONTEXT},
}


def feature_columns(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> dict[str, Sql]:
    """Map each enrichment feature to its SQL expression over the staged columns."""
    imputed_total = features.imputed_total("total_charges", "monthly_charges")
    return {
        "tenure_segment": features.tenure_segment("tenure_months"),
        "contract_length_months": features.contract_length("contract_type"),
        "contract_term_label": features.contract_term_label("contract_type"),
        "is_auto_pay": features.is_auto_pay("payment_method"),
        "total_charges_imputed": imputed_total,
        "avg_monthly_spend": features.average_monthly_spend(
            imputed_total, "tenure_months"
        ),
        "implied_annual_discount": features.implied_annual_discount(
            "monthly_charges", imputed_total
        ),
        "total_services_subscribed": service_count(),
        "household_type": features.household_type("has_partner", "has_dependents"),
        "churn_risk_score": risk_score(thresholds),
        "monthly_charges_tier": features.charges_tier("monthly_charges"),
    }


def with_audit_timestamp(
    df: DataFrame, column: str = "updated_at", as_of: datetime | None = None
) -> DataFrame:
    """Add the same audit timestamp to every row: `as_of` if given, otherwise the query execution time."""
    return df.withColumn(
        column, F.current_timestamp() if as_of is None else F.lit(as_of)
    )


def stage_accounts(accounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, clean and cast the 21 source columns. Columns in `keep` pass through unchanged."""
    return accounts.selectExpr(*keep, *select_list(STAGED_COLUMNS))


def enrich(
    staged: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add tenure, contract, payment, spend, service, household and risk features."""
    return staged.selectExpr("*", *select_list(feature_columns(thresholds)))


def to_dimension(
    enriched: DataFrame, keep: Sequence[str] = (), null_text: str = NULL_KEY_PLACEHOLDER
) -> DataFrame:
    """Add the surrogate key and risk label, and select the columns in dimension schema order."""
    derived_columns = {
        "customer_sk": surrogate_key("customer_id", null_text=null_text),
        "churn_risk_label": risk_label("churn_risk_score"),
    }
    columns = {
        column: derived_columns.get(column, column) for column in DIMENSION_COLUMNS
    }
    return enriched.selectExpr(*keep, *select_list(columns))


def derive_customers(
    accounts: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive the dimension columns from any batch or streaming DataFrame with the 21 source columns."""
    return to_dimension(enrich(stage_accounts(accounts, keep), thresholds), keep)


def risk_breakdown(
    staged: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each customer's points per risk rule, total risk score and risk label."""
    points_columns = {
        f"{rule}_points": expr for rule, expr in points_by_rule(thresholds).items()
    }
    return (
        staged.selectExpr("customer_id", *select_list(points_columns))
        .withColumn("churn_risk_score", F.expr(" + ".join(points_columns)))
        .withColumn("churn_risk_label", F.expr(risk_label("churn_risk_score")))
    )


def churned(customers: DataFrame) -> DataFrame:
    """Filter to churned customers."""
    return customers.filter("has_churned")


def churn_events(customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the churn fact table: churned customers with their attributes at churn and lost revenue."""
    columns = {"churn_event_sk": "customer_sk", **CHURN_FACT_COLUMNS}
    return churned(customers).selectExpr(*keep, *select_list(columns))
