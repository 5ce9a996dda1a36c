"""Queries that isolate one cleaning rule or feature for auditing across the subscriber table.

Each query is a projection of the full model, so the results always match it, and column pruning limits Spark to
reading and computing only the required columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.services import ADD_ONS, SERVICE_FLAGS
from tenura.plans import customers
from tenura.plans.inputs import read_customers, read_staged


def _select_staged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_staged(spark, data_dir).select("customer_id", *columns)


def _select_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_customers(spark, data_dir).select("customer_id", *columns)


def _select_churn_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return customers.churn_events(read_customers(spark, data_dir)).select(
        "customer_id", *columns
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that staging renames without cleaning."""
    return _select_staged(spark, data_dir, "is_senior_citizen", "tenure_months")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical columns, trimmed and lowercased."""
    return _select_staged(spark, data_dir, "gender", "contract_type", "payment_method")


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boolean flags that are true for 'yes' and false otherwise."""
    flag_columns = (
        "has_partner",
        "has_dependents",
        "is_paperless_billing",
        "has_phone_service",
        "has_churned",
    )
    return _select_staged(spark, data_dir, *flag_columns)


def tristate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiple-lines flag, which is null for customers without phone service."""
    return _select_staged(spark, data_dir, "has_multiple_lines")


def internet_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internet service type and subscription flag."""
    return _select_staged(
        spark, data_dir, "internet_service_type", "has_internet_service"
    )


def gated_addon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six add-on flags, which are null for customers without internet service."""
    return _select_staged(spark, data_dir, *(SERVICE_FLAGS[name] for name in ADD_ONS))


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly charges rounded to cents."""
    return _select_staged(spark, data_dir, "monthly_charges")


def blank_safe_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total charges parsed from strings that may be blank."""
    return _select_staged(spark, data_dir, "total_charges")


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID with the query execution timestamp, which is the same for all rows."""
    return customers.with_audit_timestamp(_select_staged(spark, data_dir), "_loaded_at")


def tenure_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's tenure and tenure segment."""
    return _select_customers(spark, data_dir, "tenure_months", "tenure_segment")


def contract_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's contract type and contract length in months."""
    return _select_customers(spark, data_dir, "contract_type", "contract_length_months")


def contract_term_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's contract type and term label (short, medium or long)."""
    return _select_customers(spark, data_dir, "contract_type", "contract_term_label")


def auto_pay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's payment method and auto-pay flag."""
    return _select_customers(spark, data_dir, "payment_method", "is_auto_pay")


def impute_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total charges before and after imputing missing values."""
    return _select_customers(
        spark, data_dir, "total_charges", "monthly_charges", "total_charges_imputed"
    )


def avg_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime charges averaged over months of tenure."""
    return _select_customers(
        spark, data_dir, "total_charges_imputed", "tenure_months", "avg_monthly_spend"
    )


def implied_annual_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualised current monthly charge minus lifetime charges."""
    return _select_customers(
        spark,
        data_dir,
        "monthly_charges",
        "total_charges_imputed",
        "implied_annual_discount",
    )


def service_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of subscribed services per customer."""
    return _select_customers(spark, data_dir, "total_services_subscribed")


def household_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household type derived from the partner and dependents flags."""
    return _select_customers(
        spark, data_dir, "has_partner", "has_dependents", "household_type"
    )


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn risk score computed with the default thresholds."""
    return _select_customers(spark, data_dir, "churn_risk_score")


def charges_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly charges and price tier."""
    return _select_customers(spark, data_dir, "monthly_charges", "monthly_charges_tier")


def churn_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk score and label."""
    return _select_customers(spark, data_dir, "churn_risk_score", "churn_risk_label")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID with its surrogate key."""
    return _select_customers(spark, data_dir, "customer_sk")


def contract_revenue_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated revenue lost per churned customer up to the next contract renewal."""
    input_columns = (
        "contract_at_churn",
        "months_before_churn",
        "monthly_charges_at_churn",
    )
    return _select_churn_events(
        spark, data_dir, *input_columns, "estimated_contract_revenue_lost"
    )


def annualised_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churned customer's revenue per year of tenure."""
    return _select_churn_events(
        spark, data_dir, "lifetime_revenue", "months_before_churn", "annualised_ltv"
    )


def filter_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the customer dimension to churned customers."""
    return customers.churned(read_customers(spark, data_dir))
