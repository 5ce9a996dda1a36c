"""Customer features derived from cleaned columns. Each argument is a column name or an expression."""

from typing import NamedTuple

from tenura.functions.cleaning import MONEY_TYPE
from tenura.functions.sql import (
    Sql,
    bit_mask,
    case_when,
    is_true,
    lookup,
    is_in,
    literal_at,
)

LARGE_MONEY_TYPE = "decimal(14,2)"


class Contract(NamedTuple):
    months: int
    term_label: str


# Supported contract types.
CONTRACTS = {
    "month-to-month": Contract(1, "short-term"),
    "one year": Contract(12, "medium-term"),
    "two year": Contract(24, "long-term"),
}
# Supported internet service types and payment methods.
INTERNET_TYPES = ("dsl", "fiber optic")
MANUAL_PAYMENTS = ("electronic check", "mailed check")
AUTOMATIC_PAYMENTS = ("bank transfer (automatic)", "credit card (automatic)")
# Customer lifecycle stages, mapped to their minimum tenure in months.
TENURE_STAGES = {"new": 0, "early": 1, "developing": 13, "established": 25, "loyal": 49}
# Upper bounds for valid tenure and monthly charge values.
MAX_TENURE_MONTHS = 120
MAX_MONTHLY_CHARGE = 200
# Price tiers, mapped to their exclusive upper bound on the monthly charge.
CHARGE_TIERS = {"low": 35, "medium": 65, "high": 90, "premium": None}
# Household types in bitmask order: no partner or dependents, partner only, dependents only, both.
HOUSEHOLDS = ("single", "couple", "single_parent", "family")


def tenure_segment(tenure: Sql) -> Sql:
    """Bucket tenure into a lifecycle stage. Null and negative values fall into the last stage."""
    *earlier_stages, last_stage = TENURE_STAGES
    upper_bounds = zip(
        TENURE_STAGES.values(), [last_stage, *earlier_stages], strict=True
    )
    return case_when(
        ((f"{tenure} < {bound}", stage) for bound, stage in upper_bounds),
        default=last_stage,
    )


def charges_tier(charge: Sql) -> Sql:
    """Bucket a monthly charge into a price tier. Null charges fall into the top tier."""
    *bounded_tiers, top_tier = CHARGE_TIERS
    return case_when(
        ((f"{charge} < {CHARGE_TIERS[tier]}", tier) for tier in bounded_tiers),
        default=top_tier,
    )


def contract_length(contract: Sql) -> Sql:
    """Return the contract term in months, or null for an unknown contract type."""
    return lookup(contract, {name: terms.months for name, terms in CONTRACTS.items()})


def contract_term_label(contract: Sql) -> Sql:
    """Return the short-, medium- or long-term label, or null for an unknown contract type."""
    return lookup(
        contract, {name: terms.term_label for name, terms in CONTRACTS.items()}
    )


def is_auto_pay(payment_method: Sql) -> Sql:
    """Return true for automatic payment methods and false for anything else, including null."""
    return is_true(is_in(payment_method, AUTOMATIC_PAYMENTS))


def household_type(has_partner: Sql, has_dependents: Sql) -> Sql:
    """Derive the household type from the partner and dependents flags."""
    return literal_at(HOUSEHOLDS, bit_mask([has_partner, has_dependents]))


def imputed_total(total: Sql, charge: Sql) -> Sql:
    """Return lifetime charges, imputing one month's charge for customers who have not been billed yet."""
    return f"coalesce({total}, {charge})"


def _spend_per_month(total: Sql, tenure: Sql) -> Sql:
    """Divide lifetime charges by tenure, or return null at tenure 0. Spark gives the result 13 decimal places."""
    return f"({total} / nullif({tenure}, 0))"


def average_monthly_spend(total: Sql, tenure: Sql) -> Sql:
    """Return lifetime charges per month of tenure, rounded to cents."""
    return f"cast({_spend_per_month(total, tenure)} AS {MONEY_TYPE})"


def annualised_value(total: Sql, tenure: Sql) -> Sql:
    """Return 12 times the average monthly spend, without first rounding the average to cents."""
    return f"cast({_spend_per_month(total, tenure)} * 12 AS {LARGE_MONEY_TYPE})"


def implied_annual_discount(charge: Sql, total: Sql) -> Sql:
    """Return 12 times the current monthly charge minus lifetime charges; usually negative after the first year."""
    return f"cast(12 * {charge} - {total} AS {LARGE_MONEY_TYPE})"


def months_to_renewal(term_months: Sql, tenure: Sql) -> Sql:
    """Return the number of months until the next contract renewal, which is a full term in a renewal month."""
    return f"({term_months} - {tenure} % {term_months})"


def remaining_term_revenue(charge: Sql, term_months: Sql, tenure: Sql) -> Sql:
    """Return the revenue remaining until the next contract renewal."""
    return f"cast({charge} * {months_to_renewal(term_months, tenure)} AS {LARGE_MONEY_TYPE})"
