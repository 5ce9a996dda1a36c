"""Data quality check suites for each layer, keyed by model name."""

from collections.abc import Mapping, Sequence

from tenura.functions import features
from tenura.functions.risk import MAX_RISK_SCORE, RISK_LABELS
from tenura.functions.services import SERVICES
from tenura.plans import build
from tenura.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    IsNull,
    NotNull,
    References,
    Unique,
)
from tenura.sources.schemas import SUBSCRIBERS

Suite = Mapping[str, Sequence[Check]]


def with_not_null_checks(*checks: Check) -> list[Check]:
    """Return the given checks, each preceded by a `NotNull` check on the same column."""
    return [item for check in checks for item in (NotNull(check.column), check)]


TOTAL_IN_RANGE = AcceptedRange(
    "total_charges", 0, 100_000, scope="total_charges IS NOT NULL"
)
SPEND_IN_RANGE = AcceptedRange(
    "avg_monthly_spend", 0, 500, scope="avg_monthly_spend IS NOT NULL"
)
_SERVICES_IN_RANGE = AcceptedRange("total_services_subscribed", 0, len(SERVICES))

# Checks that every staged account must pass, regardless of its source.
STAGED_CHECKS = (
    *with_not_null_checks(
        Unique("customer_id"),
        AcceptedValues("gender", ("male", "female")),
        AcceptedValues("is_senior_citizen", (0, 1)),
        AcceptedRange("tenure_months", 0, features.MAX_TENURE_MONTHS),
        AcceptedValues("contract_type", tuple(features.CONTRACTS)),
        AcceptedRange("monthly_charges", 0, features.MAX_MONTHLY_CHARGE),
        AcceptedValues(
            "payment_method", features.MANUAL_PAYMENTS + features.AUTOMATIC_PAYMENTS
        ),
    ),
    TOTAL_IN_RANGE,
    AcceptedValues("internet_service_type", features.INTERNET_TYPES),
    NotNull("has_churned"),
)

STAGING_SUITE: Suite = {
    SUBSCRIBERS.name: with_not_null_checks(Unique("customerid")),
    build.STAGING.name: STAGED_CHECKS,
}

ENRICHED_SUITE: Suite = {
    build.ENRICHED.name: (
        *with_not_null_checks(
            Unique("customer_id"),
            AcceptedValues("tenure_segment", tuple(features.TENURE_STAGES)),
            AcceptedValues(
                "contract_length_months",
                tuple(c.months for c in features.CONTRACTS.values()),
            ),
            _SERVICES_IN_RANGE,
            AcceptedRange("churn_risk_score", 0, MAX_RISK_SCORE),
            AcceptedValues("household_type", features.HOUSEHOLDS),
            AcceptedValues("monthly_charges_tier", tuple(features.CHARGE_TIERS)),
        ),
        NotNull("is_auto_pay"),
        SPEND_IN_RANGE,
    ),
}

MART_SUITE: Suite = {
    build.DIMENSION.name: (
        *with_not_null_checks(
            Unique("customer_sk"),
            Unique("customer_id"),
            AcceptedValues("churn_risk_label", tuple(RISK_LABELS)),
            _SERVICES_IN_RANGE,
        ),
        NotNull("has_churned"),
    ),
    build.CHURN_FACT.name: (
        *with_not_null_checks(
            Unique("churn_event_sk"),
            Unique("customer_id"),
            AcceptedRange("lifetime_revenue", lowest=0),
            AcceptedRange("monthly_revenue_lost", lowest=0),
        ),
        References("customer_id", build.DIMENSION.name, "customer_id"),
    ),
    build.SERVICE_REPORT.name: (
        *with_not_null_checks(Unique("service_name")),
        AcceptedRange("adoption_rate_pct", 0, 100),
    ),
    build.SEGMENT_REPORT.name: with_not_null_checks(
        Unique("segment_sk"),
        AcceptedRange("churn_rate_pct", 0, 100),
        AcceptedRange("retention_rate_pct", 0, 100),
    ),
}

FULL_SUITE: Suite = {**STAGING_SUITE, **ENRICHED_SUITE, **MART_SUITE}

# Conditional checks on enriched customers; each applies only to the rows matching its scope.
SCOPED_CHECKS = {
    "total_in_range": TOTAL_IN_RANGE,
    "spend_in_range": SPEND_IN_RANGE,
    "total_present": NotNull("total_charges", scope="tenure_months > 0"),
    "lines_need_phone": IsNull("has_multiple_lines", scope="NOT has_phone_service"),
}
