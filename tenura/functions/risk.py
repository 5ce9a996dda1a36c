"""Rule-based churn risk scoring: sum the points for each risk signal and map the score to a label."""

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from tenura.functions.features import AUTOMATIC_PAYMENTS
from tenura.functions.sql import Sql, literal, is_in, literal_at, weighted_count

# Risk labels, mapped to their inclusive upper bound on the score.
RISK_LABELS = {"low": 2, "medium": 5, "high": 8, "critical": 11}
MAX_RISK_SCORE = max(RISK_LABELS.values())

# Matches active customers with high or critical churn risk, whose revenue can still be retained.
IS_AT_RISK = f"(NOT has_churned AND {is_in('churn_risk_label', ('high', 'critical'))})"


@dataclass(frozen=True)
class RiskThresholds:
    """Risk signal thresholds. A signal triggers on a charge strictly above, or tenure strictly below, its threshold."""

    high_monthly_charges: Decimal | int = 70
    short_tenure_months: int = 12


DEFAULT_THRESHOLDS = RiskThresholds()


class RiskSignal(NamedTuple):
    rule: str
    points: int
    condition: Sql


def risk_signals(
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> dict[str, RiskSignal]:
    """Return the risk signals, keyed by name. A condition that evaluates to null scores no points."""
    short_tenure = literal(thresholds.short_tenure_months)
    high_charge = literal(thresholds.high_monthly_charges)
    senior_on_fiber = "is_senior_citizen = 1 AND internet_service_type = 'fiber optic'"
    return {
        "month_to_month": RiskSignal("contract", 3, "contract_type = 'month-to-month'"),
        "one_year": RiskSignal("contract", 1, "contract_type = 'one year'"),
        "short_tenure": RiskSignal("tenure", 2, f"tenure_months < {short_tenure}"),
        "high_charge": RiskSignal("charge", 2, f"monthly_charges > {high_charge}"),
        "no_security": RiskSignal("security", 1, "has_online_security IS NOT TRUE"),
        "no_support": RiskSignal("support", 1, "has_tech_support IS NOT TRUE"),
        "manual_payment": RiskSignal(
            "payment", 1, f"NOT {is_in('payment_method', AUTOMATIC_PAYMENTS)}"
        ),
        "senior_fiber": RiskSignal("senior_fiber", 1, senior_on_fiber),
    }


def points_by_rule(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> dict[str, Sql]:
    """Return the points expression for each of the seven scoring rules."""
    signals_by_rule: dict[str, list[tuple[Sql, int]]] = {}
    for signal in risk_signals(thresholds).values():
        signals_by_rule.setdefault(signal.rule, []).append(
            (signal.condition, signal.points)
        )
    return {rule: weighted_count(signals) for rule, signals in signals_by_rule.items()}


def risk_score(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> Sql:
    """Sum the points from all signals into a non-null score from 0 to `MAX_RISK_SCORE`."""
    return weighted_count(
        (signal.condition, signal.points)
        for signal in risk_signals(thresholds).values()
    )


def risk_label(score: Sql) -> Sql:
    """Map a risk score to its label."""
    labels_by_score = [
        next(label for label, max_score in RISK_LABELS.items() if points <= max_score)
        for points in range(MAX_RISK_SCORE + 1)
    ]
    return literal_at(labels_by_score, score)
