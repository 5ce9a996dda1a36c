"""Categorical customer features used by the churn models.

Each attribute has a small, fixed set of levels; the last is a fallback for null or unseen values. This lets a model
score any customer and gives its effects readable labels such as "contract_type: month-to-month".
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, takewhile

from tenura.functions import features
from tenura.functions.services import SERVICE_FLAGS
from tenura.functions.sql import Scalar, Sql, case_when, literal, literal_at


@dataclass(frozen=True)
class Attribute:
    """A categorical feature whose value is the first level with a true condition, or `fallback` if none match."""

    conditions: Mapping[str, Sql]
    fallback: str = "other"

    @property
    def levels(self) -> list[str]:
        return [*self.conditions, self.fallback]


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes a customer's attribute levels as one mixed-radix integer in a `profile` column.

    Training and scoring then shuffle, store and group by eight bytes per customer instead of twenty columns.
    """

    attributes: Mapping[str, Attribute]

    def encode(self, names: Iterable[str] | None = None) -> Sql:
        """Return SQL encoding the named attributes (default: all). Partial encodings sum to the full profile."""
        terms = []
        for name in self.attributes if names is None else names:
            conditions = self.attributes[name].conditions.values()
            level_index = case_when(
                ((condition, i) for i, condition in enumerate(conditions)),
                len(conditions),
            )
            terms.append(f"{self._place_value(name)}L * {level_index}")
        return " + ".join(terms)

    def level_no(self, name: str) -> Sql:
        """Return SQL that decodes an attribute's level index from the `profile` column."""
        return f"int(profile div {self._place_value(name)} % {len(self.attributes[name].levels)})"

    def translate(self, name: str, values_by_level: Mapping[str, Scalar]) -> Sql:
        """Return SQL that maps an attribute's encoded level to its value in `values_by_level`."""
        return literal_at(
            [values_by_level[level] for level in self.attributes[name].levels],
            self.level_no(name),
        )

    def _place_value(self, name: str) -> int:
        preceding_names = takewhile(lambda other: other != name, self.attributes)
        return math.prod(
            len(self.attributes[other].levels) for other in preceding_names
        )


def _equality_conditions(column: str, values: Iterable[str]) -> dict[str, Sql]:
    return {value: f"{column} = {literal(value)}" for value in values}


def _flag_attribute(condition: Sql) -> Attribute:
    return Attribute({"yes": condition}, fallback="no")


def _binned_attribute(column: str, edges: Sequence[int]) -> Attribute:
    labels = [
        *(f"{low} to under {high}" for low, high in pairwise(edges)),
        f"{edges[-1]} or more",
    ]
    return Attribute(
        {
            label: f"{column} >= {edge}"
            for label, edge in zip(labels[::-1], edges[::-1], strict=True)
        }
    )


CUSTOMER_PROFILE = ProfileEncoder(
    {
        "contract_type": Attribute(
            _equality_conditions("contract_type", features.CONTRACTS)
        ),
        "tenure_months": _binned_attribute(
            "tenure_months", (0, 1, 6, 12, 24, 36, 48, 72)
        ),
        "monthly_charges": _binned_attribute("monthly_charges", (0, 35, 70, 90)),
        "internet_service_type": Attribute(
            {
                **_equality_conditions(
                    "internet_service_type", features.INTERNET_TYPES
                ),
                "none": "NOT has_internet_service",
            }
        ),
        "payment_method": Attribute(
            {
                "automatic": "is_auto_pay",
                **_equality_conditions("payment_method", features.MANUAL_PAYMENTS),
            }
        ),
        "is_senior_citizen": _flag_attribute("is_senior_citizen = 1"),
        **{
            column: _flag_attribute(column)
            for column in ("is_paperless_billing", "has_partner", "has_dependents")
        },
        **{
            column: _flag_attribute(column)
            for service, column in SERVICE_FLAGS.items()
            if service != "internet_service"
        },
    }
)

# Monthly snapshots add the month-over-month change in charges as a feature.
MONTHLY_PROFILE = ProfileEncoder(
    {
        **CUSTOMER_PROFILE.attributes,
        "charge_change": Attribute(
            {"rise": "charge_change > 0", "cut": "charge_change < 0"}, fallback="none"
        ),
    }
)
