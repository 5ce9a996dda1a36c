"""Shared definitions for jobs that consume the change feed.

Every change except a delete carries the full after-image of the account. An account's changes are applied
in `CHANGE_ORDER`, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import select_list
from tenura.operators.timelines import MIN_CHUNK_ROWS, Timeline
from tenura.plans.customers import DIMENSION_COLUMNS, churned, derive_customers

CHANGE_ORDER = ("changed_at", "change_id")
IS_DELETE = "op = 'delete'"
IS_INSERT = "op = 'insert'"

ALL_ATTRIBUTES = tuple(
    column for column in DIMENSION_COLUMNS if column != "customer_id"
)


def prepare_customer_changes(
    changes: DataFrame,
    attributes: Sequence[str],
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive `is_deleted` and the given dimension attributes (null for deletes) for changes with a non-null id."""
    passthrough_columns = [*CHANGE_ORDER, *keep]
    derived = derive_customers(
        changes.filter("customerid IS NOT NULL"),
        thresholds,
        keep=["op", *passthrough_columns],
    )
    attribute_exprs = {
        column: f"if({IS_DELETE}, NULL, {column})" for column in attributes
    }
    return derived.selectExpr(
        "customer_id",
        *select_list(attribute_exprs),
        f"{IS_DELETE} AS is_deleted",
        *passthrough_columns,
    )


def get_initially_churned_ids(dimension: DataFrame) -> DataFrame:
    """Return ids that churned before the feed began. When unioned with changes, they have no timestamp and sort first."""
    return churned(dimension).select("customer_id", "has_churned").dropna().distinct()


def customer_timeline(changes: DataFrame, chunk_rows: int = MIN_CHUNK_ROWS) -> Timeline:
    """Build a timeline that orders each customer's changes and splits hot keys into chunks."""
    return Timeline.measure(
        changes, "customer_id", *CHANGE_ORDER, chunk_rows=chunk_rows
    )
