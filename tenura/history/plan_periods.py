"""Exact validity periods of each customer's plan, derived from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.history.changes import prepare_customer_changes, customer_timeline
from tenura.operators.timelines import MIN_CHUNK_ROWS, collapse_runs

PLAN_COLUMNS = (
    "contract_type",
    "payment_method",
    "total_services_subscribed",
    "monthly_charges",
    "has_churned",
)


def build_plan_runs(changes: DataFrame, chunk_rows: int = MIN_CHUNK_ROWS) -> DataFrame:
    """Collapse each customer's consecutive changes with the same plan into runs, treating deletion as its own state."""
    plans = prepare_customer_changes(changes, PLAN_COLUMNS)
    return collapse_runs(
        plans, customer_timeline(plans, chunk_rows), [*PLAN_COLUMNS, "is_deleted"]
    )


def build_plan_periods(
    changes: DataFrame, chunk_rows: int = MIN_CHUNK_ROWS
) -> DataFrame:
    """Return one row per plan period, valid from its first change until the next different plan or delete."""
    return (
        build_plan_runs(changes, chunk_rows)
        .filter("NOT is_deleted")
        .selectExpr(
            "change_id",
            "customer_id",
            "changed_at AS valid_from",
            "next_run.changed_at AS valid_to",
            *PLAN_COLUMNS,
            "run_rows AS n_changes",
            "next_run.is_deleted IS TRUE AS ended_by_delete",
        )
    )


def get_plans_as_of(periods: DataFrame, as_of: Column) -> DataFrame:
    """Return each customer's plan at a point in time, omitting customers who are deleted or not yet seen at that time."""
    return periods.filter(
        (F.col("valid_from") <= as_of) & ~(F.col("valid_to") <= as_of).eqNullSafe(True)
    )
