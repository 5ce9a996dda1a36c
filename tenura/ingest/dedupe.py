"""Deduplicate repeated and inconsistently formatted ids to one record per customer."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.operators.joins import null_safe_join
from tenura.operators.ranking import top_per_group
from tenura.plans.customers import STAGED_COLUMNS
from tenura.storage.scratch import materialize
from tenura.storage.warehouse import Model, Warehouse

UNIQUE_CUSTOMERS_MODEL = Model("unique_customers", "staging")
DROPPED_CUSTOMERS_MODEL = Model("dropped_customers", "staging")

_NORMALIZED_ID = "nullif(upper(trim(customer_id)), '')"
_ATTRIBUTES = [column for column in STAGED_COLUMNS if column != "customer_id"]
# Keep the record from the latest point in the customer lifecycle.
_SURVIVORSHIP_ORDER = ("tenure_months", "has_churned", "total_charges")


class DeduplicationResult(NamedTuple):
    survivors: DataFrame
    dropped: DataFrame


def deduplicate_customers(staged: DataFrame) -> DataFrame:
    """Keep one whole record per id, ignoring case and surrounding spaces. `source_id` is that record's original id.

    All columns are used as tiebreakers, so the result is deterministic regardless of row order.
    """
    normalized = staged.selectExpr(
        f"{_NORMALIZED_ID} AS customer_id", *_ATTRIBUTES, "customer_id AS source_id"
    )
    normalized = normalized.filter("customer_id IS NOT NULL")
    tiebreakers = [
        column
        for column in (*_ATTRIBUTES, "source_id")
        if column not in _SURVIVORSHIP_ORDER
    ]
    sort_order = [
        *map(F.desc_nulls_last, _SURVIVORSHIP_ORDER),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    counts = normalized.groupBy("customer_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("source_id").alias("n_spellings"),
    )
    return (
        top_per_group(normalized, ["customer_id"], sort_order, 1, "_rank")
        .drop("_rank")
        .join(counts, "customer_id")
    )


def get_dropped_records(staged: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return the dropped rows with a `reason`. Exact duplicates are grouped, and `n_records` counts those dropped."""
    normalized = staged.withColumn("_id", F.expr(_NORMALIZED_ID))
    survivors_with_duplicates = survivors.filter("n_records > 1").selectExpr(
        "customer_id AS _id",
        f"struct(source_id AS customer_id, {', '.join(_ATTRIBUTES)}) AS _survivor",
    )
    is_survivor = F.struct(*STAGED_COLUMNS).eqNullSafe(F.col("_survivor"))
    reason = F.when(F.col("_id").isNull(), "missing_id").otherwise("duplicate")
    return (
        null_safe_join(
            normalized,
            materialize(survivors_with_duplicates, "contested-ids"),
            ["_id"],
            "left",
        )
        .filter("_id IS NULL OR _survivor IS NOT NULL")
        .groupBy(
            *STAGED_COLUMNS,
            reason.alias("reason"),
            is_survivor.cast("int").alias("_kept"),
        )
        .agg(F.count("*").alias("_copies"))
        .selectExpr(*STAGED_COLUMNS, "reason", "_copies - _kept AS n_records")
        .filter("n_records > 0")
    )


def publish_unique_customers(
    warehouse: Warehouse, staged: DataFrame
) -> DeduplicationResult:
    """Publish the deduplicated customers and an audit table that accounts for every dropped row."""
    survivors = warehouse.publish_table(
        UNIQUE_CUSTOMERS_MODEL, deduplicate_customers(staged)
    )
    return DeduplicationResult(
        survivors,
        warehouse.publish_table(
            DROPPED_CUSTOMERS_MODEL, get_dropped_records(staged, survivors)
        ),
    )
