"""Propagate personal data erasures from the source to derived tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.history.changes import CHANGE_ORDER, IS_DELETE
from tenura.operators.joins import null_safe_join
from tenura.operators.parallel import side_by_side
from tenura.operators.ranking import latest_per_key
from tenura.operators.relations import union_relations
from tenura.storage.scratch import materialize
from tenura.storage.warehouse import Model, Warehouse

PURGED_LAYER = "purged"


def get_erased_ids(changes: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete, which excludes ids that were later reinserted.

    Only the changes for ids with at least one delete need to be ranked.
    """
    deleted_ids = changes.filter(IS_DELETE).select("customerid").dropna().distinct()
    candidates = null_safe_join(
        changes, materialize(deleted_ids, "deleted-ids"), ["customerid"], "left_semi"
    )
    latest_changes = latest_per_key(candidates, ["customerid"], CHANGE_ORDER)
    return materialize(
        latest_changes.filter(IS_DELETE).select("customerid"), "erased-ids"
    )


def mark_erased_rows(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Add `erased_id`, null for retained rows. Spark can split this join's partitions if skewed by a hot or null id."""
    return null_safe_join(
        df,
        erased_ids.withColumn("erased_id", F.col("customerid")),
        ["customerid"],
        "left",
    )


def publish_purged_copies(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Publish a copy of each table without the erased customers, and return one row of erasure counts per table.

    The inputs are not modified. Each copy is audited for erased ids before it is published.
    """
    erased_ids = get_erased_ids(changes)

    def audit_erasure(purged: DataFrame) -> None:
        if (
            unpurged_count := mark_erased_rows(purged, erased_ids)
            .filter("erased_id IS NOT NULL")
            .count()
        ):
            raise RuntimeError(
                f"{unpurged_count} rows of erased customers are still in a purged copy."
            )

    def purge_table(name: str, df: DataFrame) -> DataFrame:
        marked = mark_erased_rows(df, erased_ids)
        retained = marked.filter("erased_id IS NULL").drop("erased_id")
        purged = warehouse.publish_table(
            Model(name, PURGED_LAYER), retained, audit_erasure
        )
        return marked.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_before"),
            F.count("erased_id").alias("rows_erased"),
            F.lit(purged.count()).cast("bigint").alias("rows_after"),
            F.count_distinct("erased_id").alias("customers_erased"),
        )

    return union_relations(
        side_by_side(
            warehouse.spark, *(partial(purge_table, *table) for table in tables.items())
        )
    )
