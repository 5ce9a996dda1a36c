"""A stored customer dimension, updated incrementally from the change feed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.history.changes import (
    ALL_ATTRIBUTES,
    CHANGE_ORDER,
    prepare_customer_changes,
)
from tenura.operators.in_place import latest_in_place
from tenura.operators.joins import null_safe_join
from tenura.operators.parallel import side_by_side
from tenura.operators.ranking import latest_per_key
from tenura.operators.relations import union_relations, drop_null_rows
from tenura.storage.scratch import materialize
from tenura.storage.settings import pin_thresholds
from tenura.storage.tables import AppendTable, UpsertTable

INITIAL_BATCH_ID = -1


class LiveDimension:
    """The latest state of each customer, limited to the dimension columns in `attributes`.

    Each row records its source change, and deletes are stored as tombstones with null attributes. The current row
    is resolved on read by change order, so batches can be replayed or arrive out of order, and an older, late change
    never restores a deleted customer. Changes with a null id are deduplicated and appended to `without_id`, if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attributes: Sequence[str] = ALL_ATTRIBUTES,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        without_id: AppendTable | None = None,
    ):
        self.path = path
        self.attributes = attributes
        self.thresholds = thresholds
        self.without_id = without_id
        self.table = UpsertTable(spark, path, ["customer_id"], order=CHANGE_ORDER)

    def start_from(self, dimension: DataFrame) -> None:
        """Load the initial rows, including duplicates and null ids, unless the table already exists."""
        if not self.table.exists():
            metadata_exprs = (
                "FALSE AS is_deleted",
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
            )
            self.table.merge(
                dimension.selectExpr("customer_id", *self.attributes, *metadata_exprs),
                INITIAL_BATCH_ID,
            )

    def apply(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert each customer's latest change in the batch, without reading the stored customers."""
        latest_changes = latest_in_place(
            drop_null_rows(changes, "customerid"), ["customerid"], CHANGE_ORDER
        )
        latest_states = prepare_customer_changes(
            latest_changes, self.attributes, self.thresholds
        )
        self._write(changes, partial(self.table.merge, latest_states, batch))

    def rewrite(self, changes: DataFrame, batch: int) -> None:
        """Apply a batch by rewriting the whole table. Use instead of `apply` when the batch affects many customers.

        Incoming changes are ranked together with the stored rows, leaving no superseded versions for later batches.
        """
        stored = self.table.read()
        incoming = drop_null_rows(changes, "customerid")
        incoming_ids = incoming.selectExpr("customerid AS customer_id").distinct()
        unchanged = null_safe_join(
            stored.filter("change_id IS NULL"),
            incoming_ids,
            ["customer_id"],
            "left_anti",
        )

        state_expr = f"struct({', '.join([*self.attributes, 'is_deleted'])})"
        stored_changes = drop_null_rows(stored, "change_id")
        stored_states = stored_changes.selectExpr(
            "customer_id AS customerid", *CHANGE_ORDER, f"{state_expr} AS _state"
        )
        latest_changes = latest_in_place(
            union_relations([incoming, stored_states], fill_missing=True),
            ["customerid"],
            CHANGE_ORDER,
        )
        latest_states = prepare_customer_changes(
            latest_changes, self.attributes, self.thresholds, keep=["_state"]
        )
        latest_states = latest_states.withColumn(
            "_state", F.coalesce("_state", F.expr(state_expr))
        )
        merged = union_relations(
            [latest_states.select("customer_id", "_state.*", *CHANGE_ORDER), unchanged]
        )
        self._write(changes, partial(self.table.replace, merged, batch))

    def customers(self, before: int | None = None) -> DataFrame:
        """Return the non-deleted customers, as of now or just before the given batch."""
        return self.table.read(before).filter("NOT is_deleted")

    def movements(self, batch: int) -> DataFrame:
        """Return a batch's deltas: added rows with `sign` 1 and retracted rows with `sign` -1.

        Batch ids must be increasing, and `batch` must be the latest. Each stored row is shuffled at most once,
        and only the versions that the batch replaces are processed further.
        """
        incoming = drop_null_rows(self.table.read_batch(batch), "change_id")
        if not self.table.exists(before=batch):
            return incoming.withColumn("sign", F.lit(1)).filter("NOT is_deleted")
        stored = self.table.read_all_versions(before=batch)
        versions = drop_null_rows(stored, "change_id").join(
            incoming, "customer_id", "left_semi"
        )
        current = latest_per_key(versions, ["customer_id"], CHANGE_ORDER).selectExpr(
            "customer_id", "struct(*) AS _old"
        )
        is_first_change = F.col("_old").isNull()
        is_newer = F.struct(*CHANGE_ORDER) > F.struct(
            *(f"_old.{column}" for column in CHANGE_ORDER)
        )
        applied = materialize(
            incoming.join(current, "customer_id", "left").filter(
                is_first_change | is_newer
            ),
            "moved-customers",
        )

        # A customer's first change retracts all of their initial rows, including duplicates.
        initial_rows = stored.filter("change_id IS NULL").join(
            applied.filter(is_first_change), "customer_id", "left_semi"
        )
        retracted = union_relations(
            [initial_rows, applied.filter(~is_first_change).select("_old.*")]
        ).withColumn("sign", F.lit(-1))
        return union_relations(
            [applied.drop("_old").withColumn("sign", F.lit(1)), retracted]
        ).filter("NOT is_deleted")

    def _write(self, changes: DataFrame, write_dimension: Callable[[], None]) -> None:
        pin_thresholds(self.table.spark, self.path, self.thresholds)
        writes = [write_dimension]
        if self.without_id:
            null_id_changes = changes.filter("customerid IS NULL").distinct()
            writes.append(
                partial(self.without_id.append, null_id_changes, once_per="change_id")
            )
        side_by_side(changes.sparkSession, *writes)
