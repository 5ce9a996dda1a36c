"""Load dealer CSV lines into raw tables and upsert their records into the subscriber table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.ingest.csv_lines import parse_lines, split_records_and_rejects
from tenura.operators.joins import null_safe_join
from tenura.operators.ranking import latest_per_key
from tenura.sources.schemas import ACCOUNT_COLUMNS
from tenura.storage.scratch import materialize, releasing_intermediates
from tenura.storage.tables import AppendTable, UpsertTable

RECORD_ORDER = ("landed_at", "line_id")


class DealerLandingZone:
    """Raw tables for accepted dealer records and quarantined lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = AppendTable(spark, f"{path}/records")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")

    def load(
        self, lines: DataFrame, batch: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Parse the lines once, append them to the records and quarantine tables, and return the rows added to each.

        Loads are idempotent per batch id. Without a batch id, each table deduplicates on `line_id`, so
        loads can safely overlap or be retried.
        """
        dedup_key = "line_id" if batch is None else None
        parsed = parse_lines(lines).persist()
        try:
            records, rejects = split_records_and_rejects(parsed)
            return self.records.append(
                records, batch, dedup_key
            ), self.quarantine.append(rejects, batch, dedup_key)
        finally:
            parsed.unpersist()


class SubscriberReplica:
    """A stored subscriber table in which an account's latest dealer record replaces all of its existing rows.

    Each row records its source line, so files can be replayed or applied out of order.
    `merge_action` describes a row relative to the initial load: 'kept', 'updated' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["customerid"])

    def start_from(self, accounts: DataFrame) -> None:
        """Load the initial rows, unless the table already exists."""
        metadata_exprs = (
            "'kept' AS merge_action",
            "bigint(NULL) AS line_id",
            "timestamp(NULL) AS landed_at",
        )
        if not self._table.exists():
            self._table.merge(accounts.selectExpr(*ACCOUNT_COLUMNS, *metadata_exprs))

    @releasing_intermediates()
    def upsert(self, records: DataFrame) -> None:
        latest = materialize(
            latest_per_key(records, ["customerid"], RECORD_ORDER), "latest-records"
        )
        order_key = F.struct(*RECORD_ORDER)
        existing = (
            null_safe_join(
                self._table.read_all_versions(),
                latest.select("customerid"),
                ["customerid"],
                "left_semi",
            )
            .groupBy("customerid")
            .agg(
                F.max(order_key).alias("stored"),
                F.bool_or(F.col("merge_action") != "inserted").alias("was_there"),
            )
        )
        upserts = latest.join(existing, "customerid", "left").filter(
            F.isnull("stored") | (order_key > F.col("stored"))
        )
        merge_action = "if(was_there, 'updated', 'inserted') AS merge_action"
        self._table.merge(
            upserts.selectExpr(*ACCOUNT_COLUMNS, merge_action, "line_id", "landed_at")
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("landed_at")
