"""Ingest lines from dealer files as they arrive and record per-file load results in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.numeric import sum_or_zero
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import literal
from tenura.ingest.csv_lines import ACCEPTED, REJECTION_REASONS, SKIPPED
from tenura.ingest.dealer_files import DealerLandingZone
from tenura.operators.relations import union_relations
from tenura.sources.schemas import EXPORT_LINES
from tenura.storage.tables import UpsertTable
from tenura.streaming.job import StreamJob

_STORED_OUTCOMES = (ACCEPTED, *REJECTION_REASONS)


class DealerFileIngest(StreamJob):
    """Appends to a `DealerLandingZone` and maintains one ledger row per file. A file may span multiple batches.

    Accepted and rejected counts come from the written rows, so the ledger always reconciles with the landing zone.
    """

    source = EXPORT_LINES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, path, thresholds)
        self.inbox = DealerLandingZone(spark, path)
        self._ledger = UpsertTable(spark, f"{path}/ledger", ["file_name"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = self.inbox.load(batch_df, batch_id)
        reason_flags = (
            f"bigint(reason = {literal(reason)}) AS {reason}"
            for reason in REJECTION_REASONS
        )
        entries = [
            batch_df.selectExpr("file_name", "landed_at", "1L AS total_lines"),
            accepted.selectExpr("file_name", f"1L AS {ACCEPTED}"),
            rejected.selectExpr(
                "file_name", *reason_flags, "line_no AS first_bad_line_no"
            ),
        ]
        if self._ledger.exists(before=batch_id):
            entries.append(
                self._ledger.read(before=batch_id).join(
                    batch_df.select("file_name").distinct(), "file_name"
                )
            )
        entries_by_file = union_relations(entries, fill_missing=True).groupBy(
            "file_name"
        )
        ledger = entries_by_file.agg(
            F.min("landed_at").alias("landed_at"),
            *(
                sum_or_zero(column).alias(column)
                for column in ("total_lines", *_STORED_OUTCOMES)
            ),
            F.min("first_bad_line_no").alias("first_bad_line_no"),
        )
        self._ledger.merge(ledger, batch_id)

    def read(self) -> DataFrame:
        skipped_expr = f"total_lines - {' - '.join(_STORED_OUTCOMES)} AS {SKIPPED}"
        count_columns = ("total_lines", skipped_expr, *_STORED_OUTCOMES)
        return self._ledger.read().selectExpr(
            "file_name", "landed_at", *count_columns, "first_bad_line_no"
        )
