"""Monthly snapshots of the customer dimension, and helpers for month-over-month comparisons."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenura.functions.dates import add_months
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.operators.in_place import latest_in_place
from tenura.operators.ranking import latest_per_key
from tenura.operators.relations import local_table, drop_null_rows
from tenura.plans.customers import DIMENSION_COLUMNS, derive_customers
from tenura.storage.tables import PartitionedTable, SnapshotTable

SNAPSHOT_MONTH = "snapshot_month"
LOAD_ORDER = ("loaded_at", "row_id")

# Identifies the state of one month's extract: its row count and a digest of its row ids.
Fingerprint = tuple[int, int]


def _truncate_to_month(extracts: DataFrame) -> DataFrame:
    return extracts.withColumn(SNAPSHOT_MONTH, F.trunc(SNAPSHOT_MONTH, "month"))


def filter_by_months(extracts: DataFrame, months: Iterable[date]) -> DataFrame:
    """Filter to the given calendar months, with a range predicate that is pushed down to the scan."""
    months = sorted(months)
    if not months:
        return extracts.filter(F.lit(False))
    in_range = (F.col(SNAPSHOT_MONTH) >= months[0]) & (
        F.col(SNAPSHOT_MONTH) < add_months(months[-1], 1)
    )
    return extracts.filter(in_range & F.trunc(SNAPSHOT_MONTH, "month").isin(months))


def _deduplicate_extracts(extracts: DataFrame, wide: bool = False) -> DataFrame:
    keyed_rows = _truncate_to_month(drop_null_rows(extracts, "customerid"))
    return (latest_in_place if wide else latest_per_key)(
        keyed_rows, ["customerid", SNAPSHOT_MONTH], LOAD_ORDER
    )


def build_monthly_customers(
    extracts: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """Derive the dimension from the latest loaded row per customer and month. A correction replaces the entire row.

    Set `wide` if most source columns are needed: it trades extra scans of the extracts for a much smaller shuffle.
    """
    return derive_customers(
        _deduplicate_extracts(extracts, wide),
        thresholds,
        keep=[SNAPSHOT_MONTH, "row_id", *keep],
    )


def _value_at_month_offset(value: Column, offset: int, keys: tuple[str, ...]) -> Column:
    window = Window.partitionBy(*keys).orderBy(SNAPSHOT_MONTH)
    is_target_month = F.lead(SNAPSHOT_MONTH, offset).over(window) == F.add_months(
        SNAPSHOT_MONTH, offset
    )
    return F.when(is_target_month, F.lead(value, offset).over(window))


def previous_month_value(value: Column, *keys: str) -> Column:
    """Return the previous calendar month's value, or null. With one row per key and month, there are no hot keys."""
    return _value_at_month_offset(value, -1, keys)


def next_month_value(value: Column, *keys: str) -> Column:
    """Return the next calendar month's value, or null. See `previous_month_value`."""
    return _value_at_month_offset(value, 1, keys)


def with_following_extract(totals: DataFrame) -> DataFrame:
    """Keep the monthly totals whose next calendar month is also present.

    This uses an unpartitioned window, so do not call it on customer-level rows.
    """
    months = F.collect_set(SNAPSHOT_MONTH).over(Window.partitionBy())
    flagged = totals.withColumn(
        "_is_followed", F.array_contains(months, F.add_months(SNAPSHOT_MONTH, 1))
    )
    return flagged.filter("_is_followed").drop("_is_followed")


class ExtractCheckpoint:
    """Stores the fingerprint of each monthly extract that a job has processed, with one row per month."""

    _SCHEMA = f"{SNAPSHOT_MONTH} date, extract_rows bigint, digest bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def pending(self, extracts: DataFrame) -> dict[date, Fingerprint]:
        """Return the fingerprints of months that are unprocessed or have new rows since their checkpoint, in month order."""
        fingerprints = (
            _truncate_to_month(extracts)
            .groupBy(SNAPSHOT_MONTH)
            .agg(F.count("*"), F.bit_xor(F.xxhash64("row_id")))
        )
        return dict(
            sorted(self._by_month(fingerprints).items() - self._finished().items())
        )

    def record(self, fingerprints: Mapping[date, Fingerprint]) -> None:
        rows = [
            (month, *fingerprint)
            for month, fingerprint in {**self._finished(), **fingerprints}.items()
        ]
        self._table.replace(
            local_table(self._table.spark, rows, self._SCHEMA).coalesce(1)
        )

    def _finished(self) -> dict[date, Fingerprint]:
        return self._by_month(self._table.read()) if self._table.exists() else {}

    @staticmethod
    def _by_month(fingerprints: DataFrame) -> dict[date, Fingerprint]:
        return {
            month: (row_count, digest)
            for month, row_count, digest in fingerprints.collect()
        }


class MonthlyDimension:
    """The stored form of `build_monthly_customers`, partitioned so each month can be overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        self.thresholds = thresholds
        self.customers = PartitionedTable(spark, f"{path}/customers", SNAPSHOT_MONTH)
        self.without_id = PartitionedTable(spark, f"{path}/without_id", SNAPSHOT_MONTH)
        self._ledger = ExtractCheckpoint(spark, f"{path}/extracts_seen")

    def backfill(self, extracts: DataFrame, months_per_step: int = 6) -> list[date]:
        """Build and return the new, incomplete or corrected months. An interruption loses at most one step."""
        pending = self._ledger.pending(extracts)
        for months in batched(pending, months_per_step):
            self.rebuild(extracts, months)
            self._ledger.record({month: pending[month] for month in months})
        if not self.customers.exists():
            self.rebuild(extracts, [])
        return list(pending)

    def rebuild(self, extracts: DataFrame, months: Iterable[date]) -> None:
        """Overwrite the given months. `n_records` is the row count per customer and month before deduplication."""
        rows = _truncate_to_month(filter_by_months(extracts, months))
        self.without_id.replace_partitions(rows.filter("customerid IS NULL"))
        duplicate_counts = (
            drop_null_rows(rows, "customerid")
            .groupBy("customerid", SNAPSHOT_MONTH)
            .count()
            .filter("count > 1")
        )
        deduplicated = _deduplicate_extracts(rows).join(
            duplicate_counts, ["customerid", SNAPSHOT_MONTH], "left"
        )
        customers = derive_customers(
            deduplicated, self.thresholds, keep=[SNAPSHOT_MONTH, "row_id", "count"]
        )
        self.customers.replace_partitions(
            customers.selectExpr(
                SNAPSHOT_MONTH,
                *DIMENSION_COLUMNS,
                "row_id",
                "coalesce(count, 1) AS n_records",
            )
        )
