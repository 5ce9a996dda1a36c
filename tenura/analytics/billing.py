"""Reconcile the change in each account's billed total against its monthly charge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.history.monthly import SNAPSHOT_MONTH, previous_month_value

AMOUNT_TYPE = "decimal(22,2)"


def find_billing_discrepancies(snapshots: DataFrame) -> DataFrame:
    """Return the account-months that are 'under_billed' or 'over_billed' (with the `gap`), or 'unverifiable'.

    Each month is compared with the previous one. The elapsed tenure months may have been billed at either month's
    charge, so any amount from `expected_low` to `expected_high` is valid. A null value or a decrease in tenure makes
    the month unverifiable, except that a null total on a new account is treated as zero.
    """
    total = F.coalesce("total_charges", F.when(F.col("tenure_months") == 0, F.lit(0)))
    metrics = F.struct(
        F.col("tenure_months").cast("bigint").alias("tenure"),
        total.alias("total"),
        "monthly_charges",
    )
    pairs = snapshots.select(SNAPSHOT_MONTH, "customer_id", metrics.alias("now"))
    pairs = pairs.withColumn(
        "before", previous_month_value(F.col("now"), "customer_id")
    ).filter("before IS NOT NULL")

    months, billed = (
        F.col("now")[field] - F.col("before")[field] for field in ("tenure", "total")
    )
    amounts = [months * F.col(month)["monthly_charges"] for month in ("before", "now")]
    is_verifiable = (
        (months >= 0)
        & billed.isNotNull()
        & amounts[0].isNotNull()
        & amounts[1].isNotNull()
    )
    low, high = (
        F.when(is_verifiable, bound_fn(*amounts)).cast(AMOUNT_TYPE)
        for bound_fn in (F.least, F.greatest)
    )
    compared = pairs.withColumns(
        {
            "months_billed": months,
            "billed": billed.cast("decimal(12,2)"),
            "expected_low": low,
            "expected_high": high,
        }
    )
    finding = """CASE
        WHEN expected_low IS NULL THEN 'unverifiable'
        WHEN billed < expected_low THEN 'under_billed'
        WHEN billed > expected_high THEN 'over_billed'
    END AS finding"""
    gap = f"cast(billed - if(billed < expected_low, expected_low, expected_high) AS {AMOUNT_TYPE}) AS gap"
    columns = (
        SNAPSHOT_MONTH,
        "customer_id",
        finding,
        "months_billed",
        "billed",
        "expected_low",
        "expected_high",
        gap,
    )
    return compared.selectExpr(*columns).filter("finding IS NOT NULL")
