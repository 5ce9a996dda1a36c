"""Pin a job's tables to the settings used to compute them."""

from pyspark.sql import SparkSession

from tenura.functions.risk import RiskThresholds
from tenura.storage.files import FileSystem


class ThresholdMismatchError(ValueError):
    """Raised when an operation would mix rows scored with different thresholds."""


def pin_thresholds(spark: SparkSession, path: str, thresholds: RiskThresholds) -> None:
    """Record the thresholds in the job's directory on first use, and reject different thresholds afterwards."""
    fs = FileSystem(spark, path)
    marker_path = f"{path}/_THRESHOLDS"
    requested = f"high charge {float(thresholds.high_monthly_charges)}, short tenure {thresholds.short_tenure_months}"
    if not fs.exists(marker_path):
        fs.create_whole(marker_path, requested)
    elif (pinned := fs.read(marker_path)) != requested:
        raise ThresholdMismatchError(
            f"{path} holds rows scored under {pinned}. Use a new folder for {requested}."
        )
