"""What the streaming jobs share: running with saved progress, and telling new changes from redelivered ones."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenura.functions.dates import shift_timestamp
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.operators.in_place import deduplicate_with_bitmap
from tenura.operators.joins import null_safe_join
from tenura.sources.schemas import CHANGE_FEED
from tenura.storage.files import FileSystem
from tenura.storage.scratch import releasing_intermediates
from tenura.storage.settings import pin_thresholds
from tenura.storage.tables import AppendTable


class StreamJob(ABC):
    """A job whose tables and saved progress lie together under `path`.

    Resume it with the same path and thresholds. A job that starts from the dimension needs one scored under them.
    """

    source = CHANGE_FEED

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    ):
        self.spark = spark
        self.path = path
        self.thresholds = thresholds

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes'. If omitted, process available data and stop."""
        fs = FileSystem(self.spark, self.path)
        checkpoint_dir = f"{self.path}/progress"
        marker_path = f"{self.path}/_STARTED"
        # Without the checkpoint, batch IDs would restart at 0 and the tables would skip them as already processed.
        if fs.exists(marker_path) and not fs.exists(checkpoint_dir):
            raise RuntimeError(
                f"The saved progress of {self.path} is gone. Start the job in a new folder."
            )
        pin_thresholds(self.spark, self.path, self.thresholds)
        writer = self.prepare(stream).writeStream.foreachBatch(
            releasing_intermediates()(self.process)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        if not fs.exists(marker_path):
            fs.create_whole(marker_path, query.id)
        return query

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class ChangeLog:
    """A deduplicated log of the changes a job has received, limited to the columns it needs."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path)

    def add(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate by `change_id`, then append and return the changes not already in the log."""
        return self._table.append(
            deduplicate_with_bitmap(changes, "change_id"),
            batch_id,
            once_per="change_id",
        )

    def read(self) -> DataFrame:
        return self._table.read()


def earliest_change_time(changes: DataFrame) -> Column:
    """Return the batch's earliest change timestamp as a literal, to allow predicate pushdown."""
    return F.timestamp_micros(
        F.lit(changes.agg(F.unix_micros(F.min("changed_at"))).first()[0]).cast("bigint")
    )


def get_affected_rows(
    changes: DataFrame,
    history: DataFrame,
    time_col: str,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Return the history rows that `changes` can affect, starting `lookback` before each customer's earliest change.

    The batch-wide lower bound is pushed down to the scan, so cost depends on how late the changes are rather
    than on the length of the history, even for an account that appears in every batch.
    """
    recent = history.filter(
        F.col(time_col) >= shift_timestamp(earliest_change_time(changes), -lookback)
    )
    return (
        with_first_new_time(changes, recent)
        .filter(F.col(time_col) >= shift_timestamp("first_new", -lookback))
        .drop("first_new")
    )


def with_first_new_time(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Filter `history` to customers in `changes` and add each customer's earliest new change time as `first_new`."""
    return null_safe_join(
        history,
        changes.groupBy("customer_id").agg(F.min("changed_at").alias("first_new")),
        ["customer_id"],
    )
