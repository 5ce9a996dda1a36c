"""Run each streaming job over all available input in a data directory, storing its tables in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans.build import DIMENSION
from tenura.plans.inputs import read_customers, sandbox_with_dimension
from tenura.sources.parquet import stream_table
from tenura.sources.schemas import CHANGE_FEED, EXPORT_LINES
from tenura.storage.scratch import scratch_folder
from tenura.streaming.alerts import RiskAlerts
from tenura.streaming.churn_events import ChurnEvents
from tenura.streaming.customers import CustomerStates, LiveRevenueSummary
from tenura.streaming.dealer_files import DealerFileIngest
from tenura.streaming.early_churn import EarlyChurn
from tenura.streaming.feed_health import FeedHealth
from tenura.streaming.sessions import EditSessions


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each customer in the change stream, cleaned and scored."""
    job = CustomerStates(spark, scratch_folder(spark, "customer-states"))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churn event in the change stream with its date, lost revenue and any later win-back."""
    job = ChurnEvents(spark, scratch_folder(spark, "churn-events"))
    job.start_from(read_customers(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published dimension's revenue snapshot, incrementally updated from the change stream."""
    job = LiveRevenueSummary(spark, scratch_folder(spark, "revenue-summary"))
    job.start_from(sandbox_with_dimension(spark, data_dir).read(DIMENSION))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily change stream metrics: volume, redeliveries, lateness and invalid rows."""
    job = FeedHealth(spark, scratch_folder(spark, "feed-health"))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first change that moves each customer from low or medium risk to high or critical risk."""
    job = RiskAlerts(spark, scratch_folder(spark, "risk-alerts"))
    job.start_from(read_customers(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's changes, allowing gaps of up to 30 minutes within a session."""
    job = EditSessions(spark, scratch_folder(spark, "edit-sessions"))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_early_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up in the change stream and whether the customer churned within 90 days."""
    job = EarlyChurn(spark, scratch_folder(spark, "early-churn"))
    return job.catch_up(stream_table(spark, data_dir, CHANGE_FEED))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dealer CSV lines as a stream and return the ledger of accepted and rejected lines per file."""
    job = DealerFileIngest(spark, scratch_folder(spark, "dealer-stream"))
    return job.catch_up(stream_table(spark, data_dir, EXPORT_LINES))
