"""Job factory that gives every scoring job the same environment and risk thresholds."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds, risk_score
from tenura.functions.sql import Sql
from tenura.history.live_segments import LiveSegmentReport
from tenura.history.versions import CustomerHistory
from tenura.plans import build
from tenura.quality.gate import MonthlyGate
from tenura.storage.settings import ThresholdMismatchError
from tenura.storage.warehouse import Warehouse
from tenura.streaming.alerts import RiskAlerts
from tenura.streaming.churn_events import ChurnEvents
from tenura.streaming.customers import CustomerStates, LiveRevenueSummary
from tenura.streaming.dealer_files import DealerFileIngest
from tenura.streaming.early_churn import EarlyChurn
from tenura.streaming.feed_health import FeedHealth
from tenura.streaming.job import StreamJob
from tenura.streaming.sessions import EditSessions

STREAM_JOBS = {
    "customer_upsert": CustomerStates,
    "churn_events": ChurnEvents,
    "revenue_summary": LiveRevenueSummary,
    "daily_feed_health": FeedHealth,
    "risk_alerts": RiskAlerts,
    "edit_sessions": EditSessions,
    "early_churn": EarlyChurn,
    "csv_ingest": DealerFileIngest,
}


@dataclass(frozen=True)
class Project:
    """Factory for jobs with shared thresholds. Jobs that need customer data bootstrap from the published dimension."""

    warehouse: Warehouse
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS

    def publish_dimension(self, source: Sql) -> DataFrame:
        """Publish the staging and enriched views over `source`, then the customer dimension."""
        build.publish_views(self.warehouse, source, self.thresholds)
        return build.publish_dimension(
            self.warehouse, self.warehouse.read(build.ENRICHED)
        )

    @cached_property
    def dimension(self) -> DataFrame:
        """The published customer dimension, loaded on first access.

        Raises `ThresholdMismatchError` if its risk scores do not match the project's thresholds.
        """
        self.warehouse.restore_table(build.DIMENSION)
        customers = self.warehouse.read(build.DIMENSION)
        if not customers.filter(
            f"churn_risk_score <> {risk_score(self.thresholds)}"
        ).isEmpty():
            raise ThresholdMismatchError(
                f"{self.warehouse.name(build.DIMENSION)} was not built under {self.thresholds}."
            )
        return customers

    def history(self, path: str) -> CustomerHistory:
        return CustomerHistory(self.warehouse.spark, path, thresholds=self.thresholds)

    def monthly_gate(self, path: str) -> MonthlyGate:
        return MonthlyGate(self.warehouse.spark, path, thresholds=self.thresholds)

    def segment_report(self, path: str) -> LiveSegmentReport:
        report = LiveSegmentReport(self.warehouse.spark, path, self.thresholds)
        report.start_from(self.dimension)
        return report

    def stream(self, name: str, path: str) -> StreamJob:
        """Create the named job from `STREAM_JOBS`, ready to start or resume."""
        job = STREAM_JOBS[name](self.warehouse.spark, path, self.thresholds)
        if hasattr(job, "start_from"):
            job.start_from(self.dimension)
        return job
