"""Run the project end to end on a data directory, writing its tables to a scratch directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.risk import RISK_LABELS, RiskThresholds
from tenura.functions.sql import Sql, select_list
from tenura.operators.relations import union_with_origin
from tenura.project.jobs import Project
from tenura.sources.parquet import read_table, stream_table, table_relation
from tenura.sources.schemas import CHANGE_FEED, MONTHLY_EXTRACTS, SUBSCRIBERS
from tenura.storage.scratch import scratch_folder
from tenura.storage.warehouse import Warehouse

_HIGH_RISK_FLAG = f"int(churn_risk_score > {RISK_LABELS['medium']})"
_HIGH_RISK_LABELS = "('high', 'critical')"
_SCORING_STREAMS = ("customer_upsert", "churn_events", "early_churn", "risk_alerts")


def _sums(
    rows: DataFrame, total: Sql = "1", at_risk: Sql = _HIGH_RISK_FLAG
) -> DataFrame:
    measures = {"total": total, "at_risk": at_risk}
    agg_exprs = {
        name: f"cast(coalesce(sum({expr}), 0) AS decimal(22,2))"
        for name, expr in measures.items()
    }
    return rows.selectExpr(*select_list(agg_exprs))
