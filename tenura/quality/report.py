"""Validate the models published by a build and persist the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tenura.functions.sql import Sql
from tenura.plans.build import MODELS
from tenura.quality.evaluation import run_suite
from tenura.quality.suites import FULL_SUITE, Suite
from tenura.sources.schemas import SUBSCRIBERS
from tenura.storage.warehouse import Model, Warehouse

QUALITY_REPORT = Model("quality_report", "quality")


class QualityReport(NamedTuple):
    results: DataFrame
    all_passed: bool


def published_relations(warehouse: Warehouse, source: Sql) -> dict[str, DataFrame]:
    """Return the source and the seven currently published models as DataFrames, keyed by name."""
    return {
        SUBSCRIBERS.name: warehouse.spark.table(source),
        **{model.name: warehouse.read(model) for model in MODELS},
    }


def check_layers(
    warehouse: Warehouse,
    source: Sql,
    suite: Suite = FULL_SUITE,
    report: Model = QUALITY_REPORT,
) -> QualityReport:
    """Run the suite on the source and the published models without modifying them, and publish the results."""
    results_df = warehouse.publish_table(
        report, run_suite(suite, published_relations(warehouse, source))
    )
    return QualityReport(
        results_df, all_passed=results_df.filter("NOT passed").isEmpty()
    )
