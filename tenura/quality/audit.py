"""Audit a published environment without rebuilding it: run quality checks and reconcile tables with the source."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.numeric import sum_or_zero
from tenura.functions.sql import Sql
from tenura.operators.parallel import side_by_side
from tenura.operators.relations import union_relations, union_with_origin
from tenura.plans import build, customers
from tenura.quality.report import check_layers, published_relations
from tenura.sources.schemas import SUBSCRIBERS
from tenura.storage.warehouse import Model, Warehouse

AUDIT_LAYER = "audit"
CHECK_RESULTS = Model("check_results", AUDIT_LAYER)
SUMMARY = Model("summary", AUDIT_LAYER)

_METRIC_TYPES = {
    "row_count": "bigint",
    "checks": "int",
    "failed_checks": "int",
    "failures": "bigint",
    "stale_rows": "bigint",
    "missing_rows": "bigint",
}


class LayerAudit(NamedTuple):
    summary: DataFrame
    all_passed: bool
    is_stale: bool


def unmatched_table(model: Model) -> Model:
    """Return the audit table that stores a model's `unmatched_rows`."""
    return Model(f"unmatched_{model.name}", AUDIT_LAYER)


def unmatched_rows(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, using a null-safe comparison on the expected columns.

    `surplus` is the published count minus the expected count. Duplicates are pre-aggregated before the shuffle.
    """
    signed_dfs = published.selectExpr(
        *expected.columns, "1L AS surplus"
    ), expected.selectExpr("*", "-1L AS surplus")
    return (
        union_relations(signed_dfs)
        .groupBy(*expected.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )


def audit_layers(
    warehouse: Warehouse,
    source: Sql,
    options: build.BuildOptions = build.DEFAULT_OPTIONS,
) -> LayerAudit:
    """Run the declared checks and reconcile each table with the rows a fresh build from `source` would produce.

    The summary has one row for the source and one per model. The summary, check results and unmatched rows are
    published to the audit layer; the models are not modified. Views query the source, so they cannot be stale.
    """
    relations = published_relations(warehouse, source)
    enriched = customers.enrich(
        customers.stage_accounts(SUBSCRIBERS.conform(relations[SUBSCRIBERS.name])),
        options.thresholds,
    )
    dimension = customers.to_dimension(enriched, null_text=options.null_key_text)

    def reconcile_table(model: Model) -> DataFrame:
        expected = (
            dimension
            if model == build.DIMENSION
            else build.derive_mart(model, dimension, options)
        )
        unmatched_df = warehouse.publish_table(
            unmatched_table(model), unmatched_rows(relations[model.name], expected)
        )
        diff_exprs = (
            "greatest(surplus, 0) AS stale_rows",
            "greatest(-surplus, 0) AS missing_rows",
        )
        return unmatched_df.selectExpr(*diff_exprs).withColumn(
            "model_name", F.lit(model.name)
        )

    run_checks = partial(check_layers, warehouse, source, report=CHECK_RESULTS)
    report, *diff_dfs = side_by_side(
        warehouse.spark,
        run_checks,
        *(partial(reconcile_table, model) for model in build.TABLES),
    )
    row_count_dfs = {
        name: df.selectExpr("1L AS row_count") for name, df in relations.items()
    }
    checks_df = report.results.selectExpr(
        "model_name", "1 AS checks", "int(NOT passed) AS failed_checks", "failures"
    )
    metrics_df = union_relations(
        [union_with_origin(row_count_dfs, "model_name"), checks_df, *diff_dfs],
        fill_missing=True,
    )
    agg_exprs = (
        sum_or_zero(name).cast(data_type).alias(name)
        for name, data_type in _METRIC_TYPES.items()
    )
    summary = warehouse.publish_table(
        SUMMARY, metrics_df.groupBy("model_name").agg(*agg_exprs)
    )
    return LayerAudit(
        summary,
        report.all_passed,
        not summary.filter("stale_rows + missing_rows > 0").isEmpty(),
    )
