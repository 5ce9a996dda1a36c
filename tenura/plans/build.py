"""Publish the warehouse layers: two views over the source and five tables materialized by each build."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.keys import NULL_KEY_PLACEHOLDER
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import Scalar, Sql, quote_identifier, literal, select_list
from tenura.operators.parallel import side_by_side
from tenura.operators.relations import union_relations
from tenura.plans import customers, reports
from tenura.sources.schemas import SUBSCRIBERS
from tenura.storage.parts import Audit
from tenura.storage.warehouse import Model, Warehouse

STAGING = Model("stg_customers", "staging")
ENRICHED = Model("int_customers_enriched", "intermediate")
DIMENSION = Model("dim_customers", "marts")
CHURN_FACT = Model("fct_churn_events", "marts")
SEGMENT_REPORT = Model("agg_churn_by_segment", "marts")
REVENUE_REPORT = Model("agg_revenue_summary", "marts")
SERVICE_REPORT = Model("agg_service_adoption", "marts")

VIEWS = (STAGING, ENRICHED)
DERIVED_MARTS = (CHURN_FACT, SEGMENT_REPORT, REVENUE_REPORT, SERVICE_REPORT)
TABLES = (DIMENSION, *DERIVED_MARTS)
MODELS = (*VIEWS, *TABLES)


@dataclass(frozen=True)
class BuildOptions:
    """`null_key_text` replaces nulls in surrogate keys; `as_of` pins `updated_at` for a reproducible build."""

    thresholds: RiskThresholds = DEFAULT_THRESHOLDS
    null_key_text: str = NULL_KEY_PLACEHOLDER
    as_of: datetime | None = None


DEFAULT_OPTIONS = BuildOptions()


def publish_staging(warehouse: Warehouse, source: Sql) -> None:
    """Validate the schema of `source`, the SQL name of a table or view, and publish the staging view over it."""
    SUBSCRIBERS.validate(warehouse.spark.table(source).schema)
    columns = select_list(
        {**customers.STAGED_COLUMNS, "_loaded_at": "current_timestamp()"}
    )
    warehouse.publish_view(STAGING, f"SELECT {', '.join(columns)} FROM {source}")


def publish_views(
    warehouse: Warehouse, source: Sql, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> None:
    """Publish the staging view and the feature view over it."""
    publish_staging(warehouse, source)
    columns = [
        *customers.STAGED_COLUMNS,
        *select_list(customers.feature_columns(thresholds)),
    ]
    warehouse.publish_view(
        ENRICHED, f"SELECT {', '.join(columns)} FROM {warehouse.name(STAGING)}"
    )


def publish_dimension(
    warehouse: Warehouse,
    enriched_df: DataFrame,
    options: BuildOptions = DEFAULT_OPTIONS,
    audit: Audit | None = None,
) -> DataFrame:
    """Publish the customer dimension. This is the only scan of the source in a full build."""
    dimension_df = customers.to_dimension(enriched_df, null_text=options.null_key_text)
    return warehouse.publish_table(
        DIMENSION,
        customers.with_audit_timestamp(dimension_df, as_of=options.as_of),
        audit,
    )


def derive_mart(
    model: Model, dimension_df: DataFrame, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute one of `DERIVED_MARTS` from the dimension, without the audit timestamp."""
    transform = {
        CHURN_FACT: customers.churn_events,
        SEGMENT_REPORT: lambda df: reports.segment_report(
            df, null_text=options.null_key_text
        ),
        REVENUE_REPORT: reports.revenue_summary,
        SERVICE_REPORT: reports.service_adoption,
    }[model]
    return transform(dimension_df)


def publish_mart(
    warehouse: Warehouse, model: Model, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish one of `DERIVED_MARTS` from the published dimension."""
    mart_df = derive_mart(model, warehouse.read(DIMENSION), options)
    return warehouse.publish_table(
        model, customers.with_audit_timestamp(mart_df, as_of=options.as_of)
    )


def publish_derived_marts(
    warehouse: Warehouse, options: BuildOptions = DEFAULT_OPTIONS
) -> None:
    """Publish the fact table and the three reports concurrently, since they are independent."""
    side_by_side(
        warehouse.spark,
        *(partial(publish_mart, warehouse, model, options) for model in DERIVED_MARTS),
    )


def build_layers(
    warehouse: Warehouse, source: Sql, options: BuildOptions = DEFAULT_OPTIONS
) -> None:
    """Build all seven models from `source`.

    If a model fails, its downstream models are not built, and every table is either unchanged or fully
    updated. Rerunning completes the build.
    """
    publish_views(warehouse, source, options.thresholds)
    publish_dimension(warehouse, warehouse.read(ENRICHED), options)
    publish_derived_marts(warehouse, options)


def register_existing_models(
    warehouse: Warehouse, source: Sql, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> None:
    """Register a previous build's models in a session without a metastore. No tables are written."""
    for model in TABLES:
        warehouse.restore_table(model)
    if not any(map(warehouse.has, VIEWS)):
        publish_views(warehouse, source, thresholds)


def describe_layers(
    warehouse: Warehouse, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Read each published model by name and return one row with its location, materialization and size."""

    def describe_model(model: Model) -> DataFrame:
        df = warehouse.read(model)
        summary_exprs = {
            "target_name": literal(warehouse.target),
            "model_name": literal(model.name),
            "schema_name": literal(warehouse.namespace(model.layer)),
            "stored_as": literal("view" if warehouse.is_view(model) else "table"),
            "row_count": "count(*)",
            "column_count": literal(len(df.columns)),
        }
        return df.agg(*map(F.expr, select_list(summary_exprs)))

    return union_relations(map(describe_model, models))


def publish_filtered_view(
    warehouse: Warehouse, view: Model, source_model: Model, column: str, value: Scalar
) -> DataFrame:
    """Publish a view of `source_model` filtered to rows where `column` equals `value`. It reflects later builds."""
    columns = ", ".join(
        quote_identifier(name)
        for name in warehouse.read(source_model).columns
        if name != "updated_at"
    )
    condition = f"{quote_identifier(column)} = {literal(value)}"
    warehouse.publish_view(
        view, f"SELECT {columns} FROM {warehouse.name(source_model)} WHERE {condition}"
    )
    return warehouse.read(view)
