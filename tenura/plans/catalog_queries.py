"""Standalone read and publish steps, each run on a data directory against a sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans import build
from tenura.plans.inputs import read_enriched, sandbox_with_dimension
from tenura.sources.parquet import read_table, table_relation
from tenura.sources.schemas import SUBSCRIBERS
from tenura.storage.warehouse import Model, Warehouse


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw subscriber table and validate it against its declared schema."""
    return read_table(spark, data_dir, SUBSCRIBERS)


def scan_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published dimension by name in SQL, as a dashboard would."""
    table_name = sandbox_with_dimension(spark, data_dir).name(build.DIMENSION)
    return spark.sql(f"SELECT * EXCEPT (updated_at) FROM {table_name}")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of active customers on top of the feature view, so it always reflects the current source."""
    warehouse = Warehouse.sandbox(spark)
    build.publish_views(warehouse, table_relation(data_dir, SUBSCRIBERS))
    return build.publish_filtered_view(
        warehouse, Model("active_customers"), build.ENRICHED, "has_churned", False
    )


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the enriched customers as a table in the default namespace."""
    return Warehouse.sandbox(spark).publish_table(
        Model("customer_features"), read_enriched(spark, data_dir)
    )


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers in a sandbox, without affecting any real environment, and return each model's size."""
    warehouse = Warehouse.sandbox(spark)
    build.build_layers(warehouse, table_relation(data_dir, SUBSCRIBERS))
    return build.describe_layers(warehouse).drop("schema_name")
