"""Shared input helpers for queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans import build, customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import SUBSCRIBERS
from tenura.storage.warehouse import Warehouse


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the subscriber table."""
    return customers.stage_accounts(read_table(spark, data_dir, SUBSCRIBERS))


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the subscriber table, then add the feature columns."""
    return customers.enrich(read_staged(spark, data_dir))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the customer dimension without materializing it, so Spark can prune unused columns."""
    return customers.to_dimension(read_enriched(spark, data_dir))


def sandbox_with_dimension(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a sandbox warehouse and publish the customer dimension to it."""
    warehouse = Warehouse.sandbox(spark)
    build.publish_dimension(warehouse, read_enriched(spark, data_dir))
    return warehouse
