"""Input readers for queries over the monthly extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.history.monthly import build_monthly_customers
from tenura.sources.parquet import read_table
from tenura.sources.schemas import MONTHLY_EXTRACTS


def read_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly dimension without materializing it, so only the columns a query uses are read and shuffled."""
    return build_monthly_customers(read_table(spark, data_dir, MONTHLY_EXTRACTS))
