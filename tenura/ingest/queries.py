"""Entry points for the ingestion jobs. Each reads a data directory and writes its outputs to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.ingest.csv_lines import parse_accepted_records
from tenura.ingest.dealer_files import DealerLandingZone, SubscriberReplica
from tenura.ingest.dedupe import publish_unique_customers
from tenura.plans.inputs import read_staged
from tenura.sources.parquet import read_table
from tenura.sources.schemas import EXPORT_LINES, SUBSCRIBERS
from tenura.storage.scratch import scratch_folder
from tenura.storage.warehouse import Warehouse


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the valid dealer records, quarantining rejected lines."""
    landing_zone = DealerLandingZone(spark, scratch_folder(spark, "dealer-inbox"))
    landing_zone.load(read_table(spark, data_dir, EXPORT_LINES))
    return landing_zone.records.read().drop("landed_at")


def upsert_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest dealer record into a replica of the subscriber table and return the result."""
    replica = SubscriberReplica(spark, scratch_folder(spark, "subscribers"))
    replica.start_from(read_table(spark, data_dir, SUBSCRIBERS))
    replica.upsert(parse_accepted_records(read_table(spark, data_dir, EXPORT_LINES)))
    return replica.read()


def dedupe_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staged record per customer, with counts of its source rows and distinct id variants."""
    result = publish_unique_customers(
        Warehouse.sandbox(spark), read_staged(spark, data_dir)
    )
    return result.survivors.drop("source_id")
