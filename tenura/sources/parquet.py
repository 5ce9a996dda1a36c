"""Read source tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tenura.functions.sql import Sql, quote_identifier
from tenura.sources.schemas import SourceTable


def table_path(data_dir: str, table: SourceTable) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def table_relation(data_dir: str, table: SourceTable) -> Sql:
    """Return a SQL identifier for the table's files. They are listed on every query, so views over it stay current."""
    return quote_identifier("parquet", table_path(data_dir, table))


def _to_ltz_schema(schema: StructType) -> StructType:
    """Convert NTZ timestamp fields to LTZ so that the session time zone cannot shift the stored UTC values."""
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in schema
        ]
    )


def read_table(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read the table with its declared schema. Raises `SchemaMismatchError` if the files are incompatible."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    schema = _to_ltz_schema(df.schema)
    return table.conform(
        df if schema == df.schema else spark.read.schema(schema).parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a stream that ingests each file once, including files that arrive later."""
    try:
        schema = _to_ltz_schema(spark.read.parquet(table_path(data_dir, table)).schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = table.ddl
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
    return table.conform(
        reader.parquet(
            table_path(data_dir, table).removesuffix("parquet") + "{parquet}"
        )
    )
