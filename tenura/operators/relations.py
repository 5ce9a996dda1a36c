"""Helpers for filters, unions, and moving small datasets between Python and Spark."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_relations(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With `fill_missing`, missing columns become null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_with_origin(
    dfs: Mapping[str, DataFrame], origin_col: str = "origin"
) -> DataFrame:
    """Union DataFrames, keeping all columns and prepending `origin_col` with the name of each row's source."""
    return union_relations(
        (df.select(F.lit(name).alias(origin_col), "*") for name, df in dfs.items()),
        fill_missing=True,
    )


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null. Empty strings are kept."""
    return df.where(F.col(column).isNotNull())


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size that needs no Python worker, e.g. for settings or fitted coefficients."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
