"""Rank and filter rows within groups without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
LARGE_LIMIT_NUM_SALTS = 1024


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies small limits to each input partition before the shuffle (`WindowGroupLimit`), so each partition
    sends at most `limit` rows for a hot key. For larger limits, a first pass over salted groups has the
    same effect.
    """

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)

    if limit > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(LARGE_LIMIT_NUM_SALTS))
        rows = rank_and_limit(rows.withColumn("_salt", salt), [*keys, "_salt"]).drop(
            "_salt"
        )
    return rank_and_limit(rows, keys)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, ranked by the `order` columns descending.

    Each input partition shuffles only its top row per key; see `top_per_group`.
    """
    return top_per_group(
        rows, keys, [F.desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def filter_unique_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    value_aggs = (
        F.expr(f"any_value({column}) AS {column}")
        for column in rows.columns
        if column != key
    )
    grouped_df = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_rows"), *value_aggs)
    )
    return grouped_df.filter("_rows = 1").selectExpr(*rows.columns)
