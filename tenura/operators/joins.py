"""Joins between a skewed DataFrame and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.operators.relations import unique_column_name

NUM_SALTS = 1024


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join on salted `join_keys` to spread hot keys across tasks, regardless of the session's skew settings.

    Each row gets one of 1,024 salts by hashing `salt_cols`. Rows of `lookup_df` are replicated only for salts that
    occur with their key, so the replicas never outnumber the rows of `df`. `df` is read twice. Null keys never match.
    """
    salt = unique_column_name("_salt", df, lookup_df)
    salted_df = df.withColumn(salt, F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)))
    replicated_df = (
        salted_df.select(*join_keys, salt).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, salt], how).drop(salt)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_keys` using null-safe equality.

    No broadcast hint is used: Spark broadcasts `lookup_df` if it turns out to be small, and otherwise splits skewed
    partitions. Spark skips that optimization when a join shares its partitioning with an upstream or downstream
    aggregate or window. Null-safe keys always get their own shuffle, so this join is not affected.
    """
    key_aliases = {key: f"_key_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Return the incoming rows whose sequence number is not already in `existing_df`.

    Sequence numbers increase over time, so filtering to the incoming range prunes most existing row groups.
    """
    min_seq, max_seq = incoming_df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    in_range_df = existing_df.select(sequence_col).filter(
        F.col(sequence_col).between(F.lit(min_seq), F.lit(max_seq))
    )
    return incoming_df.join(in_range_df, sequence_col, "left_anti").selectExpr(
        *incoming_df.columns
    )
