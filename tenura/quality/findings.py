"""Find the rows and values that fail data quality checks, for troubleshooting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.features import LARGE_MONEY_TYPE
from tenura.functions.sql import Sql, literal
from tenura.operators.joins import null_safe_join
from tenura.operators.relations import union_with_origin
from tenura.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    References,
    RowCheck,
    Unique,
)
from tenura.storage.scratch import materialize


def _failures(
    df: DataFrame,
    check_details: Sequence[tuple[RowCheck, Mapping[str, Sql]]],
    *keep: str,
) -> DataFrame:
    """Return one row per input row and failed check, with `column_name`, the detail fields and the `keep` columns."""
    failure_exprs = []
    for check, detail_columns in check_details:
        fields = "".join(f", '{name}', {expr}" for name, expr in detail_columns.items())
        struct_expr = f"named_struct('column_name', {literal(check.column)}{fields})"
        failure_exprs.append(f"if({check.is_suspect}, {struct_expr}, NULL)")
    failures_df = df.withColumn(
        "failure", F.expr(f"explode(array({', '.join(failure_exprs)}))")
    )
    return failures_df.filter("failure IS NOT NULL").select("failure.*", *keep)


def find_missing_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return rows that fail a `NotNull` check, once per null column, with `column_name` prepended."""
    return _failures(
        df, [(check, {}) for check in checks if isinstance(check, NotNull)], *df.columns
    )


def find_unexpected_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return values that fail an `AcceptedValues` check, cast to string, with their row counts."""
    value_checks = [check for check in checks if isinstance(check, AcceptedValues)]
    failures_df = _failures(
        df,
        [(check, {"bad_value": f"string({check.column})"}) for check in value_checks],
    )
    return failures_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("n_records")
    )


def find_out_of_range_values(
    df: DataFrame, checks: Mapping[str, Sequence[Check]], key: str = "customer_id"
) -> DataFrame:
    """Return values that fail an `AcceptedRange` check, with the row key and which bound was violated.

    `checks` is keyed by model name. `df` must contain the columns of all those models and is scanned once.
    """
    check_details = []
    for model, model_checks in checks.items():
        for check in (
            check for check in model_checks if isinstance(check, AcceptedRange)
        ):
            value_expr = f"cast({check.column} AS {LARGE_MONEY_TYPE})"
            check_details.append(
                (
                    check,
                    {
                        "model_name": literal(model),
                        "bad_value": value_expr,
                        "side": check.side,
                    },
                )
            )
    return _failures(df, check_details, key).select(
        "model_name", "column_name", key, "bad_value", "side"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with `n_records` and `n_versions` (distinct rows; 1 means exact duplicates).

    Duplicates are detected on the key column alone, so as long as there are few, only their full rows are shuffled.
    """
    duplicates_df = null_safe_join(
        df,
        materialize(Unique(key).failing_values(df), "repeated-keys"),
        [key],
        "left_semi",
    )
    versions_df = duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return versions_df.groupBy(key).agg(
        F.sum("_copies").alias("n_records"), F.count("*").alias("n_versions")
    )


def find_orphaned_keys(
    child_dfs: Mapping[str, DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys in each child table that are missing from the parent, with their row counts."""
    check = References(key, "parent", key)
    orphan_dfs = {
        name: check.failing_values(df, {"parent": parent_df})
        for name, df in child_dfs.items()
    }
    return union_with_origin(orphan_dfs, "child_table")
