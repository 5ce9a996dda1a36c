"""Build the marts from valid accounts only, and quarantine invalid accounts with their failed checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.sql import prevent_inlining, literal, select_list
from tenura.operators.joins import null_safe_join
from tenura.plans import build
from tenura.plans.customers import AMOUNTS, STAGED_COLUMNS, enrich
from tenura.quality.checks import Check, RowCheck, Unique
from tenura.quality.suites import STAGED_CHECKS
from tenura.storage.scratch import materialize
from tenura.storage.warehouse import Model, Warehouse

QUARANTINE = Model("rejected_customers", "quality")


def validate_accounts(
    accounts_df: DataFrame, checks: Sequence[Check] = STAGED_CHECKS
) -> DataFrame:
    """Stage every account, adding its `raw` values and `failed_checks`, which is empty for valid accounts.

    Malformed amounts do not fail the job here: they are staged as null and reported as a separate failure.
    """
    columns = STAGED_COLUMNS | {
        column: amount.lenient for column, amount in AMOUNTS.items()
    }
    malformed_flags = {
        f"_malformed_{column}": amount.is_malformed
        for column, amount in AMOUNTS.items()
    }
    staged_df = accounts_df.selectExpr(
        *select_list({**columns, **malformed_flags, "raw": "struct(*)"})
    )

    flagged_df = staged_df
    failure_conditions = {
        f"{column}:malformed": f"_malformed_{column}" for column in AMOUNTS
    }
    for check in checks:
        if isinstance(check, RowCheck):
            failure_conditions[check.label] = check.is_suspect
        elif isinstance(check, Unique):
            count_col = f"_repeats_{check.column}"
            duplicates_df = materialize(
                check.failing_values(staged_df), "repeated-keys"
            )
            flagged_df = null_safe_join(
                flagged_df,
                duplicates_df.withColumnRenamed("n_records", count_col),
                [check.column],
                "left",
            )
            failure_conditions[check.label] = (
                f"{check.is_suspect} AND {count_col} IS NOT NULL"
            )
        else:
            raise ValueError(f"Cannot screen accounts by {check.label}")
    labels = ", ".join(
        f"if({failure_conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(failure_conditions)
    )
    failed_checks = prevent_inlining(f"concat_ws(',', {labels})")
    return flagged_df.selectExpr(
        *STAGED_COLUMNS, f"{failed_checks} AS failed_checks", "raw"
    )


def build_from_valid_accounts(
    warehouse: Warehouse,
    accounts_df: DataFrame,
    options: build.BuildOptions = build.DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite the quarantine table and the five marts, and return the quarantined rows.

    No mart is published unless the accepted and rejected row counts reconcile with the source.
    """
    validated_df = validate_accounts(accounts_df)
    rejected_df = warehouse.publish_table(
        QUARANTINE, validated_df.filter("failed_checks <> ''")
    )

    def reconcile_row_counts(dimension_df: DataFrame) -> None:
        accepted_count = dimension_df.count()
        rejected_count = rejected_df.count()
        source_count = accounts_df.count()
        if accepted_count + rejected_count != source_count:
            raise RuntimeError(
                f"{accepted_count} accepted and {rejected_count} rejected rows do not add up to {source_count}."
            )

    valid_df = validated_df.filter("failed_checks = ''")
    build.publish_dimension(
        warehouse, enrich(valid_df, options.thresholds), options, reconcile_row_counts
    )
    build.publish_derived_marts(warehouse, options)
    return rejected_df
