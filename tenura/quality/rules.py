"""Checks defined by analysts in a rule table. Invalid rules are reported in the results instead of raising errors."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tenura.functions.sql import case_when, quote_identifier, literal
from tenura.operators.relations import local_table, union_relations
from tenura.quality.checks import AcceptedRange, AcceptedValues, Check, NotNull, Unique
from tenura.quality.evaluation import count_in_scope

# Each rule adds expressions to the plan, and too many prevent efficient code generation.
RULES_PER_SCAN = 32


def rule_to_check(rule: Row, column_types: Mapping[str, DataType]) -> Check | None:
    """Convert a rule to a check. Return None for an unknown kind, a missing column or an incompatible type."""
    if rule.column_name not in column_types or rule.scope_column not in (
        None,
        *column_types,
    ):
        return None
    column = quote_identifier(rule.column_name)
    scope = "TRUE"
    if rule.scope_column is not None:
        scope = f"string({quote_identifier(rule.scope_column)}) = {literal(rule.scope_value)}"
    match rule.kind:
        case Unique.kind:
            return Unique(column, scope=scope)
        case NotNull.kind:
            return NotNull(column, scope=scope)
        case AcceptedValues.kind:
            return AcceptedValues(
                f"string({column})", tuple(rule.accepted or ()), scope=scope
            )
        case AcceptedRange.kind if isinstance(
            column_types[rule.column_name], NumericType
        ):
            return AcceptedRange(column, rule.min_value, rule.max_value, scope=scope)
    return None


def _count_rules(df: DataFrame, rules: Sequence[tuple[int, Check]]) -> DataFrame:
    rule_ids, checks = zip(*rules, strict=True)
    rule_id = F.lit(list(rule_ids))[F.col("check_no")].cast("bigint")
    return count_in_scope(df, checks).select(
        rule_id.alias("rule_id"), "rows_in_scope", "failures"
    )


def run_rule_table(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate the rules and return one row per rule, with status 'pass', 'warn', 'error' or 'invalid'.

    The rule table is hand-written configuration that does not grow with the data, so it is inlined into the plan.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    compiled_rules = (
        (rule.rule_id, rule_to_check(rule, column_types))
        for rule in rules_df.toLocalIterator()
    )
    valid_rules = [(rule_id, check) for rule_id, check in compiled_rules if check]
    empty_df = local_table(
        df.sparkSession, [], "rule_id bigint, rows_in_scope bigint, failures bigint"
    )
    counts_df = union_relations(
        [
            empty_df,
            *(
                _count_rules(df, batch)
                for batch in batched(valid_rules, RULES_PER_SCAN)
            ),
        ]
    )
    status_cases = [
        ("failures IS NULL", "invalid"),
        ("failures = 0", "pass"),
        ("severity = 'warn'", "warn"),
    ]
    return rules_df.join(counts_df, "rule_id", "left").selectExpr(
        "rule_id",
        "rows_in_scope",
        "failures",
        f"{case_when(status_cases, default='error')} AS status",
    )
