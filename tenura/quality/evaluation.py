"""Evaluate multiple data quality checks with a single scan per relation.

Each row emits one entry listing the row-level checks it fails, plus one entry per value-level check for which it is a
candidate failure. A single aggregation then counts the entries across all checks and relations. Partial aggregation
runs before the shuffle, so a skewed value found in a third of the rows costs no more than any other.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.sql import Sql, literal, select_list
from tenura.operators.relations import local_table, union_relations
from tenura.quality.checks import Check, References
from tenura.quality.suites import Suite

_ROW_PROBES = "rows"


class Probe(NamedTuple):
    """A predicate selecting the rows to count, and an optional column to group them by."""

    condition: Sql
    column: Sql | None = None

    @classmethod
    def of(cls, check: Check) -> "Probe":
        return cls(check.is_suspect, None if check.counts == "rows" else check.column)


def _find_candidate_failures(df: DataFrame, probes: Mapping[int, Probe]) -> DataFrame:
    """Return (`probes`, `value`, `n_records`) rows, where `probes` is a comma-separated list of matching probe IDs."""
    row_exprs = (
        f"if({condition}, '{probe_id}', NULL)"
        for probe_id, (condition, column) in probes.items()
        if not column
    )
    entries = {_ROW_PROBES: f"concat_ws({', '.join([literal(','), *row_exprs])})"}
    for probe_id, (condition, column) in probes.items():
        if column:
            entries[str(probe_id)] = f"if({condition}, string({column}), NULL)"
    unpivoted_df = df.selectExpr(*select_list(entries)).unpivot(
        [], list(entries), "entry", "value"
    )
    matched_df = unpivoted_df.filter(
        f"value IS NOT NULL AND (entry <> '{_ROW_PROBES}' OR value <> '')"
    )
    return matched_df.selectExpr(
        f"if(entry = '{_ROW_PROBES}', value, entry) AS probes",
        "value",
        "1L AS n_records",
    )


def _count_failures(candidates_df: DataFrame) -> DataFrame:
    """For each probe, build a map from counting mode (see `Check.counts`) to its count."""
    value_counts_df = candidates_df.groupBy("probes", "value").agg(
        F.sum("n_records").alias("n_records")
    )
    per_probe_df = value_counts_df.selectExpr(
        "explode(cast(split(probes, ',') AS array<int>)) AS probe", "n_records"
    )
    counts_expr = "map('rows', sum(n_records), 'values', count(*), 'repeated_values', count_if(n_records > 1))"
    return per_probe_df.groupBy("probe").agg(F.expr(counts_expr).alias("tallies"))


def run_suite(suite: Suite, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Run a suite and return one row per check, passing or failing. `relations` maps model names to DataFrames."""
    check_metadata, candidate_dfs = [], []
    for model, checks in suite.items():
        probes = {}
        for probe_id, check in enumerate(checks, start=len(check_metadata)):
            check_metadata.append(
                (probe_id, model, check.column, check.kind, check.counts)
            )
            if isinstance(check, References):
                orphans_df = check.failing_values(relations[model], relations)
                candidate_dfs.append(
                    orphans_df.selectExpr(
                        f"'{probe_id}' AS probes", "'' AS value", "n_records"
                    )
                )
            else:
                probes[probe_id] = Probe.of(check)
        if probes:
            candidate_dfs.append(_find_candidate_failures(relations[model], probes))
    schema = "probe int, model_name string, column_name string, check_name string, counts string"
    return (
        local_table(candidate_dfs[0].sparkSession, check_metadata, schema)
        .join(_count_failures(union_relations(candidate_dfs)), "probe", "left")
        .selectExpr(
            "model_name",
            "column_name",
            "check_name",
            "coalesce(tallies[counts], 0) AS failures",
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def count_in_scope(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return `check_no` (the index in `checks`), `rows_in_scope` and `failures` for each check on one relation."""
    probe_ids: dict[Probe, int] = {}
    measure_specs = []
    for check_no, check in enumerate(checks):
        if isinstance(check, References):
            raise ValueError("A reference involves a second relation; use run_suite.")
        for measure, probe, count_mode in (
            ("rows_in_scope", Probe(check.scope), "rows"),
            ("failures", Probe.of(check), check.counts),
        ):
            measure_specs.append(
                (
                    check_no,
                    measure,
                    probe_ids.setdefault(probe, len(probe_ids)),
                    count_mode,
                )
            )
    counts_df = _count_failures(
        _find_candidate_failures(
            df, {probe_id: probe for probe, probe_id in probe_ids.items()}
        )
    )
    measure_exprs = {
        name: f"coalesce(max(if(measure = '{name}', tallies[counts], NULL)), 0)"
        for name in ("rows_in_scope", "failures")
    }
    return (
        local_table(
            df.sparkSession,
            measure_specs,
            "check_no int, measure string, probe int, counts string",
        )
        .join(counts_df, "probe", "left")
        .groupBy("check_no")
        .agg(*map(F.expr, select_list(measure_exprs)))
    )


def run_named_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Run named checks on one relation and return the in-scope row count and failure count for each."""
    return count_in_scope(df, list(checks.values())).select(
        F.lit(list(checks))[F.col("check_no")].alias("check_name"),
        "rows_in_scope",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
