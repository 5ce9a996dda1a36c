"""A shallow decision tree whose leaves are interpretable customer segments with distinct churn rates."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.sql import case_when, literal
from tenura.operators.ranking import top_per_group
from tenura.operators.relations import local_table
from tenura.plans.reports import sum_totals, customer_totals
from tenura.storage.scratch import materialize

SPLIT_COLUMNS = (
    "contract_type",
    "household_type",
    "internet_service_type",
    "monthly_charges_tier",
    "payment_method",
    "tenure_segment",
)

_RESULT_SCHEMA = (
    "node_id int, tree_depth int, split_column string, split_value string, "
    "customers bigint, churned_customers bigint"
)


class NodeCounts(NamedTuple):
    customers: int
    churned: int

    @property
    def impurity(self) -> Fraction:
        return Fraction(self.churned * (self.customers - self.churned), self.customers)


class Split(NamedTuple):
    """A binary split on `column = value`. Splits sort by ascending impurity, so the best comes first."""

    impurity: Fraction
    column: str
    value: str
    passing: NodeCounts
    failing: NodeCounts


def _find_best_splits(
    counts_df: DataFrame,
    columns: Sequence[str],
    nodes: Mapping[int, NodeCounts],
    min_rows: int,
) -> dict[int, Split]:
    """Return the best split for each node, omitting nodes where no split reduces impurity.

    Spark scores all candidates in floating point and keeps those within rounding error of the node's best,
    deduplicated by their counts. The final comparison uses exact fractions on the driver.
    """
    complement_counts = {
        f"other_{name}": F.expr(
            case_when((f"node = {node}", counts[i]) for node, counts in nodes.items())
        )
        - F.col(name)
        for i, name in enumerate(NodeCounts._fields)
    }
    impurity = "churned * (1 - churned / customers) + other_churned * (1 - other_churned / other_customers)"
    unpivoted_df = counts_df.unpivot(
        ["node", *NodeCounts._fields], list(columns), "column", "value"
    ).dropna()
    candidates_df = (
        sum_totals(unpivoted_df, ["node", "column", "value"])
        .withColumns(complement_counts)
        .filter(F.least("customers", "other_customers") >= min_rows)
        .withColumn("impurity", F.expr(impurity))
        .withColumn("lowest", F.min("impurity").over(Window.partitionBy("node")))
        .filter("impurity - lowest <= (customers + other_customers) * 1e-12")
    )
    best_splits: dict[int, Split] = {}
    tie_breakers = [F.asc("column"), F.asc("value")]
    for row in top_per_group(
        candidates_df, ["node", *NodeCounts._fields], tie_breakers, 1, "rank"
    ).collect():
        left = NodeCounts(row.customers, row.churned)
        right = NodeCounts(row.other_customers, row.other_churned)
        split = Split(
            left.impurity + right.impurity, row.column, row.value, left, right
        )
        if split.impurity < nodes[row.node].impurity:
            best_splits[row.node] = min(split, best_splits.get(row.node, split))
    return best_splits


def grow_rule_tree(
    customers: DataFrame,
    columns: Sequence[str] = SPLIT_COLUMNS,
    max_depth: int = 4,
    min_rows: int = 20,
) -> DataFrame:
    """Fit the tree and return one row per node. Rows matching node k's split go to node 2k, the rest to 2k + 1.

    Customers are scanned once; each tree level is one job over the pre-aggregated counts per value combination.
    """
    counts_df = materialize(
        customer_totals(customers, columns), "tree-cells"
    ).withColumn("node", F.lit(1))
    root = NodeCounts(*counts_df.agg(F.sum("customers"), F.sum("churned")).first())
    frontier, rows = {1: root} if root.customers else {}, []
    for depth in range(max_depth + 1):
        impure = {
            node: counts for node, counts in frontier.items() if counts.impurity > 0
        }
        splits = (
            _find_best_splits(counts_df, columns, impure, min_rows)
            if impure and depth < max_depth
            else {}
        )
        for node, counts in frontier.items():
            condition = (
                (splits[node].column, splits[node].value)
                if node in splits
                else (None, None)
            )
            rows.append((node, depth, *condition, *counts))
        if not splits:
            break
        frontier, branches = {}, []
        for node, split in splits.items():
            frontier |= {2 * node: split.passing, 2 * node + 1: split.failing}
            branches.append(
                (f"node = {node} AND {split.column} = {literal(split.value)}", 2 * node)
            )
            branches.append((f"node = {node}", 2 * node + 1))
        counts_df = counts_df.withColumn("node", F.expr(case_when(branches)))
    return local_table(customers.sparkSession, sorted(rows), _RESULT_SCHEMA)
