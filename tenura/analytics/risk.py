"""Risk score analysis: threshold scenarios, backtesting and transitions between risk labels."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import batched

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tenura.functions.numeric import sum_money, share, sum_or_zero
from tenura.functions.risk import (
    DEFAULT_THRESHOLDS,
    MAX_RISK_SCORE,
    RISK_LABELS,
    risk_label,
    risk_signals,
)
from tenura.functions.sql import literal, weighted_count
from tenura.history.monthly import (
    SNAPSHOT_MONTH,
    next_month_value,
    with_following_extract,
)
from tenura.operators.relations import union_relations
from tenura.plans.reports import REVENUE_MEASURES, customer_totals

SCENARIOS_PER_SCAN = 64


def _rescore_by_scenario(customers: DataFrame, scenarios: Sequence[Row]) -> DataFrame:
    """Return customer totals with the risk label recomputed for each scenario.

    Customers who cross the same thresholds and have the same points from other signals score identically in
    every scenario. They are pre-aggregated, so only the aggregates are exploded per scenario.
    """
    signals = risk_signals()
    high_charge = signals.pop("high_charge")
    short_tenure = signals.pop("short_tenure")
    charges = sorted({Decimal(scenario.charge) for scenario in scenarios})
    tenures = sorted({scenario.tenure for scenario in scenarios}, reverse=True)
    group_exprs = {
        "default_label": "churn_risk_label",
        "other_points": weighted_count(
            (signal.condition, signal.points) for signal in signals.values()
        ),
        "charges_passed": weighted_count(
            (f"monthly_charges > {literal(charge)}", 1) for charge in charges
        ),
        "tenures_passed": weighted_count(
            (f"tenure_months < {literal(tenure)}", 1) for tenure in tenures
        ),
    }
    scenario_structs = ", ".join(
        f"struct({scenario.scenario_id}L, {charges.index(scenario.charge)}, {tenures.index(scenario.tenure)})"
        for scenario in scenarios
    )
    threshold_points = weighted_count(
        [
            ("charges_passed > charge_rank", high_charge.points),
            ("tenures_passed > tenure_rank", short_tenure.points),
        ]
    )
    group_columns = [F.expr(expr).alias(name) for name, expr in group_exprs.items()]
    return (
        customer_totals(
            customers, group_columns, {"active": REVENUE_MEASURES["active_charges"]}
        )
        .selectExpr(
            "*",
            f"inline(array({scenario_structs})) AS (scenario_id, charge_rank, tenure_rank)",
        )
        .withColumn(
            "churn_risk_label", F.expr(risk_label(f"other_points + {threshold_points}"))
        )
    )


def evaluate_threshold_scenarios(
    customers: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Aggregate customer counts and revenue by scenario and risk label.

    `moved_in` counts customers whose label differs from their label under the default thresholds. Null thresholds
    fall back to the defaults. The scenarios are hand-written config, so they are inlined into the query plan.
    """
    thresholds = scenarios.select(
        "scenario_id",
        F.coalesce(
            "high_monthly_charges", F.lit(DEFAULT_THRESHOLDS.high_monthly_charges)
        ).alias("charge"),
        F.coalesce(
            "short_tenure_months", F.lit(DEFAULT_THRESHOLDS.short_tenure_months)
        ).alias("tenure"),
    )
    measures = ("customers", "churned", "active_sum", "default_label")
    label_spine = scenarios.select(
        "scenario_id",
        F.explode(F.lit(list(RISK_LABELS))).alias("churn_risk_label"),
        *(F.lit(None).alias(measure) for measure in measures),
    )
    rescored = (
        _rescore_by_scenario(customers, batch)
        for batch in batched(thresholds.toLocalIterator(), SCENARIOS_PER_SCAN)
    )
    label_changed = F.col("default_label") != F.col("churn_risk_label")
    return (
        union_relations(
            [label_spine, *(totals.select(label_spine.columns) for totals in rescored)]
        )
        .groupBy("scenario_id", "churn_risk_label")
        .agg(
            sum_or_zero("customers").cast("bigint").alias("total_customers"),
            sum_or_zero("churned").cast("bigint").alias("churned_customers"),
            sum_money("active_sum").alias("active_mrr"),
            sum_or_zero("customers", label_changed).cast("bigint").alias("moved_in"),
        )
    )


def backtest_risk_score(monthly: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate for next-month churn at each score cutoff, plus the AUC."""
    labeled = (
        monthly.withColumn(
            "leaves", next_month_value(F.col("has_churned"), "customer_id")
        )
        .filter("NOT has_churned AND leaves IS NOT NULL")
        .selectExpr("churn_risk_score AS cutoff", "leaves")
    )
    cutoff_spine = monthly.sparkSession.range(
        MAX_RISK_SCORE + 1, numPartitions=1
    ).selectExpr("int(id) AS cutoff")
    score_counts = (
        labeled.unionByName(cutoff_spine, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            F.count_if("leaves").alias("left"),
            F.count_if(~F.col("leaves")).alias("stayed"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per possible score.
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    global_window = Window.partitionBy()
    roc_counts = score_counts.withColumns(
        {
            "hits": F.sum("left").over(cumulative_window),
            "false_alarms": F.sum("stayed").over(cumulative_window),
            "all_left": F.sum("left").over(global_window),
            "all_stayed": F.sum("stayed").over(global_window),
        }
    )
    flagged = F.col("hits") + F.col("false_alarms")
    auc_term = share(F.col("hits") - F.col("left") / 2, "all_left") * share(
        "stayed", "all_stayed"
    )
    return roc_counts.select(
        "cutoff",
        flagged.alias("flagged"),
        F.col("hits").alias("flagged_churned"),
        share("hits", flagged).alias("precision_rate"),
        share("hits", "all_left").alias("recall_rate"),
        share("false_alarms", "all_stayed").alias("false_alarm_rate"),
        F.sum(auc_term).over(global_window).alias("auc"),
    )


def label_transitions(monthly: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by month, current state and state in the next calendar month.

    A state is a risk label or 'churned'. `to_state` is 'absent' if the customer has no row in the next month.
    """
    state = F.when(F.col("has_churned"), "churned").otherwise(F.col("churn_risk_label"))
    next_state = F.coalesce(
        next_month_value(F.col("from_state"), "customer_id"), F.lit("absent")
    )
    return (
        monthly.withColumn("from_state", state)
        .withColumn("to_state", next_state)
        .groupBy(SNAPSHOT_MONTH, "from_state", "to_state")
        .agg(F.count("*").alias("customers"), sum_money("monthly_charges").alias("mrr"))
    )


def label_migration(monthly: DataFrame) -> DataFrame:
    """Compute active customers' transition rates by risk label, for months that have a next-month extract."""
    rate = F.col("customers") / F.sum("customers").over(
        Window.partitionBy(SNAPSHOT_MONTH, "from_state")
    )
    transitions = with_following_extract(label_transitions(monthly))
    return transitions.filter("from_state <> 'churned'").withColumn(
        "transition_rate", rate
    )
