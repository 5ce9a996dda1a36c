"""Recurring revenue analysis: churn losses, MRR movements, retention, renewals and deciles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import utc_date
from tenura.functions.features import months_to_renewal
from tenura.functions.numeric import (
    MONEY_TOTAL_TYPE,
    exact_ratio,
    sum_money,
    percentage,
    share,
)
from tenura.functions.risk import IS_AT_RISK
from tenura.functions.sql import select_list
from tenura.history.changes import CHANGE_ORDER, prepare_customer_changes
from tenura.history.monthly import (
    SNAPSHOT_MONTH,
    next_month_value,
    previous_month_value,
    with_following_extract,
)
from tenura.operators.ranking import latest_per_key
from tenura.operators.running import with_running_total

# One customer row's contribution to each daily metric.
_DAILY_METRICS = {
    "active_customers": "if(NOT has_churned, 1L, 0L)",
    "active_mrr": "if(NOT has_churned, coalesce(monthly_charges, 0), 0)",
    "mrr_at_risk": f"if({IS_AT_RISK}, coalesce(monthly_charges, 0), 0)",
}
# Bucket width in dollars. Each bucket contains at most 10,000 distinct amounts.
_BAND_DOLLARS = 100


def revenue_lost_rollup(churn_fact: DataFrame) -> DataFrame:
    """Roll up lost revenue by contract type, tenure stage and risk label.

    `level_no` is the number of dimensions that a row is grouped by.
    """
    dimensions = ("contract_at_churn", "tenure_segment_at_churn", "churn_risk_label")
    measures = (
        "monthly_revenue_lost",
        "estimated_contract_revenue_lost",
        "lifetime_revenue",
    )
    pre_aggregated = churn_fact.groupBy(*dimensions).agg(
        F.count("*").alias("events"),
        F.count("annualised_ltv").alias("valued"),
        *(F.sum(measure).alias(measure) for measure in (*measures, "annualised_ltv")),
    )
    totals = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level_no"),
        F.sum("events").alias("churn_events"),
        *(F.sum(measure).cast(MONEY_TOTAL_TYPE).alias(measure) for measure in measures),
        exact_ratio(F.sum("annualised_ltv"), F.sum("valued"), 14, 2).alias(
            "avg_annualised_ltv"
        ),
    )
    return totals.select(
        "level_no", *dimensions, "churn_events", *measures, "avg_annualised_ltv"
    )


def mrr_bridge(snapshots: DataFrame) -> DataFrame:
    """Reconcile each month's opening MRR to its closing MRR through six signed movements."""
    is_active = ~F.col("has_churned")
    revenue = F.when(is_active, F.zeroifnull("monthly_charges")).otherwise(0)
    customer_months = snapshots.select(
        SNAPSHOT_MONTH,
        is_active.alias("is_active"),
        revenue.alias("revenue"),
        previous_month_value(is_active, "customer_id")
        .eqNullSafe(True)
        .alias("was_active"),
        (revenue - F.zeroifnull(previous_month_value(revenue, "customer_id"))).alias(
            "movement"
        ),
        (
            F.row_number().over(
                Window.partitionBy("customer_id").orderBy(SNAPSHOT_MONTH)
            )
            == 1
        ).alias("is_first"),
        next_month_value(is_active, "customer_id").isNull().alias("vanishes"),
    )
    movements = {
        "new_mrr": "is_first",
        "returning_mrr": "NOT was_active AND NOT is_first",
        "expansion_mrr": "was_active AND is_active AND movement > 0",
        "contraction_mrr": "was_active AND is_active AND movement < 0",
        "churned_mrr": "was_active AND NOT is_active",
    }
    # A missing customer has no row to record the loss on, so sum it in the previous month and carry it forward.
    monthly_totals = customer_months.groupBy(SNAPSHOT_MONTH).agg(
        *(
            sum_money("movement", F.expr(condition)).alias(name)
            for name, condition in movements.items()
        ),
        sum_money(-F.col("revenue"), F.col("vanishes")).alias("vanishing_mrr"),
        sum_money("revenue").alias("closing_mrr"),
    )
    return monthly_totals.select(
        SNAPSHOT_MONTH,
        previous_month_value(F.col("closing_mrr")).alias("opening_mrr"),
        *movements,
        previous_month_value(F.col("vanishing_mrr")).alias("missing_mrr"),
        "closing_mrr",
    ).filter("opening_mrr IS NOT NULL")


def revenue_retention(snapshots: DataFrame) -> DataFrame:
    """Compute month-over-month gross and net revenue retention per contract type, excluding new customers.

    Net retention includes expansion from retained customers; gross retention caps each customer at their opening MRR.
    """
    revenue = F.when(~F.col("has_churned"), F.zeroifnull("monthly_charges"))
    next_month_revenue = F.zeroifnull(next_month_value(F.col("revenue"), "customer_id"))
    was_active = F.col("revenue").isNotNull()
    return (
        snapshots.withColumn("revenue", revenue)
        .withColumn("later", next_month_revenue)
        .groupBy(SNAPSHOT_MONTH, "contract_type")
        .agg(
            F.count("revenue").alias("opening_customers"),
            sum_money("revenue").alias("opening_mrr"),
            sum_money(F.least("revenue", "later"), was_active).alias(
                "gross_retained_mrr"
            ),
            sum_money("later", was_active).alias("net_retained_mrr"),
        )
        .transform(with_following_extract)
        .filter("opening_customers > 0")
        .withColumns(
            {
                SNAPSHOT_MONTH: F.add_months(SNAPSHOT_MONTH, 1),
                "gross_retention_pct": percentage(
                    "gross_retained_mrr", "opening_mrr", 20
                ),
                "net_retention_pct": percentage("net_retained_mrr", "opening_mrr", 20),
            }
        )
    )


def renewal_calendar(customers: DataFrame) -> DataFrame:
    """Aggregate the active customers and MRR due for renewal by contract type and upcoming month."""
    months_ahead = F.expr(
        months_to_renewal("contract_length_months", "tenure_months")
    ).alias("months_ahead")
    return (
        customers.filter(
            "NOT has_churned AND tenure_months >= 0 AND contract_length_months IS NOT NULL"
        )
        .groupBy("contract_type", months_ahead)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.expr(IS_AT_RISK)).alias("customers_at_risk"),
            sum_money("monthly_charges").alias("renewing_mrr"),
            sum_money("monthly_charges", F.expr(IS_AT_RISK)).alias("mrr_at_risk"),
        )
    )


def daily_active_mrr(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute end-of-day active customers, MRR and MRR at risk for every day of the feed.

    Only the latest change per customer and day is kept, which limits even hot keys to one row per day. Each row is
    converted to a delta from the customer's previous state, and the daily deltas are summed into running totals.
    """
    states = prepare_customer_changes(
        changes, ["has_churned", "monthly_charges", "churn_risk_label"]
    ).select(
        "customer_id",
        utc_date("changed_at").alias("day"),
        *CHANGE_ORDER,
        *map(F.expr, select_list(_DAILY_METRICS)),
    )
    end_of_day_states = latest_per_key(
        states, ["customer_id", "day"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    # Initial states get a null `day` in the union, so they sort first.
    initial_states = customers.groupBy("customer_id").agg(
        *(
            F.sum(F.expr(metric_expr)).alias(name)
            for name, metric_expr in _DAILY_METRICS.items()
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    deltas = end_of_day_states.unionByName(
        initial_states, allowMissingColumns=True
    ).select(
        "day",
        *(
            (F.col(name) - F.lag(name, default=0).over(customer_window)).alias(name)
            for name in _DAILY_METRICS
        ),
    )
    date_range = F.sequence(
        utc_date(F.min("changed_at")), utc_date(F.max("changed_at"))
    )
    date_spine = changes.agg(date_range.alias("days")).select(
        F.explode("days").alias("day")
    )

    def cumulative_sum(name: str, data_type: str) -> Column:
        return (
            F.zeroifnull(F.sum(F.sum(name)).over(Window.orderBy("day")))
            .cast(data_type)
            .alias(name)
        )

    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            cumulative_sum("active_customers", "bigint"),
            cumulative_sum("active_mrr", MONEY_TOTAL_TYPE),
            cumulative_sum("mrr_at_risk", MONEY_TOTAL_TYPE),
        )
        .filter("day IS NOT NULL")
        .withColumnRenamed("day", "as_of_date")
    )


def revenue_deciles(customers: DataFrame) -> DataFrame:
    """Split customers into exact deciles by descending lifetime revenue and sum the revenue of each.

    To avoid sorting customers, each distinct amount is assigned a range of ranks, and its customer count is
    allocated to the deciles that the range overlaps.
    """
    amount_counts = (
        customers.groupBy(F.col("total_charges_imputed").alias("amount"))
        .count()
        .dropna()
    )
    ranked = with_running_total(
        amount_counts,
        [],
        [F.desc("amount")],
        band=-F.floor(F.col("amount") / _BAND_DOLLARS),
        weight=F.col("count"),
    ).selectExpr(
        "amount",
        "weight_before AS start",
        "weight_before + count AS stop",
        "group_weight AS n",
    )
    overlapping_deciles = (
        "explode(sequence(10 * start div n + 1, 10 * (stop - 1) div n + 1))"
    )
    overlap_size = "least(stop, (decile * n + 9) div 10) - greatest(start, ((decile - 1) * n + 9) div 10)"
    deciles = (
        ranked.withColumn("decile", F.expr(overlapping_deciles))
        .withColumn("members", F.expr(overlap_size))
        .filter("members > 0")
        .groupBy(F.col("decile").cast("int").alias("decile"))
        .agg(
            F.sum("members").alias("customers"),
            F.min("amount").alias("min_revenue"),
            F.max("amount").alias("max_revenue"),
            sum_money(F.col("amount") * F.col("members")).alias("total_revenue"),
        )
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    running_total = F.sum("total_revenue").over(Window.orderBy("decile"))
    return deciles.withColumns(
        {
            "revenue_share": share("total_revenue", grand_total),
            "cumulative_share": share(running_total, grand_total),
        }
    )
