"""Compare each customer's monthly charge with peers on the same plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.services import SERVICE_FLAGS
from tenura.functions.sql import bit_mask
from tenura.operators.joins import null_safe_join
from tenura.storage.scratch import materialize

_PLAN_KEYS = ("contract_type", "internet_service_type", "services")
# Bitmask of the nine service flags that distinguishes true, false and null.
_SERVICES_MASK = bit_mask(
    f"{flag} IS {state}"
    for flag in SERVICE_FLAGS.values()
    for state in ("TRUE", "NULL")
)


def peer_price_gaps(customers: DataFrame) -> DataFrame:
    """Compare each active customer's charge with their plan's exact median and count the peers who pay less.

    Medians and ranks are computed over each plan's distinct prices, a set that stays small even for popular plans.
    """
    paying_customers = customers.filter(
        "NOT has_churned AND monthly_charges IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "monthly_charges",
        "contract_type",
        "internet_service_type",
        f"{_SERVICES_MASK} AS services",
    )
    plan_window = Window.partitionBy(*_PLAN_KEYS)
    prices = (
        paying_customers.groupBy(*_PLAN_KEYS, "monthly_charges")
        .count()
        .withColumn(
            "cheaper_peers",
            F.sum("count").over(plan_window.orderBy("monthly_charges"))
            - F.col("count"),
        )
        .withColumn("peers", F.sum("count").over(plan_window))
    )
    lower_median, upper_median = (
        F.expr(f"max(if(cheaper_peers <= {position}, monthly_charges, NULL))").over(
            plan_window
        )
        for position in ("(peers - 1) div 2", "peers div 2")
    )
    prices = prices.withColumn(
        "peer_median", ((lower_median + upper_median) / 2).cast("decimal(12,3)")
    )
    return null_safe_join(
        paying_customers,
        materialize(prices, "plan-prices"),
        [*_PLAN_KEYS, "monthly_charges"],
    ).selectExpr(
        "customer_id",
        "monthly_charges",
        "peers",
        "peer_median",
        "cast(monthly_charges - peer_median AS decimal(12,3)) AS price_gap",
        "cheaper_peers",
    )
