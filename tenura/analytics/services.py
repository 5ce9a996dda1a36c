"""Service analysis: frequent bundles, adjusted churn rates and next-best-offer recommendations.

Nine services give at most 512 combinations. Customers are pre-aggregated by combination, and the analysis runs
on those counts.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.services import ADD_ONS, SERVICE_BITS, service_mask
from tenura.functions.sql import Sql, literal, select_list
from tenura.plans.reports import sum_totals, customer_totals, service_totals


def _has_service(mask: str, service: str) -> Sql:
    return f"(({mask} & {SERVICE_BITS[service]}) > 0)"


def _totals_by_service_subset(customers: DataFrame) -> DataFrame:
    """Aggregate by service bitmask (`held`) and explode to one row per `subset`, giving at most 3^9 rows."""
    totals = customer_totals(customers, [F.expr(service_mask()).alias("held")])
    return totals.withColumn(
        "subset", F.expr("explode(filter(sequence(0, held), s -> (s & held) = s))")
    )


def frequent_bundles(
    customers: DataFrame, min_support: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return service bundles (frequent itemsets) with support of at least `min_support`, plus lift and churn rate."""
    bundle_totals = sum_totals(
        _totals_by_service_subset(customers).drop("held"), ["subset"]
    )
    global_window = Window.partitionBy()
    # The empty set is a subset of every customer's services, so holders_of[0] is the total customer count.
    bundle_totals = bundle_totals.withColumn(
        "holders_of",
        F.map_from_entries(
            F.collect_list(F.struct("subset", "customers")).over(global_window)
        ),
    )
    names = ", ".join(
        f"if({_has_service('subset', name)}, {literal(name)}, NULL)"
        for name in sorted(SERVICE_BITS)
    )
    expected_support = " * ".join(
        f"if({_has_service('subset', name)}, holders_of[{bit}] / holders_of[0], 1)"
        for name, bit in SERVICE_BITS.items()
    )
    return bundle_totals.filter(
        f"subset > 0 AND customers >= holders_of[0] * {literal(min_support)}"
    ).selectExpr(
        f"concat_ws('+', {names}) AS bundle",
        "bit_count(subset) AS bundle_size",
        "customers",
        "churned AS churned_customers",
        "customers / holders_of[0] AS support",
        f"customers / holders_of[0] / ({expected_support}) AS lift",
        "churned / customers AS churn_rate",
    )


def adjusted_service_effect(customers: DataFrame) -> DataFrame:
    """Compute churn rates with and without each service, standardised by contract type and tenure segment.

    A stratum is only comparable if it has customers both with and without the service; the rest are excluded.
    """
    weight = "if(with_customers > 0 AND without_customers > 0, with_customers + without_customers, NULL)"
    measures = {"strata": "count(weight)", "customers": "coalesce(sum(weight), 0)"}
    for group in ("with", "without"):
        rate = f"try_divide({group}_churned, {group}_customers)"
        measures[f"adjusted_churn_{group}"] = f"sum(weight * {rate}) / sum(weight)"
    return (
        service_totals(customers, by=["contract_type", "tenure_segment"])
        .withColumn("weight", F.expr(weight))
        .groupBy("service_name")
        .agg(*map(F.expr, select_list(measures)))
    )


def next_service_offers(customers: DataFrame) -> DataFrame:
    """Recommend to each active internet customer the missing add-on that is most common among their peers.

    Peers are active internet customers whose services are a superset of the customer's.
    """
    eligible = customers.filter("NOT has_churned AND has_internet_service")
    candidates = ", ".join(f"""struct(
            -sum(if({_has_service("held", name)} AND NOT {_has_service("subset", name)}, customers, 0)) AS minus_holders,
            {literal(name)} AS service
        )""" for name in ADD_ONS)
    offers = (
        _totals_by_service_subset(eligible)
        .groupBy("subset")
        .agg(
            F.sum("customers").alias("peers"),
            F.expr(f"least({candidates})").alias("best"),
        )
        .selectExpr(
            "subset",
            "best.service AS offered_service",
            "peers",
            "-best.minus_holders AS peers_with_service",
        )
        .filter("peers_with_service > 0")
    )
    customer_services = eligible.select(
        "customer_id", F.expr(service_mask()).alias("subset")
    )
    # There is one offer per service combination, so at most 512 rows are broadcast.
    return customer_services.join(F.broadcast(offers), "subset").drop("subset")
