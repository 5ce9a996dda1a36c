"""Estimate the monthly price of each service from customers' total monthly charges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.features import MAX_MONTHLY_CHARGE
from tenura.functions.services import SERVICE_FLAGS
from tenura.functions.sql import bit_mask
from tenura.learning.newton import unpack_masks
from tenura.operators.relations import local_table

PRICED_ITEMS = {**SERVICE_FLAGS, "fiber_optic": "internet_service_type = 'fiber optic'"}

_RESULT_SCHEMA = "term string, customers bigint, implied_price double, rmse double"


def fit_implied_prices(customers: DataFrame) -> DataFrame:
    """Fit a base fee and per-item prices with ridge regression, which also splits the price across collinear items.

    The fit needs only the count, mean and variance of the charges for each item combination (at most 1024).
    """
    charge = F.col("monthly_charges").cast("double")
    bundle_stats = (
        customers.filter(F.col("monthly_charges").between(0, MAX_MONTHLY_CHARGE))
        .groupBy(F.expr(bit_mask(PRICED_ITEMS.values())).alias("items"))
        .agg(F.count("*"), F.avg(charge), F.var_pop(charge))
        .toArrow()
        .sort_by("items")
    )
    if not bundle_stats.num_rows:
        return local_table(customers.sparkSession, [], _RESULT_SCHEMA)
    masks, counts, means, variances = (
        column.to_numpy() for column in bundle_stats.columns
    )
    design = np.column_stack(
        [unpack_masks(masks, len(PRICED_ITEMS)), np.ones(len(masks))]
    )
    penalty = np.diag(np.append(np.ones(len(PRICED_ITEMS)), 0))
    prices = np.linalg.solve(
        (design.T * counts) @ design + penalty, (counts * means) @ design
    )
    rmse = np.sqrt(
        np.average(variances + (means - design @ prices) ** 2, weights=counts)
    )
    rows = zip(
        [*PRICED_ITEMS, "base"], counts @ design.astype(int), prices, strict=True
    )
    return local_table(
        customers.sparkSession, [(*row, rmse) for row in rows], _RESULT_SCHEMA
    )
