"""Customer segmentation using k-means on standardised tenure, monthly charges and service count."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.features import MAX_MONTHLY_CHARGE, MAX_TENURE_MONTHS
from tenura.functions.numeric import sum_or_zero
from tenura.functions.sql import literal
from tenura.operators.relations import local_table
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable

FEATURE_COLUMNS = ("tenure_months", "monthly_charges", "total_services_subscribed")
NUM_CLUSTERS = 2 ** len(FEATURE_COLUMNS)
MAX_STEPS = 1000
# Initialisation grid: 64 cells per axis, each 1/8 of a standard deviation wide. Outliers are clamped to the edge cells.
_GRID_CELL = "greatest(-32, least(31, ceil(8 * {}) - 1))"
IS_PLAUSIBLE = f"tenure_months BETWEEN 0 AND {MAX_TENURE_MONTHS} AND monthly_charges BETWEEN 0 AND {MAX_MONTHLY_CHARGE}"

Point = list[float]


@dataclass(frozen=True)
class Clustering:
    """A k-means model: feature scaling parameters and centroids in standardised units, indexed by cluster number."""

    means: Point
    deviations: Point
    centres: list[Point]

    @property
    def scaled(self) -> list[str]:
        """SQL expressions for the standardised features. Zero-variance features map to 0."""
        return [
            (
                f"((double({column}) - {literal(mean)}) / {literal(stddev)})"
                if stddev
                else "0D"
            )
            for column, mean, stddev in zip(
                FEATURE_COLUMNS, self.means, self.deviations, strict=True
            )
        ]

    def nearest(self) -> Column:
        """Return the index of the nearest centroid c, found by minimising |c|^2 - 2 * dot(c, x)."""
        distances = []
        for centroid in self.centres:
            terms = (
                f"{literal(-2 * coord)} * {feature}"
                for feature, coord in zip(self.scaled, centroid, strict=True)
            )
            distances.append(
                " + ".join([literal(math.sumprod(centroid, centroid)), *terms])
            )
        candidates = ", ".join(
            f"struct({distance}, {i})" for i, distance in enumerate(distances)
        )
        return F.expr(f"array_min(array({candidates})).col2")

    def assign(self, customers: DataFrame) -> DataFrame:
        """Assign a `cluster_no` to each customer, dropping those with null or out-of-range tenure or charges."""
        cluster = self.nearest().alias("cluster_no")
        return customers.filter(IS_PLAUSIBLE).select(
            "customer_id", *FEATURE_COLUMNS, "has_churned", cluster
        )

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        SnapshotTable(spark, path).replace(
            local_table(spark, [(self.means, self.deviations, self.centres)], schema)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        return cls(*SnapshotTable(spark, path).read().first())


def _fit_scaling(points_df: DataFrame) -> Clustering:
    """Fit feature means and population standard deviations from exact sums, with a single centroid at the mean."""
    values = [f"cast({column} AS decimal(5,2))" for column in FEATURE_COLUMNS]
    sum_exprs = [
        f"sum(count * {term})"
        for value in values
        for term in (value, f"{value} * {value}")
    ]
    count, *totals = (
        Fraction(total or 0)
        for total in points_df.selectExpr("sum(count)", *sum_exprs).first()
    )
    moments = [total / max(count, 1) for total in totals]
    means, mean_squares = moments[::2], moments[1::2]
    stddevs = [
        math.sqrt(mean_square - mean**2)
        for mean, mean_square in zip(means, mean_squares, strict=True)
    ]
    return Clustering(
        list(map(float, means)), stddevs, centres=[[0.0] * len(FEATURE_COLUMNS)]
    )


def _fit_grid_centroids(cell_means: np.ndarray, weights: np.ndarray) -> list[Point]:
    """Run Lloyd's algorithm on grid cell means, initialised by octant. Reseed empty clusters at the worst-fit cell."""
    labels = (cell_means > 0) @ (1 << np.arange(cell_means.shape[1]))
    for _ in range(MAX_STEPS):
        centroids = [
            np.average(cell_means, axis=0, weights=weights * (labels == label))
            for label in np.unique(labels)
        ]
        distances = [
            ((cell_means - centroid) ** 2).sum(axis=1) for centroid in centroids
        ]
        while len(centroids) < min(NUM_CLUSTERS, len(cell_means)):
            centroids.append(cell_means[np.argmax(weights * np.min(distances, axis=0))])
            distances.append(((cell_means - centroids[-1]) ** 2).sum(axis=1))
        prev_labels, labels = labels, np.argmin(distances, axis=0)
        if np.array_equal(prev_labels, labels):
            break
    return [centroid.tolist() for centroid in centroids]


def fit_clusters(customers: DataFrame, tolerance: float = 0.01) -> Clustering:
    """Run Lloyd's algorithm on the distinct points until the fraction of reassigned customers is at most `tolerance`.

    Initialising from the eight octants around the mean makes the result deterministic and never worse than that
    baseline. Early iterations run on the driver over a fixed grid, so only a few Spark iterations are needed.
    """
    points_df = materialize(
        customers.filter(IS_PLAUSIBLE).groupBy(*FEATURE_COLUMNS).count(),
        "cluster-points",
    )
    scaler = _fit_scaling(points_df)
    mean = F.array(
        *(F.expr(f"sum(count * {feature}) / sum(count)") for feature in scaler.scaled)
    ).alias("mean")
    size = F.sum("count").alias("size")
    grid_keys = [F.expr(_GRID_CELL.format(feature)) for feature in scaler.scaled]
    cells = sorted(points_df.groupBy(*grid_keys).agg(mean, size).collect())
    if not cells:
        return scaler

    def update_centroids(
        model: Clustering, prev_model: Clustering
    ) -> tuple[Clustering, float]:
        """Return the model with recomputed centroids and the fraction of customers reassigned since `prev_model`."""
        assigned_df = points_df.withColumns(
            {"cluster": model.nearest(), "before": prev_model.nearest()}
        )
        reassigned_count = sum_or_zero(
            "count", F.col("cluster") != F.col("before")
        ).alias("moved")
        stats = (
            assigned_df.groupBy("cluster").agg(mean, size, reassigned_count).collect()
        )
        means = {row.cluster: row.mean for row in stats}
        centroids = [means.get(i, centroid) for i, centroid in enumerate(model.centres)]
        return replace(model, centres=centroids), sum(row.moved for row in stats) / sum(
            row.size for row in stats
        )

    seeds = _fit_grid_centroids(
        np.array([cell.mean for cell in cells]), np.array([cell.size for cell in cells])
    )
    model = replace(scaler, centres=seeds)
    updated_model, _ = update_centroids(model, model)
    for _ in range(MAX_STEPS):
        next_model, reassigned_fraction = update_centroids(updated_model, model)
        if reassigned_fraction <= tolerance:
            return model
        model, updated_model = updated_model, next_model
    raise ArithmeticError(f"The clusters did not settle in {MAX_STEPS} steps.")
