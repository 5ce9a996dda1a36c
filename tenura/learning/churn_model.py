"""Logistic regression for churn on customer profiles, fitted with MLlib and scored as a Spark SQL expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.sql import Sql, literal
from tenura.learning.attributes import ProfileEncoder
from tenura.operators.relations import local_table
from tenura.storage.scratch import materialize
from tenura.storage.tables import SnapshotTable

# L2 penalty on the summed loss. It stabilises rare levels, and its influence shrinks as the dataset grows.
RIDGE_PENALTY = 10.0


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class ChurnModel:
    """A baseline (the mean log-odds over the training set) plus an additive effect for each attribute level."""

    profile: ProfileEncoder
    baseline: float
    effects: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, encoder: ProfileEncoder, label_col: str
    ) -> "ChurnModel":
        """Fit on rows with a `profile` and a boolean label. The model is constant unless both classes are present."""
        counts_df = train_df.groupBy("profile", F.col(label_col).alias("left")).count()
        counts_df = materialize(
            counts_df.sortWithinPartitions("profile", "left"), "training-profiles"
        )
        indicators = [
            f"double({encoder.level_no(name)} = {level_index})"
            for name, attribute in encoder.attributes.items()
            for level_index in range(len(attribute.levels))
        ]
        baseline, coefficients, frequencies = _fit_coefficients(counts_df, indicators)

        effects, start = {}, 0
        for name, attribute in encoder.attributes.items():
            level_slice = slice(start, start + len(attribute.levels))
            mean_effect = float(coefficients[level_slice] @ frequencies[level_slice])
            effects[name] = dict(
                zip(
                    attribute.levels,
                    (coefficients[level_slice] - mean_effect).tolist(),
                    strict=True,
                )
            )
            baseline = baseline + mean_effect
            start = level_slice.stop
        return cls(encoder, baseline, effects)

    def effect(self, name: str) -> Column:
        """Return one attribute's contribution to the log-odds, computed from the `profile` column."""
        return F.expr(self.profile.translate(name, self.effects[name]))

    def log_odds(self) -> Column:
        """Return the log-odds of churn, computed from the `profile` column."""
        terms = (
            self.profile.translate(name, effects)
            for name, effects in self.effects.items()
        )
        return F.expr(" + ".join([literal(self.baseline), *terms]))

    def score(self, customers: DataFrame) -> DataFrame:
        """Add a `churn_probability` column. The input must contain the profile's source columns."""
        encoded_df = customers.withColumn("profile", F.expr(self.profile.encode()))
        return encoded_df.withColumn(
            "churn_probability", sigmoid(self.log_odds())
        ).drop("profile")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the effects as a human-readable table, with the baseline in a row whose attribute is null."""
        rows = [
            (name, *entry)
            for name, effects in self.effects.items()
            for entry in effects.items()
        ]
        schema = "attribute string, level string, log_odds double"
        SnapshotTable(spark, path).replace(
            local_table(spark, [(None, None, self.baseline), *rows], schema).coalesce(1)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: ProfileEncoder
    ) -> "ChurnModel":
        """Load a saved model. Its attributes and levels must match those of `encoder`."""
        stored = {
            (name, level): value
            for name, level, value in SnapshotTable(spark, path).read().collect()
        }
        baseline = stored.pop((None, None))
        levels = {
            name: attribute.levels for name, attribute in encoder.attributes.items()
        }
        if stored.keys() != {
            (name, level) for name in levels for level in levels[name]
        }:
            raise ValueError(f"The model in {path} was fitted on other attributes.")
        return cls(
            encoder,
            baseline,
            {
                name: {level: stored[name, level] for level in levels[name]}
                for name in levels
            },
        )


def _fit_coefficients(
    counts_df: DataFrame, indicators: list[Sql]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the fitted intercept, the indicator coefficients and each indicator's relative training frequency."""
    n_pos, n_neg, *level_counts = counts_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE left), 0)",
        "coalesce(sum(count) FILTER (WHERE NOT left), 0)",
        *(f"sum(count * {indicator})" for indicator in indicators),
    ).first()
    if not n_pos or not n_neg:
        return (
            math.log((n_pos + 0.5) / (n_neg + 0.5)),
            np.zeros(len(indicators)),
            np.zeros(len(indicators)),
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=RIDGE_PENALTY / (n_pos + n_neg),
        standardization=False,
    )
    features = array_to_vector(F.expr(f"array({', '.join(indicators)})")).alias(
        "features"
    )
    model = estimator.fit(
        counts_df.select(F.col("left").cast("double").alias("label"), "count", features)
    )
    return (
        model.intercept,
        model.coefficients.toArray(),
        np.array(level_counts) / (n_pos + n_neg),
    )
