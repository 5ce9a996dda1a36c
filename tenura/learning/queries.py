"""Query entry points that fit each model on a data directory and save any artifacts to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.history.inputs import read_monthly_customers
from tenura.learning.classifier import (
    explain_scores,
    train_and_evaluate,
    train_on_full_dataset,
)
from tenura.learning.clusters import fit_clusters
from tenura.learning.forecast import backtest_forecast, offer_uplift
from tenura.learning.hazards import hazard_ratios
from tenura.learning.prices import fit_implied_prices
from tenura.learning.projection import project_risk_states
from tenura.learning.rule_tree import grow_rule_tree
from tenura.learning.rule_weights import refit_rule_weights
from tenura.plans.inputs import read_customers
from tenura.storage.scratch import scratch_folder


def risk_weights_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk rule's odds ratio, fitted on observed churn, alongside its manually assigned points."""
    return refit_rule_weights(read_customers(spark, data_dir))


def churn_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted churn hazard ratios for the contract, service and payment covariates."""
    return hazard_ratios(read_customers(spark, data_dir))


def risk_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected number of current customers in each risk state, including churned, over 24 months."""
    return project_risk_states(read_monthly_customers(spark, data_dir))


def churn_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a decision tree (maximum depth 4) that separates churned from retained customers."""
    return grow_rule_tree(read_customers(spark, data_dir))


def service_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fee and per-service prices that best fit customers' monthly charges."""
    return fit_implied_prices(read_customers(spark, data_dir))


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout customers with their predicted churn probability, rule-based score and actual label."""
    return train_and_evaluate(
        read_customers(spark, data_dir), scratch_folder(spark, "classifier")
    ).held_out


def next_month_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability for the latest month, as forecast one month earlier."""
    return backtest_forecast(
        read_monthly_customers(spark, data_dir), scratch_folder(spark, "forecast")
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of eight clusters based on tenure, monthly charges and service count."""
    customers = read_customers(spark, data_dir)
    clustering = fit_clusters(customers)
    clustering.save(spark, scratch_folder(spark, "clusters"))
    return clustering.assign(customers)


def churn_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted churn probability and the three attributes that increase it most."""
    customers = read_customers(spark, data_dir)
    return explain_scores(customers, train_on_full_dataset(customers))


def contract_upgrade_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much a longer contract or auto-pay would reduce each month-to-month customer's churn risk."""
    return offer_uplift(read_monthly_customers(spark, data_dir))
