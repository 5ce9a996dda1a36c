"""Data quality jobs. Each reads from a data directory and writes any output to a scratch directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.history.inputs import read_monthly_customers
from tenura.plans import build, customers
from tenura.plans.inputs import (
    read_customers,
    read_enriched,
    read_staged,
    sandbox_with_dimension,
)
from tenura.quality import drift, findings, suites
from tenura.quality.evaluation import run_named_checks, run_suite
from tenura.quality.gate import MonthlyGate
from tenura.quality.profile import profile_columns
from tenura.quality.quarantine import build_from_valid_accounts
from tenura.quality.report import check_layers
from tenura.quality.rules import run_rule_table
from tenura.sources.parquet import read_table, table_relation
from tenura.sources.schemas import (
    CHANGE_FEED,
    CHECK_RULES,
    MONTHLY_EXTRACTS,
    SUBSCRIBERS,
)
from tenura.storage.scratch import scratch_folder
from tenura.storage.warehouse import Model, Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, run all 62 declared checks on them, and return the stored results."""
    warehouse = Warehouse.sandbox(spark)
    source = table_relation(data_dir, SUBSCRIBERS)
    build.build_layers(warehouse, source)
    return check_layers(warehouse, source).results


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on the raw and staged accounts, without building any marts."""
    accounts_df = read_table(spark, data_dir, SUBSCRIBERS)
    relations = {
        SUBSCRIBERS.name: accounts_df,
        build.STAGING.name: customers.stage_accounts(accounts_df),
    }
    return run_suite(suites.STAGING_SUITE, relations)


def enriched_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on the derived customer features."""
    return run_suite(
        suites.ENRICHED_SUITE, {build.ENRICHED.name: read_enriched(spark, data_dir)}
    )


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marts and validate the stored tables."""
    warehouse = sandbox_with_dimension(spark, data_dir)
    build.publish_derived_marts(warehouse)
    marts = {
        model.name: warehouse.read(model)
        for model in (build.DIMENSION, *build.DERIVED_MARTS)
    }
    return run_suite(suites.MART_SUITE, marts)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate account IDs, distinguishing exact duplicates from conflicting records."""
    duplicates_df = findings.find_duplicate_keys(
        read_table(spark, data_dir, SUBSCRIBERS), "customerid"
    )
    return duplicates_df.withColumnRenamed("customerid", "customer_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null in a required column, along with that column's name."""
    return findings.find_missing_values(
        read_staged(spark, data_dir), suites.STAGED_CHECKS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged categorical values outside their accepted sets, with their row counts."""
    return findings.find_unexpected_values(
        read_staged(spark, data_dir), suites.STAGED_CHECKS
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range values in the staging, feature and fact layers."""
    fact_checks = [
        replace(check, scope="has_churned")
        for check in suites.MART_SUITE[build.CHURN_FACT.name]
    ]
    checks = {
        build.STAGING.name: suites.STAGED_CHECKS,
        build.ENRICHED.name: [suites.SPEND_IN_RANGE],
        build.CHURN_FACT.name: fact_checks,
    }
    fact_columns = {
        name: F.expr(expr) for name, expr in customers.CHURN_FACT_COLUMNS.items()
    }
    return findings.find_out_of_range_values(
        read_customers(spark, data_dir).withColumns(fact_columns), checks
    )


def check_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conditional checks. Use `SCOPED_CHECKS[name].failing_rows` to inspect the rows that fail."""
    return run_named_checks(read_enriched(spark, data_dir), suites.SCOPED_CHECKS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs in the monthly extracts and the change feed that are missing from the subscriber table."""
    child_dfs = {
        table.name: read_table(spark, data_dir, table)
        for table in (MONTHLY_EXTRACTS, CHANGE_FEED)
    }
    orphans_df = findings.find_orphaned_keys(
        child_dfs, read_table(spark, data_dir, SUBSCRIBERS), "customerid"
    )
    return orphans_df.withColumnRenamed("customerid", "customer_id")


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst-defined rules on the customer dimension, then publish and return the results."""
    results_df = run_rule_table(
        read_customers(spark, data_dir), read_table(spark, data_dir, CHECK_RULES)
    )
    return Warehouse.sandbox(spark).publish_table(
        Model("rule_results", "quality"), results_df
    )


def quarantine_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from accounts that pass the staging checks; return rejected rows with their failed checks."""
    accounts_df = read_table(spark, data_dir, SUBSCRIBERS)
    return build_from_valid_accounts(Warehouse.sandbox(spark), accounts_df).drop("raw")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw source column for nulls, blanks, distinct values and min/max."""
    return profile_columns(read_table(spark, data_dir, SUBSCRIBERS))


def monthly_publish_gate(
    spark: SparkSession, data_dir: str, allowed_failing_pct: int = 10
) -> DataFrame:
    """Publish the marts for each monthly extract within the failure threshold, and return the gate decisions."""
    gate = MonthlyGate(
        spark, scratch_folder(spark, "monthly-gate"), allowed_failing_pct
    )
    gate.run(read_table(spark, data_dir, MONTHLY_EXTRACTS))
    return gate.decisions()


def extract_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in each column between consecutive monthly extracts."""
    return drift.column_differences(read_monthly_customers(spark, data_dir))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each month's customer segment distribution relative to the first month."""
    return drift.population_stability_index(read_monthly_customers(spark, data_dir))
