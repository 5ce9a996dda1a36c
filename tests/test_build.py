"""Tests for reading source data and publishing the warehouse layers."""

import os
import re
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenura import cli
from tenura.functions.risk import RiskThresholds
from tenura.plans import build
from tenura.quality.audit import audit_layers, unmatched_table
from tenura.quality.report import check_layers
from tenura.sources.parquet import read_table, table_relation
from tenura.sources.schemas import SUBSCRIBERS, SchemaMismatchError
from tenura.storage.warehouse import Model, Warehouse
from tests.builders import account, make_dataframe, append_parquet_file, write_tables
from tests.compare import values
from tests.faults import stopped_at


@pytest.fixture
def source(tmp_path):
    write_tables(tmp_path, subscribers=[account("A"), account("B", churn="Yes")])
    return table_relation(tmp_path, SUBSCRIBERS)


def row_counts(warehouse, *models):
    return [warehouse.read(model).count() for model in models]


@pytest.mark.parametrize(
    ("target", "layer", "namespace"),
    [
        ("prod", " marts ", "marts"),
        ("dev", " marts ", "team_marts"),
        ("prod", None, "team"),
        ("dev", None, "team"),
    ],
)
def test_resolves_namespace_from_target_and_layer(target, layer, namespace):
    assert Warehouse(None, "unused", target, "team").namespace(layer) == namespace


def test_views_reflect_source_changes_and_tables_require_rebuild(
    warehouse, source, tmp_path
):
    build.build_layers(warehouse, source)
    churned_view = Model("gone", "marts")
    build.publish_filtered_view(
        warehouse, churned_view, build.DIMENSION, "has_churned", True
    )
    assert check_layers(warehouse, source).all_passed

    append_parquet_file(tmp_path, SUBSCRIBERS, [account("B", churn="Yes")])
    assert row_counts(warehouse, *build.VIEWS, build.DIMENSION, churned_view) == [
        3,
        3,
        2,
        1,
    ]

    build.build_layers(warehouse, source, build.BuildOptions(RiskThresholds(10, 100)))
    assert row_counts(warehouse, build.DIMENSION, build.CHURN_FACT, churned_view) == [
        3,
        2,
        2,
    ]
    assert set(values(warehouse.read(build.DIMENSION), "churn_risk_score")) == {(8,)}


def test_failed_build_preserves_existing_tables_and_rerun_completes(
    warehouse, source, tmp_path
):
    build.build_layers(warehouse, source)
    append_parquet_file(tmp_path, SUBSCRIBERS, [account("C", churn="Yes")])
    with stopped_at("dim_customers"):
        build.build_layers(warehouse, source)
    assert row_counts(warehouse, build.DIMENSION, build.CHURN_FACT) == [2, 1]
    with stopped_at("fct_churn_events"):
        build.build_layers(warehouse, source)
    assert row_counts(warehouse, build.DIMENSION, build.CHURN_FACT) == [3, 1]
    build.build_layers(warehouse, source)
    assert row_counts(warehouse, build.DIMENSION, build.CHURN_FACT) == [3, 2]


def test_malformed_charges_fail_build_without_publishing_marts(
    spark, warehouse, source, tmp_path
):
    append_parquet_file(tmp_path, SUBSCRIBERS, [account("C", totalcharges="n/a")])
    with pytest.raises(PySparkException, match="n/a"):
        build.build_layers(warehouse, source)
    assert spark.catalog.listTables(warehouse.namespace("marts")) == []


def test_rejects_schema_mismatch_before_writing(spark, warehouse, tmp_path):
    invalid_df = (
        make_dataframe(spark, SUBSCRIBERS, [account()])
        .drop("churn")
        .withColumn("tenure", F.lit("long"))
    )
    invalid_df.write.parquet(f"{tmp_path}/subscribers.parquet")
    with pytest.raises(
        SchemaMismatchError, match="tenure is string, not int; churn is missing"
    ):
        build.build_layers(warehouse, table_relation(tmp_path, SUBSCRIBERS))
    assert not spark.catalog.databaseExists(warehouse.namespace("staging"))
    assert (
        cli.main(["run", "dim_customers", "--data", str(tmp_path)], spark)
        == cli.BAD_INPUT
    )


def test_accepts_mixed_case_names_wider_types_and_extra_columns(spark, tmp_path):
    accounts = make_dataframe(spark, SUBSCRIBERS, [account()])
    column_exprs = {
        "tenure": F.expr("bigint(tenure)"),
        "monthlycharges": F.expr("decimal(monthlycharges)"),
        "note": F.lit(1),
    }
    source_df = accounts.withColumns(column_exprs).withColumnRenamed(
        "customerid", "customerID"
    )
    source_df.write.parquet(f"{tmp_path}/subscribers.parquet")
    result = read_table(spark, tmp_path, SUBSCRIBERS)
    assert result.dtypes == accounts.dtypes and values(result) == values(accounts)


def test_targets_are_isolated(spark, tmp_path):
    model = Model("numbers", "isolation_test")
    dev, prod = (Warehouse(spark, str(tmp_path), target) for target in ("dev", "prod"))
    prod.publish_table(model, spark.range(1))
    dev.publish_table(model, spark.range(2))
    assert row_counts(prod, model) + row_counts(dev, model) == [1, 2]


def test_relative_root_resolves_to_same_path_in_catalog(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path), default_namespace="relative_root"
    )
    assert values(warehouse.publish_table(Model("numbers"), spark.range(1))) == [(0,)]


def test_publish_table_supports_schema_changes(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"{tmp_path}/it's here", default_namespace="changing_columns"
    )
    warehouse.publish_table(Model("numbers"), spark.range(1))
    assert values(warehouse.publish_table(Model("numbers"), spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert values(
        warehouse.publish_table(
            Model("numbers"), spark.sql("SELECT 'x' AS name, 2 AS id")
        )
    ) == [("x", 2)]


def test_cli_build_reports_failed_quality_checks(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", subscribers=[account("A", gender="?", churn="Yes")]
    )
    command = [
        "build",
        "--data",
        data_dir,
        "--root",
        f"{tmp_path}/out",
        "--namespace",
        "from_cli",
        "--check",
    ]
    assert cli.main(command, spark) == cli.CHECKS_FAILED
    assert "accepted_values" in capsys.readouterr().out
    assert spark.table("from_cli_quality.quality_report").count() == 62


def test_cli_lists_obsolete_table_versions(spark, warehouse, capsys):
    oldest, *_ = (
        warehouse.publish_table(Model("numbers"), spark.range(1)) for _ in range(3)
    )
    assert cli.main(["obsolete", warehouse.root], spark) == 0
    (obsolete_dir,) = capsys.readouterr().out.split()
    assert obsolete_dir.split("/")[-1] in oldest.inputFiles()[0]


def test_cli_list_run_and_stream_commands(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "mrr_bridge" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "overall_churn",
                "--data",
                awkward_dir,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    common_args = [
        "--data",
        awkward_dir,
        "--root",
        f"{tmp_path}/root",
        "--namespace",
        "streams",
        "--high-charge",
        "80",
    ]
    stream_args = ["stream", "risk_alerts", "--path", f"{tmp_path}/job", *common_args]
    assert cli.main(stream_args, spark) == cli.BAD_INPUT
    assert cli.main(["build", *common_args], spark) == cli.main(stream_args, spark) == 0
    assert "alerted_at" in capsys.readouterr().out
    assert cli.main([*stream_args, "--short-tenure", "3"], spark) == cli.BAD_INPUT


def test_failed_schema_change_preserves_existing_table(spark, warehouse):
    model, original_sql = Model("numbers"), spark.sql
    warehouse.publish_table(model, spark.range(1))

    def fail_on_table_swap(statement):
        assert not re.match(r"ALTER TABLE \S+_new_", statement), "stopped for the test"
        return original_sql(statement)

    with patch.object(spark, "sql", fail_on_table_swap), pytest.raises(
        AssertionError, match="stopped"
    ):
        warehouse.publish_table(model, spark.range(2).selectExpr("id AS other"))
    assert values(warehouse.read(model), "id") == [(0,)]
    assert values(
        spark.sql(f"SHOW TABLES IN {warehouse.default_namespace}"), "tableName"
    ) == [("numbers",)]


def test_new_session_checks_and_audits_without_rebuilding(
    spark, warehouse, source, tmp_path, capsys
):
    build.build_layers(warehouse, source)
    original_files = warehouse.read(build.DIMENSION).inputFiles()
    assert not audit_layers(warehouse, source).is_stale
    for model in build.MODELS:
        spark.sql(
            f"DROP {'VIEW' if model in build.VIEWS else 'TABLE'} {warehouse.name(model)}"
        )

    append_parquet_file(tmp_path, SUBSCRIBERS, [account("A")] * 2)
    common_args = [
        "--data",
        str(tmp_path),
        "--root",
        warehouse.root,
        "--namespace",
        warehouse.default_namespace,
    ]
    assert (
        cli.main(["check", *common_args], spark) == cli.CHECKS_FAILED
        and "unique" in capsys.readouterr().out
    )
    assert (
        cli.main(["audit", *common_args], spark) == cli.CHECKS_FAILED + cli.TABLES_STALE
    )
    assert values(
        warehouse.read(unmatched_table(build.DIMENSION)), "customer_id", "surplus"
    ) == [("A", -2)]
    assert warehouse.read(build.DIMENSION).inputFiles() == original_files
