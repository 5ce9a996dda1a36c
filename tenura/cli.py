"""Command-line interface. Run with `python -m tenura <command>` or through spark-submit."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tenura.catalogue import all_queries
from tenura.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tenura.functions.sql import Sql
from tenura.plans.build import (
    BuildOptions,
    build_layers,
    describe_layers,
    register_existing_models,
)
from tenura.plans.database_build import copy_and_build
from tenura.project.jobs import STREAM_JOBS, Project
from tenura.quality.audit import audit_layers
from tenura.quality.report import check_layers
from tenura.session import create_session
from tenura.sources.jdbc import RAW_SUBSCRIBERS, DatabaseTable, IncompleteCopy
from tenura.sources.parquet import stream_table, table_relation
from tenura.sources.schemas import SUBSCRIBERS, SchemaMismatchError
from tenura.storage.files import FileSystem
from tenura.storage.parts import obsolete_folders
from tenura.storage.scratch import releasing_intermediates
from tenura.storage.settings import ThresholdMismatchError
from tenura.storage.warehouse import Warehouse

CHECKS_FAILED, BAD_INPUT, TABLES_STALE = 1, 2, 4

_DATA_HELP = "folder that holds the input tables as <table>.parquet"


def _create_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    return Warehouse(spark, arguments.root, arguments.target, arguments.namespace)


def _get_thresholds(arguments: Namespace) -> RiskThresholds:
    return RiskThresholds(arguments.high_charge, arguments.short_tenure)


def _resolve_source(warehouse: Warehouse, arguments: Namespace) -> Sql:
    """Resolve the source from `--data` or `--table`, falling back to the environment's latest database copy."""
    if arguments.data:
        return table_relation(
            FileSystem(warehouse.spark, arguments.data).absolute(arguments.data),
            SUBSCRIBERS,
        )
    if not arguments.table:
        warehouse.restore_table(RAW_SUBSCRIBERS)
    return arguments.table or warehouse.name(RAW_SUBSCRIBERS)


def _parse_settings(settings: Iterable[str]) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings if setting)


def _build(spark: SparkSession, arguments: Namespace) -> int:
    warehouse = _create_warehouse(spark, arguments)
    options = BuildOptions(_get_thresholds(arguments))
    if arguments.jdbc_url:
        properties = (
            _parse_settings(arguments.jdbc_properties.read_text().splitlines())
            if arguments.jdbc_properties
            else {}
        )
        table_args = arguments.jdbc_table, arguments.jdbc_id, arguments.jdbc_spread_by
        source = DatabaseTable(arguments.jdbc_url, *table_args, properties)
        copy_and_build(source, warehouse, options, arguments.connections).show(
            truncate=False
        )
    else:
        build_layers(warehouse, _resolve_source(warehouse, arguments), options)
        describe_layers(warehouse).show(truncate=False)
    return _check(spark, arguments) if arguments.check else 0


def _resolve_published(
    spark: SparkSession, arguments: Namespace
) -> tuple[Warehouse, Sql]:
    warehouse = _create_warehouse(spark, arguments)
    source = _resolve_source(warehouse, arguments)
    register_existing_models(warehouse, source, _get_thresholds(arguments))
    return warehouse, source


def _check(spark: SparkSession, arguments: Namespace) -> int:
    report = check_layers(*_resolve_published(spark, arguments))
    if report.all_passed:
        print("All checks passed.")
        return 0
    failed = report.results.filter("NOT passed").drop("passed")
    failed.orderBy("model_name", "column_name", "check_name").show(
        failed.count(), truncate=False
    )
    return CHECKS_FAILED


def _audit(spark: SparkSession, arguments: Namespace) -> int:
    audit = audit_layers(
        *_resolve_published(spark, arguments), BuildOptions(_get_thresholds(arguments))
    )
    audit.summary.orderBy("model_name").show(truncate=False)
    return CHECKS_FAILED * (not audit.all_passed) + TABLES_STALE * audit.is_stale


def _run(spark: SparkSession, arguments: Namespace) -> int:
    result = all_queries()[arguments.query](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)
    return 0


def _stream(spark: SparkSession, arguments: Namespace) -> int:
    job = Project(
        _create_warehouse(spark, arguments), _get_thresholds(arguments)
    ).stream(arguments.job, arguments.path)
    stream = stream_table(spark, arguments.data, job.source, arguments.files_per_batch)
    job.start(stream, arguments.every).awaitTermination()
    job.read().show(truncate=40)
    return 0


def _list_obsolete(spark: SparkSession, arguments: Namespace) -> int:
    for folder in obsolete_folders(spark, arguments.root):
        print(folder)
    return 0


def _list_queries() -> int:
    for name, query in all_queries().items():
        print(f"{name:31}{query.__doc__.splitlines()[0]}")
    return 0


def _add_environment(command: ArgumentParser) -> None:
    command.add_argument("--root", required=True, help="folder of the published tables")
    command.add_argument(
        "--target",
        default="dev",
        help="environment; only 'prod' gets the bare layer names",
    )
    command.add_argument(
        "--namespace",
        default="analytics",
        help="default namespace, and prefix outside prod",
    )
    command.add_argument(
        "--high-charge", type=Decimal, default=DEFAULT_THRESHOLDS.high_monthly_charges
    )
    command.add_argument(
        "--short-tenure", type=int, default=DEFAULT_THRESHOLDS.short_tenure_months
    )


def _add_source(command: ArgumentParser, with_database: bool) -> None:
    source_group = command.add_mutually_exclusive_group(required=with_database)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument(
        "--table", help="catalog name of the raw subscriber table"
    )
    if with_database:
        source_group.add_argument(
            "--jdbc-url", help="a snapshot or paused replica of the source database"
        )
        command.add_argument(
            "--jdbc-table",
            default="subscribers",
            help="as the database's SQL spells it",
        )
        command.add_argument(
            "--jdbc-id", default=DatabaseTable.id_column, help="its id column, likewise"
        )
        command.add_argument(
            "--jdbc-spread-by",
            default=DatabaseTable.spread_by,
            help="an integer to split an id by",
        )
        command.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a file of KEY=VALUE lines: user, password",
        )
        command.add_argument("--connections", type=int, default=8)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tenura", description="Churn and revenue analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="describe the ready-made queries")

    run = commands.add_parser("run", help="run one ready-made query")
    run.add_argument("query", choices=all_queries(), metavar="QUERY")
    run.add_argument("--data", required=True, help=_DATA_HELP)
    run.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, rows are shown",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.set_defaults(action=_run)

    build = commands.add_parser("build", help="publish the two views and five tables")
    build.add_argument(
        "--check", action="store_true", help="then run the check command"
    )
    check = commands.add_parser(
        "check",
        help=f"run all checks on what is published; exit {CHECKS_FAILED} if any fails",
    )
    audit = commands.add_parser(
        "audit",
        help=f"check, and add {TABLES_STALE} to the status if a table lags the source",
    )
    for command, action in ((build, _build), (check, _check), (audit, _audit)):
        _add_source(command, with_database=command is build)
        _add_environment(command)
        command.set_defaults(action=action)

    stream = commands.add_parser(
        "stream", help="start or resume a streaming job on the published dimension"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--data", required=True, help=_DATA_HELP)
    stream.add_argument(
        "--path", required=True, help="folder for the job's tables and saved progress"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take into one batch"
    )
    _add_environment(stream)
    stream.set_defaults(action=_stream)

    obsolete = commands.add_parser(
        "obsolete", help="list the folders that a retention job may remove"
    )
    obsolete.add_argument("root", help="a warehouse's root, or a job's path")
    obsolete.set_defaults(action=_list_obsolete)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a SparkSession if one is needed and none is provided."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        return _list_queries()
    try:
        with releasing_intermediates():
            return arguments.action(
                spark
                or create_session(arguments.master, _parse_settings(arguments.conf)),
                arguments,
            )
    except (
        SchemaMismatchError,
        ThresholdMismatchError,
        IncompleteCopy,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return BAD_INPUT
