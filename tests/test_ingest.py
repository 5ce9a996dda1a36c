"""Tests for dealer file ingestion, deduplication and the subscriber replica. All malformed lines are synthetic."""

import uuid
from itertools import count

import pytest
from pyspark.sql import functions as F
from tenura.ingest.csv_lines import parse_accepted_records, classify_lines
from tenura.ingest.dealer_files import DealerLandingZone, SubscriberReplica
from tenura.ingest.dedupe import publish_unique_customers
from tenura.plans.inputs import read_staged
from tenura.sources.parquet import read_table
from tenura.sources.schemas import ACCOUNT_COLUMNS, EXPORT_LINES, SUBSCRIBERS
from tenura.specs import load_spec
from tests.builders import csv_record, export_line, make_dataframe
from tests.compare import assert_same_rows, run_sql, values
from tests.faults import stopped_at


def make_export_lines(spark, *raw_lines):
    return make_dataframe(
        spark,
        EXPORT_LINES,
        [export_line(line_no, line) for line_no, line in enumerate(raw_lines)],
    )


def test_lines_are_classified_by_first_matching_rule(spark):
    cases = {
        "": "skipped",
        "\N{BYTE ORDER MARK}CUSTOMERID,gender\r": "skipped",
        " ": "bad_shape",
        csv_record() + ",": "bad_shape",
        csv_record(gender='"open'): "bad_shape",
        csv_record(gender='"closed"early'): "bad_shape",
        csv_record(gender=' "padded"'): "bad_shape",
        '"' + 'junk "" ,' * 20_000: "bad_shape",
        csv_record('" "', tenure="x"): "missing_id",
        csv_record(tenure="1.0"): "bad_number",
        csv_record(tenure="\N{ARABIC-INDIC DIGIT ONE}"): "bad_number",
        csv_record(monthlycharges="1e2"): "bad_number",
        csv_record(monthlycharges="12345678"): "bad_number",
        csv_record(totalcharges='"5\r"'): "bad_number",
        csv_record(totalcharges="5."): "bad_number",
        csv_record(gender='"' + '"" ,' * 20_000 + '"'): "accepted",
        "\N{BYTE ORDER MARK}" + csv_record(tenure=" -5 ") + "\r": "accepted",
    }
    outcomes = values(
        classify_lines(make_export_lines(spark, *cases)), "line_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == list(cases.values())


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    record = csv_record(
        " a\\",
        gender='"say ""hi"", \\"',
        partner='""',
        tenure=" ",
        totalcharges=" ",
        churn="",
    )
    columns = ("customerid", "gender", "partner", "tenure", "totalcharges", "churn")
    assert values(
        parse_accepted_records(make_export_lines(spark, record)), *columns
    ) == [(" a\\", 'say "hi", \\', None, None, " ", None)]


def test_overlapping_loads_are_idempotent_after_failure(spark, tmp_path):
    landing_zone = DealerLandingZone(spark, str(tmp_path))
    raw_lines = [csv_record("A"), "junk", csv_record("A"), csv_record("")]
    landing_zone.load(make_export_lines(spark, *raw_lines[:2]))
    with stopped_at("quarantine"):
        landing_zone.load(make_export_lines(spark, *raw_lines))
    landing_zone.load(make_export_lines(spark, *raw_lines))
    landing_zone.load(make_export_lines(spark))
    assert values(landing_zone.records.read(), "line_id") == [(0,), (2,)]
    assert values(landing_zone.quarantine.read(), "line_no", "reason") == [
        (1, "bad_shape"),
        (3, "missing_id"),
    ]


def test_load_reads_each_line_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    instrumented_df = make_export_lines(spark, csv_record(), "junk").withColumn(
        "raw_line", counting_udf("raw_line")
    )
    DealerLandingZone(spark, str(tmp_path)).load(instrumented_df)
    assert read_count.value == 2


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    replica = SubscriberReplica(spark, str(tmp_path))
    records_df = parse_accepted_records(read_table(spark, awkward_dir, EXPORT_LINES))
    for file_filter in (
        "file_name > 'dealer/4'",
        "file_name < 'dealer/4'",
        "file_name > 'dealer/2'",
    ):
        replica.start_from(read_table(spark, awkward_dir, SUBSCRIBERS))
        replica.upsert(records_df.filter(file_filter))
    assert_same_rows(
        replica.read(), run_sql(awkward_dir, load_spec("upsert_csv_exports"))
    )


def test_deduplicated_and_dropped_rows_reconcile_with_staged_table(
    spark, awkward_dir, warehouse
):
    staged_df = read_staged(spark, awkward_dir)
    deduplicated_df, dropped_df = publish_unique_customers(warehouse, staged_df)
    retained_df = (
        deduplicated_df.drop("customer_id")
        .withColumnRenamed("source_id", "customer_id")
        .select(staged_df.columns)
    )
    duplicates_df = dropped_df.selectExpr(
        "*", "explode(sequence(1, n_records))"
    ).select(staged_df.columns)
    assert_same_rows(retained_df.union(duplicates_df), staged_df)
