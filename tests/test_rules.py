"""Tests that compare cleaning, features and reports with manually calculated values."""

import hashlib
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenura.functions.keys import surrogate_key
from tenura.functions.numeric import exact_ratio
from tenura.functions.risk import RiskThresholds
from tenura.functions.sql import literal
from tenura.operators.relations import local_table
from tenura.plans import customers, reports
from tenura.sources.schemas import SUBSCRIBERS
from tests.builders import ADD_ON_COLUMNS, account, make_dataframe
from tests.compare import records, values


def plan(customerid, tenure, contract, monthly, total, **overrides):
    return account(
        customerid,
        tenure=tenure,
        contract=contract,
        monthlycharges=monthly,
        totalcharges=total,
        **overrides,
    )


FIBER_ATTRIBUTES = {"internetservice": "Fiber optic", "dependents": "Yes"}
ALL_SERVICES_ATTRIBUTES = FIBER_ATTRIBUTES | dict.fromkeys(
    [*ADD_ON_COLUMNS, "partner", "multiplelines", "churn"], "Yes"
)
SAMPLE_ACCOUNTS = [
    plan("g1", 0, "Two year", 20.0, " ", internetservice="No"),
    plan(
        "g2",
        1,
        "Month-to-month",
        90.0,
        "90.00",
        churn=" YES ",
        seniorcitizen=1,
        **FIBER_ATTRIBUTES,
    ),
    plan("g3", 12, "One year", 70.0, "840.06", churn="Yes", partner="Yes"),
    plan(
        "g4",
        72,
        "Two year",
        100.0,
        "7200.15",
        paymentmethod="Credit card (automatic)",
        **ALL_SERVICES_ATTRIBUTES,
    ),
    plan(
        "g5",
        13,
        "Month-to-month",
        35.0,
        "455",
        phoneservice="No",
        multiplelines="No phone service",
    ),
    plan(
        "g6",
        25,
        "One year",
        65.0,
        "1625",
        churn="Yes",
        internetservice=None,
        paymentmethod=None,
    ),
]


@pytest.fixture(scope="module")
def six(spark):
    return customers.derive_customers(
        make_dataframe(spark, SUBSCRIBERS, SAMPLE_ACCOUNTS)
    )


def format_rows(df, *columns):
    return [" ".join(map(str, row)) for row in values(df, *columns)]


def derive_dimension_values(spark, source_column, inputs, *columns, **overrides):
    """Return the derived values of `columns` for each input value of `source_column`, in input order."""
    accounts = [
        account(f"{i:03}", **overrides | {source_column: value})
        for i, value in enumerate(inputs)
    ]
    rows = values(
        customers.derive_customers(make_dataframe(spark, SUBSCRIBERS, accounts)),
        "customer_id",
        *columns,
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_features_for_sample_customers(six):
    columns = (
        "tenure_segment",
        "monthly_charges_tier",
        "household_type",
        "total_services_subscribed",
    )
    money_columns = ("avg_monthly_spend", "implied_annual_discount")
    assert format_rows(
        six,
        "customer_id",
        *columns,
        "churn_risk_score",
        "churn_risk_label",
        *money_columns,
    ) == [
        "g1 new low single 1 5 medium None 220.00",
        "g2 early premium single_parent 2 11 critical 90.00 990.00",
        "g3 early high couple 2 4 medium 70.01 -0.06",
        "g4 loyal premium family 9 2 low 100.00 -6000.15",
        "g5 developing medium single 1 6 high 35.00 -35.00",
        "g6 established high single 2 3 medium 65.00 -845.00",
    ]


def test_churn_fact_counts_full_term_lost_at_renewal_and_divides_before_annualising(
    six,
):
    assert format_rows(
        customers.churn_events(six),
        "customer_id",
        "estimated_contract_revenue_lost",
        "annualised_ltv",
    ) == [
        "g2 90.00 1080.00",
        "g3 840.00 840.06",
        "g4 2400.00 1200.02",
        "g6 715.00 780.00",
    ]


def test_segment_report_for_sample_customers(six):
    assert set(format_rows(reports.segment_report(six).drop("segment_sk"))) >= {
        "contract_type two year 2 1 1 50.00 50.00 60.00 36.0 5.00",
        "tenure_segment new 1 None None None None 20.00 0.0 1.00",
        "internet_service_type none 2 1 1 50.00 50.00 42.50 12.5 1.50",
        "payment_method None 1 1 0 100.00 0.00 65.00 25.0 2.00",
    }


def test_revenue_summary_for_sample_customers(six):
    expected = "6 4 2 380.00 55.00 325.00 35.00 63.64 1705.04 2438.80 237.50 66.67 20.5 27.5 3.2522"
    assert format_rows(reports.revenue_summary(six)) == [expected]


def test_service_report_for_sample_customers(six):
    assert set(format_rows(reports.service_adoption(six))) >= {
        "multiple_lines 6 1 16.67 100.00 75.00 25.00 100.00 61.25",
        "online_security 6 1 16.67 100.00 60.00 40.00 100.00 56.00",
        "phone_service 6 5 83.33 80.00 0.00 80.00 69.00 35.00",
    }


def test_segments_with_null_rate_sort_first_within_dimension(six):
    report = records(reports.order_segments(reports.segment_report(six)))
    dimensions = [row["segment_dimension"] for row in report]
    assert dimensions == sorted(dimensions)
    segments = [
        row["segment_value"]
        for row in report
        if row["segment_dimension"] == "tenure_segment"
    ]
    assert segments == ["developing", "new", "early", "established", "loyal"]


def test_services_with_null_churn_delta_sort_last(six):
    report_df = reports.order_services(
        reports.service_adoption(six.filter("has_phone_service"))
    )
    *deltas, last_delta = [row["churn_rate_delta_pct"] for row in records(report_df)]
    assert deltas == sorted(deltas) and last_delta is None


def test_only_spaces_are_trimmed_and_only_yes_is_true(spark):
    inputs = ["Yes", " yEs  ", "yes\t", "Y", "", None]
    assert derive_dimension_values(spark, "partner", inputs, "has_partner") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_only_explicit_no_disables_internet_and_add_ons(spark):
    columns = ("internet_service_type", "has_internet_service", "has_tech_support")
    assert derive_dimension_values(
        spark, "internetservice", [" NO", None, "None"], *columns, techsupport="Yes"
    ) == [
        (None, False, None),
        (None, True, True),
        ("none", True, True),
    ]


def test_tenure_segment_boundaries(spark):
    segments = derive_dimension_values(
        spark, "tenure", [None, -1, 0, 1, 12, 13, 24, 25, 48, 49], "tenure_segment"
    )
    assert (
        segments
        == "loyal loyal new early early developing developing established established loyal".split()
    )


def test_charges_are_rounded_before_tiering_and_scoring(spark):
    inputs = [34.994, 34.995, 70.004, 70.005, -1.005, float("nan"), float("-inf"), None]
    actual = derive_dimension_values(
        spark,
        "monthlycharges",
        inputs,
        "monthly_charges",
        "monthly_charges_tier",
        "churn_risk_score",
    )
    assert [" ".join(map(str, row)) for row in actual] == [
        *(
            "34.99 low 4",
            "35.00 medium 4",
            "70.00 high 4",
            "70.01 high 6",
            "-1.01 low 4",
        ),
        *["None premium 4"] * 3,
    ]


def test_null_payment_method_is_neither_automatic_nor_manual(spark):
    methods = [None, "Cash", "Bank transfer (automatic)"]
    actual = derive_dimension_values(
        spark, "paymentmethod", methods, "is_auto_pay", "churn_risk_score"
    )
    assert actual == [(False, 3), (False, 4), (True, 3)]


def test_risk_thresholds_are_configurable(spark):
    staged_df = customers.stage_accounts(
        make_dataframe(spark, SUBSCRIBERS, [account(tenure=20, monthlycharges=50.0)])
    )
    strict_df = customers.risk_breakdown(
        staged_df, RiskThresholds(Decimal("49.99"), 21)
    )
    assert values(strict_df, "tenure_points", "charge_points", "churn_risk_label") == [
        (2, 2, "high")
    ]
    boundary_df = customers.risk_breakdown(staged_df, RiskThresholds(50, 20))
    assert values(
        boundary_df, "tenure_points", "charge_points", "churn_risk_label"
    ) == [(0, 0, "medium")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "money",
    [{"totalcharges": "x1"}, {"totalcharges": "123456789"}, {"monthlycharges": 1e9}],
)
def test_malformed_charges_fail_the_job(spark, configure, ansi, money):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(
        PySparkException,
        match="Malformed money|CAST_INVALID_INPUT|NUMERIC_VALUE_OUT_OF_RANGE",
    ):
        customers.stage_accounts(
            make_dataframe(spark, SUBSCRIBERS, [account(**money)])
        ).collect()


def test_surrogate_key_hashes_inputs_without_normalising(spark):
    keys_df = spark.sql(
        f"SELECT {surrogate_key(literal(' é'), 'NULL', '7')}, {surrogate_key('NULL', null_text='?')}"
    )
    assert list(keys_df.first()) == [
        hashlib.md5(text.encode()).hexdigest()
        for text in (" é-_surrogate_key_null_-7", "?")
    ]


def test_audit_timestamp_can_be_overridden(six):
    as_of = datetime(2025, 7, 1, 12, tzinfo=UTC)
    assert set(
        values(customers.with_audit_timestamp(six, as_of=as_of), "updated_at")
    ) == {(as_of,)}


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    pairs = [
        ("50.00", 10_001),
        ("2.01", 2),
        ("-2.01", 2),
        ("2.01", -2),
        ("4999999999999999.99", 10**18),
        ("1.00", 0),
    ]
    df = local_table(
        spark,
        [(Decimal(amount), divisor) for amount, divisor in pairs],
        "n decimal(20,2), d bigint",
    )
    actual = [
        ratio and Fraction(ratio)
        for (ratio,) in df.select(exact_ratio("n", "d", 10, 2)).collect()
    ]
    assert actual == [
        0,
        Fraction("1.01"),
        Fraction("-1.01"),
        Fraction("-1.01"),
        0,
        None,
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "') OR ('",
        "${spark.app.name}",
        "100\\%",
        "two\nlines",
        "-- /*",
    ]
    assert (
        list(spark.range(1).select(*(F.expr(literal(text)) for text in texts)).first())
        == texts
    )
