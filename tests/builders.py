"""Builders for small input tables. All accounts and data quality issues are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenura.sources import schemas

TABLES = (
    schemas.SUBSCRIBERS,
    schemas.MONTHLY_EXTRACTS,
    schemas.CHANGE_FEED,
    schemas.EXPORT_LINES,
    schemas.CAMPAIGN_OUTCOMES,
    schemas.RISK_SCENARIOS,
    schemas.CHECK_RULES,
)
ADD_ON_COLUMNS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)
START = datetime(2025, 7, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def account(customerid="A", **overrides):
    """Build a valid, active account with phone and DSL on a one-year contract."""
    defaults = {
        "customerid": customerid,
        "gender": "Female",
        "seniorcitizen": 0,
        "tenure": 20,
        "phoneservice": "Yes",
        "internetservice": "DSL",
        "contract": "One year",
        "paymentmethod": "Mailed check",
        "monthlycharges": 50.0,
        "totalcharges": "1000",
    }
    return dict.fromkeys(schemas.ACCOUNT_COLUMNS, "No") | defaults | overrides


def extract_row(row_id, month, customerid="A", days_late=0, **overrides):
    loaded_at = datetime(2025, month, 28, tzinfo=UTC) + timedelta(days=days_late)
    return {
        "row_id": row_id,
        "snapshot_month": date(2025, month, 1),
        "loaded_at": loaded_at,
    } | account(customerid, **overrides)


def change(change_id, offset_minutes, customerid="A", op="update", **overrides):
    changed_at = START + timedelta(minutes=offset_minutes)
    payload = (
        {"customerid": customerid} | overrides
        if op == "delete"
        else account(customerid, **overrides)
    )
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "captured_at": changed_at,
    } | payload


def csv_record(customerid="A", **overrides):
    return ",".join(
        "" if value is None else str(value)
        for value in account(customerid, **overrides).values()
    )


def export_line(line_id, raw_line, file_name="dealer/a.csv", offset_hours=0):
    metadata = {
        "file_name": file_name,
        "line_no": line_id,
        "landed_at": START + timedelta(hours=offset_hours),
    }
    return {"line_id": line_id, **metadata, "raw_line": raw_line}


def _arrow_table(table, rows, timezone):
    types = _ARROW_TYPES | {"timestamp": pa.timestamp("us", timezone)}
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: types[dtype] for name, dtype in table.columns.items()}),
    )


def make_dataframe(spark, table, rows):
    """Create a DataFrame from the rows using the table's declared schema."""
    return spark.createDataFrame(_arrow_table(table, rows, "UTC"))


def append_parquet_file(data_dir, table, rows):
    """Append one Parquet file to a table in a data directory."""
    path = Path(data_dir) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table, rows, None),
        path / f"part-{len(list(path.iterdir())):03}.parquet",
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to a data directory and return its path. Unspecified tables are empty."""
    for table in TABLES:
        append_parquet_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def _edge_case_account(rng, customerid):
    def sample(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    flags = (
        "partner",
        "dependents",
        "phoneservice",
        "multiplelines",
        "paperlessbilling",
        *ADD_ON_COLUMNS,
    )
    return account(
        customerid,
        **{
            name: sample(
                ["Yes", "No"], [None, " YES ", "Y", "", "yes\t", "No phone service"]
            )
            for name in flags
        },
        gender=sample(["Male", "Female"], [None, " MALE", "", "Émile"]),
        seniorcitizen=sample([0, 0, 1], [None, 2, -1]),
        tenure=sample(
            [0, 1, 11, 12, 13, 24, 25, 48, 49, 72, 120], [None, -1, -30, 121, 2**31 - 1]
        ),
        internetservice=sample(
            ["DSL", "Fiber optic", "No"], [None, "None", " no", "Satellite"]
        ),
        contract=sample(
            ["Month-to-month", "One year", "Two year"],
            [None, "Weekly", "it's \\ ${odd}"],
        ),
        paymentmethod=sample(
            ["Electronic check", "Mailed check", "Credit card (automatic)"],
            [None, "Chèque"],
        ),
        monthlycharges=sample(
            [20.0, 34.99, 35.0, 65.0, 70.0, 70.004, 70.005, 90.0, 200.0],
            [
                None,
                0.0,
                -0.0,
                -12.5,
                1.005,
                200.01,
                float("nan"),
                float("inf"),
                float("-inf"),
            ],
        ),
        totalcharges=sample(
            ["7200.15", "840.06", "455", " 90.00 "],
            [None, "", " ", "-45.105", "100000.01"],
        ),
        churn=sample(["No", "No", "Yes"], [None, " yes", "Y"]),
    )


def _edge_case_changes(rng, sample_id):
    """Generate many changes for a few accounts: ties, boundary gaps, duplicates, no-ops, deletes and unusual ops."""
    changes, latest_by_id = [], {}
    for change_id in rng.sample(range(-50, 5000), 700):
        customerid = sample_id()
        if customerid not in latest_by_id or rng.random() < 0.5:
            latest_by_id[customerid] = _edge_case_account(rng, customerid)
        offset = timedelta(
            days=rng.choice([0, 1, 29, 30, 60, 61, 90, 91, 120, 150]),
            minutes=rng.choice([0, 0, 30, 60, 61, 1439]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        lag = timedelta(seconds=rng.choice([0, 2, -0.5, 3600, 3600.5, 2 * 86400]))
        op = rng.choice(["update"] * 6 + ["insert", "insert", "delete", "DELETE"])
        payload = (
            {"customerid": customerid}
            if op == "delete" and rng.random() < 0.7
            else latest_by_id[customerid]
        )
        row = {
            "change_id": change_id,
            "op": op,
            "changed_at": START + offset,
            "captured_at": START + offset + lag,
        }
        changes += [row | payload] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(changes)
    return changes


def _edge_case_lines(rng, sample_id):
    mutators = [
        *[lambda line: line] * 6,
        lambda line: "\N{BYTE ORDER MARK}" + line + "\r",
        lambda line: ",".join(f'"{field}"' for field in line.split(",")),
        lambda line: line.replace("Female", '"say ""hi"", ok\\"'),
        lambda line: line.replace("Male", 'Ma"le'),
        lambda line: '"' + line,
        lambda line: line + ",",
        lambda line: line.replace(",", ";"),
        lambda line: "CustomerID," + line,
        lambda line: "\r",
    ]
    lines = []
    for line_id in range(1, 200):
        record = csv_record(
            **_edge_case_account(rng, rng.choice([sample_id(), f"N{line_id % 9}"]))
        )
        lines.append(
            export_line(
                line_id,
                rng.choice(mutators)(record),
                f"dealer/{line_id % 7}.csv",
                rng.randrange(3),
            )
        )
    return lines


def _edge_case_rules(rng):
    columns = [
        "customer_id",
        "gender",
        "tenure_months",
        "monthly_charges",
        "has_multiple_lines",
        "Gender",
        "x`y",
    ]
    scopes = [
        (None, None),
        (None, "x"),
        ("has_churned", "true"),
        ("monthly_charges", "70.00"),
        ("gender", None),
    ]
    scopes += [("contract_type", "it's \\ ${odd}"), ("region", "north")]
    return [
        {
            "rule_id": rule_id,
            "column_name": rng.choice(columns),
            "kind": rng.choice(
                ["unique", "not_null", "accepted_values", "accepted_range", "Unique"]
            ),
            "accepted": rng.choice(
                [None, [], [None], ["male", None], ["12", "70.00", "true", "') OR ('"]]
            ),
            "min_value": rng.choice([None, Decimal("0.00"), Decimal("12.50")]),
            "max_value": rng.choice([None, Decimal("70.00")]),
            "severity": rng.choice([None, "warn", "error", "WARN"]),
        }
        | dict(zip(("scope_column", "scope_value"), rng.choice(scopes), strict=True))
        for rule_id in range(110)
    ]


def _edge_case_outcomes(rng, sample_id):
    return [
        {
            "record_id": record_id,
            "recorded_at": START + timedelta(hours=rng.randrange(3)),
            "offer": rng.choice(
                ["one_year", "one_year", " ONE_YEAR", "auto_pay", "", None]
            ),
            "arm": rng.choice(
                ["treated", "control", " Control ", "TREATED", "withdrawn", None]
            ),
            "left_next_month": rng.choice([True, False, False, None]),
        }
        | _edge_case_account(rng, sample_id())
        for record_id in rng.sample(range(5000), 300)
    ]


def edge_case_tables(seed):
    """Generate small tables covering the allowed input edge cases, with a hot key on about a third of the rows."""
    rng = random.Random(seed)

    def make_id_sampler(count):
        ids = [None, "", " ", "c1", " C1 ", *(f"C{number}" for number in range(count))]
        return lambda: "HOT" if rng.random() < 0.3 else rng.choice(ids)

    subscribers = [_edge_case_account(rng, make_id_sampler(150)()) for _ in range(300)]
    # April has no extract, and some snapshot dates are not the first of the month.
    extract_rows, latest_by_id = [], {}
    for row_id in rng.sample(range(5000), 400):
        customerid = make_id_sampler(40)()
        month = rng.choice([1, 2, 3, 5, 6])
        if customerid not in latest_by_id or rng.random() < 0.3:
            latest_by_id[customerid] = _edge_case_account(rng, customerid)
        row = extract_row(
            row_id, month, days_late=rng.randrange(2), **latest_by_id[customerid]
        )
        extract_rows.append(
            row | {"snapshot_month": date(2025, month, rng.choice([1, 1, 1, 28]))}
        )
    thresholds = [
        (None, None),
        (Decimal("70.00"), 12),
        (Decimal("0.00"), 1000),
        (Decimal("69.99"), None),
    ]
    thresholds += [
        (Decimal(rng.randrange(-500, 25000)) / 100, rng.randrange(-2, 60))
        for _ in range(70)
    ]
    return {
        "subscribers": subscribers + subscribers[:15],
        "subscriber_months": extract_rows,
        "subscriber_changes": _edge_case_changes(rng, make_id_sampler(50)),
        "export_lines": _edge_case_lines(rng, make_id_sampler(60)),
        "risk_scenarios": [
            {
                "scenario_id": scenario_id,
                "high_monthly_charges": charge,
                "short_tenure_months": tenure,
            }
            for scenario_id, (charge, tenure) in enumerate(thresholds)
        ],
        "check_rules": _edge_case_rules(rng),
        "campaign_outcomes": _edge_case_outcomes(rng, make_id_sampler(200)),
    }
