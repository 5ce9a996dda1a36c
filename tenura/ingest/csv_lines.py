"""Strict parsing of dealer CSV lines into account records.

Spark's CSV reader repairs stray quotes and pads short records, which would accept a malformed line with its
values in the wrong columns. This parser requires strict RFC 4180 compliance. All patterns are possessive, so a long
malformed line is scanned in a single pass without growing the stack.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.sql import Sql, prevent_inlining, case_when, literal, select_list
from tenura.sources.schemas import ACCOUNT_COLUMNS, EXPORT_LINES

SKIPPED, ACCEPTED = "skipped", "accepted"
REJECTION_REASONS = ("bad_shape", "missing_id", "bad_number")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ACCOUNT_COLUMNS) - 1}}}\z"
)
_HEADER_PATTERN = r"\A(?i)customerid,"
_INTEGER_PATTERN = r"\A *+(?:-?[0-9]{1,9})? *+\z"
_AMOUNT_PATTERN = r"\A *+(?:-?[0-9]{1,7}(?:\.[0-9]++)?)? *+\z"
_NUMBER_PATTERNS = {
    "seniorcitizen": _INTEGER_PATTERN,
    "tenure": _INTEGER_PATTERN,
    "monthlycharges": _AMOUNT_PATTERN,
    "totalcharges": _AMOUNT_PATTERN,
}


def _raw_field(column: str) -> Sql:
    return f"fields[{list(ACCOUNT_COLUMNS).index(column)}]"


def _typed_field(column: str) -> Sql:
    if ACCOUNT_COLUMNS[column] == "string":
        return f"nullif({_raw_field(column)}, '')"
    return f"cast(nullif(trim({_raw_field(column)}), '') AS {ACCOUNT_COLUMNS[column]})"


def _split_record(record: Sql) -> Sql:
    """Split a record into unquoted fields, or null if its quoting is malformed.

    Most lines contain no quotes and take the fast path.
    """
    raw_fields = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',', {len(ACCOUNT_COLUMNS) + 1})
        WHEN {record} RLIKE {literal(_RECORD_PATTERN)} THEN transform({raw_fields}, f -> {unquoted})
    END"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `fields` and its `outcome`: skipped, the first matching rejection reason, or accepted."""
    without_bom = f"if(startswith(raw_line, {literal(_BYTE_ORDER_MARK)}), substr(raw_line, 2), raw_line)"
    record = (
        r"if(endswith(unmarked, '\r'), left(unmarked, length(unmarked) - 1), unmarked)"
    )
    has_valid_numbers = " AND ".join(
        f"{_raw_field(name)} RLIKE {literal(pattern)}"
        for name, pattern in _NUMBER_PATTERNS.items()
    )
    rejection_conditions = (
        f"fields IS NULL OR size(fields) <> {len(ACCOUNT_COLUMNS)}",
        f"trim({_raw_field('customerid')}) = ''",
        f"NOT ({has_valid_numbers})",
    )
    is_empty_or_header = f"record = '' OR record RLIKE {literal(_HEADER_PATTERN)}"
    outcomes = [
        (is_empty_or_header, SKIPPED),
        *zip(rejection_conditions, REJECTION_REASONS, strict=True),
    ]
    return (
        lines.withColumn("unmarked", F.expr(without_bom))
        .withColumn("record", F.expr(record))
        .withColumn("fields", F.expr(_split_record("record")))
        .withColumn(
            "outcome", F.expr(prevent_inlining(case_when(outcomes, default=ACCEPTED)))
        )
        .drop("unmarked", "record")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse accepted lines into typed account columns, keep rejected lines raw with a `reason`, and drop skipped lines.

    Empty fields and blank numeric fields become null; other string values are unchanged.
    """
    is_accepted = f"outcome = {literal(ACCEPTED)}"
    columns = {
        **{column: column for column in EXPORT_LINES.columns},
        "raw_line": f"if({is_accepted}, NULL, raw_line)",
        "reason": f"if({is_accepted}, NULL, outcome)",
        **{
            column: f"if({is_accepted}, {_typed_field(column)}, NULL)"
            for column in ACCOUNT_COLUMNS
        },
    }
    return (
        classify_lines(lines)
        .filter(f"outcome <> {literal(SKIPPED)}")
        .selectExpr(*select_list(columns))
    )


def split_records_and_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `parse_lines` into accepted records and rejected lines, each with its own schema."""
    records = parsed.filter("reason IS NULL").selectExpr(
        "line_id", "file_name", "landed_at", *ACCOUNT_COLUMNS
    )
    return records, parsed.filter("reason IS NOT NULL").selectExpr(
        *EXPORT_LINES.columns, "reason"
    )


def parse_accepted_records(lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed account records."""
    return split_records_and_rejects(parse_lines(lines))[0]
