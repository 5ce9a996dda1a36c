"""Schema definitions and schema validation for the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tenura.functions.sql import quote_identifier

# Source types that can be cast to each declared type without changing their meaning.
COMPATIBLE_TYPES = {
    "string": (StringType, CharType, VarcharType),
    "int": (IntegralType,),
    "bigint": (IntegralType,),
    "double": (NumericType,),
    "decimal": (NumericType,),
    "boolean": (BooleanType,),
    "date": (DateType,),
    "timestamp": (TimestampType, TimestampNTZType),
    "array<string>": (ArrayType,),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has an incompatible type."""


@dataclass(frozen=True)
class SourceTable:
    """A source table definition: its name and an ordered mapping of column names to types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def validate(self, schema: StructType) -> None:
        """Raise an error listing all missing or incompatible columns. Ignores name case and extra columns."""
        actual_types = {field.name.lower(): field.dataType for field in schema}
        errors = []
        for column, expected_type in self.columns.items():
            if column not in actual_types:
                errors.append(f"{column} is missing")
            elif not isinstance(
                actual_types[column], COMPATIBLE_TYPES[expected_type.partition("(")[0]]
            ):
                errors.append(
                    f"{column} is {actual_types[column].simpleString()}, not {expected_type}"
                )
        if errors:
            raise SchemaMismatchError(f"Table {self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and conform it to exactly the declared column names, order and types."""
        self.validate(df.schema)
        if df.dtypes == list(self.columns.items()):
            return df
        source_columns = {name.lower(): quote_identifier(name) for name in df.columns}
        casts = (
            f"cast({source_columns[name]} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*casts)


# Raw account schema, in the source system's column order.
ACCOUNT_COLUMNS = {
    "customerid": "string",
    "gender": "string",
    "seniorcitizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phoneservice": "string",
    "multiplelines": "string",
    "internetservice": "string",
    "onlinesecurity": "string",
    "onlinebackup": "string",
    "deviceprotection": "string",
    "techsupport": "string",
    "streamingtv": "string",
    "streamingmovies": "string",
    "contract": "string",
    "paperlessbilling": "string",
    "paymentmethod": "string",
    "monthlycharges": "double",
    "totalcharges": "string",
    "churn": "string",
}

SUBSCRIBERS = SourceTable("subscribers", ACCOUNT_COLUMNS)
MONTHLY_EXTRACTS = SourceTable(
    "subscriber_months",
    {
        "row_id": "bigint",
        "snapshot_month": "date",
        "loaded_at": "timestamp",
        **ACCOUNT_COLUMNS,
    },
)
CHANGE_FEED = SourceTable(
    "subscriber_changes",
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        "captured_at": "timestamp",
        **ACCOUNT_COLUMNS,
    },
)
EXPORT_LINES = SourceTable(
    "export_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "landed_at": "timestamp",
        "raw_line": "string",
    },
)
CAMPAIGN_OUTCOMES = SourceTable(
    "campaign_outcomes",
    {
        "record_id": "bigint",
        "recorded_at": "timestamp",
        "offer": "string",
        "arm": "string",
        "left_next_month": "boolean",
        **ACCOUNT_COLUMNS,
    },
)
RISK_SCENARIOS = SourceTable(
    "risk_scenarios",
    {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "high_monthly_charges": "decimal(10,2)",
        "short_tenure_months": "int",
    },
)
CHECK_RULES = SourceTable(
    "check_rules",
    {
        "rule_id": "bigint",
        "column_name": "string",
        "kind": "string",
        "accepted": "array<string>",
        "min_value": "decimal(12,2)",
        "max_value": "decimal(12,2)",
        "scope_column": "string",
        "scope_value": "string",
        "severity": "string",
    },
)
