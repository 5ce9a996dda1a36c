"""Data quality check types. Each check can return its failing rows or values, and passes if there are none."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.sql import Scalar, Sql, case_when, is_true, literal, is_in
from tenura.operators.joins import null_safe_join


@dataclass(frozen=True)
class Check(ABC):
    """A column constraint that applies to rows matching the `scope` predicate."""

    column: Sql
    scope: Sql = field(default="TRUE", kw_only=True)

    kind: ClassVar[str]
    # How failures are counted among rows matching `is_suspect`: per row, distinct value or duplicated value.
    counts: ClassVar[str] = "rows"

    @abstractmethod
    def _suspicion(self) -> Sql: ...

    @property
    def is_suspect(self) -> Sql:
        """SQL predicate for rows that may violate the check. For a `RowCheck`, every match is a violation."""
        return f"(({self.scope}) AND ({self._suspicion()}))"

    @property
    def label(self) -> str:
        return f"{self.column}:{self.kind}"


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that is evaluated independently for each row."""

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_suspect)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null. Empty strings pass."""

    kind = "not_null"

    def _suspicion(self) -> Sql:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class IsNull(RowCheck):
    """Check that the column is null, typically scoped to rows where it does not apply."""

    kind = "is_null"

    def _suspicion(self) -> Sql:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or in `values`. Each distinct invalid value counts as one failure."""

    values: Sequence[Scalar]

    kind = "accepted_values"
    counts = "values"

    def _suspicion(self) -> Sql:
        return f"{self.column} IS NOT NULL AND NOT {is_in(self.column, self.values)}"


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that the column is null or within the inclusive bounds. Both bounds are optional."""

    lowest: Decimal | int | None = None
    highest: Decimal | int | None = None

    kind = "accepted_range"

    @property
    def side(self) -> Sql:
        """SQL expression that evaluates to 'below' or 'above' for failing rows, and null otherwise."""
        return case_when(
            (f"({self.scope}) AND {condition}", direction)
            for direction, condition in self._breaches().items()
        )

    def _breaches(self) -> dict[str, Sql]:
        return {
            "below": f"{self.column} < {literal(self.lowest)}",
            "above": f"{self.column} > {literal(self.highest)}",
        }

    def _suspicion(self) -> Sql:
        return " OR ".join(self._breaches().values())


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    kind = "unique"
    counts = "repeated_values"

    def _suspicion(self) -> Sql:
        return f"{self.column} IS NOT NULL"

    def failing_values(self, df: DataFrame) -> DataFrame:
        """Return the duplicated values with their row counts in `n_records`."""
        return _value_counts(df.filter(self.is_suspect), self.column).filter(
            "n_records > 1"
        )


@dataclass(frozen=True)
class References(Check):
    """Check that every non-null foreign key exists in the `parent` model. Each orphaned row counts as one failure."""

    parent: str
    parent_column: str

    kind = "relationships"

    def _suspicion(self) -> Sql:
        return f"{self.column} IS NOT NULL"

    def failing_values(
        self, df: DataFrame, relations: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the orphaned keys with their row counts in `n_records`.

        Both sides are reduced to one row per key before the join. A left outer join is used because Spark would
        push an anti join below the aggregation, sending all rows for a hot key to a single task.
        """
        parent_keys = (
            relations[self.parent]
            .selectExpr(f"{self.parent_column} AS _known")
            .distinct()
        )
        key_counts = _value_counts(df.filter(self.is_suspect), self.column)
        return (
            key_counts.join(parent_keys, F.col(self.column) == F.col("_known"), "left")
            .filter("_known IS NULL")
            .drop("_known")
        )

    def failing_rows(
        self, df: DataFrame, relations: Mapping[str, DataFrame]
    ) -> DataFrame:
        return null_safe_join(
            df, self.failing_values(df, relations), [self.column], "left_semi"
        )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"))


def fails_any(checks: Sequence[Check]) -> Sql:
    """Build a predicate that is true if a row fails any `RowCheck` in `checks`. It never evaluates to null."""
    return is_true(
        " OR ".join(check.is_suspect for check in checks if isinstance(check, RowCheck))
        or "FALSE"
    )
