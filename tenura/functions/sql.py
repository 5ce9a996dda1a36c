"""Quoting utilities and helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping
from decimal import Decimal

Sql = str
Scalar = str | bool | int | float | Decimal | None


def literal(value: Scalar) -> Sql:
    """Format a value as a SQL literal, escaping strings to prevent injection and variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int | Decimal):
        return f"{Decimal(value):f}"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")


def quote_identifier(*parts: str) -> Sql:
    """Quote an identifier with backticks, joining multiple parts into a qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def is_in(expression: Sql, values: Iterable[Scalar]) -> Sql:
    """Build an IN predicate. Null values are dropped, as they would make every non-match evaluate to NULL."""
    literals = [literal(value) for value in values if value is not None]
    return f"({expression} IN ({', '.join(literals)}))" if literals else "FALSE"


def is_true(condition: Sql) -> Sql:
    """Wrap a condition so that NULL evaluates to FALSE."""
    return f"coalesce({condition}, FALSE)"


def case_when(cases: Iterable[tuple[Sql, Scalar]], default: Scalar = None) -> Sql:
    """Build a CASE expression that returns the literal for the first true condition, or `default`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def lookup(
    expression: Sql, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> Sql:
    """Build a CASE expression that looks up a value in a small mapping."""
    return case_when(
        ((f"{expression} = {literal(key)}", value) for key, value in mapping.items()),
        default,
    )


def literal_at(values: Iterable[Scalar], index: Sql) -> Sql:
    """Select the literal at a zero-based index. Unlike `lookup`, this evaluates its argument only once."""
    return f"get(array({', '.join(map(literal, values))}), {index})"


def weighted_count(conditions: Iterable[tuple[Sql, int]]) -> Sql:
    """Sum the weights of the true conditions. The result is never null."""
    return (
        "("
        + " + ".join(
            f"if({condition}, {weight}, 0)" for condition, weight in conditions
        )
        + ")"
    )


def bit_mask(conditions: Iterable[Sql]) -> Sql:
    """Pack conditions into an integer bitmask, with the first as the least significant bit."""
    return weighted_count(
        (condition, 1 << bit) for bit, condition in enumerate(conditions)
    )


def prevent_inlining(expression: Sql) -> Sql:
    """Wrap an expensive expression so Spark does not inline it and its inputs into a downstream filter."""
    return f"explode(array({expression}))"


def select_list(columns: Mapping[str, Sql]) -> list[Sql]:
    """Build aliased expressions for `selectExpr` or a view definition."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in columns.items()
    ]
