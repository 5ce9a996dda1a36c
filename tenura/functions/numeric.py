"""Exact ratios and sums for reports. All ratios return null if the denominator is zero or null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact_ratio(
    numerator: Column | str, denominator: Column | str, precision: int, scale: int
) -> Column:
    """Divide two counts or amounts, rounding once with ties away from zero.

    Decimal division and `avg` round at their own scale, so rounding their result again can be off by one in
    the last digit. Truncating one digit past the target scale avoids this double rounding error.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = _to_column(numerator).cast("decimal(30,2)") * scale_factor
    truncated = F.call_function("div", scaled, F.nullifzero(denominator))
    return (truncated.cast("decimal(19,0)") / scale_factor).cast(
        f"decimal({precision},{scale})"
    )


def percentage(
    numerator: Column | str, denominator: Column | str, precision: int = 5
) -> Column:
    """Return 100 * numerator / denominator, rounded once to two decimal places."""
    return exact_ratio(_to_column(numerator) * 100, denominator, precision, 2)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator as an unrounded double."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `condition`, returning 0 if there are no non-null values."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, _to_column(value))),
        F.lit(0),
    )


def sum_money(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate with `sum_or_zero` and cast to `MONEY_TOTAL_TYPE`, the type of monetary totals in reports."""
    return sum_or_zero(amount, condition).cast(MONEY_TOTAL_TYPE)
