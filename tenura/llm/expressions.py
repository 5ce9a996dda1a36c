"""Column expression helpers for operators implemented in native Spark SQL."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_level = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), array, scan_step)

    return let(values, scan)


def hex_digits(number: Column) -> Column:
    """Format a 64-bit integer, treated as unsigned, as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
