"""Exact column profiling for raw tables, used to choose cleaning rules and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.cleaning import normalize_text
from tenura.functions.sql import quote_identifier, literal, select_list
from tenura.operators.relations import local_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string or numeric column: null, blank and distinct counts (raw and normalized), and min/max.

    A single scan counts the rows per (column, value); all metrics are derived from those frequencies.
    """
    is_text = {name: data_type == "string" for name, data_type in df.dtypes}
    stack_args = ", ".join(
        (
            f"{literal(name)}, {quote_identifier(name)}, NULL"
            if is_string
            else f"{literal(name)}, NULL, double({quote_identifier(name)})"
        )
        for name, is_string in is_text.items()
    )
    frequencies_df = (
        df.selectExpr(
            f"stack({len(is_text)}, {stack_args}) AS (column_name, text, number)"
        )
        .selectExpr("column_name", "string(text) AS text", "double(number) AS number")
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("n"))
    )
    measure_exprs = {
        "total_rows": "sum(n)",
        "null_rows": "sum(if(text IS NULL AND number IS NULL, n, 0))",
        "distinct_values": "count(text) + count(number)",
        "blank_rows": "sum(if(trim(text) = '', n, 0))",
        "distinct_normalised": f"count(DISTINCT {normalize_text('text')})",
        "max_length": "max(length(text))",
        "top_value": "min(if(text IS NULL, NULL, struct(-n, text))).text",
        "min_value": "min(nanvl(number, NULL))",
        "max_value": "max(nanvl(number, NULL))",
    }
    profile_df = frequencies_df.groupBy("column_name").agg(
        *map(F.expr, select_list(measure_exprs))
    )
    count_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("total_rows", "null_rows", "distinct_values")
    }
    count_exprs |= {
        name: f"if(is_text, coalesce({name}, 0), NULL)"
        for name in ("blank_rows", "distinct_normalised")
    }
    return (
        local_table(
            df.sparkSession, is_text.items(), "column_name string, is_text boolean"
        )
        .join(profile_df, "column_name", "left")
        .selectExpr(
            "column_name",
            *select_list({name: count_exprs.get(name, name) for name in measure_exprs}),
        )
    )
