"""Deterministic surrogate keys, stable across runs and clusters."""

from tenura.functions.sql import Sql, literal

NULL_KEY_PLACEHOLDER = "_surrogate_key_null_"


def surrogate_key(*columns: Sql, null_text: str = NULL_KEY_PLACEHOLDER) -> Sql:
    """Return the MD5 hex digest of the columns cast to strings and joined by '-', replacing nulls with `null_text`."""
    string_exprs = ", ".join(
        f"coalesce(string({column}), {literal(null_text)})" for column in columns
    )
    return f"md5(concat_ws('-', {string_exprs}))"
