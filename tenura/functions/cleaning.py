"""SQL expressions that parse free-text source columns into categories, flags and monetary amounts."""

from dataclasses import dataclass

from tenura.functions.sql import Sql, literal, lookup

MONEY_TYPE = "decimal(10,2)"


def normalize_text(column: Sql) -> Sql:
    """Lowercase text and trim spaces. Tabs and accents are preserved so data quality checks can detect them."""
    return f"lower(trim({column}))"


def yes_flag(column: Sql) -> Sql:
    """Return true if the normalized value is 'yes' and false for anything else, including null."""
    return f"({normalize_text(column)} <=> 'yes')"


def yes_no_unknown_flag(column: Sql) -> Sql:
    """Map 'yes' to true, 'no' to false and anything else to null (unknown or not applicable)."""
    return lookup(normalize_text(column), {"yes": True, "no": False})


def has_product(column: Sql) -> Sql:
    """Return false only if the product column is 'no'. Null and unrecognized values count as having a product."""
    return f"(NOT {normalize_text(column)} <=> 'no')"


def product_type(column: Sql) -> Sql:
    """Return the normalized product name, or null if the customer does not have the product."""
    return f"nullif({normalize_text(column)}, 'no')"


def add_on_flag(column: Sql, parent_product: Sql) -> Sql:
    """Return the add-on flag, or null if the customer lacks the parent product, regardless of the source value."""
    return f"if({has_product(parent_product)}, {yes_flag(column)}, NULL)"


@dataclass(frozen=True)
class Money:
    """Parsing expressions for a monetary source column. Amounts round to cents, with ties away from zero."""

    column: Sql
    is_given: Sql

    @classmethod
    def from_number(cls, column: Sql) -> "Money":
        """Wrap a numeric column, treating NaN and infinite values as missing."""
        return cls(column, f"abs({column}) < double('inf')")

    @classmethod
    def from_text(cls, column: Sql) -> "Money":
        """Wrap a string column, treating blank values as missing."""
        return cls(column, f"trim({column}) <> ''")

    @property
    def lenient(self) -> Sql:
        """The parsed amount, or null if it is missing or malformed."""
        return f"if({self.is_given}, try_cast({self.column} AS {MONEY_TYPE}), NULL)"

    @property
    def is_malformed(self) -> Sql:
        """Whether a value is present but is non-numeric or overflows `MONEY_TYPE`."""
        return f"({self.is_given} AND {self.lenient} IS NULL)"

    @property
    def strict(self) -> Sql:
        """The parsed amount, or null if it is missing. Malformed values fail the job regardless of ANSI mode."""
        error_expr = f"raise_error({literal(f'Malformed money in {self.column}')})"
        return f"if({self.is_given}, coalesce(cast({self.column} AS {MONEY_TYPE}), {error_expr}), NULL)"
