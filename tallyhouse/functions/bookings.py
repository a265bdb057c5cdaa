"""Derived columns and aggregates for typed bookings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    isnotnull,
    lit,
    replace,
    substring_index,
    when,
)

from tallyhouse.schema import EXPENSE, INCOME, MONEY_SUM_TYPE

# Columns, separator and null placeholder used to build the text for keyword matching.
MATCH_COLUMNS = ("booking_type", "counterparty", "purpose")
MATCH_SEPARATOR = " | "
NULL_TOKEN = "nan"


def direction() -> Column:
    """Classify a booking as an expense if it has a debit, regardless of sign, and as income otherwise."""
    return when(isnotnull("debit"), EXPENSE).otherwise(INCOME)


def amount() -> Column:
    """Return the signed amount used in reports: the debit if present, otherwise the credit."""
    return coalesce("debit", "credit")


def movement() -> Column:
    """Return the net balance change. Unlike ``amount``, this includes both debit and credit."""
    return null_to_zero("debit") + null_to_zero("credit")


def match_text(null_token: str = NULL_TOKEN) -> Column:
    """Build the text that rule keywords are matched against."""
    placeholder = lit(null_token)
    return concat_ws(
        MATCH_SEPARATOR, *(coalesce(name, placeholder) for name in MATCH_COLUMNS)
    )


def year_month(date_col: Column | str = "booking_date") -> Column:
    """Format a date as a month label, such as ``2024/02``."""
    return date_format(date_col, "yyyy/MM")


def booking_month() -> Column:
    """Return the year and month of the booking date as an integer, such as 202402."""
    return F.year("booking_date") * 100 + F.month("booking_date")


def label_month() -> Column:
    """Convert the ``year_month`` label to an integer, such as 202402."""
    return replace("year_month", lit("/")).cast("int")


def month_index(label: Column | str = "year_month") -> Column:
    """Convert a month label to an index that increases by one per calendar month."""
    year = substring_index(label, "/", 1).cast("int")
    month = substring_index(label, "/", -1).cast("int")
    return year * 12 + month - 1


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(value: Column | str) -> Column:
    """Aggregate non-null values into an exact sum, or 0 if there are none."""
    return null_to_zero(F.sum(value)).cast(MONEY_SUM_TYPE)


def debit_credit_sums() -> list[Column]:
    """Return the ``debit_sum`` and ``credit_sum`` aggregate expressions."""
    return [
        money_sum("debit").alias("debit_sum"),
        money_sum("credit").alias("credit_sum"),
    ]
