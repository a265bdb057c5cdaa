"""Parsing and formatting of dates and amounts in bank-specific formats.

Text must fully match a regex before it is cast. A lenient conversion would read ``47.11`` as 4711
and round ``1,005``; here both become null, so the row can be quarantined.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    when,
)

from tallyhouse.schema import MONEY_TYPE

_DATE_PARTS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d{2})",
    "M": r"(?<month>\d{1,2})",
    "dd": r"(?<day>\d{2})",
    "d": r"(?<day>\d{1,2})",
}


def build_date_regex(pattern: str) -> str:
    """Build a regex for a date pattern made of ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``."""
    tokens = re.findall(r"y+|M+|d+|.", pattern)
    if sorted(token[0] for token in tokens if token in _DATE_PARTS) != ["M", "d", "y"]:
        raise ValueError(
            f"The date pattern {pattern!r} must name year, month and day once each."
        )
    return (
        r"\A"
        + "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def build_amount_regex(decimal_mark: str, thousands_mark: str) -> str:
    """Build a regex for amounts with up to 16 integer digits, optionally grouped, and up to two decimals."""
    integer_regex = r"\d{1,16}"
    if thousands_mark:
        group_regex = rf"(?:{re.escape(thousands_mark)}\d{{3}})"
        integer_regex += rf"|\d{{1,3}}{group_regex}{{1,4}}|\d{group_regex}{{5}}"
    return rf"\A-?(?:{integer_regex})(?:{re.escape(decimal_mark)}\d{{1,2}})?\z"


def parse_date(text: Column, date_regex: Column) -> Column:
    """Parse a date using a regex from ``build_date_regex``. Malformed or nonexistent dates become null."""
    iso_date = regexp_replace(text, date_regex, lit("${year}-${month}-${day}"))
    return when(regexp_like(text, date_regex), iso_date.try_cast("date"))


def parse_amount(
    text: Column, amount_regex: Column, decimal_mark: Column, thousands_mark: Column
) -> Column:
    """Parse an exact amount using a regex from ``build_amount_regex``. Malformed amounts become null."""
    normalized = replace(replace(text, thousands_mark), decimal_mark, lit("."))
    return when(regexp_like(text, amount_regex), normalized.try_cast(MONEY_TYPE))


def format_date(date_col: Column | str) -> Column:
    """Format a date for export, such as ``07.12.2024``."""
    return date_format(date_col, "dd.MM.yyyy")


def format_amount(value: Column) -> Column:
    """Format an amount for export, such as ``-1234,50``."""
    return replace(value.cast("string"), lit("."), lit(","))
