"""Parse raw string fields into typed bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, to_json, when

from tallyhouse.layouts import HOME_BANK, Banks
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.schema import (
    AMOUNT_COLUMNS,
    BOOKING_COLUMNS,
    DATE_COLUMNS,
    DOWNLOAD_LINE_KEY,
)


def empty_as_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty booking fields with null. Other values, such as ``NA`` or a space, are unchanged."""
    exprs = {
        name: f"IF({name} = '', NULL, {name}) AS {name}" for name in BOOKING_COLUMNS
    }
    return raw_df.selectExpr(*(exprs.get(name, f"`{name}`") for name in raw_df.columns))


def type_bookings(
    raw_df: DataFrame, banks: Banks = HOME_BANK, original: Column | None = None
) -> DataFrame:
    """Parse the 18 string columns into dates, exact amounts and strings, converting empty fields to null.

    No rows are dropped. Values that fail to parse become null, and ``reject_reason`` names the
    first failing column unless the row already has a reason. Only the booking date is required.
    If given, ``original`` is stored in ``line_text`` for rejected rows so that they can be repaired.
    """
    parsers = dict.fromkeys(DATE_COLUMNS, banks.parse_date) | dict.fromkeys(
        AMOUNT_COLUMNS, banks.parse_amount
    )
    parsed_df = with_columns_once(
        empty_as_null(raw_df),
        **{f"parsed_{name}": parse(col(name)) for name, parse in parsers.items()},
    )

    reason_exprs = ["reject_reason"] if "reject_reason" in raw_df.columns else []
    reason_exprs.append("IF(booking_date IS NULL, 'booking_date', NULL)")
    reason_exprs += [
        f"IF({name} IS NOT NULL AND parsed_{name} IS NULL, '{name}', NULL)"
        for name in parsers
    ]
    reject_reason = expr(f"coalesce({', '.join(reason_exprs)})")

    columns = {name: col(f"parsed_{name}") for name in parsers} | {
        "reject_reason": reject_reason
    }
    if original is not None:
        columns["line_text"] = when(reject_reason.isNotNull(), original)
    return parsed_df.withColumns(columns).drop(
        "layout_no", *(f"parsed_{name}" for name in parsers)
    )


def type_downloads(download_rows: DataFrame) -> DataFrame:
    """Apply ``type_bookings``, keeping the raw fields of each rejected row as JSON."""
    return type_bookings(download_rows, original=to_json(struct(*BOOKING_COLUMNS)))


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from ``type_bookings`` that were not rejected."""
    return parsed_df.where(isnull("reject_reason")).drop("reject_reason", "line_text")


def deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Keep one row per download line, removing duplicates from repeated deliveries."""
    return downloads.dropDuplicates(list(DOWNLOAD_LINE_KEY))
