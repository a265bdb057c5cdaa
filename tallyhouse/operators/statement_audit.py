"""Validate statement files against their own headers, balances and statement periods.

``outlines`` and ``download_outlines`` come from ``select_file_outlines``, and ``lines`` comes from
``select_booking_lines`` for the same files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    get,
    isnull,
    min_by,
    size,
    split,
    struct,
    transform,
    unix_date,
    when,
)

from tallyhouse.functions.bookings import money_sum, movement, null_to_zero
from tallyhouse.layouts import HOME_BANK
from tallyhouse.operators.balances import with_opening_balance
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.conversion import valid_rows
from tallyhouse.operators.totals import compute_daily_totals
from tallyhouse.schema import ACCOUNT_KEY, MONEY_SUM_TYPE


def _field(section: str, line_number: int, field_number: int) -> Column:
    """Extract a field from the preamble or footer. Line and field numbers are 1-based."""
    return get(HOME_BANK.split_fields(get(section, line_number - 1)), field_number - 1)


def _parse_old_balance() -> Column:
    return HOME_BANK.parse_amount(_field("preamble", 3, 4))


def _parse_new_balance() -> Column:
    return HOME_BANK.parse_amount(_field("footer", 1, 4))


def _parse_closing_date() -> Column:
    return HOME_BANK.parse_date(_field("footer", 1, 2))


def _parse_statement_period() -> Column:
    bounds = split(get("preamble", 1), " - ")
    return when(size(bounds) == 2, transform(bounds, HOME_BANK.parse_date))


def latest_download_first() -> Column:
    """Return an ascending sort key that puts the latest download first, breaking ties by file path."""
    age = expr("TIMESTAMP_NTZ '1970-01-01'") - col("downloaded_at")
    return struct(age.alias("age"), "file_path")


def verify_files(outlines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file, including empty files, with its header check and control totals."""
    is_valid = isnull("reject_reason")
    totals = lines.groupBy("file_path").agg(
        count_if(is_valid).alias("valid_rows"),
        count("reject_reason").alias("rejected_rows"),
        F.sum(when(is_valid, col("debit"))).alias("debit_sum"),
        F.sum(when(is_valid, col("credit"))).alias("credit_sum"),
        F.min(when(is_valid, col("booking_date"))).alias("first_day"),
        F.max(when(is_valid, col("booking_date"))).alias("last_day"),
    )
    return outlines.join(totals, "file_path", "left").select(
        "file_path",
        *ACCOUNT_KEY,
        "kind",
        array_size("header").alias("column_count"),
        "header_ok",
        *(
            null_to_zero(name).alias(name)
            for name in ("valid_rows", "rejected_rows", "debit_sum", "credit_sum")
        ),
        "first_day",
        "last_day",
    )


def check_download_balances(
    download_outlines: DataFrame, lines: DataFrame
) -> DataFrame:
    """Check that each download is complete: its old balance plus its bookings must equal its new balance."""
    booked_totals = (
        valid_rows(lines)
        .groupBy("file_path")
        .agg(money_sum(movement()).alias("booked_sum"))
    )
    reported_balances = download_outlines.select(
        "file_path",
        *ACCOUNT_KEY,
        _parse_old_balance().alias("old_balance"),
        _parse_new_balance().alias("new_balance"),
    )
    difference = col("new_balance") - col("old_balance") - null_to_zero("booked_sum")
    return reported_balances.join(booked_totals, "file_path", "left").withColumns(
        {
            "booked_sum": null_to_zero("booked_sum"),
            "difference": difference.cast(MONEY_SUM_TYPE),
            "status": when(difference.isNull(), "unreadable")
            .when(difference == 0, "ok")
            .otherwise("mismatch"),
        }
    )


def reconcile_bank_balances(
    download_outlines: DataFrame, ledger: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Compare each account's latest bank-reported balance with its ledger balance on the same date."""
    reported_balances = with_columns_once(
        download_outlines,
        balance_date=_parse_closing_date(),
        bank_balance=_parse_new_balance(),
    )
    statement_columns = ("file_path", "balance_date", "bank_balance")
    latest_first = struct(-unix_date("balance_date"), latest_download_first())
    latest_balances = (
        reported_balances.dropna(subset=["balance_date", "bank_balance"])
        .groupBy(*ACCOUNT_KEY)
        .agg(min_by(struct(*statement_columns), latest_first).alias("latest"))
        .select(*ACCOUNT_KEY, "latest.*")
    )
    daily_change = when(
        col("booking_date") <= col("balance_date"), col("debit_sum") + col("credit_sum")
    )
    ledger_balance = col("opening_balance") + money_sum(daily_change)
    return (
        with_opening_balance(latest_balances, opening_balances)
        .join(compute_daily_totals(ledger), list(ACCOUNT_KEY), "left")
        .groupBy(*ACCOUNT_KEY, *statement_columns, "opening_balance")
        .agg(
            ledger_balance.cast(MONEY_SUM_TYPE).alias("ledger_balance"),
            (ledger_balance - col("bank_balance"))
            .cast(MONEY_SUM_TYPE)
            .alias("difference"),
        )
        .drop("opening_balance")
    )


def find_coverage_gaps(
    download_outlines: DataFrame, history_lines: DataFrame
) -> DataFrame:
    """Find the date ranges between an account's statements that still need to be downloaded.

    A history file covers its first through last booking date. A download covers the period in its preamble.
    """
    history_periods = (
        valid_rows(history_lines)
        .groupBy(*ACCOUNT_KEY, "file_path")
        .agg(F.min("booking_date").alias("since"), F.max("booking_date").alias("until"))
        .drop("file_path")
    )
    download_periods = (
        with_columns_once(
            download_outlines, period=when(col("header_ok"), _parse_statement_period())
        )
        .select(
            *ACCOUNT_KEY,
            get("period", 0).alias("since"),
            get("period", 1).alias("until"),
        )
        .where(col("since") <= col("until"))
    )
    # Aggregate to one row per start date to keep window partitions small for accounts with many downloads.
    periods = (
        history_periods.unionByName(download_periods)
        .groupBy(*ACCOUNT_KEY, "since")
        .agg(F.max("until").alias("until"))
    )
    preceding_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = periods.select(
        *ACCOUNT_KEY,
        date_add(F.max("until").over(preceding_window), 1).alias("gap_from"),
        date_sub("since", 1).alias("gap_to"),
    )
    return gaps.withColumn("gap_days", datediff("gap_to", "gap_from") + 1).where(
        col("gap_days") > 0
    )
