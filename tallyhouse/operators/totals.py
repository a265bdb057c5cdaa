"""Sums over bookings. They are exact, ignore the currency, and are 0 over nothing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    struct,
    substring_index,
    trim,
    upper,
    when,
)

from tallyhouse.functions.bookings import amount, money_sum, debit_credit_sums
from tallyhouse.operators.conversion import deduplicate_downloads
from tallyhouse.operators.merge import get_distinct_booking_keys
from tallyhouse.operators.skew import join_summary
from tallyhouse.schema import ACCOUNT_KEY, CELL_KEY, MONEY_SUM_TYPE

PIVOT_ROW_KEY = (*ACCOUNT_KEY, "direction", "category")


def compute_control_totals(
    bookings: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Row count, debit and credit sums, and the first and last booking day of each group."""
    return bookings.groupBy(*by).agg(
        count("*").alias("row_count"),
        *debit_credit_sums(),
        F.min("booking_date").alias("first_day"),
        F.max("booking_date").alias("last_day"),
    )


def compute_control_totals_by_stage(
    history: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Each account's control totals for the ``history``, ``download`` and ``merged`` stage."""
    stages = {
        "history": history,
        "download": deduplicate_downloads(downloads),
        "merged": get_distinct_booking_keys(history, downloads),
    }
    tagged = (
        rows.select(
            *ACCOUNT_KEY, lit(stage).alias("stage"), "booking_date", "debit", "credit"
        )
        for stage, rows in stages.items()
    )
    return compute_control_totals(
        reduce(DataFrame.union, tagged), (*ACCOUNT_KEY, "stage")
    )


def compute_daily_totals(
    bookings: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Bookings, debit sum and credit sum per group and booking day that occurs."""
    return bookings.groupBy(*by, "booking_date").agg(
        count("*").alias("bookings"), *debit_credit_sums()
    )


def monthly_totals(labelled: DataFrame) -> DataFrame:
    """Bookings and signed amount per account, month, direction and category: the long pivot."""
    return labelled.groupBy(*CELL_KEY).agg(
        count("*").alias("bookings"), money_sum("amount").alias("amount")
    )


def build_category_pivot(
    monthly: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Spread monthly totals into one column per month. A cell without bookings is null.

    Without ``months``, a job first looks up the months that occur in any account.
    """
    columns = None if months is None else list(months)
    return (
        monthly.groupBy(*PIVOT_ROW_KEY)
        .pivot("year_month", columns)
        .agg(F.max("amount"))
    )


def build_yearly_pivot(monthly: DataFrame) -> DataFrame:
    """The pivot at a fixed width: one row per ``booking_year``, with columns ``m01`` to ``m12``."""
    year = substring_index("year_month", "/", 1).cast("int").alias("booking_year")
    cells = (
        F.max(when(col("year_month").endswith(f"/{month:02}"), col("amount"))).alias(
            f"m{month:02}"
        )
        for month in range(1, 13)
    )
    return monthly.groupBy(*ACCOUNT_KEY, year, "direction", "category").agg(*cells)


def compute_totals_with_margins(monthly: DataFrame) -> DataFrame:
    """Totals over all accounts with subtotals; a column that is not grouped by is null.

    Subtotals are first taken within each account. An account is then one row of a group, and
    counting rows counts distinct accounts.
    """
    labels = ("year_month", "direction", "category")
    per_account = [
        [*ACCOUNT_KEY, *month, *detail]
        for month in (["year_month"], [])
        for detail in (["direction", "category"], ["direction"], [])
    ]
    bookings = F.sum("bookings").alias("bookings")
    total = money_sum("amount").alias("amount")
    subtotals = monthly.groupingSets(per_account, *ACCOUNT_KEY, *labels).agg(
        bookings, total
    )
    return subtotals.groupingSets(
        [["branch", *labels], list(labels)], "branch", *labels
    ).agg(bookings, count("*").alias("accounts"), total)


def compute_cell_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn one table of monthly amounts into another."""
    before = col("old_amount")
    after = col("new_amount")
    both = old.select(*CELL_KEY, col("amount").alias("old_amount")).join(
        new.select(*CELL_KEY, col("amount").alias("new_amount")), list(CELL_KEY), "full"
    )
    kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return both.where(~before.eqNullSafe(after)).select(
        *CELL_KEY, kind.alias("change_kind"), before, after
    )


def apply_cell_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly amounts after the ``cell_changes``."""
    written = changes.where(col("change_kind") != "delete").select(
        *CELL_KEY, col("new_amount").alias("amount")
    )
    return (
        cells.select(*CELL_KEY, "amount")
        .join(changes, list(CELL_KEY), "left_anti")
        .unionByName(written)
    )


def reconcile_pivot_balances(bookings: DataFrame) -> DataFrame:
    """Compare each account's pivot total with its change in balance, and count odd bookings.

    The two differ only through bookings with both amounts, of which the pivot shows the debit.
    """
    debit, credit = col("debit"), col("credit")
    pivot_total = money_sum(amount())
    balance_change = money_sum(debit) + money_sum(credit)
    return bookings.groupBy(*ACCOUNT_KEY).agg(
        pivot_total.alias("pivot_total"),
        balance_change.cast(MONEY_SUM_TYPE).alias("balance_change"),
        (balance_change - pivot_total).cast(MONEY_SUM_TYPE).alias("difference"),
        (balance_change == pivot_total).alias("ties_out"),
        count_if(debit.isNotNull() & credit.isNotNull()).alias("both_amounts"),
        count_if(debit.isNull() & credit.isNull()).alias("no_amount"),
        count_if((debit > 0) | (credit < 0)).alias("wrong_sign"),
    )


def compute_mixed_currency_totals(bookings: DataFrame) -> DataFrame:
    """Sums per currency for the accounts that have several; ``is_main`` marks the most used one."""
    code = coalesce(nullif(upper(trim("currency")), lit("")), lit("unknown"))
    totals = bookings.groupBy(*ACCOUNT_KEY, code.alias("currency_code")).agg(
        count("*").alias("bookings"), *debit_credit_sums()
    )
    main = min_by("currency_code", struct(-col("bookings"), "currency_code"))
    accounts = totals.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("codes"), main.alias("main_code")
    )
    return join_summary(totals, accounts.where(col("codes") > 1), ACCOUNT_KEY).select(
        *totals.columns, (col("currency_code") == col("main_code")).alias("is_main")
    )
