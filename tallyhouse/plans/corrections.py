"""Jobs that correct a stored ledger. Each step is published whole, so a stopped job can simply run again."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    when,
)

from tallyhouse.functions.bookings import amount, booking_month
from tallyhouse.operators.conversion import type_bookings, valid_rows
from tallyhouse.operators.merge import dedupe_bookings, find_missing_bookings
from tallyhouse.operators.skew import broadcast_if_small, join_summary
from tallyhouse.schema import (
    ACCOUNT_KEY,
    ACCOUNT_BOOKING_KEY,
    AMOUNT_COLUMNS,
    ARRIVAL_COLUMNS,
    BOOKING_COLUMNS,
    DATE_COLUMNS,
    DOWNLOAD_KEY,
    DOWNLOAD_LINE_KEY,
    to_ddl,
)
from tallyhouse.scratch import materialized, workspace
from tallyhouse.sinks.quarantine import quarantine_table
from tallyhouse.sinks.tables import ledger_table

_SOURCE_ROW_KEY = (*ACCOUNT_KEY, *ARRIVAL_COLUMNS)


def _repair_date(text: Column) -> Column:
    day_first = regexp_replace(text, r"\A(\d{4})-(\d\d)-(\d\d)\z", "$3.$2.$1")
    return regexp_replace(day_first, r"\A(\d\d\.\d\d)\.(\d\d)\z", "$1.20$2")


def _repair_amount(text: Column) -> Column:
    without_currency = left(text, length(text) - len(" EUR"))
    return when(text.rlike(r"\d EUR\z"), without_currency).otherwise(
        regexp_replace(text, r"\A([\d.,]+)-\z", "-$1")
    )


def reprocess_quarantine(
    spark: SparkSession, ledger_folder: str, quarantine_folder: str
) -> DataFrame:
    """Repair quarantined download rows, book those that the ledger lacks, and return each row's ``outcome``.

    Dates written as ``2024-03-01`` or ``01.03.24`` are repaired, and so are amounts followed by `` EUR`` or
    a minus. A row is ``added``, a ``duplicate``, or still ``rejected``; only the last stay in the quarantine.
    """
    ledger = ledger_table(spark, ledger_folder)
    quarantine = quarantine_table(spark, quarantine_folder)
    waiting = quarantine.read()
    fields = from_json(
        "line_text", to_ddl(dict.fromkeys(BOOKING_COLUMNS, "string"))
    ).alias("fields")
    repairs = dict.fromkeys(DATE_COLUMNS, _repair_date) | dict.fromkeys(
        AMOUNT_COLUMNS, _repair_amount
    )
    raw = waiting.select(*_SOURCE_ROW_KEY, fields).select(*_SOURCE_ROW_KEY, "fields.*")
    mended = raw.withColumns(
        {name: repair(col(name)) for name, repair in repairs.items()}
    )

    with workspace(spark) as work:
        typed = materialized(type_bookings(mended), work)
        valid = valid_rows(typed)
        is_valid = isnull("reject_reason")
        added = materialized(
            find_missing_bookings(valid, ledger.read_near(valid, ACCOUNT_BOOKING_KEY)),
            work,
        )
        outcomes = materialized(
            join_summary(
                typed,
                added.select(*_SOURCE_ROW_KEY, lit("added").alias("outcome")),
                _SOURCE_ROW_KEY,
                "left",
            ).select(
                *DOWNLOAD_LINE_KEY,
                coalesce(
                    "outcome", when(is_valid, "duplicate").otherwise("rejected")
                ).alias("outcome"),
                when(is_valid, col("booking_date")).alias("booking_date"),
                when(is_valid, amount()).alias("amount"),
            )
        )
        ledger.write_change(added, "rebooked")
        quarantine.replace(
            join_summary(
                waiting,
                typed.where(~is_valid).select(*_SOURCE_ROW_KEY),
                _SOURCE_ROW_KEY,
                "left_semi",
            )
        )
    return outcomes


def roll_back_downloads(
    ledger_folder: str, withdrawn: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Make a stored ledger what it would be without some downloads, and return what became of their bookings.

    ``withdrawn`` lists accounts with ``downloaded_at``, and ``downloads`` are the valid rows of all downloads.
    The ``change_kind`` is ``replace`` if another download lists the booking too, and else ``delete``.
    """
    ledger = ledger_table(withdrawn.sparkSession, ledger_folder)
    stored = ledger.read()
    faulty = broadcast_if_small(withdrawn.select(*DOWNLOAD_KEY).distinct())
    removed = broadcast_if_small(stored.join(faulty, list(DOWNLOAD_KEY), "left_semi"))
    account_month = F.hash(*ACCOUNT_KEY, booking_month())
    months = broadcast_if_small(
        removed.select(account_month.alias("account_month")).distinct()
    )

    def in_affected_months(bookings: DataFrame) -> DataFrame:
        return bookings.join(months, account_month == col("account_month"), "left_semi")

    if not removed.isEmpty():
        remaining = in_affected_months(downloads).join(
            faulty, list(DOWNLOAD_KEY), "left_anti"
        )
        copies = join_summary(
            remaining,
            removed.select(*ACCOUNT_BOOKING_KEY),
            ACCOUNT_BOOKING_KEY,
            "left_semi",
        )
        stand_ins = (
            dedupe_bookings(copies)
            .withColumn("month", booking_month())
            .hint("rebalance", "month")
        )
        # The kept rows come from files of one month each, so they are written again without a shuffle.
        kept = stored.join(faulty, list(DOWNLOAD_KEY), "left_anti")
        ledger.replace(
            kept.unionByName(stand_ins, allowMissingColumns=True), gathered=True
        )

    new = {name: f"new_{name}" for name in ("downloaded_at", "line_no", "customer_ref")}
    near = in_affected_months(ledger.read_near(removed, ACCOUNT_BOOKING_KEY))
    current = near.select(*ACCOUNT_BOOKING_KEY, *new).withColumnsRenamed(new)
    kind = when(isnull("new_line_no"), "delete").otherwise("replace")
    return join_summary(removed, current, ACCOUNT_BOOKING_KEY, "left").select(
        *DOWNLOAD_LINE_KEY,
        "booking_date",
        amount().alias("amount"),
        kind.alias("change_kind"),
        *new.values(),
    )
