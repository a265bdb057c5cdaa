"""Streaming aggregations into stored tables. Each micro-batch upserts only the rows it changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.bookings import (
    amount,
    booking_month,
    label_month,
    money_sum,
    movement,
)
from tallyhouse.operators.balances import with_opening_balance
from tallyhouse.operators.categories import label_bookings
from tallyhouse.operators.conversion import type_downloads
from tallyhouse.operators.merge import get_distinct_keys_by_month
from tallyhouse.operators.statement_audit import latest_download_first
from tallyhouse.operators.totals import compute_daily_totals, monthly_totals
from tallyhouse.plans.consolidation import append_missing_bookings
from tallyhouse.schema import (
    ACCOUNT_KEY,
    ACCOUNT_BOOKING_KEY,
    ACCOUNT_TYPES,
    CELL_KEY,
    DOWNLOAD_KEY,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
)
from tallyhouse.scratch import staged
from tallyhouse.sinks.tables import LEDGER_TYPES, VersionedTable
from tallyhouse.sources import catalog
from tallyhouse.sources.statements import read_bookings
from tallyhouse.streaming.batches import start, start_on_valid_rows


def _upsert_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    agg_exprs: Sequence[Column],
    label: str,
) -> None:
    """Merge a batch's partial aggregates with the stored rows for the same keys and upsert the result."""
    with staged(updates_df.withColumn("touched", lit(True))) as staged_df:
        union_df = staged_df.unionByName(
            table.read_near(staged_df, table.key), allowMissingColumns=True
        )
        merged_df = union_df.groupBy(*table.key).agg(
            *agg_exprs, F.max("touched").alias("touched")
        )
        table.write_change(merged_df.where("touched"), label)


def monthly_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the totals table that ``track_monthly_totals`` maintains in ``folder``."""
    column_types = dict.fromkeys(CELL_KEY, "string") | {
        "bookings": "bigint",
        "amount": MONEY_SUM_TYPE,
    }
    return VersionedTable(
        spark, f"{folder}/monthly_totals", column_types, CELL_KEY, label_month()
    )


def track_monthly_totals(
    download_rows: DataFrame,
    history: DataFrame,
    rules: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a history's monthly totals per category as raw download rows arrive.

    Each batch first records its bookings that have not been counted yet, then adds only those to the
    totals. On restart, completed steps are skipped. If the rules change, rebuild from scratch.
    """
    spark = download_rows.sparkSession
    key_types = {name: LEDGER_TYPES[name] for name in ACCOUNT_BOOKING_KEY}
    counted_table = VersionedTable(
        spark, f"{folder}/counted_bookings", key_types, month=booking_month()
    )
    totals_table = monthly_totals_table(spark, folder)
    if not counted_table.exists():
        counted_table.replace(get_distinct_keys_by_month(history), gathered=True)
    if not totals_table.exists():
        totals_table.replace(
            monthly_totals(label_bookings(counted_table.read(), rules))
        )

    def upsert_totals(bookings: DataFrame, label: str) -> None:
        if not counted_table.ends_with(label):
            append_missing_bookings(
                counted_table, bookings.select(*ACCOUNT_BOOKING_KEY), label
            )
        if not totals_table.ends_with(label):
            new_bookings_df = counted_table.read_latest_change()
            agg_exprs = [
                F.sum("bookings").alias("bookings"),
                money_sum("amount").alias("amount"),
            ]
            _upsert_aggregates(
                totals_table,
                monthly_totals(label_bookings(new_bookings_df, rules)),
                agg_exprs,
                label,
            )

    return start_on_valid_rows(
        download_rows, type_downloads, upsert_totals, folder, trigger_interval
    )


def balances_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the balances table that ``track_balances`` maintains in ``folder``."""
    column_types = ACCOUNT_TYPES | {
        "bookings": "bigint",
        "balance": MONEY_SUM_TYPE,
        "last_booking_id": "bigint",
        "last_day": "date",
        "last_amount": MONEY_TYPE,
    }
    return VersionedTable(spark, f"{folder}/balances", column_types, ACCOUNT_KEY)


def track_balances(
    bookings: DataFrame,
    opening_balances: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update each account's balance and latest booking as rows are appended to the ledger.

    Spark's state store holds one row of running sums per account. The opening balance is added
    at write time and is never part of the state, so it cannot be double-counted.
    """
    table = balances_table(bookings.sparkSession, folder)
    booking_struct = struct(
        col("booking_date").alias("last_day"),
        col("booking_id").alias("last_booking_id"),
        amount().alias("last_amount"),
    )
    running_totals_df = bookings.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("bookings"),
        F.sum(movement()).alias("moved"),
        F.max(booking_struct).alias("latest"),
    )

    def upsert_balances(updates_df: DataFrame, label: str) -> None:
        balance = (col("opening_balance") + col("moved")).alias("balance")
        table.write_change(
            with_opening_balance(updates_df, opening_balances).select(
                "*", balance, "latest.*"
            ),
            label,
        )

    return start(running_totals_df, upsert_balances, folder, trigger_interval)


def verification_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the reconciliation table that ``track_download_agreement`` maintains in ``folder``."""
    column_types = ACCOUNT_TYPES | {
        "booking_date": "date",
        "file_count": "bigint",
        "sums_agree": "boolean",
        "debit_sum": MONEY_SUM_TYPE,
        "credit_sum": MONEY_SUM_TYPE,
        "downloaded_at": "timestamp_ntz",
        "file_path": "string",
    }
    return VersionedTable(
        spark,
        f"{folder}/verification",
        column_types,
        (*ACCOUNT_KEY, "booking_date"),
        booking_month(),
    )


def track_download_agreement(
    files: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Reconcile downloads per account and day: track the file count, whether their sums match, and the latest sums."""
    table = verification_table(files.sparkSession, folder)
    sums = struct("debit_sum", "credit_sum")
    latest_columns = ("debit_sum", "credit_sum", "downloaded_at", "file_path")
    latest_download = min_by(struct(*latest_columns), latest_download_first())
    agg_exprs = [
        F.sum("file_count").alias("file_count"),
        (bool_and("sums_agree") & (F.min(sums) == F.max(sums))).alias("sums_agree"),
        *(latest_download[name].alias(name) for name in latest_columns),
    ]

    def reconcile_batch(bookings: DataFrame, label: str) -> None:
        if not table.ends_with(label):
            file_totals_df = compute_daily_totals(
                bookings, (*DOWNLOAD_KEY, "file_path")
            )
            updates_df = file_totals_df.drop("bookings").withColumns(
                {"file_count": lit(1), "sums_agree": lit(True)}
            )
            _upsert_aggregates(table, updates_df, agg_exprs, label)

    return start_on_valid_rows(
        files,
        partial(read_bookings, kinds=[catalog.KIND_DOWNLOAD]),
        reconcile_batch,
        folder,
        trigger_interval,
    )
