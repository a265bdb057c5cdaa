"""Jobs that merge bookings into the stored ledger.

Rejected rows are quarantined first. Without a ``quarantine_folder``, a job with rejected rows fails
before it writes anything. Inputs are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, year

from tallyhouse.functions.bookings import null_to_zero, debit_credit_sums
from tallyhouse.layouts import HOME_BANK, Banks
from tallyhouse.operators.conversion import type_downloads, valid_rows
from tallyhouse.operators.merge import (
    MergeValidationError,
    consolidate_by_month,
    count_rows_by_account,
    find_missing_bookings,
)
from tallyhouse.operators.statement_audit import verify_files
from tallyhouse.operators.totals import compute_daily_totals
from tallyhouse.plans.concurrency import run_together
from tallyhouse.schema import ACCOUNT_KEY, ACCOUNT_BOOKING_KEY
from tallyhouse.scratch import staged, materialize, workspace
from tallyhouse.sinks.csv_exports import export_ledger, export_listing
from tallyhouse.sinks.folders import VersionedFolder
from tallyhouse.sinks.quarantine import quarantine_rejected_rows
from tallyhouse.sinks.tables import (
    VersionedTable,
    ledger_table,
    write_ledger,
    write_table,
)
from tallyhouse.sources.catalog import (
    KIND_DOWNLOAD,
    KIND_HISTORY,
    normalize_for_common_ledger,
)
from tallyhouse.sources.exports import read_ledger_export
from tallyhouse.sources.statements import (
    FILE_KEY,
    select_booking_lines,
    select_file_outlines,
    parse_files,
    read_bookings,
)

# Columns of the parsed rows that file validation requires.
VALIDATION_COLUMNS = (
    *FILE_KEY,
    "outline",
    "booking_date",
    "debit",
    "credit",
    "reject_reason",
)


def get_subfolder(folder: str | None, name: str) -> str | None:
    """Return the subfolder path, or None if ``folder`` is None."""
    return None if folder is None else f"{folder}/{name}"


def merge_and_validate(
    history: DataFrame, new_bookings: DataFrame, ledger_folder: str
) -> DataFrame:
    """Write the first occurrence of each booking, and publish only if the output accounts for every input row."""

    def validate_row_count(written: DataFrame) -> None:
        history_count, (merged_count,) = (
            history.count(),
            written.agg(null_to_zero(F.sum("copies"))).first(),
        )
        if merged_count != history_count + new_bookings.count():
            raise MergeValidationError(
                f"The ledger stands for {merged_count} rows, not for {history_count} old and {new_bookings.count()} new"
            )

    ledger = ledger_table(history.sparkSession, ledger_folder)
    ledger.replace(
        consolidate_by_month(history, new_bookings), validate_row_count, gathered=True
    )
    return ledger.read()


def read_published_bookings(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the previously published ``ledger``, falling back to the ``history`` export if only that exists."""
    ledger = ledger_table(spark, f"{output_folder}/ledger")
    history_folder = f"{output_folder}/history"
    if ledger.exists() or not any(VersionedFolder(spark, history_folder).versions()):
        return ledger.read()
    exported = read_ledger_export(spark, history_folder)
    quarantine_rejected_rows(exported, None)
    return valid_rows(exported)


def merge_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Merge valid statement lines into the folder's ``ledger`` and write its ``merge_counts``.

    For duplicates, previously published bookings take precedence, followed by history files, then downloads.
    """
    existing = read_published_bookings(lines.sparkSession, output_folder)
    incoming = valid_rows(lines).drop("kind")
    ledger, _ = run_together(
        lines.sparkSession,
        lambda: merge_and_validate(existing, incoming, f"{output_folder}/ledger"),
        lambda: write_table(
            count_rows_by_account({"carried_rows": existing, "read_rows": incoming}),
            f"{output_folder}/merge_counts",
        ),
    )
    return ledger


def append_missing_bookings(
    ledger: VersionedTable, bookings: DataFrame, label: str
) -> None:
    """Append the first occurrence of each booking that is not yet in the ledger. This is idempotent."""
    ledger.write_change(
        find_missing_bookings(
            bookings, ledger.read_near(bookings, ACCOUNT_BOOKING_KEY)
        ),
        label,
    )


def write_file_checks(parsed: DataFrame, output_folder: str) -> DataFrame:
    """Write ``file_daily_totals`` as CSV and ``file_totals`` as a table, and return the latter."""
    lines = select_booking_lines(parsed)
    export_listing(
        compute_daily_totals(valid_rows(lines), ("file_path", *ACCOUNT_KEY)),
        f"{output_folder}/file_daily_totals",
    )
    return write_table(
        verify_files(select_file_outlines(parsed), lines),
        f"{output_folder}/file_totals",
    )


def write_skipped_files(
    files: DataFrame, parsed_files: DataFrame, output_folder: str
) -> None:
    """Record files that were not read, such as downloads without a layout, in ``skipped_files``."""
    skipped = files.select("file_path").join(parsed_files, "file_path", "left_anti")
    write_table(skipped.hint("rebalance"), f"{output_folder}/skipped_files")


def load_and_verify(files: DataFrame, output_folder: str) -> DataFrame:
    """Read all history and download files, and report control totals and daily totals per file."""
    with staged(parse_files(files).select(*VALIDATION_COLUMNS)) as parsed:
        return write_file_checks(parsed, output_folder)


def consolidate_files(
    files: DataFrame,
    output_folder: str,
    quarantine_folder: str | None = None,
    banks: Banks = HOME_BANK,
) -> DataFrame:
    """Merge all histories and downloads into the folder's ``ledger``, and write a new ``history`` CSV per account."""
    with staged(
        normalize_for_common_ledger(read_bookings(files, banks=banks))
    ) as lines:
        quarantine_rejected_rows(lines, get_subfolder(quarantine_folder, "lines"))
        ledger = merge_lines(lines, output_folder)
    export_ledger(
        ledger, f"{output_folder}/history", get_subfolder(quarantine_folder, "history")
    )
    return ledger


def rebuild_ledger(
    history: DataFrame,
    download_rows: DataFrame,
    ledger_folder: str,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Write a new, deduplicated ledger from a typed history and raw download rows."""
    with staged(type_downloads(download_rows)) as typed_downloads:
        quarantine_rejected_rows(typed_downloads, quarantine_folder)
        return merge_and_validate(history, valid_rows(typed_downloads), ledger_folder)


def merge_by_quarter(
    history: DataFrame,
    download_rows: DataFrame,
    ledger_folder: str,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Append missing bookings to the ledger incrementally, with one merge per download quarter.

    The history is imported only if the ledger does not exist yet. Each merge is insert-only,
    idempotent, and reads only the months affected by its downloads.
    """
    ledger = ledger_table(history.sparkSession, ledger_folder)
    quarter = format_string(
        "%04dQ%d", year("downloaded_at"), F.quarter("downloaded_at")
    )
    with workspace(history.sparkSession) as scratch_folder:
        typed_downloads = materialize(
            type_downloads(download_rows).withColumn("merge_round", quarter),
            scratch_folder,
            by=["merge_round"],
        )
        quarantine_rejected_rows(typed_downloads, quarantine_folder)
        if not ledger.exists():
            ledger.replace(history)
        new_bookings = valid_rows(typed_downloads)
        quarters = sorted(
            label
            for (label,) in new_bookings.select("merge_round").distinct().collect()
        )
        for label in quarters:
            append_missing_bookings(
                ledger, new_bookings.where(col("merge_round") == label), label
            )
    return ledger.read()


def import_histories(
    files: DataFrame, ledger_folder: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Write the history files as the ledger, keeping duplicates. Totals are validated before publishing."""

    def collect_totals(bookings: DataFrame) -> dict:
        return (
            bookings.agg(count("*").alias("rows"), *debit_credit_sums())
            .first()
            .asDict()
        )

    with staged(read_bookings(files, [KIND_HISTORY])) as lines:
        quarantine_rejected_rows(lines, quarantine_folder)
        source_totals = collect_totals(valid_rows(lines))

        def validate_totals(written: DataFrame) -> None:
            written_totals = collect_totals(written)
            if written_totals != source_totals:
                raise MergeValidationError(
                    f"The histories hold {source_totals}, but the written table holds {written_totals}"
                )

        return write_ledger(valid_rows(lines), ledger_folder, validate_totals)


def import_other_banks(
    files: DataFrame,
    banks: Banks,
    output_folder: str,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Merge other banks' downloads into a ``ledger`` table, and record the remaining files in ``skipped_files``."""
    with staged(parse_files(files, [KIND_DOWNLOAD], banks)) as parsed:
        quarantine_rejected_rows(select_booking_lines(parsed), quarantine_folder)
        write_skipped_files(files, select_file_outlines(parsed), output_folder)
        return merge_lines(select_booking_lines(parsed), output_folder)
