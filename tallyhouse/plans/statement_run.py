"""End-to-end job that builds the ledger, exports and balances from a folder of statements and rule files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tallyhouse.functions.bookings import money_sum, movement
from tallyhouse.layouts import HOME_BANK, Banks
from tallyhouse.operators.balances import with_opening_balance
from tallyhouse.operators.categories import categorize, replace_rules
from tallyhouse.operators.conversion import valid_rows
from tallyhouse.operators.totals import compute_control_totals, compute_daily_totals
from tallyhouse.plans.concurrency import run_together
from tallyhouse.plans.consolidation import (
    merge_lines,
    write_file_checks,
    write_skipped_files,
)
from tallyhouse.plans.reporting import report_ledger
from tallyhouse.schema import ACCOUNT_KEY, MONEY_SUM_TYPE, NO_CATEGORY
from tallyhouse.scratch import materialized, staged
from tallyhouse.sinks.csv_exports import export_ledger, export_listing
from tallyhouse.sinks.quarantine import quarantine_rejected_rows
from tallyhouse.sinks.tables import read_latest_version, write_table
from tallyhouse.sources.catalog import normalize_for_common_ledger
from tallyhouse.sources.exports import read_ledger_export
from tallyhouse.sources.folders import read_rule_folder, read_statement_folder
from tallyhouse.sources.rule_files import (
    broken_files,
    parse_rule_files,
    rules_of,
    sound_files,
)
from tallyhouse.sources.statements import (
    select_booking_lines,
    select_file_outlines,
    parse_files,
)
from tallyhouse.sources.tables import empty_table


def run_statements(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    opening_balances: DataFrame | None = None,
    default_rules: DataFrame | None = None,
    banks: Banks = HOME_BANK,
) -> DataFrame:
    """Run ``process_statements`` on a folder's statement files (read recursively) and rule files."""
    return process_statements(
        read_statement_folder(spark, input_folder),
        read_rule_folder(spark, input_folder),
        empty_table(spark, "default_rules") if default_rules is None else default_rules,
        (
            empty_table(spark, "opening_balances")
            if opening_balances is None
            else opening_balances
        ),
        output_folder,
        banks,
    )


def process_statements(
    files: DataFrame,
    rule_files: DataFrame,
    default_rules: DataFrame,
    opening_balances: DataFrame,
    output_folder: str,
    banks: Banks = HOME_BANK,
) -> DataFrame:
    """Merge, categorize and report all accounts; return their monthly amounts and closing balances.

    Each run builds on the previous run's published output, so input files can be deleted once
    merged. In addition to the reports from ``report_ledger``, the job writes:

    - ``ledger`` and ``history``: the merged bookings, as a table and as CSV per account;
    - ``merge_counts``, ``file_totals``, ``file_daily_totals``, ``ledger_totals``, ``ledger_daily_totals``: control totals;
    - ``quarantine`` and ``skipped_files``: rejected rows and files that were not read.
    """
    spark = files.sparkSession
    output_root = output_folder.rstrip("/")
    with staged(normalize_for_common_ledger(parse_files(files, banks=banks))) as parsed:
        ledger, *_ = run_together(
            spark,
            lambda: merge_lines(select_booking_lines(parsed), output_root),
            lambda: quarantine_rejected_rows(
                select_booking_lines(parsed), f"{output_root}/quarantine/lines"
            ),
            lambda: write_file_checks(parsed, output_root),
            lambda: write_skipped_files(
                files, select_file_outlines(parsed), output_root
            ),
        )
    report, *_ = run_together(
        spark,
        lambda: report_ledger(
            ledger, rule_files, default_rules, opening_balances, output_root
        ),
        lambda: export_ledger(
            ledger, f"{output_root}/history", f"{output_root}/quarantine/history"
        ),
        lambda: write_table(
            compute_control_totals(ledger), f"{output_root}/ledger_totals"
        ),
        lambda: export_listing(
            compute_daily_totals(ledger), f"{output_root}/ledger_daily_totals"
        ),
    )
    return report


def audit_history(
    output_folder: str,
    rule_files: DataFrame,
    default_rules: DataFrame,
    opening_balances: DataFrame,
) -> DataFrame:
    """Return each account's merge counts from the last run alongside the totals of its published history CSV.

    ``uncategorized`` is null for accounts with an invalid rule file.
    """
    spark = opening_balances.sparkSession
    parsed_rules = materialized(parse_rule_files(rule_files))
    history = valid_rows(read_ledger_export(spark, f"{output_folder}/history"))
    labelled_bookings = categorize(
        history,
        replace_rules(default_rules, rules_of(parsed_rules), sound_files(parsed_rules)),
    )
    totals = labelled_bookings.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("history_rows"),
        F.min("booking_date").alias("first_day"),
        F.max("booking_date").alias("last_day"),
        money_sum(movement()).alias("moved"),
        count_if(col("category") == NO_CATEGORY).alias("uncategorized"),
    )
    merge_counts = read_latest_version(spark, f"{output_folder}/merge_counts")
    account_summary = with_opening_balance(totals, opening_balances).join(
        merge_counts, list(ACCOUNT_KEY)
    )
    return account_summary.join(
        broken_files(parsed_rules).select("sub_account", "status"),
        "sub_account",
        "left",
    ).select(
        *ACCOUNT_KEY,
        "carried_rows",
        "read_rows",
        "history_rows",
        "first_day",
        "last_day",
        (col("opening_balance") + col("moved"))
        .cast(MONEY_SUM_TYPE)
        .alias("closing_balance"),
        when(isnull("status"), col("uncategorized")).alias("uncategorized"),
    )
