"""The ``tallyhouse`` CLI: run jobs on a folder of statement files, or queries on Parquet tables."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.layouts import HOME_BANK, Banks
from tallyhouse.plans.consolidation import consolidate_files
from tallyhouse.plans.reporting import report_stored_ledger
from tallyhouse.plans.statement_run import run_statements
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.session import build_session
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.folders import (
    read_rule_folder,
    read_statement_folder,
    stream_statement_folder,
)
from tallyhouse.sources.tables import empty_table
from tallyhouse.streaming.ledger import ingest_stream


def _read_optional_table(options: argparse.Namespace, name: str) -> DataFrame:
    path = getattr(options, name)
    return (
        build_session().read.parquet(path)
        if path
        else empty_table(build_session(), name)
    )


def _load_banks(options: argparse.Namespace) -> Banks:
    if options.bank_layouts is None:
        return HOME_BANK
    return Banks.from_table(
        _read_optional_table(options, "bank_layouts")
    ).with_home_bank()


def _run(options: argparse.Namespace) -> None:
    opening_balances = _read_optional_table(options, "opening_balances")
    default_rules = _read_optional_table(options, "default_rules")
    folders = options.input_folder, options.output_folder
    run_statements(
        build_session(), *folders, opening_balances, default_rules, _load_banks(options)
    )


def _merge(options: argparse.Namespace) -> None:
    files = read_statement_folder(build_session(), options.input_folder)
    quarantine_folder = (
        None if options.strict else f"{options.output_folder}/quarantine"
    )
    consolidate_files(
        files, options.output_folder, quarantine_folder, _load_banks(options)
    )


def _ingest(options: argparse.Namespace) -> None:
    files = stream_statement_folder(build_session(), options.input_folder)
    ingest_stream(
        files, options.output_folder, options.every, _load_banks(options)
    ).awaitTermination()


def _report(options: argparse.Namespace) -> None:
    rule_files = read_rule_folder(build_session(), options.rule_folder)
    opening_balances = _read_optional_table(options, "opening_balances")
    default_rules = _read_optional_table(options, "default_rules")
    report_stored_ledger(
        options.ledger_folder,
        rule_files,
        default_rules,
        opening_balances,
        options.output_folder,
    )


def _query(options: argparse.Namespace) -> None:
    result = options.query(build_session(), options.data_dir)
    if options.output_folder is None:
        result.show(truncate=False)
    else:
        write_table(result, options.output_folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    folder_args = argparse.ArgumentParser(add_help=False)
    folder_args.add_argument(
        "input_folder",
        help="statement files at any depth, rule files at the top; only read",
    )
    folder_args.add_argument(
        "output_folder", help="where results are kept, outside the input folder"
    )
    folder_args.add_argument(
        "--bank-layouts", metavar="PARQUET", help="the file formats of further banks"
    )
    report_args = argparse.ArgumentParser(add_help=False)
    report_args.add_argument(
        "--opening-balances",
        metavar="PARQUET",
        help="the balances before the first bookings",
    )
    report_args.add_argument(
        "--default-rules",
        metavar="PARQUET",
        help="rules for sub-accounts without a rule file",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser(
        "run",
        parents=[folder_args, report_args],
        help="merge, categorize and report all accounts",
    )
    run_parser.set_defaults(job=_run)
    report_parser = subparsers.add_parser(
        "report", parents=[report_args], help="categorize and report a stored ledger"
    )
    report_parser.add_argument(
        "ledger_folder",
        help="the 'ledger' in the output folder of run, merge or ingest; only read",
    )
    report_parser.add_argument("rule_folder", help="where the rule files lie")
    report_parser.add_argument("output_folder", help="where the reports are kept")
    report_parser.set_defaults(job=_report)
    merge_parser = subparsers.add_parser(
        "merge", parents=[folder_args], help="only merge, and write new history files"
    )
    merge_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of setting it aside",
    )
    merge_parser.set_defaults(job=_merge)
    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[folder_args],
        help="add newly landed files to a stored ledger",
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often: '10 minutes'",
    )
    ingest_parser.set_defaults(job=_ingest)

    query_subparsers = subparsers.add_parser(
        "query", help="run a ready-made query"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query_fn in get_all_queries().items():
        query_parser = query_subparsers.add_parser(name, help=query_fn.__doc__)
        query_parser.add_argument("data_dir", help="the folder of Parquet tables")
        query_parser.add_argument(
            "output_folder",
            nargs="?",
            help="where to store the result; else its first rows are shown",
        )
        query_parser.set_defaults(job=_query, query=query_fn)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options.job(options)


if __name__ == "__main__":
    main()
