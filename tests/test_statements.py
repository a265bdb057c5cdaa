"""Tests for reading statement files, using synthetic valid and malformed input."""

import csv
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import get

from tallyhouse.layouts import Banks, Layout
from tallyhouse.operators import skew
from tallyhouse.plans.consolidation import import_other_banks
from tallyhouse.scratch import materialized
from tallyhouse.sinks.quarantine import quarantine_table
from tallyhouse.sinks.tables import read_latest_version
from tallyhouse.sources import statements
from tallyhouse.sources.catalog import build_statement_catalog
from tallyhouse.sources.folders import read_statement_folder
from tallyhouse.sources.statements import (
    select_booking_lines,
    select_file_outlines,
    parse_files,
    read_bookings,
)
from tests.support import (
    DOWNLOAD_NAME,
    HEADER,
    HISTORY_NAME,
    to_multiset,
    make_download_file,
    make_files_df,
    make_history_file,
    make_csv_line,
    values,
)

PLAIN_BANK = Layout(
    file_prefix="Plain",
    charset_name="UTF-8",
    field_separator=",",
    decimal_mark=".",
    thousands_mark="",
    date_pattern="yyyyMMdd",
    preamble_lines=0,
    footer_lines=0,
    header_map={"Day": "booking_date", "Memo": "purpose", "Out": "debit"},
)


def test_catalog_parses_only_file_names_and_preserves_leading_zeros(spark):
    contents = {
        "v1.2_old/Kontoumsaetze_007_000012300_Alle.csv": b"",
        "Kontoumsaetze_007_000012300_20240331_023000.csv": b"abc",
        "Kontoumsaetze_007_000012301_20240229_235959.csv": b"",
        "Kontoumsaetze_007_000012300_20230229_000000.csv": b"",
        "Kontoumsaetze_007_000012300_Kategorized.csv": b"",
    }
    columns = (
        "kind",
        "branch",
        "account_no",
        "sub_account",
        "downloaded_at",
        "has_history",
        "size_bytes",
    )
    assert values(
        build_statement_catalog(make_files_df(spark, contents)), *columns
    ) == [
        ("download", "007", "0000123", "00", datetime(2024, 3, 31, 2, 30), True, 3),
        (
            "download",
            "007",
            "0000123",
            "01",
            datetime(2024, 2, 29, 23, 59, 59),
            False,
            0,
        ),
        ("history", "007", "0000123", "00", None, True, 0),
        ("other", None, None, None, None, None, 0),
        ("other", None, None, None, None, None, 0),
    ]


def test_parsing_is_independent_of_line_endings_and_column_order(spark):
    booking_line = make_csv_line(counterparty="Bäcker", purpose='"a;""b"""')
    swapped_header = HEADER.replace("Soll;Haben", "Haben;Soll")
    variants = {
        "lf": make_download_file(booking_line),
        "crlf": make_download_file(booking_line, ending="\r\n") + b"\r\n\r\n",
        "unended": make_download_file(booking_line)[:-1],
        "blank_preamble": make_download_file(booking_line, period=""),
        "footer_like_a_booking": make_download_file(
            booking_line, footer=make_csv_line()
        ),
        "swapped": make_download_file(
            booking_line.replace("-1,00;", ";-1,00"), header=swapped_header
        ),
    }
    bookings_df = read_bookings(
        make_files_df(
            spark,
            {
                f"{folder}/{DOWNLOAD_NAME}": content
                for folder, content in variants.items()
            },
        )
    )
    expected = (6, "Bäcker", 'a;"b"', Decimal("-1"), None, None)
    assert (
        values(
            bookings_df,
            "line_no",
            "counterparty",
            "purpose",
            "debit",
            "credit",
            "reject_reason",
        )
        == [expected] * 6
    )


def test_only_empty_fields_are_parsed_as_null(spark):
    content = make_history_file(
        *(make_csv_line(purpose=text) for text in ("NA", "000123", " ", '""', ""))
    )
    bookings_df = read_bookings(make_files_df(spark, {HISTORY_NAME: content}))
    assert values(bookings_df, "line_no", "purpose") == [
        (2, "NA"),
        (3, "000123"),
        (4, " "),
        (5, None),
        (6, None),
    ]


def test_malformed_lines_get_first_matching_reject_reason(spark):
    reasons_by_line = {
        make_csv_line() + ";": "fields",
        make_csv_line()[:-4]: "fields",
        make_csv_line(purpose='"open'): "fields",
        make_csv_line(booking_date="", debit="x"): "booking_date",
        make_csv_line(value_date="31.02.2024", debit="x"): "value_date",
        make_csv_line(debit="47.11", credit="x"): "debit",
        make_csv_line(credit="1,005"): "credit",
    }
    contents = {
        HISTORY_NAME: make_history_file("", *reasons_by_line),
        DOWNLOAD_NAME: make_download_file(
            make_csv_line(),
            header=HEADER.replace("Mandatsreferenz ", "Mandatsreferenz"),
        ),
    }
    bookings_df = read_bookings(make_files_df(spark, contents))
    assert values(bookings_df, "line_text", "reject_reason") == sorted(
        [*reasons_by_line.items(), (make_csv_line(), "header")]
    )


def test_range_reads_of_large_files_match_whole_file_reads(
    spark, tmp_path, monkeypatch, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.sources.binaryFile.maxLength": "1000",
        }
    )
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 100)
    monkeypatch.setattr(statements, "BLOCK_LINES", 4)
    lines = [
        line
        for i in range(100)
        for line in (
            make_csv_line(purpose=f'"Grüße;\r{i}"'),
            "",
            make_csv_line(debit="?"),
        )
    ]
    inbox_dir = tmp_path / "in box+[1]"
    contents = {
        inbox_dir / HISTORY_NAME: make_history_file(*lines)[:-1],
        inbox_dir / DOWNLOAD_NAME: make_download_file(*lines, ending="\r\n")
        + b"\r\n\n",
        inbox_dir / "stray.csv": make_history_file(*lines),
        tmp_path / HISTORY_NAME: b"",
        tmp_path / DOWNLOAD_NAME: make_download_file(make_csv_line()),
    }
    inbox_dir.mkdir()
    for path, content in contents.items():
        path.write_bytes(content)

    def collect_lines_and_outlines(parsed_df):
        outlines_df = select_file_outlines(parsed_df).withColumn(
            "footer", get("footer", 0)
        )
        return to_multiset(select_booking_lines(parsed_df).collect()), to_multiset(
            outlines_df.collect()
        )

    expected = collect_lines_and_outlines(
        parse_files(
            make_files_df(
                spark, {f"file:{path}": content for path, content in contents.items()}
            )
        )
    )
    assert [rows.total() for rows in expected] == [401, 4]
    assert (
        collect_lines_and_outlines(
            materialized(parse_files(read_statement_folder(spark, str(tmp_path))))
        )
        == expected
    )


def test_imports_new_banks_using_only_layout_config(spark, tmp_path):
    utf16_layout = replace(
        PLAIN_BANK,
        file_prefix="Wide",
        charset_name="UTF-16LE",
        field_separator="||",
        footer_lines=1,
    )
    cp1252_layout = replace(
        PLAIN_BANK,
        file_prefix="Euro",
        charset_name="windows-1252",
        decimal_mark=",",
        thousands_mark=" ",
        preamble_lines=2,
    )
    truncated_mid_character = 'Day||Memo||Out\n20240115||"5 €"||-1234.50\nend'.encode(
        "utf-16-le"
    )[:-1]
    contents = {
        "Plain_001_000000100_20240101_000000.csv": "No,Out,Day,Memo\n1,-1234.5,20240115,5 €\n2,,2024115,\n".encode(),
        "Wide_002_000000100_20240101_000000.csv": truncated_mid_character,
        "Euro_003_000000100_20240101_000000.csv": '\n\nDay,Memo,Out\n20240115,5 €,"-1 234,5"'.encode(
            "cp1252"
        ),
        "Plain_004_000000100_20240101_000000.csv": b"Day,Out\n20240115,\xff\n",
        "Unknown_005_000000100_20240101_000000.csv": b"",
    }
    banks = Banks([PLAIN_BANK, utf16_layout, cp1252_layout])
    imported_df = import_other_banks(
        make_files_df(spark, contents), banks, str(tmp_path), f"{tmp_path}/quarantine"
    )
    assert values(
        imported_df, "branch", "booking_date", "purpose", "debit", "currency"
    ) == [
        (branch, date(2024, 1, 15), "5 €", Decimal("-1234.50"), None)
        for branch in ("001", "002", "003")
    ]
    rejected_df = quarantine_table(spark, f"{tmp_path}/quarantine").read()
    assert values(rejected_df, "branch", "reject_reason") == [
        ("001", "booking_date"),
        ("004", "header"),
    ]
    assert values(
        read_latest_version(spark, f"{tmp_path}/skipped_files"), "file_path"
    ) == [(list(contents)[-1],)]


def convert(text, column, layout):
    if not text and column != "booking_date":
        return None
    if column.endswith("_date"):
        pattern = (
            layout["date_pattern"]
            .replace("yyyy", "%Y")
            .replace("MM", "%m")
            .replace("dd", "%d")
        )
        return datetime.strptime(text, pattern).date()
    if column in ("debit", "credit"):
        normalized = text.replace(layout["thousands_mark"] or "_", "_").replace(
            layout["decimal_mark"], ":"
        )
        if not re.fullmatch(r"-?(\d+|\d{1,3}(_\d{3})+)(:\d\d?)?", normalized):
            raise ValueError(text)
        return Decimal(normalized.replace(":", "."))
    return text
