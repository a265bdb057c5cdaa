"""End-to-end tests of the statement job on synthetic files, checked against manually calculated results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.__main__ import main
from tallyhouse.plans.statement_run import run_statements
from tallyhouse.sinks.quarantine import RejectedRowsError, quarantine_table
from tallyhouse.sinks.tables import ledger_table, read_latest_version
from tests.support import (
    DOWNLOAD_NAME,
    HEADER,
    HISTORY_NAME,
    DEFAULT_ACCOUNT,
    Stopped,
    make_arrow_table,
    make_download_file,
    make_history_file,
    ledger,
    make_csv_line,
    rules,
    fail_before_publish,
    table,
    values,
)

INPUTS = {
    HISTORY_NAME: make_history_file(
        "15.12.2023;15.12.2023;Lastschrift;Tierheim Süd;Spende Dezember;XX01;BANKA;OLD;M-1;C-1;;;;;;-25,0;;EUR",
        "05.12.2023;06.12.2023;Überweisung;Dach GmbH;Spende und Reparatur;XX02;BANKB;;;;;;;;;-1234,56;;EUR",
        "01.12.2023;01.12.2023;Gutschrift;Werk AG;Lohn 11;XX03;BANKC;;;;;;;;;;2500,0;EUR",
    ),
    f"inbox.2024/{DOWNLOAD_NAME}": make_download_file(
        '28.02.2024;28.02.2024;Gutschrift;Dach GmbH;"Reparatur; Erstattung";XX02;BANKB;;;;;;;;;;100,00;EUR',
        "10.02.2024;10.02.2024;Kartenzahlung;;Bäckerei;;;A;;;;;;;;-3,20;;EUR",
        "10.02.2024;10.02.2024;Kartenzahlung;;Bäckerei;;;B;;;;;;;;-3,20;;EUR",
        "05.02.2024;05.02.2024;Überweisung;Verein;spende;XX04;BANKD;;;;;12,00;;;;-10,00;;EUR",
        "01.02.2024;01.02.2024;Gutschrift;Werk AG;Lohn 01;XX03;BANKC;;;;;;;;;;2.500,00;EUR",
        "15.12.2023;15.12.2023;Lastschrift;Tierheim Süd;Spende Dezember;XX01;BANKA;NEW;M-1;C-1;;;;;;-25,00;;EUR",
        "vorgemerkt",
    ),
    "Kontoumsaetze_100_123456701_20240301_080000.csv": make_download_file(
        make_csv_line()
    ),
    "KatMap00.json": b"""{
        "Wohnen": {"Einnahme": false, "Stichworte": ["Miete", "Reparatur"]},
        "Spenden": {"Einnahme": false, "Stichworte": ["Spende"]},
        "Arbeit": {"Einnahme": true, "Stichworte": ["Lohn"]}
    }""",
    "KatMap01.json": b'{"Wohnen": {"Stichworte": ["Miete"]},}',
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("statements")
    source_dir = root / "in"
    output_dir = root / "out"
    opening_path = root / "opening.parquet"
    for name, content in INPUTS.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(content)
    pq.write_table(
        make_arrow_table(
            "opening_balances", [DEFAULT_ACCOUNT | {"opening_balance": 1000}]
        ),
        opening_path,
    )
    main(
        [
            "run",
            str(source_dir),
            str(output_dir),
            "--opening-balances",
            str(opening_path),
        ]
    )
    return source_dir, output_dir


def read_exported_lines(export_dir):
    (path,) = export_dir.glob(
        "version=00000001.*/branch=100/account_no=1234567/*/*.csv"
    )
    assert path.parent.name == "sub_account=00"
    return path.read_text("latin-1").splitlines()


def test_deduplicates_bookings_within_and_across_files(spark, folders):
    _, output_dir = folders
    ledger_df = ledger_table(spark, f"{output_dir}/ledger").read()
    assert values(ledger_df.where("customer_ref IS NOT NULL"), "customer_ref") == [
        ("A",),
        ("OLD",),
    ]
    totals_df = read_latest_version(spark, f"{output_dir}/ledger_totals").where(
        "sub_account = '00'"
    )
    assert values(
        totals_df, "row_count", "debit_sum", "credit_sum", "first_day", "last_day"
    ) == [
        (
            7,
            Decimal("-1272.76"),
            Decimal("5100.00"),
            date(2023, 12, 1),
            date(2024, 2, 28),
        )
    ]


def test_writes_control_totals_per_file(spark, folders):
    _, output_dir = folders
    totals_df = read_latest_version(spark, f"{output_dir}/file_totals").where(
        "sub_account = '00'"
    )
    assert values(
        totals_df, "kind", "valid_rows", "rejected_rows", "debit_sum", "credit_sum"
    ) == [
        ("download", 6, 1, Decimal("-41.40"), Decimal("2600.00")),
        ("history", 3, 0, Decimal("-1259.56"), Decimal("2500.00")),
    ]
    daily_totals_csv = "".join(
        path.read_text("utf-8") for path in output_dir.glob("file_daily_totals/*/*.csv")
    )
    assert (
        f"{DOWNLOAD_NAME};100;1234567;00;10.02.2024;2;-6,40;0,00\n" in daily_totals_csv
    )


def test_computes_closing_balance_for_every_account(spark, folders):
    balances_df = read_latest_version(spark, f"{folders[1]}/balances")
    assert values(balances_df, "sub_account", "closing_balance") == [
        ("00", Decimal("4827.24")),
        ("01", Decimal("-1")),
    ]


def test_pivot_includes_only_months_with_bookings(folders):
    assert read_exported_lines(folders[1] / "pivot") == [
        "Aus_Ein;Kategorie;2023/12;2024/02",
        "Ausgabe;Spenden;-25,00;",
        "Ausgabe;Wohnen;-1234,56;",
        "Ausgabe;no cat.;;-13,20",
        "Einnahme;Arbeit;2500,00;2500,00",
        "Einnahme;Wohnen;;100,00",
    ]


def test_categorized_export_contains_signed_amount(folders):
    header, refund, card_payment, transfer, *older_lines = read_exported_lines(
        folders[1] / "categorized"
    )
    assert header == HEADER + ";Aus_Ein;Kriterienquellen;Kategorie;JahrMonat"
    assert refund.endswith(
        ';Einnahme;"Gutschrift | Dach GmbH | Reparatur; Erstattung";Wohnen;2024/02'
    )
    assert card_payment.endswith(
        ";Ausgabe;Kartenzahlung | nan | Bäckerei;no cat.;2024/02"
    )
    assert transfer.split(";")[11] == "-10,00"
    assert len(older_lines) == 4


def test_reports_rejected_lines_and_invalid_rule_files(spark, folders):
    _, output_dir = folders
    rejected_df = quarantine_table(spark, f"{output_dir}/quarantine/lines").read()
    assert values(rejected_df, "line_no", "line_text", "reject_reason") == [
        (12, "vorgemerkt", "fields")
    ]
    invalid_rule_files_df = read_latest_version(
        spark, f"{output_dir}/broken_rule_files"
    )
    assert values(invalid_rule_files_df, "file_name", "status") == [
        ("KatMap01.json", "bad_json")
    ]


def test_merge_command_writes_history_in_descending_date_order(folders, tmp_path):
    with pytest.raises(RejectedRowsError):
        main(["merge", "--strict", str(folders[0]), str(tmp_path)])
    main(["merge", str(folders[0]), str(tmp_path)])
    (path,) = tmp_path.glob("history/*/*/*/sub_account=00/*.csv")
    header, *booking_lines = path.read_text("latin-1").splitlines()
    assert header == HEADER
    assert [line[:5] for line in booking_lines] == [
        "28.02",
        "10.02",
        "05.02",
        "01.02",
        "15.12",
        "05.12",
        "01.12",
    ]


def test_rerun_after_failure_is_idempotent_and_leaves_inputs_unchanged(spark, folders):
    source_dir, output_dir = folders
    opening_df = spark.read.parquet(str(source_dir.parent / "opening.parquet"))
    with fail_before_publish("pivot/_published"), pytest.raises(Stopped):
        run_statements(spark, str(source_dir), str(output_dir), opening_df)
    report_df = run_statements(spark, str(source_dir), str(output_dir), opening_df)
    assert report_df.count() == 6
    assert values(
        report_df.groupBy("closing_balance").sum("amount"),
        "closing_balance",
        "sum(amount)",
    ) == [(Decimal("4827.24"), Decimal("3827.24"))]
    assert {
        str(path.relative_to(source_dir)): path.read_bytes()
        for path in source_dir.rglob("*")
        if path.is_file()
    } == INPUTS


def test_report_command_applies_updated_rules_to_stored_ledger(folders, tmp_path):
    (tmp_path / "KatMap00.json").write_text('{"Alles": {"Stichworte": [""]}}')
    (tmp_path / "KatMap01.json").write_text("")
    main(["report", f"{folders[1]}/ledger", str(tmp_path), f"{tmp_path}/out"])
    _, *rows = read_exported_lines(tmp_path / "out/pivot")
    assert rows == ["Ausgabe;Alles;-1259,56;-13,20", "Einnahme;Alles;2500,00;2600,00"]
