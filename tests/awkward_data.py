"""Generate a small synthetic test dataset with ties, boundary values and malformed records."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallyhouse.schema import ACCOUNT_KEY, BOOKING_COLUMNS
from tallyhouse.sources.tables import TABLE_SCHEMAS
from tests.support import (
    HEADER,
    make_arrow_table,
    make_download_file,
    make_file_rows,
    make_history_file,
)

ACCOUNTS = [
    ("001", "0000001", "00"),
    ("001", "0000001", "01"),
    ("001", "0000001", "02"),
    ("001", "0000001", "03"),
    ("002", "0000001", "00"),
    ("ä/b=c+", "", "0 %"),
]
NAMES = [
    None,
    "",
    "Müller",
    "MUELLER",
    "Müller ",
    'Bäcker;"Eck"',
    "Zoo Nord",
    "Zoo  Nord",
    "Łódź 🎁",
    "￮AG",
    "nan",
]
PURPOSES = [
    None,
    "",
    "NA",
    "Miete",
    "miete!",
    "Miete Lohn",
    " Spende ",
    "Straße\xa0 5",
    "a.b 5%",
    "axb 50",
    "zwei\nZeilen",
    "back\\slash\x00\x85#",
    "Gabe 🎁 Danke",
]
AMOUNTS = [
    Decimal(amount)
    for amount in (
        "10.00",
        "10.00",
        "10.00",
        "25.50",
        "0.00",
        "0.10",
        "0.30",
        "1234.56",
    )
]
MAX_AMOUNT = Decimal("9999999999999999.99")
BAD_DATES = [
    "",
    None,
    "31.02.2023",
    "1.1.23",
    "2023-01-01",
    " 1.1.2023",
    "1.1.2023\n",
    "001.1.2023",
    "1.1.0000",
]
BAD_AMOUNTS = [
    "47.11",
    "1,005",
    "12abc",
    "+1",
    "-",
    ",5",
    "1,",
    "1.23,00",
    "1 ",
    "1\n",
    "1e3",
    "1" * 17,
    "٣",
]

RULES = {
    "00": [
        ("Wohnen", False, ["Miete", None, "Miete", "a.b"]),
        ('Lohn;"fest"', True, ["Lohn", "Miete Lohn", "5%"]),
        ("Zoo €", None, ["Zoo Nord", "Zoo", "oo N", "🎁"]),
        ("no cat.", False, ["Spende"]),
        ("Wohnen", True, ["Müller | nan", "Miete", "STRASSE 5"]),
        ("Leer", False, []),
    ],
    "01": [
        ("Ohne Namen", True, ["| nan |"]),
        ("", False, [""]),
        ("Nie", False, ["Miete", ""]),
    ],
    "02": [("Leer", False, [])],
    "90": [("Unbenutzt", False, ["Rate"])],
}
DEFAULT_RULES = {
    sub_account: [("Start", False, ["Miete"])]
    for sub_account in ("00", "02", "03", "04", "91")
}
RULE_FILES = {
    "KatMap00.json": '{"Wohnen": 1, "M\\u00fc": {"Stichworte": ["Müller", "", ""], "Einnahme": "ja"},'
    ' "Wohnen": {"Stichworte": ["Miete"], "Einnahme": true, "x": [1]}}',
    "KatMap01.json": '{"A": {"Stichworte": ["Miete"]},}',
    "KatMap02.json": " {} ",
    "KatMap70.json": "{} {}",
    "KatMap71.json": json.dumps({"A": {"Stichworte": ["a", 1]}}),
    "KatMap72.json": "null",
    "KatMap73.json": "",
    "katmap03.json": "{}",
}


def _make_random_booking(rng):
    amount = MAX_AMOUNT if rng.random() < 0.01 else rng.choice(AMOUNTS)
    debit, credit = rng.choices(
        [
            (-amount, None),
            (None, amount),
            (amount, None),
            (None, -amount),
            (-amount, amount),
            (None, None),
        ],
        [9, 6, 1, 1, 1, 1],
    )[0]
    day = date(2022, 11, 29) + timedelta(
        days=30 * rng.randrange(17) + rng.choice([0, 0, 1, 2, 5, 6])
    )
    return dict(zip(ACCOUNT_KEY, rng.choice(ACCOUNTS))) | {
        "booking_date": day,
        "value_date": rng.choice([None, day]),
        "booking_type": rng.choice([None, "Karte"]),
        "counterparty": rng.choice(
            [*NAMES, f"Firma {rng.randrange(40)}", f"Firma {rng.randrange(40)}"]
        ),
        "purpose": rng.choice(PURPOSES),
        "iban": rng.choice([None, "", "", f"X{rng.randrange(150)}"]),
        "customer_ref": rng.choice([None, "A", "B"]),
        "mandate_ref": rng.choice([None, "M", "M"]),
        "creditor_id": rng.choice([None, "", "", f"X{rng.randrange(150)}"]),
        "stated_amount": rng.choice([None, "1;5"]),
        "debit": debit,
        "credit": credit,
        "currency": rng.choice(["EUR", "EUR", " eur ", "", None, "CHF"]),
    }


def _make_payment_series(rng, series_id):
    """Yield payments to one IBAN at intervals on and around the boundaries of a cadence."""
    intervals = rng.choice(
        [
            (25, 26, 26, 30, 35, 35, 36),
            (84, 85, 85, 91, 97, 97, 98),
            (357, 358, 358, 372, 372, 373),
        ]
    )
    template = _make_random_booking(rng) | {
        "iban": f"S{series_id}",
        "creditor_id": f"S{series_id}",
        "credit": None,
    }
    day = date(2020, 1, 31)
    for _ in range(5):
        yield template | {"booking_date": day, "debit": -rng.choice(AMOUNTS[2:4])}
        day += timedelta(days=rng.choice(intervals))


def _to_raw_booking(rng, booking):
    """Convert a booking to raw statement fields, randomly reformatting, rewording or corrupting values."""
    raw = {name: booking.get(name) for name in BOOKING_COLUMNS} | {
        "customer_ref": rng.choice(["", None, "A", "C"])
    }
    for name in ("booking_date", "value_date"):
        if day := booking[name]:
            raw[name] = rng.choice(
                [f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"]
            )
    for name in ("debit", "credit"):
        if booking[name] is not None:
            formatted = f"{booking[name]:,}".translate(str.maketrans(",.", ".,"))
            raw[name] = rng.choice(
                [
                    formatted,
                    formatted.replace(".", "").removesuffix("0").removesuffix(",0"),
                ]
            )
    if rng.random() < 0.1:
        raw["purpose"] = f"{raw['purpose'] or ''}.".lower()
    if rng.random() < 0.15:
        name = rng.choice(["booking_date", "value_date", "debit", "credit"])
        raw[name] = rng.choice(BAD_DATES if name.endswith("date") else BAD_AMOUNTS)
    return raw


def _make_download_rows(rng, bookings):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59),
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 4, 1),
    ]
    rows = []
    for line_no in range(500):
        booking = rng.choice(bookings)
        metadata = {name: booking[name] for name in ACCOUNT_KEY} | {
            "downloaded_at": rng.choice(timestamps),
            "line_no": line_no,
        }
        if line_no < 20:
            metadata["branch"] = "999"
        rows.append(metadata | _to_raw_booking(rng, booking))
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _make_statement_files(rng, bookings):
    def format_csv_field(text):
        text = text.encode("latin-1", "replace").decode("latin-1")
        must_quote = ";" in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.05
            else text
        )

    def make_body_lines(column_order):
        records = (
            list(_to_raw_booking(rng, rng.choice(bookings)).values())
            for _ in range(rng.randrange(25))
        )
        lines = [
            ";".join(format_csv_field(fields[i] or "") for i in column_order)
            for fields in records
        ]
        edge_case_lines = [
            "",
            " ",
            ";" * 16,
            ";" * 17,
            ";" * 18,
            '1.1.2024;;"a"b' + ";" * 15,
            '1.1.2024;;a"b\r' + ";" * 15,
        ]
        return rng.sample(lines + edge_case_lines, len(lines) + 2)

    contents = {}
    for file_no in range(40):
        column_order = rng.choice([range(18), range(18), rng.sample(range(18), 18)])
        header = ";".join(format_csv_field(HEADER.split(";")[i]) for i in column_order)
        header = rng.choices(
            [header, header + ";Soll", header.replace("Wert", "Soll"), ""],
            [12, 1, 1, 1],
        )[0]
        file_options = {"header": header, "ending": rng.choice(["\n", "\r\n"])}
        stem = f"in.box_{file_no}/Kontoumsaetze_00{rng.randrange(2)}_00000010{rng.randrange(4)}"
        if file_no < 6:
            name = f"{stem}_Alle.csv"
            content = make_history_file(*make_body_lines(column_order), **file_options)
        else:
            start_date = date(2024, 6, 1) + timedelta(days=rng.randrange(30))
            period = f"{start_date:%d.%m.%Y} - {start_date + timedelta(days=rng.randrange(-1, 6)):%d.%m.%Y}"
            footer = f"Saldo;{rng.choice(['1.6.2023', '01.01.2024', 'x'])};;{rng.choice(['0', '-1.000,5', '1.5'])}"
            name = f"{stem}_2024033{rng.randrange(2)}_023000.csv"
            content = make_download_file(
                *make_body_lines(column_order),
                period=rng.choice([period, period, "?"]),
                footer=footer,
                **file_options,
            )
        contents[name] = rng.choice(
            [content, content, content + b"\r\n\n", content[:-1], content[:-30]]
        )

    stem = "Kontoumsaetze_003_000000100"
    valid_content = make_download_file(*make_body_lines(range(18)))
    invalid_suffixes = [
        "_20240230_000000.csv",
        "_20240101_240000.csv",
        "_20240101_000060.csv",
        "_alle.csv",
        "_Alle.csv\n",
    ]
    return make_file_rows(
        contents
        | {stem + suffix: valid_content for suffix in invalid_suffixes}
        | {
            f"{stem}_Alle.csv": b"",
            f"blank/{stem}_Alle.csv": b"\r\n\n",
            f"{stem}_20240101_000000.csv": b"1\n2\n3;;;1\n4\n5;1.1.2024;;1\n",
            f"{stem}_20240102_000000.csv": make_download_file(
                footer="Saldo;2.1.2024;;0"
            ),
            f"{stem}_20240103_000000.csv": valid_content.decode("latin-1").encode(
                "utf-8"
            ),
        }
    )


def _make_rule_rows(rule_sets):
    return [
        {
            "sub_account": sub_account,
            "priority": 3 * i - 4,
            "category": category,
            "is_income": is_income,
            "keywords": keywords,
        }
        for sub_account, rule_set in rule_sets.items()
        for i, (category, is_income, keywords) in reversed(list(enumerate(rule_set)))
    ]


def write_edge_case_tables(folder, seed):
    rng = random.Random(seed)
    bookings = [_make_random_booking(rng) for _ in range(900)]
    ledger_rows = rng.choices(bookings[:800], k=1_000) + [
        payment
        for series_id in range(30)
        for payment in _make_payment_series(rng, series_id)
    ]
    booking_ids = rng.sample(range(-50, 5_000), len(ledger_rows))
    opening_balances = zip(
        [*ACCOUNTS[1:4], ("000", "0000001", "00"), ("777", "7", "7")],
        [None, -5, 100, 7, 1],
    )
    tables = {
        "ledger_bookings": [
            {"booking_id": booking_id} | booking
            for booking_id, booking in zip(booking_ids, ledger_rows)
        ],
        "download_rows": _make_download_rows(rng, bookings[650:]),
        "statement_files": _make_statement_files(rng, bookings[:60]),
        "category_rules": _make_rule_rows(RULES),
        "default_rules": _make_rule_rows(DEFAULT_RULES),
        "rule_files": [
            {"file_name": name, "content": content}
            for name, content in RULE_FILES.items()
        ],
        "opening_balances": [
            dict(zip(ACCOUNT_KEY, account), opening_balance=balance)
            for account, balance in opening_balances
        ],
        "category_labels": [
            {"booking_id": booking_id, "category": rng.choice(["A", "B"])}
            for booking_id in [*booking_ids[:60], 9_999]
        ],
    }
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
