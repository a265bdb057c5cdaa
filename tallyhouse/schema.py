"""Column names and types shared across the library."""

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

# The 18 booking columns in file order, mapped to their headers in the bank's files.
# The bank's "Mandatsreferenz " header has a trailing space.
HEADERS = {
    "booking_date": "Buchungstag",
    "value_date": "Wert",
    "booking_type": "Umsatzart",
    "counterparty": "Begünstigter / Auftraggeber",
    "purpose": "Verwendungszweck",
    "iban": "IBAN",
    "bic": "BIC",
    "customer_ref": "Kundenreferenz",
    "mandate_ref": "Mandatsreferenz ",
    "creditor_id": "Gläubiger ID",
    "third_party_fees": "Fremde Gebühren",
    "stated_amount": "Betrag",
    "alternate_payee": "Abweichender Empfänger",
    "order_count": "Anzahl der Aufträge",
    "cheque_count": "Anzahl der Schecks",
    "debit": "Soll",
    "credit": "Haben",
    "currency": "Währung",
}

# Headers of the derived columns in exported files, in file order.
DERIVED_HEADERS = {
    "direction": "Aus_Ein",
    "match_text": "Kriterienquellen",
    "category": "Kategorie",
    "year_month": "JahrMonat",
}

# Report labels: the two directions, and the fallback category when no rule matches.
EXPENSE = "Ausgabe"
INCOME = "Einnahme"
NO_CATEGORY = "no cat."

# File name suffix that identifies a history file.
HISTORY_SUFFIX = "Alle"

BOOKING_COLUMNS = tuple(HEADERS)
DATE_COLUMNS = ("booking_date", "value_date")
AMOUNT_COLUMNS = ("debit", "credit")
BOOKING_TYPES = (
    dict.fromkeys(BOOKING_COLUMNS, "string")
    | dict.fromkeys(DATE_COLUMNS, "date")
    | dict.fromkeys(AMOUNT_COLUMNS, MONEY_TYPE)
)

ACCOUNT_KEY = ("branch", "account_no", "sub_account")
ACCOUNT_TYPES = dict.fromkeys(ACCOUNT_KEY, "string")

# Deduplication key for bookings within an account, compared with null-safe equality.
BOOKING_KEY = (
    "booking_date",
    "value_date",
    "booking_type",
    "counterparty",
    "purpose",
    "iban",
    "bic",
    "creditor_id",
    "debit",
    "credit",
    "currency",
)
NON_KEY_COLUMNS = tuple(name for name in BOOKING_COLUMNS if name not in BOOKING_KEY)
ACCOUNT_BOOKING_KEY = (*ACCOUNT_KEY, *BOOKING_KEY)

# Lineage columns. Sorting by them in ascending order with nulls first gives the arrival order:
# history before downloads, earlier downloads before later ones, then position in the source.
ARRIVAL_TYPES = {
    "downloaded_at": "timestamp_ntz",
    "booking_id": "bigint",
    "file_path": "string",
    "line_no": "int",
}
ARRIVAL_COLUMNS = tuple(ARRIVAL_TYPES)

DOWNLOAD_KEY = (*ACCOUNT_KEY, "downloaded_at")
DOWNLOAD_LINE_KEY = (*DOWNLOAD_KEY, "line_no")

# Grouping key for one cell of the category-by-month report.
CELL_KEY = (*ACCOUNT_KEY, "year_month", "direction", "category")


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
