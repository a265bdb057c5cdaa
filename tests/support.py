"""Test data builders and comparison helpers. All names, accounts and bank details in the tests are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.filesystem import create_file
from tallyhouse.queries.duckdb_sql import build_query_sql
from tallyhouse.schema import BOOKING_COLUMNS
from tallyhouse.sources.tables import TABLE_SCHEMAS

HEADER = (
    "Buchungstag;Wert;Umsatzart;Begünstigter / Auftraggeber;Verwendungszweck;IBAN;BIC;Kundenreferenz;"
    "Mandatsreferenz ;Gläubiger ID;Fremde Gebühren;Betrag;Abweichender Empfänger;Anzahl der Aufträge;"
    "Anzahl der Schecks;Soll;Haben;Währung"
)
HISTORY_NAME = "Kontoumsaetze_100_123456700_Alle.csv"
DOWNLOAD_NAME = "Kontoumsaetze_100_123456700_20240301_080000.csv"
DEFAULT_ACCOUNT = {"branch": "100", "account_no": "1234567", "sub_account": "00"}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
    "array<struct<header: string, column_name: string>>": pa.list_(
        pa.struct({"header": pa.string(), "column_name": pa.string()})
    ),
}


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_table_file(data_dir, table_name, rows):
    """Write the rows to a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_booking(day="2024-01-15", debit=None, credit=None, **overrides):
    amounts = {"debit": debit and Decimal(debit), "credit": credit and Decimal(credit)}
    return (
        DEFAULT_ACCOUNT
        | {"booking_date": date.fromisoformat(day), "currency": "EUR"}
        | amounts
        | overrides
    )


def make_download_row(month, line_no, **overrides):
    """Build a raw row downloaded on the first of the month. The defaults duplicate ``make_booking(debit="-1")``."""
    raw_fields = {
        "booking_date": "15.01.2024",
        "debit": "-1,00",
        "currency": "EUR",
    } | overrides
    return (
        DEFAULT_ACCOUNT
        | {"downloaded_at": datetime(2024, month, 1), "line_no": line_no}
        | raw_fields
    )


def ledger(spark, *bookings):
    return table(
        spark,
        "ledger_bookings",
        [{"booking_id": i} | row for i, row in enumerate(bookings, 1)],
    )


def rules(spark, keywords_by_category, sub_account="00"):
    rows = [
        {
            "sub_account": sub_account,
            "priority": priority,
            "category": category,
            "keywords": keywords,
        }
        for priority, (category, keywords) in enumerate(keywords_by_category.items())
    ]
    return table(spark, "category_rules", rows)


def make_csv_line(**overrides):
    """Build a CSV line for a booking, using the given field values verbatim."""
    raw_fields = {
        "booking_date": "15.01.2024",
        "debit": "-1,00",
        "currency": "EUR",
    } | overrides
    return ";".join(raw_fields.get(column) or "" for column in BOOKING_COLUMNS)


def make_history_file(*lines, header=HEADER, ending="\n"):
    return "".join(line + ending for line in (header, *lines)).encode("latin-1")


def make_download_file(
    *lines,
    header=HEADER,
    ending="\n",
    period="01.01.2024 - 29.02.2024",
    footer="Neuer Saldo",
):
    preamble = ("Umsätze", period, "Alter Saldo;;;0,00;EUR", "Hinweis")
    return "".join(
        line + ending for line in (*preamble, header, *lines, footer)
    ).encode("latin-1")


def make_file_rows(contents):
    modified_at = datetime(2024, 3, 1)
    return [
        {"file_path": path, "modified_at": modified_at, "content": content}
        for path, content in contents.items()
    ]


def make_files_df(spark, contents):
    return table(spark, "statement_files", make_file_rows(contents))


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).sort(*columns).collect()]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_reference_query(data_dir, query_name):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_query_sql(query_name)).fetchall()


def compute_labelled_rows(data_dir):
    """Return the ledger rows with their derived columns, computed in DuckDB independently of Spark."""
    labels_sql = f"SELECT * EXCLUDE (branch, account_no, sub_account) FROM ({build_query_sql('categorize_bookings')})"
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(
            f"FROM ledger_bookings JOIN ({labels_sql}) USING (booking_id)"
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def fail_before_publish(path_substring):
    """Fail a job after it writes a version's files, if the version's marker path contains ``path_substring``."""

    def create_file_or_fail(spark, path):
        if path_substring in path:
            raise Stopped(path)
        create_file(spark, path)

    return mock.patch("tallyhouse.sinks.folders.create_file", create_file_or_fail)
