"""Input tables from a data folder and preprocessing steps shared by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.categories import label_bookings
from tallyhouse.operators.conversion import type_bookings, valid_rows
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrame accessors for the tables in a data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table by name as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def ledger(self) -> DataFrame:
        """Read the stored booking history of all accounts."""
        return self.table("ledger_bookings")

    def downloads(self) -> DataFrame:
        """Return the parsed, valid download rows. Redelivered downloads are not deduplicated."""
        return valid_rows(type_bookings(self.table("download_rows")))

    def files(self, name: str = "statement_files") -> DataFrame:
        """Read a table of statement files, defaulting to those of the home bank."""
        return self.table(name)

    def rules(self) -> DataFrame:
        """Read the active keyword rules."""
        return self.table("category_rules")

    def opening(self) -> DataFrame:
        """Read the opening balances."""
        return self.table("opening_balances")

    def report_settings(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rule files, default rules and opening balances in the order the reporting jobs expect."""
        return self.table("rule_files"), self.table("default_rules"), self.opening()

    def labelled(self) -> DataFrame:
        """Return the ledger with its derived columns, labelled using the active rules."""
        return label_bookings(self.ledger(), self.rules())

    def monthly(self) -> DataFrame:
        """Return the ledger totals per account, month, direction and category."""
        return monthly_totals(self.labelled())
