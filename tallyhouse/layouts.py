"""Bank-specific statement file layouts."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, get, lit, nullif, when

from tallyhouse.functions import delimited, formats
from tallyhouse.operators.skew import collect_or_raise
from tallyhouse.schema import BOOKING_COLUMNS, HEADERS


@dataclass(frozen=True)
class Layout:
    """One bank's file format.

    ``header_map`` maps file headers to booking columns. A file must contain every mapped header,
    and ``exact_header`` disallows extra ones. Only downloads have a preamble and a footer.
    """

    file_prefix: str
    charset_name: str
    field_separator: str
    decimal_mark: str
    thousands_mark: str
    date_pattern: str
    preamble_lines: int
    footer_lines: int
    header_map: Mapping[str, str]
    exact_header: bool = False

    def booking_headers(self) -> list[str | None]:
        """Return the file header for each of the 18 booking columns, or None where the bank lacks the column."""
        header_by_column = {
            column: header for header, column in reversed(self.header_map.items())
        }
        return [header_by_column.get(column) for column in BOOKING_COLUMNS]


# The format of the home bank's downloads and history files.
HOME_LAYOUT = Layout(
    file_prefix="Kontoumsaetze",
    charset_name="ISO-8859-1",
    field_separator=";",
    decimal_mark=",",
    thousands_mark=".",
    date_pattern="d.M.yyyy",
    preamble_lines=4,
    footer_lines=1,
    header_map={header: column for column, header in HEADERS.items()},
    exact_header=True,
)


class Banks:
    """Column expressions that resolve the layout per row, so a single scan can read files from all banks.

    If the layouts differ, rows need a ``layout_no`` column, which the statement reader adds.
    """

    def __init__(self, layouts: Sequence[Layout]):
        self.prefixes = [layout.file_prefix for layout in layouts]
        # With no layouts, no files are read, but the expressions still need correctly typed values.
        self.layouts = tuple(layouts) or (HOME_LAYOUT,)

    @classmethod
    def from_table(cls, bank_layouts: DataFrame) -> "Banks":
        """Load a configuration table with one row per bank and the fields of ``Layout``."""
        layouts = []
        for row in collect_or_raise(bank_layouts, "bank layouts"):
            header_map = {
                entry["header"]: entry["column_name"] for entry in row["header_map"]
            }
            layouts.append(
                Layout(
                    **row
                    | {
                        "thousands_mark": row["thousands_mark"] or "",
                        "header_map": header_map,
                    }
                )
            )
        return cls(layouts)

    def with_home_bank(self) -> "Banks":
        """Return a copy with the home bank's layout prepended."""
        return Banks([HOME_LAYOUT, *self.layouts])

    def layout_no(self, file_prefix: Column) -> Column:
        """Return the zero-based index of the layout with this prefix, or null if none matches."""
        return (
            nullif(array_position(lit(self.prefixes), file_prefix), lit(0)).cast("int")
            - 1
        )

    def setting(self, getter: Callable[[Layout], object]) -> Column:
        """Look up the value that ``getter`` returns for each row's layout."""
        values = [getter(layout) for layout in self.layouts]
        if all(value == values[0] for value in values):
            return lit(values[0])
        return get(lit(values), "layout_no")

    def decode(self, content: Column) -> Column:
        """Decode file content using the layout's charset."""
        row_charset = self.setting(lambda layout: layout.charset_name)
        charsets = sorted({layout.charset_name for layout in self.layouts})
        return coalesce(
            *(
                delimited.decode_text(when(row_charset == name, content), name)
                for name in charsets
            )
        )

    def split_fields(self, line: Column) -> Column:
        """Split a line into unquoted fields."""
        return delimited.split_fields(
            line,
            self.setting(lambda layout: layout.field_separator),
            self.setting(lambda layout: re.escape(layout.field_separator)),
            self.setting(
                lambda layout: delimited.build_field_regex(layout.field_separator)
            ),
        )

    def quotes_are_closed(self, line: Column) -> Column:
        """Check that every quoted field in a line is properly closed."""
        line_regex = self.setting(
            lambda layout: delimited.build_line_regex(layout.field_separator)
        )
        return delimited.quotes_are_closed(line, line_regex)

    def parse_date(self, text: Column) -> Column:
        """Parse a field as a date, returning null if it is invalid."""
        return formats.parse_date(
            text,
            self.setting(lambda layout: formats.build_date_regex(layout.date_pattern)),
        )

    def parse_amount(self, text: Column) -> Column:
        """Parse a field as an amount, returning null if it is invalid."""
        return formats.parse_amount(
            text,
            self.setting(
                lambda layout: formats.build_amount_regex(
                    layout.decimal_mark, layout.thousands_mark
                )
            ),
            self.setting(lambda layout: layout.decimal_mark),
            self.setting(lambda layout: layout.thousands_mark),
        )


HOME_BANK = Banks([HOME_LAYOUT])
