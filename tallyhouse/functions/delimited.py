"""Parsing and formatting of delimited text.

Spark's CSV source cannot skip a preamble or a footer and does not report line numbers, so statement
files are parsed with string functions. A field that starts with a quote is a quoted field: it may contain
the separator, escapes quotes by doubling them and must end on the same line. Any other quote is literal.
"""

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

LATIN_1 = "ISO-8859-1"

_QUOTED_FIELD_REGEX = r'"[^"]*+(?:""[^"]*+)*+"'


def decode_text(content: Column, charset: str) -> Column:
    """Decode bytes, replacing malformed sequences with U+FFFD so that a corrupt file cannot fail the job."""
    codec = codecs.lookup(charset).name
    if codec == codecs.lookup(LATIN_1).name:
        return F.decode(content, LATIN_1)
    if codec == "utf-8":
        return make_valid_utf8(content.cast("string"))

    # Fall back to a UDF: Spark supports few other charsets and raises on malformed input in those.
    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        texts = [
            None if data is None else data.decode(codec, "replace")
            for data in batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return decode(content)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def line_count(lines: Column) -> Column:
    """Count the lines returned by ``split_lines``, ignoring trailing empty ones."""
    last_line = try_element_at(array_remove(lines, ""), lit(-1))
    return coalesce(
        size(lines) + 1 - array_position(reverse(lines), last_line).cast("int"), lit(0)
    )


def _well_formed_field_regex(separator: str) -> str:
    return rf'(?:{_QUOTED_FIELD_REGEX}|(?!")(?:(?!{re.escape(separator)}).)*+)'


def build_line_regex(separator: str) -> str:
    """Build a regex matching a line whose quoted fields are all closed."""
    field_regex = _well_formed_field_regex(separator)
    return rf"(?s)\A{field_regex}(?:{re.escape(separator)}{field_regex})*+\z"


def build_field_regex(separator: str) -> str:
    """Build a regex matching a separator and the following field, even if its quote is unclosed."""
    separator_regex = re.escape(separator)
    return rf"(?s)\G{separator_regex}({_well_formed_field_regex(separator)}(?={separator_regex}|\z)|.*+)"


def quotes_are_closed(line: Column, line_regex: Column) -> Column:
    """Check that every quoted field is properly closed, using a regex from ``build_line_regex``."""
    return ~line.contains('"') | regexp_like(line, line_regex)


def split_fields(
    line: Column, separator: Column, separator_regex: Column, field_regex: Column
) -> Column:
    """Split a line into unquoted fields. An unclosed field consumes the rest of the line verbatim."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_REGEX}\z"), unquoted).otherwise(
            field
        )

    raw_fields = regexp_extract_all(concat(separator, line), field_regex, 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, separator_regex)
    )


def quote_field(text: Column) -> Column:
    """Quote a field for export only if it contains a semicolon or a quote."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.contains(";") | text.contains(quote), quoted).otherwise(text)


def join_fields(*fields: Column) -> Column:
    """Join fields into a semicolon-delimited export line, writing nulls as empty fields."""
    empty = lit("")
    return concat_ws(";", *(coalesce(field, empty) for field in fields))


def unwritable_reason(line: Column) -> Column:
    """Return the reason the text cannot be written as a single ISO-8859-1 line, or null if it can."""
    is_ascii = length(line) == octet_length(line)
    is_encodable = is_ascii | line.rlike(r"\A[\x00-\xFF]*\z")
    return when(line.contains("\n") | line.contains("\r"), "line_break").when(
        ~is_encodable, "charset"
    )
