"""Parse history and download files into one row per booking line.

The input is a DataFrame of ``file_path`` and binary ``content``. Files are decoded and split by the
task that reads them, in a single scan. Files flagged ``in_ranges`` by the folder reader are split
across multiple tasks instead, which requires extra shuffles.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.functions.delimited import line_count, split_lines
from tallyhouse.functions.text import percent_decode
from tallyhouse.layouts import HOME_BANK, Banks, Layout
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.conversion import empty_as_null, type_bookings
from tallyhouse.operators.skew import broadcast_if_small, join_summary, with_row_number
from tallyhouse.schema import ACCOUNT_KEY, BOOKING_COLUMNS
from tallyhouse.scratch import materialized, staged
from tallyhouse.sources.catalog import KIND_DOWNLOAD, KIND_HISTORY, classify_files

FILE_KEY = ("file_path", "kind", *ACCOUNT_KEY, "downloaded_at")
INPUT_KINDS = (KIND_HISTORY, KIND_DOWNLOAD)

BLOCK_LINES = 5_000


def _with_line_bounds(
    files: DataFrame, top_lines_col: str, total_lines: Column, banks: Banks
) -> DataFrame:
    """Add the line numbers of each file's header and last body line, plus its header and preamble if present."""
    is_download = col("kind") == KIND_DOWNLOAD
    header_line_no = when(
        is_download, banks.setting(lambda layout: layout.preamble_lines + 1)
    ).otherwise(1)
    footer_lines = when(
        is_download, banks.setting(lambda layout: layout.footer_lines)
    ).otherwise(0)
    bounds_df = with_columns_once(
        files, header_at=header_line_no, body_end=total_lines - footer_lines
    )
    return bounds_df.selectExpr(
        "*",
        f"IF(body_end >= header_at, {top_lines_col}[header_at - 1], NULL) AS header_text",
        f"IF(body_end >= header_at, slice({top_lines_col}, 1, header_at - 1), NULL) AS preamble",
    )


def _split_files(files: DataFrame, banks: Banks) -> DataFrame:
    """Split each file into lines and return it as a single block, numbered 0."""
    lines = split_lines(banks.decode(col("content")))
    split_df = with_columns_once(
        files.select(*FILE_KEY, "layout_no", "content"), lines=lines
    ).drop("content")
    return _with_line_bounds(
        split_df, "lines", line_count(col("lines")), banks
    ).selectExpr(
        "*",
        "IF(header_text IS NULL, NULL, slice(lines, body_end + 1, size(lines))) AS footer",
        "0 AS block",
    )


def _with_header(blocks: DataFrame, banks: Banks) -> DataFrame:
    """Add the parsed ``header`` fields and a ``header_ok`` flag for whether they match the layout."""
    required_headers = banks.setting(lambda layout: list(layout.header_map))
    has_required = array_size(array_except(required_headers, "header")).eqNullSafe(0)
    has_unexpected = banks.setting(lambda layout: layout.exact_header) & (
        size("header") > size(required_headers)
    )
    with_header_df = with_columns_once(
        blocks, header=banks.split_fields(col("header_text"))
    )
    return with_header_df.withColumn("header_ok", has_required & ~has_unexpected)


def _read_blocks_from_ranges(
    spark: SparkSession, paths: Sequence[str], banks: Banks
) -> DataFrame:
    """Read files in parallel byte ranges and return blocks of lines with each file's line bounds."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    scan_df = spark.read.text(escaped_paths, lineSep="\n").select(
        percent_decode(col("_metadata.file_path")).alias("file_path"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").cast("binary"),
        banks.layout_no(
            substring_index(percent_decode(col("_metadata.file_name")), "_", 1)
        ).alias("layout_no"),
    )
    decoded_df = scan_df.select(
        "file_path",
        "place",
        regexp_replace(banks.decode(scan_df.value), r"\r\z", "").alias("text"),
    )
    with staged(decoded_df) as staged_df:
        numbered_df = materialized(
            with_row_number(staged_df, ["file_path"], ["place"], "line_no").drop(
                "place"
            )
        )

    def collect_ordered_lines(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("line_no", "text"))))[
            "text"
        ]

    line_no = col("line_no")
    max_header_line_no = max(layout.preamble_lines for layout in banks.layouts) + 1
    outlines_df = numbered_df.groupBy("file_path").agg(
        collect_ordered_lines(line_no <= max_header_line_no).alias("top_lines"),
        F.max(when(col("text") != "", line_no)).cast("int").alias("line_count"),
    )
    bounds_df = broadcast_if_small(
        _with_line_bounds(
            classify_files(outlines_df, banks), "top_lines", col("line_count"), banks
        )
    )
    tail_lines_df = join_summary(numbered_df, bounds_df, ["file_path"]).where(
        "header_text IS NOT NULL AND line_no >= body_end"
    )
    in_footer = expr("line_no BETWEEN body_end + 1 AND line_count")
    footers_df = tail_lines_df.groupBy("file_path").agg(
        collect_ordered_lines(in_footer).alias("footer")
    )

    block_no = expr(f"int((line_no - 1) DIV {BLOCK_LINES}) AS block")
    blocks_df = numbered_df.groupBy("file_path", block_no).agg(
        collect_ordered_lines(lit(True)).alias("lines")
    )
    return join_summary(
        join_summary(blocks_df, bounds_df, ["file_path"]),
        broadcast_if_small(footers_df),
        ["file_path"],
        "left",
    )


def _read_blocks(files: DataFrame, kinds: Sequence[str], banks: Banks) -> DataFrame:
    """Return each input file's ``lines`` and line bounds: one ``block`` per small file, multiple per large file."""
    inputs_df = classify_files(files, banks).where(col("kind").isin(*kinds))
    if "in_ranges" not in files.columns:
        return _split_files(inputs_df, banks)
    small_files_df = _split_files(inputs_df.where(~col("in_ranges")), banks)
    large_paths = [
        path for (path,) in inputs_df.where("in_ranges").select("file_path").collect()
    ]
    if not large_paths:
        return small_files_df
    return small_files_df.union(
        _read_blocks_from_ranges(files.sparkSession, large_paths, banks).select(
            *small_files_df.columns
        )
    )


def _parse_body_lines(
    blocks: DataFrame, banks: Banks, with_outlines: bool = False
) -> DataFrame:
    """Split each body line into fields and map them to the booking columns.

    Line 1 is never in the body, so its row can hold the file's ``outline``.
    """
    headers = banks.setting(Layout.booking_headers)
    field_indices = transform(
        headers, lambda name: array_position("header", name).cast("int") - 1
    )
    is_outline = lit(with_outlines) & (col("line_no") == 1)
    lines_df = (
        _with_header(blocks, banks)
        .withColumns({"places": field_indices, "width": size("header")})
        .selectExpr("*", "posexplode_outer(lines) AS (offset, line_text)")
        .selectExpr("*", f"block * {BLOCK_LINES} + offset + 1 AS line_no")
        .where(
            is_outline
            | expr("line_no > header_at AND line_no <= body_end AND line_text != ''")
        )
    )
    line = col("line_text")
    is_well_formed = expr("size(fields) = width") & banks.quotes_are_closed(line)
    parsed_df = with_columns_once(lines_df, fields=banks.split_fields(line)).select(
        *FILE_KEY,
        "layout_no",
        "line_no",
        line,
        *(
            expr(f"get(fields, places[{i}]) AS {name}")
            for i, name in enumerate(BOOKING_COLUMNS)
        ),
        when(~col("header_ok"), "header")
        .when(~is_well_formed, "fields")
        .alias("reject_reason"),
        when(is_outline, struct("preamble", "footer", "header", "header_ok")).alias(
            "outline"
        ),
    )
    return parsed_df if with_outlines else parsed_df.drop("outline")


def read_lines(
    files: DataFrame, kinds: Sequence[str] = INPUT_KINDS, banks: Banks = HOME_BANK
) -> DataFrame:
    """Return one row per non-empty body line: its source location, ``line_text`` and the 18 columns as strings.

    Fields are mapped by header name, and empty fields become null. ``reject_reason`` is ``header`` if the
    file's header does not match the layout, ``fields`` if the line is malformed, and null otherwise.
    """
    return empty_as_null(_parse_body_lines(_read_blocks(files, kinds, banks), banks))


def read_ledger_csv(files: DataFrame, banks: Banks = HOME_BANK) -> DataFrame:
    """Apply ``read_lines`` to history files, which have a header on line 1 and no preamble or footer."""
    return read_lines(files, [KIND_HISTORY], banks)


def read_statements(files: DataFrame, banks: Banks = HOME_BANK) -> DataFrame:
    """Apply ``read_lines`` to downloads, skipping each file's preamble and footer."""
    return read_lines(files, [KIND_DOWNLOAD], banks)


def read_bookings(
    files: DataFrame, kinds: Sequence[str] = INPUT_KINDS, banks: Banks = HOME_BANK
) -> DataFrame:
    """Parse every booking line into typed columns. Invalid lines have a ``reject_reason``."""
    return type_bookings(
        _parse_body_lines(_read_blocks(files, kinds, banks), banks),
        banks,
        original=col("line_text"),
    )


def parse_files(
    files: DataFrame, kinds: Sequence[str] = INPUT_KINDS, banks: Banks = HOME_BANK
) -> DataFrame:
    """Return the ``read_bookings`` rows plus one outline row per file, in a single pass.

    Materialize the result, then split it with ``select_booking_lines`` and ``select_file_outlines``.
    """
    lines_df = _parse_body_lines(
        _read_blocks(files, kinds, banks), banks, with_outlines=True
    )
    return type_bookings(lines_df, banks, original=col("line_text"))


def select_booking_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the ``read_bookings`` rows from the output of ``parse_files``."""
    return parsed_df.where(isnull("outline")).drop("outline")


def select_file_outlines(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed file, with its ``preamble`` and ``footer`` lines, ``header`` and ``header_ok``.

    Sections are extracted by position, regardless of content, and are null if the file is too short to
    contain them all.
    """
    return parsed_df.where(isnotnull("outline")).select(*FILE_KEY, "outline.*")
