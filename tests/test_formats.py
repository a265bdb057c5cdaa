"""Test parsing and formatting of dates, amounts and delimited fields. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.delimited import line_count, split_lines
from tallyhouse.functions.formats import build_date_regex, format_amount
from tallyhouse.layouts import HOME_BANK


def evaluate(spark, texts, column_fn):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parse_amount_returns_exact_decimal_or_null(spark):
    valid_amounts = {
        "-1.234,5": "-1234.50",
        "1.000": "1000",
        "-0": "0",
        "007,05": "7.05",
        "9" * 16 + ",99": "9" * 16 + ".99",
        "1.000.000.000.000.000": "1e15",
    }
    invalid_amounts = [
        "47.11",
        "1,005",
        "12abc",
        "",
        " 1",
        "1\n",
        "+1",
        "1-",
        ",5",
        "1,",
        "1234.567",
        "1" * 17,
        "10" + ".000" * 5,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    assert evaluate(spark, expected, HOME_BANK.parse_amount) == expected


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    valid_dates = {
        "7.1.2024": date(2024, 1, 7),
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
    }
    nonexistent_dates = ["29.02.2023", "0.1.2024", "1.13.2024", "1.1.0000"]
    malformed_dates = ["1.1.24", "1.1.20245", "2024-01-01", "1.1.2024 ", "1x1x2024"]
    expected = valid_dates | dict.fromkeys(nonexistent_dates + malformed_dates)
    assert evaluate(spark, expected, HOME_BANK.parse_date) == expected


@pytest.mark.parametrize("pattern", ["dd.MM.yy", "yyyy-MM", "dd.dd.yyyy"])
def test_incomplete_date_patterns_are_rejected(pattern):
    with pytest.raises(ValueError, match="year, month and day"):
        build_date_regex(pattern)


def test_format_amount_uses_decimal_comma_without_thousands_separator(spark):
    expected = {"-1234.5": "-1234,50", "0": "0,00", "-0.05": "-0,05", None: None}
    assert (
        evaluate(
            spark, expected, lambda text: format_amount(text.cast("decimal(18,2)"))
        )
        == expected
    )


def test_line_count_ignores_only_trailing_empty_lines(spark):
    expected = {
        "": 0,
        "\r\n\n": 0,
        "a": 1,
        "a\r\n": 1,
        "\na\n\na\n\r\n": 4,
        "a\rb\x85c": 1,
        "a\n\r": 2,
        "a\n \n": 2,
    }
    assert (
        evaluate(spark, expected, lambda text: line_count(split_lines(text)))
        == expected
    )


def reference_parse_fields(text):
    """Parse a line into fields character by character. Return None if a quote is not closed properly."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "after quote"
        elif state != "quoted" and char == ";":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "after quote" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "after quote") else "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a;"\r', repeat=length)
    ]
    texts.append('"' + '""a;' * 20_000 + '";' + "b" * 50_000)
    actual = evaluate(
        spark,
        texts,
        lambda text: when(
            HOME_BANK.quotes_are_closed(text), HOME_BANK.split_fields(text)
        ),
    )
    assert actual == {text: reference_parse_fields(text) for text in texts}
