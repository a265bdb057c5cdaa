"""Test rule files and keyword matching. The malformed files are synthetic."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions.bookings import match_text
from tallyhouse.functions.text import fold_spelling
from tallyhouse.operators import skew
from tallyhouse.operators.categories import (
    categorize,
    label_bookings,
    resolve_rules,
    with_match_text,
)
from tallyhouse.operators.matching import with_keyword_hits
from tallyhouse.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_booking,
    ledger,
    get_physical_plan,
    rules,
    table,
    values,
)


@pytest.fixture(params=["automaton", "join"])
def either_matcher(request, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(skew, "MAX_FETCHED_BYTES", -1)


@pytest.mark.usefixtures("either_matcher")
def test_categorize_uses_first_rule_with_literal_keyword_match(spark):
    keywords = {
        "none": [],
        "null": [None],
        "home": ["Miete", "a.b", "5%"],
        "gift": ["Spende"],
        "span": ["nan | x"],
    }
    expected = {
        "Spende und Miete": "home",
        "Spende": "gift",
        "spende": "no cat.",
        "axb 50": "no cat.",
        "x": "span",
    }
    bookings_df = ledger(
        spark,
        *(make_booking(purpose=text) for text in expected),
        make_booking(purpose="Miete", sub_account="01"),
    )
    categorized_df = categorize(bookings_df, rules(spark, keywords))
    assert values(categorized_df, "purpose", "category") == sorted(
        [*expected.items(), ("Miete", "no cat.")]
    )


@pytest.mark.usefixtures("either_matcher")
def test_empty_keyword_matches_all_bookings_unmatched_by_earlier_rules(spark):
    bookings_df = ledger(
        spark, make_booking(purpose="Miete"), make_booking(purpose="Lohn")
    )
    categorized_df = categorize(
        bookings_df, rules(spark, {"home": ["Miete"], "rest": [""], "wage": ["Lohn"]})
    )
    assert values(categorized_df, "purpose", "category") == [
        ("Lohn", "rest"),
        ("Miete", "home"),
    ]


def test_null_token_can_be_disabled(spark):
    bookings_df = with_match_text(
        ledger(spark, make_booking(purpose="x")), null_token=""
    )
    categorized_df = categorize(
        bookings_df, rules(spark, {"missing": ["nan"]}), default="open"
    )
    assert values(categorized_df, "match_text", "category") == [(" |  | x", "open")]


def test_direction_depends_on_debit_column_not_sign(spark):
    bookings_df = ledger(
        spark,
        make_booking(debit="0.00"),
        make_booking(debit="5", credit="7"),
        make_booking(credit="-1"),
        make_booking(),
    )
    assert values(
        label_bookings(bookings_df, rules(spark, {})),
        "booking_id",
        "direction",
        "amount",
        "year_month",
    ) == [
        (1, "Ausgabe", Decimal(0), "2024/01"),
        (2, "Ausgabe", Decimal(5), "2024/01"),
        (3, "Einnahme", Decimal(-1), "2024/01"),
        (4, "Einnahme", None, "2024/01"),
    ]


def test_account_rules_override_defaults_even_without_keywords(spark):
    accounts_df = ledger(
        spark,
        *(make_booking(sub_account=sub_account) for sub_account in ("00", "01", "02")),
    )
    default_rules_df = rules(spark, {"a": ["x"], "b": ["y"]}, "00").union(
        rules(spark, {"c": ["z"]}, "01")
    )
    resolved_df = resolve_rules(
        accounts_df, rules(spark, {"mine": []}), default_rules_df
    )
    assert values(resolved_df, "sub_account", "category", "origin") == [
        ("00", "mine", "own"),
        ("01", "c", "default"),
    ]


def test_join_fallback_matches_oversized_keyword_in_full(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FETCHED_BYTES", 600)
    keyword = "x" * 600
    categorized_df = categorize(
        ledger(spark, make_booking(purpose=keyword), make_booking(purpose=keyword[1:])),
        rules(spark, {"long": [keyword]}),
    )
    assert "Python" not in get_physical_plan(categorized_df)
    assert values(categorized_df, "booking_id", "category") == [
        (1, "long"),
        (2, "no cat."),
    ]


def test_long_keyword_and_large_keyword_list_do_not_cause_shuffle(spark):
    rules_df = rules(
        spark, {"long": ["x" * 10_000], "many": [f"<{i}>" for i in range(200_000)]}
    )
    categorized_df = categorize(
        ledger(
            spark, make_booking(purpose="x" * 10_001), make_booking(purpose="<199999>")
        ),
        rules_df,
    )
    assert "Exchange" not in get_physical_plan(categorized_df)
    assert [row.category for row in categorized_df.collect()] == ["long", "many"]


def test_automaton_and_join_matchers_return_same_hits(spark, data_dir, monkeypatch):
    def collect_hits():
        bookings_df, rules_df = (
            read_table(spark, data_dir, name)
            for name in ("ledger_bookings", "category_rules")
        )
        return to_multiset(
            with_keyword_hits(
                bookings_df, rules_df, match_text(), fold_spelling
            ).collect()
        )

    automaton_hits = collect_hits()
    monkeypatch.setattr(skew, "MAX_FETCHED_BYTES", 100)
    assert collect_hits() == automaton_hits


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("abä€🎁\x00", max_size=3), max_size=4), min_size=1, max_size=5
    ),
    st.lists(st.text("abä€🎁\x00", max_size=12), min_size=10, max_size=40),
)
def test_keyword_hits_match_reference_substring_search(spark, keyword_lists, texts):
    rules_df = rules(
        spark,
        {str(priority): keywords for priority, keywords in enumerate(keyword_lists)},
    )
    bookings_df = ledger(spark, *(make_booking(purpose=text) for text in texts))
    for row in with_keyword_hits(bookings_df, rules_df, col("purpose")).collect():
        candidates = (
            (priority, keyword)
            for priority, keywords in enumerate(keyword_lists)
            for keyword in dict.fromkeys(keywords)
        )
        assert [(hit.priority, hit.keyword) for hit in row.hits] == [
            hit for hit in candidates if hit[1] in row.purpose
        ]
