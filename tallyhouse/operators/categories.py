"""Label bookings with direction, month, amount and category.

Rules are a table of ``sub_account``, ``priority``, ``category``, ``is_income`` and ``keywords``. They
apply to every account with that sub-account. ``is_income`` is informational and does not affect matching.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.bookings import (
    NULL_TOKEN,
    amount,
    direction,
    match_text,
    year_month,
)
from tallyhouse.operators.matching import with_winning_category
from tallyhouse.schema import NO_CATEGORY


def with_direction(bookings: DataFrame) -> DataFrame:
    """Add ``direction``: expense if there is a debit, else income."""
    return bookings.withColumn("direction", direction())


def with_match_text(bookings: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Add ``match_text``: type, counterparty and purpose concatenated, with ``null_token`` for missing values."""
    return bookings.withColumn("match_text", match_text(null_token))


def with_year_month(bookings: DataFrame) -> DataFrame:
    """Add ``year_month``, the month label of the booking date."""
    return bookings.withColumn("year_month", year_month())


def with_amount(bookings: DataFrame) -> DataFrame:
    """Add the signed ``amount``: the debit if there is one, else the credit."""
    return bookings.withColumn("amount", amount())


def categorize(
    bookings: DataFrame, rules: DataFrame, default: str = NO_CATEGORY
) -> DataFrame:
    """Add ``category`` from the first rule with a keyword in the match text, falling back to ``default``.

    Uses the ``match_text`` column if present. Returns exactly one row per booking.
    """
    text = col("match_text") if "match_text" in bookings.columns else match_text()
    category = coalesce("winner", lit(default))
    return (
        with_winning_category(bookings, rules, text)
        .withColumn("category", category)
        .drop("winner")
    )


def label_bookings(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add all five derived columns. Labels are never persisted, so rule changes apply retroactively."""
    categorized = categorize(with_match_text(bookings), rules)
    return (
        categorized.transform(with_direction)
        .transform(with_year_month)
        .transform(with_amount)
    )


def filter_uncategorized(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the bookings that remain uncategorized after applying the rules."""
    return (
        categorize(bookings, rules)
        .where(col("category") == NO_CATEGORY)
        .drop("category")
    )


def replace_rules(
    rules: DataFrame, replacements: DataFrame, sub_accounts: DataFrame
) -> DataFrame:
    """Overwrite all rules for ``sub_accounts`` with ``replacements``, without merging the rule sets."""
    return rules.join(
        sub_accounts.select("sub_account"), "sub_account", "left_anti"
    ).unionByName(replacements)


def with_default_rules(rules: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return each sub-account's custom rules, or its defaults if it has none; ``origin`` records the source."""
    custom_rules = rules.withColumn("origin", lit("own"))
    return replace_rules(
        defaults.withColumn("origin", lit("default")), custom_rules, custom_rules
    )


def resolve_rules(
    accounts: DataFrame, rules: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Apply ``with_default_rules`` and keep only the sub-accounts present in ``accounts``."""
    return with_default_rules(rules, defaults).join(
        accounts.select("sub_account").distinct(), "sub_account"
    )
