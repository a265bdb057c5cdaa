"""Evaluate keyword rules against the ledger and measure the impact of rule changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    get,
    inline,
    isnotnull,
    row_number,
    size,
    try_divide,
    when,
)

from tallyhouse.functions.bookings import (
    amount,
    direction,
    match_text,
    money_sum,
    null_to_zero,
    year_month,
)
from tallyhouse.functions.text import fold_spelling
from tallyhouse.operators.categories import categorize, filter_uncategorized
from tallyhouse.operators.matching import explode_rule_keywords, with_keyword_hits
from tallyhouse.schema import ACCOUNT_KEY, EXPENSE, INCOME, NO_CATEGORY


def build_rule_file_report(parsed_files: DataFrame, bookings: DataFrame) -> DataFrame:
    """Report each rule file's status and size, and the number of accounts and bookings it applies to."""
    usage = bookings.groupBy("sub_account").agg(
        count_distinct("branch", "account_no").alias("accounts"),
        count("*").alias("bookings"),
    )
    return parsed_files.join(usage, "sub_account", "left").select(
        "file_name",
        "status",
        "sub_account",
        array_size("rules").alias("category_count"),
        array_size(flatten("rules.keywords")).alias("keyword_count"),
        *(
            when(isnotnull("sub_account"), null_to_zero(name)).alias(name)
            for name in ("accounts", "bookings")
        ),
    )


def compute_rule_change_impact(
    bookings: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Count and sum the bookings that ``new_rules`` would recategorize, by old and new category."""
    with_old_category = categorize(bookings, old_rules).withColumnRenamed(
        "category", "old_category"
    )
    with_both_categories = categorize(with_old_category, new_rules).withColumnRenamed(
        "category", "new_category"
    )
    return (
        with_both_categories.where(col("old_category") != col("new_category"))
        .groupBy("sub_account", "old_category", "new_category")
        .agg(
            count("*").alias("bookings"),
            count_distinct("branch", "account_no").alias("accounts"),
            money_sum(amount()).alias("amount"),
            F.min("booking_date").alias("first_day"),
            F.max("booking_date").alias("last_day"),
        )
    )


def count_keyword_hits(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matching bookings per keyword.

    ``matched`` counts all matches, ``won`` those where the keyword's rule took precedence, and
    ``sole`` those where it was the only matching keyword.
    """
    keyword_key = ["sub_account", "priority", "keyword"]
    hits = with_keyword_hits(bookings, rules, match_text()).select(
        "sub_account",
        "booking_date",
        get("hits", 0)["priority"].alias("winner"),
        size("hits").alias("hit_count"),
        inline("hits"),
    )
    counts = hits.groupBy(keyword_key).agg(
        count("*").alias("matched"),
        count_if(col("priority") == col("winner")).alias("won"),
        count_if(col("hit_count") == 1).alias("sole"),
        F.max("booking_date").alias("last_hit"),
    )
    rule_keywords = explode_rule_keywords(rules).select(*keyword_key, "category")
    return rule_keywords.join(counts, keyword_key, "left").fillna(
        0, ["matched", "won", "sole"]
    )


def find_keyword_conflicts(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find keywords that never take effect because they contain a keyword from a higher-priority rule.

    Rules are matched against their own keywords to avoid generating all keyword pairs.
    """
    higher_priority_hits = F.filter(
        "hits", lambda hit: hit["priority"] < col("priority")
    )
    is_duplicate = array_contains(col("blockers.keyword"), col("keyword"))
    return (
        with_keyword_hits(count_keyword_hits(bookings, rules), rules, col("keyword"))
        .withColumn("blockers", higher_priority_hits)
        .where(size("blockers") > 0)
        .select(
            "sub_account",
            "priority",
            "keyword",
            "category",
            *(
                get("blockers", 0)[name].alias(f"blocker_{name}")
                for name in ("priority", "category", "keyword")
            ),
            when(is_duplicate, "repeated").otherwise("shadowed").alias("conflict_kind"),
            col("matched").alias("bookings"),
        )
    )


def find_ambiguous_bookings(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find bookings that match multiple categories. ``rivals`` lists the unassigned ones in rule order."""
    matched_categories = array_distinct("hits.category")
    assigned_category = get("hits", 0)["category"]
    return (
        with_keyword_hits(bookings, rules, match_text())
        .where(size(matched_categories) > 1)
        .select(
            "booking_id",
            *ACCOUNT_KEY,
            assigned_category.alias("category"),
            array_remove(matched_categories, assigned_category).alias("rivals"),
        )
    )


def compute_rule_coverage_by_month(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the uncategorized share of bookings, by count and by amount, per rule set and month."""
    is_uncategorized = col("category") == NO_CATEGORY
    volume = F.abs(amount())
    totals = (
        categorize(bookings, rules)
        .groupBy("sub_account", year_month().alias("year_month"))
        .agg(
            count("*").alias("bookings"),
            count_if(is_uncategorized).alias("uncategorized"),
            money_sum(volume).alias("volume"),
            money_sum(when(is_uncategorized, volume)).alias("uncategorized_volume"),
        )
    )
    return totals.withColumns(
        {
            "booking_share": col("uncategorized") / col("bookings"),
            "volume_share": try_divide(
                col("uncategorized_volume").cast("double"), "volume"
            ),
        }
    )


def get_top_uncategorized_counterparties(
    bookings: DataFrame, rules: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each account's top counterparties by uncategorized volume, as candidates for new keywords.

    Spark applies the ``top_n`` limit within each task before shuffling by account.
    """
    totals = (
        filter_uncategorized(bookings.where(isnotnull("counterparty")), rules)
        .groupBy(*ACCOUNT_KEY, "counterparty")
        .agg(
            count("*").alias("bookings"),
            money_sum(F.abs(amount())).alias("volume"),
            F.max("booking_date").alias("last_day"),
        )
    )
    rank_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        desc("volume"), desc("bookings"), "counterparty"
    )
    ranked = totals.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    return ranked.select(
        *ACCOUNT_KEY, "place", "counterparty", "bookings", "volume", "last_day"
    )


def find_direction_mismatches(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find bookings whose direction contradicts their rule's income flag (refunds or false positives)."""
    top_hit = get("hits", 0)
    expected_direction = when(top_hit["is_income"], INCOME).when(
        ~top_hit["is_income"], EXPENSE
    )
    return (
        with_keyword_hits(bookings, rules, match_text())
        .where(direction() != expected_direction)
        .select(
            "booking_id",
            *ACCOUNT_KEY,
            top_hit["category"].alias("category"),
            top_hit["keyword"].alias("keyword"),
            direction().alias("direction"),
            expected_direction.alias("rule_direction"),
            amount().alias("amount"),
        )
    )


def find_keyword_near_misses(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find unmatched bookings that match a keyword after normalizing case, umlauts and spacing."""
    unmatched = (
        with_keyword_hits(bookings, rules, match_text())
        .where(size("hits") == 0)
        .drop("hits")
    )
    top_hit = get("hits", 0)
    return (
        with_keyword_hits(unmatched, rules, match_text(), fold_spelling)
        .where(size("hits") > 0)
        .select(
            "booking_id",
            *ACCOUNT_KEY,
            top_hit["category"].alias("suggested_category"),
            top_hit["keyword"].alias("keyword"),
        )
    )
