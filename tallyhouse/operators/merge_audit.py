"""Audit a merge for retained rows, dropped rows and deduplication errors.

``ledger`` is the stored history with a ``booking_id``. ``downloads`` contains valid parsed rows with
``downloaded_at`` and ``line_no``; a redelivered download is counted only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.bookings import amount, money_sum, movement, null_to_zero
from tallyhouse.functions.text import normalize_alphanumeric
from tallyhouse.operators.categories import label_bookings
from tallyhouse.operators.merge import (
    append_bookings,
    get_arrival_order_columns,
    dedupe_bookings,
    get_distinct_booking_keys,
    validate_booking_schema,
)
from tallyhouse.operators.skew import group_by_wide_key, join_summary
from tallyhouse.schema import (
    ACCOUNT_KEY,
    ACCOUNT_BOOKING_KEY,
    CELL_KEY,
    DOWNLOAD_KEY,
    DOWNLOAD_LINE_KEY,
    BOOKING_KEY,
    MONEY_SUM_TYPE,
    NON_KEY_COLUMNS,
)


def trace_merge_rows(ledger: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count merge input rows per account by outcome: redelivered, rejected, duplicate or retained.

    ``delivered`` is the unfiltered output of ``type_bookings``, including rejected and redelivered rows.
    """
    validate_booking_schema(history=ledger, new=delivered)
    is_valid = col("is_valid")
    delivery_counts = delivered.groupBy(
        *DOWNLOAD_LINE_KEY, *BOOKING_KEY, isnull("reject_reason").alias("is_valid")
    ).count()
    combined = ledger.selectExpr(
        *ACCOUNT_BOOKING_KEY, "true AS is_valid", "0 AS deliveries"
    ).union(delivery_counts.select(*ACCOUNT_BOOKING_KEY, is_valid, "count"))
    is_new = col("deliveries") > 0
    count_exprs = {
        "history_rows": count_if(~is_new),
        "delivered_rows": F.sum("deliveries"),
        "distinct_rows": count_if(is_new),
        "new_rows": count_if(is_new & is_valid),
        "combined_rows": count_if(is_valid),
        "merged_rows": F.max(is_valid.cast("int")),
    }
    key_counts = combined.groupBy(*ACCOUNT_BOOKING_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    account_counts = key_counts.groupBy(*ACCOUNT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    return account_counts.select(
        *ACCOUNT_KEY,
        "history_rows",
        "delivered_rows",
        (col("delivered_rows") - col("distinct_rows")).alias("redelivered_rows"),
        (col("distinct_rows") - col("new_rows")).alias("rejected_rows"),
        "new_rows",
        "combined_rows",
        (col("combined_rows") - col("merged_rows")).alias("duplicate_rows"),
        "merged_rows",
        (col("combined_rows") == col("history_rows") + col("new_rows")).alias("ok"),
    )


def compute_download_overlap(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count each download's added rows, and its duplicates by where they first occurred.

    ``backfilled`` counts added rows dated before the account's latest ledger booking.
    """
    combined = append_bookings(ledger, downloads)
    # Ledger rows have no download timestamp, and nulls sort first.
    arrival_order = struct(
        when(col("is_new"), col("downloaded_at")).alias("downloaded_at"), "line_no"
    )
    first_occurrences = group_by_wide_key(combined, ACCOUNT_BOOKING_KEY).agg(
        F.min(arrival_order).alias("first_copy")
    )
    new_keys = first_occurrences.where(isnotnull("first_copy.downloaded_at"))
    origin = (
        when(isnull("first_copy"), "in_ledger")
        .when(
            col("first_copy.downloaded_at") < col("downloaded_at"),
            "in_earlier_download",
        )
        .when(col("first_copy.line_no") < col("line_no"), "repeated_within")
        .otherwise("added")
    )
    lines = join_summary(downloads, new_keys, ACCOUNT_BOOKING_KEY, "left")
    classified = lines.select(
        *DOWNLOAD_LINE_KEY, "booking_date", origin.alias("origin")
    ).distinct()

    ledger_end_dates = ledger.groupBy(*ACCOUNT_KEY).agg(
        F.max("booking_date").alias("ledger_end")
    )
    origins = ("in_ledger", "in_earlier_download", "repeated_within", "added")
    is_backfill = (col("origin") == "added") & (col("booking_date") < col("ledger_end"))
    return (
        join_summary(classified, ledger_end_dates, ACCOUNT_KEY, "left")
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            count("*").alias("valid_rows"),
            *(count_if(col("origin") == name).alias(name) for name in origins),
            count_if(is_backfill).alias("backfilled"),
        )
    )


def find_collapsed_duplicates(downloads: DataFrame) -> DataFrame:
    """Find bookings repeated within a single download and the amount lost by deduplicating them."""
    lines = downloads.select(
        *ACCOUNT_BOOKING_KEY, "downloaded_at", "line_no", "customer_ref"
    ).distinct()
    duplicates = (
        lines.groupBy(*ACCOUNT_BOOKING_KEY, "downloaded_at")
        .agg(
            count("*").alias("copies"),
            count_distinct("customer_ref").alias("distinct_refs"),
        )
        .where(col("copies") > 1)
    )
    duplicate_stats = struct("copies", "downloaded_at", "distinct_refs")
    return (
        duplicates.groupBy(*ACCOUNT_BOOKING_KEY)
        .agg(
            min_by(duplicate_stats, struct(-col("copies"), "downloaded_at")).alias(
                "fullest"
            )
        )
        .select(*ACCOUNT_BOOKING_KEY, "fullest.*")
        .withColumn(
            "lost_amount", ((col("copies") - 1) * movement()).cast(MONEY_SUM_TYPE)
        )
    )


def find_field_conflicts(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return one row for each non-key column in which a dropped download row differs from the retained row."""
    combined = append_bookings(ledger, downloads)
    non_key_values = struct(*NON_KEY_COLUMNS)
    conflicts = (
        group_by_wide_key(combined, ACCOUNT_BOOKING_KEY)
        .agg(
            min_by(non_key_values, struct(*get_arrival_order_columns(combined))).alias(
                "kept"
            ),
            (F.min(non_key_values) != F.max(non_key_values)).alias("copies_differ"),
        )
        .where("copies_differ")
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col("kept")[name].alias("kept_value"),
            col(name).alias("dropped_value"),
        )
        for name in NON_KEY_COLUMNS
    )
    return (
        join_summary(downloads, conflicts, ACCOUNT_BOOKING_KEY)
        .select(*DOWNLOAD_LINE_KEY, inline(array(*comparisons)))
        .where(~equal_null("kept_value", "dropped_value"))
        .distinct()
    )


def find_reworded_duplicates(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Find retained download rows that match an earlier booking except for case, spacing or punctuation."""
    combined = append_bookings(ledger, downloads).drop(*NON_KEY_COLUMNS)
    deduped = dedupe_bookings(combined).withColumns(
        {
            "folded_name": normalize_alphanumeric("counterparty"),
            "folded_purpose": normalize_alphanumeric("purpose"),
        }
    )
    normalized_key = (
        *ACCOUNT_KEY,
        "booking_date",
        "debit",
        "credit",
        "folded_name",
        "folded_purpose",
    )
    arrival_order = struct(*get_arrival_order_columns(combined))
    duplicate_groups = (
        group_by_wide_key(deduped, normalized_key)
        .agg(
            F.min(struct(arrival_order.alias("arrival"), "purpose")).alias("original"),
            count("*").alias("wordings"),
        )
        .where(col("wordings") > 1)
    )
    return (
        join_summary(deduped.where("is_new"), duplicate_groups, normalized_key)
        .where(arrival_order != col("original.arrival"))
        .select(
            *DOWNLOAD_LINE_KEY,
            "booking_date",
            amount().alias("amount"),
            "purpose",
            col("original.purpose").alias("first_purpose"),
            col("original.arrival.booking_id").alias("first_booking_id"),
        )
    )


def find_bookings_missing_from_downloads(
    ledger: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Find ledger rows missing from every download even though at least one covers their booking date.

    A download covers the dates strictly between its first and last booking, since the boundary dates
    may be incomplete. Coverage is computed as a running sum over the start and stop dates of each range.
    """
    date_ranges = downloads.groupBy(*DOWNLOAD_KEY).agg(
        date_add(F.min("booking_date"), 1).alias("start"),
        F.max("booking_date").alias("stop"),
    )
    deltas = explode(create_map("start", lit(1), "stop", lit(-1))).alias(
        "booking_date", "step"
    )
    boundaries = date_ranges.where(col("start") < col("stop")).select(
        *ACCOUNT_KEY, deltas
    )
    grouped_by_day = boundaries.union(
        ledger.select(*ACCOUNT_KEY, "booking_date", lit(0))
    ).groupBy(*ACCOUNT_KEY, "booking_date")
    coverage_count = F.sum("step").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("booking_date")
    )
    covered_days = (
        grouped_by_day.agg(F.sum("step").alias("step"))
        .select(
            *ACCOUNT_KEY, "booking_date", coverage_count.alias("covering_downloads")
        )
        .where(col("covering_downloads") > 0)
    )
    covered_bookings = join_summary(
        ledger, covered_days, (*ACCOUNT_KEY, "booking_date")
    )
    return join_summary(
        covered_bookings,
        get_distinct_booking_keys(downloads),
        ACCOUNT_BOOKING_KEY,
        "left_anti",
    ).select(
        "booking_id",
        *ACCOUNT_KEY,
        "booking_date",
        amount().alias("amount"),
        "covering_downloads",
    )


def find_restated_months(
    ledger: DataFrame, downloads: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find closed-month totals a merge would change. A month is closed once the ledger has a later month."""
    is_added = col("is_added")
    grouped_by_key = append_bookings(ledger, downloads).groupBy(*ACCOUNT_BOOKING_KEY)
    added_keys = grouped_by_key.agg(bool_and("is_new").alias("is_added")).where(
        is_added
    )
    existing_keys = ledger.select(*ACCOUNT_BOOKING_KEY, lit(False).alias("is_added"))
    monthly_totals = (
        label_bookings(existing_keys.union(added_keys), rules)
        .groupBy(*CELL_KEY)
        .agg(
            count_if(is_added).alias("added_bookings"),
            money_sum(when(is_added, col("amount"))).alias("added_amount"),
            when(~bool_and(is_added), money_sum(when(~is_added, col("amount")))).alias(
                "amount_before"
            ),
        )
    )
    open_month = F.max(when(isnotnull("amount_before"), col("year_month"))).over(
        Window.partitionBy(*ACCOUNT_KEY)
    )
    return (
        monthly_totals.withColumn("is_closed", col("year_month") < open_month)
        .where(col("is_closed") & (col("added_bookings") > 0))
        .drop("is_closed")
        .withColumn(
            "amount_after",
            (null_to_zero("amount_before") + col("added_amount")).cast(MONEY_SUM_TYPE),
        )
    )
