"""Detect payment patterns: recurring payments, price changes, internal transfers and refunds.

Each job pre-aggregates bookings to one row per group and day, so window and join sizes are bounded
by the number of days rather than the number of bookings in a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.bookings import amount, direction, money_sum
from tallyhouse.operators.skew import join_summary
from tallyhouse.schema import ACCOUNT_KEY

# Cadence name -> (period in months, minimum gap in days, maximum gap in days).
CADENCES = {"monthly": (1, 26, 35), "quarterly": (3, 85, 97), "yearly": (12, 358, 372)}


def detect_recurring_payments(bookings: DataFrame) -> DataFrame:
    """Detect payments to or from one IBAN on three or more days, where at least 75% of gaps match one cadence."""
    counterparty_key = (*ACCOUNT_KEY, "direction", "iban")
    daily_totals = (
        bookings.where(amount().isNotNull() & isnotnull("iban"))
        .withColumn("direction", direction())
        .groupBy(*counterparty_key, "booking_date")
        .agg(F.sum(amount()).alias("amount"))
    )
    previous_date = lag("booking_date").over(
        Window.partitionBy(*counterparty_key).orderBy("booking_date")
    )
    cadence_matches = (
        when(
            count_if(col("gap").between(min_gap, max_gap)) * 4 >= count("gap") * 3,
            struct(lit(name).alias("name"), lit(months).alias("months")),
        )
        for name, (months, min_gap, max_gap) in CADENCES.items()
    )
    return (
        daily_totals.withColumn("gap", datediff("booking_date", previous_date))
        .groupBy(*counterparty_key)
        .agg(
            coalesce(*cadence_matches).alias("cadence"),
            count("*").alias("payment_days"),
            F.min("booking_date").alias("first_day"),
            F.max("booking_date").alias("last_day"),
            money_sum("amount").alias("total_amount"),
            max_by("amount", "booking_date").alias("last_amount"),
        )
        .where(isnotnull("cadence") & (col("payment_days") >= 3))
        .withColumns(
            {
                "cadence": col("cadence.name"),
                "next_due": add_months("last_day", "cadence.months"),
            }
        )
    )


def detect_direct_debit_price_changes(bookings: DataFrame) -> DataFrame:
    """Detect price changes per mandate where the old and new prices were each charged twice in a row."""
    mandate_key = (*ACCOUNT_KEY, "creditor_id", "mandate_ref")
    charges = (
        bookings.where(
            (col("debit") < 0) & isnotnull("creditor_id") & isnotnull("mandate_ref")
        )
        .groupBy(*mandate_key, "booking_date")
        .agg(
            F.min("booking_id").alias("booking_id"),
            (-min_by("debit", "booking_id")).alias("new_price"),
        )
    )
    mandate_window = Window.partitionBy(*mandate_key).orderBy("booking_date")
    old_price = col("old_price")
    new_price = col("new_price")
    adjacent_prices = {
        "older_price": lag(new_price, 2).over(mandate_window),
        "old_price": lag(new_price).over(mandate_window),
        "next_price": lead(new_price).over(mandate_window),
    }
    return (
        charges.withColumns(adjacent_prices)
        .where(
            (col("older_price") == old_price)
            & (old_price != new_price)
            & (new_price == col("next_price"))
        )
        .select("booking_id", *mandate_key, "booking_date", old_price, new_price)
        .withColumn(
            "relative_change", (new_price - old_price).cast("double") / old_price
        )
    )


def match_internal_transfers(bookings: DataFrame, max_lag_days: int = 5) -> DataFrame:
    """Pair equal-amount debits and credits on different sub-accounts that are mutual best matches.

    Matches are ranked by lag in days, then by booking ID. Among a customer's bookings with the same
    amount, date and direction, only two can be a best match: the lowest ID, and the lowest ID on
    another sub-account. Joining only those prevents a join explosion on identical payments.
    """
    transfer_key = ["branch", "account_no", "amount"]
    is_sent = isnotnull("debit")
    min_booking_ids = (
        bookings.where(when(is_sent, col("debit") < 0).otherwise(col("credit") > 0))
        .withColumns({"is_sent": is_sent, "amount": F.abs(amount())})
        .groupBy(*transfer_key, "booking_date", "is_sent", "sub_account")
        .agg(F.min("booking_id").alias("booking_id"))
    )
    rank_window = Window.partitionBy(*transfer_key, "booking_date", "is_sent").orderBy(
        "booking_id"
    )
    candidates = min_booking_ids.withColumn(
        "rank", row_number().over(rank_window)
    ).where(col("rank") <= 2)

    sent = candidates.where("is_sent").select(
        *transfer_key,
        col("booking_id").alias("sent_id"),
        col("sub_account").alias("from_sub_account"),
        col("booking_date").alias("sent_date"),
        posexplode(
            sequence("booking_date", date_add("booking_date", max_lag_days))
        ).alias("lag_days", "day"),
    )
    received = candidates.where(~col("is_sent")).select(
        *transfer_key,
        col("booking_id").alias("received_id"),
        col("sub_account").alias("to_sub_account"),
        col("booking_date").alias("day"),
    )
    candidate_pairs = sent.join(received, [*transfer_key, "day"]).where(
        col("from_sub_account") != col("to_sub_account")
    )
    match_ranks = {
        "sender_choice": row_number().over(
            Window.partitionBy("sent_id").orderBy("lag_days", "received_id")
        ),
        "receiver_choice": row_number().over(
            Window.partitionBy("received_id").orderBy("lag_days", "sent_id")
        ),
    }
    mutual_matches = candidate_pairs.withColumns(match_ranks).where(
        (col("sender_choice") == 1) & (col("receiver_choice") == 1)
    )
    return mutual_matches.select(
        "sent_id",
        "received_id",
        "branch",
        "account_no",
        "from_sub_account",
        "to_sub_account",
        "sent_date",
        "lag_days",
        "amount",
    )


def match_refunds(bookings: DataFrame, max_lag_days: int = 60) -> DataFrame:
    """Match each credit to the latest payment on or before its date with the same amount and counterparty."""
    match_key = (*ACCOUNT_KEY, "counterparty", "amount")
    is_payment = isnotnull("debit")
    with_amount = bookings.withColumn("amount", coalesce(-col("debit"), "credit"))
    candidates = with_amount.where((col("amount") > 0) & isnotnull("counterparty"))

    daily_summary = candidates.groupBy(*match_key, "booking_date").agg(
        F.max(when(is_payment, col("booking_id"))).alias("payment_id"),
        bool_or(~is_payment).alias("has_credit"),
    )
    payment = when(isnotnull("payment_id"), struct("booking_date", "payment_id"))
    latest_payment = F.max(payment).over(
        Window.partitionBy(*match_key).orderBy("booking_date")
    )
    lag_days = datediff("booking_date", "payment.booking_date")
    refund_days = (
        daily_summary.withColumn("payment", latest_payment)
        .where(col("has_credit") & (lag_days <= max_lag_days))
        .select(
            *match_key, "booking_date", "payment.payment_id", lag_days.alias("lag_days")
        )
    )
    return join_summary(
        candidates.where(~is_payment), refund_days, (*match_key, "booking_date")
    ).select(
        col("booking_id").alias("refund_id"),
        "payment_id",
        *ACCOUNT_KEY,
        "counterparty",
        col("booking_date").alias("refund_date"),
        "lag_days",
        "amount",
    )
