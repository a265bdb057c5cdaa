"""Anomaly scoring of new bookings against each account's historical baseline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofmonth,
    get,
    greatest,
    hypot,
    isnull,
    last_day,
    lit,
    log,
    log1p,
    nullif,
    sin,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from tallyhouse.functions.bookings import amount, direction, null_to_zero
from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.skew import join_summary
from tallyhouse.schema import ACCOUNT_KEY

_ACCOUNT_DIRECTION_KEY = (*ACCOUNT_KEY, "direction")
_PAYEE_KEY = (*_ACCOUNT_DIRECTION_KEY, "payee")

# Minimum standard deviation of log amounts, so a change of a few percent in a fixed payment is not flagged.
MIN_SPREAD = 0.15


def _with_features(bookings: DataFrame) -> DataFrame:
    empty = lit("")
    day_angle = (
        (dayofmonth("booking_date") - 1)
        / dayofmonth(last_day("booking_date"))
        * 2
        * math.pi
    )
    return bookings.withColumns(
        {
            "direction": direction(),
            "payee": coalesce(
                nullif(col("iban"), empty),
                normalize_name("counterparty"),
                "booking_type",
                empty,
            ),
            "log_size": log1p(F.abs(amount())),
            "weekday": weekday("booking_date"),
            # Cyclical encoding of the day of the month, so that the 31st is adjacent to the 1st.
            "day_x": cos(day_angle),
            "day_y": sin(day_angle),
        }
    )


def compute_baselines(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute baseline statistics per account and direction, and per payee within each of those groups."""
    weekday_counts = (count_if(col("weekday") == day) for day in range(7))
    payee_stats = (
        _with_features(history)
        .groupBy(*_PAYEE_KEY)
        .agg(
            count("*").alias("seen"),
            count("log_size").alias("sized"),
            avg("log_size").alias("payee_mean"),
            var_pop("log_size").alias("payee_variance"),
            avg("day_x").alias("usual_x"),
            avg("day_y").alias("usual_y"),
            array(*weekday_counts).alias("weekdays"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * col("sized")), F.sum("sized"))

    mean = weighted_mean(col("payee_mean"))
    account_stats = payee_stats.groupBy(*_ACCOUNT_DIRECTION_KEY).agg(
        F.sum("seen").alias("history_bookings"),
        count_if(col("seen") == 1).alias("one_off_payees"),
        mean.alias("account_mean"),
        (
            weighted_mean(col("payee_variance") + col("payee_mean") ** 2) - mean**2
        ).alias("account_variance"),
        array(*(F.sum(get("weekdays", day)) for day in range(7))).alias("weekdays"),
    )
    return account_stats, payee_stats.drop("weekdays")


def _payee_anomaly_score() -> Column:
    """Score an unseen payee by the negative log of the account's smoothed rate of one-off payees."""
    new_payee_prob = (col("one_off_payees") + 1) / (col("history_bookings") + 2)
    return when(isnull("seen"), -log(new_payee_prob))


def _amount_anomaly_score() -> Column:
    """Score deviation from the payee's mean log amount (heavy-tailed), backing off to the account for sparse data."""
    sample_count = null_to_zero("sized")
    variance = (
        sample_count * null_to_zero("payee_variance") + col("account_variance")
    ) / (sample_count + 1) + MIN_SPREAD**2
    deviation = col("log_size") - coalesce("payee_mean", "account_mean")
    return 2.5 * log1p(deviation**2 / variance / 4)


def _timing_anomaly_score() -> Column:
    """Score weekday rarity for the account plus deviation from a regular payee's usual day of the month."""
    weekday_share = (get("weekdays", col("weekday")) + 1) / (
        col("history_bookings") + 7
    )
    regularity = hypot("usual_x", "usual_y")
    day_deviation = (
        regularity - col("day_x") * col("usual_x") - col("day_y") * col("usual_y")
    )
    return greatest(-log(7 * weekday_share), lit(0.0)) + null_to_zero(
        day_deviation * regularity**4 * log("seen") / 2
    )


def score_bookings(new_bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Add payee, amount and timing anomaly scores to each new booking, and their sum as ``score``.

    Each component is 0 for a typical booking and grows like a negative log probability, so a score above
    about 5 warrants review. ``reason`` names the largest component. A booking whose account has no history
    in the same direction scores 0 with the reason ``no_history``.
    """
    account_stats, payee_stats = compute_baselines(history)
    joined_df = join_summary(
        join_summary(
            _with_features(new_bookings), account_stats, _ACCOUNT_DIRECTION_KEY, "left"
        ),
        payee_stats,
        _PAYEE_KEY,
        "left",
    )
    score_exprs = {
        "payee": _payee_anomaly_score(),
        "amount": _amount_anomaly_score(),
        "timing": _timing_anomaly_score(),
    }
    scored_df = joined_df.select(
        *new_bookings.columns,
        null_to_zero("history_bookings").alias("history_bookings"),
        *(
            F.round(greatest(expr, lit(0.0)), 4).alias(f"{name}_score")
            for name, expr in score_exprs.items()
        ),
    )
    components = {name: col(f"{name}_score") for name in score_exprs}
    top_component = greatest(
        *(
            struct(score.alias("part"), lit(name).alias("name"))
            for name, score in components.items()
        )
    )
    reason = when(col("history_bookings") == 0, "no_history").otherwise(
        top_component["name"]
    )
    return scored_df.withColumns(
        {"score": F.round(sum(components.values()), 4), "reason": reason}
    )
