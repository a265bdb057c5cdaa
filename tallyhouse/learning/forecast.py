"""Monthly expense forecasts per account."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    posexplode,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from tallyhouse.functions.bookings import money_sum, null_to_zero, year_month
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.schema import ACCOUNT_KEY
from tallyhouse.scratch import materialized

# Cap on the ratio of monthly spend to the account's median when estimating seasonality.
MAX_SEASON_RATIO = 3

# Pseudo-count that shrinks seasonal factors toward 1, so that a few accounts cannot distort them.
SEASON_PRIOR = 20


def forecast_expenses(
    bookings: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Forecast expenses for ``months`` months starting at ``first_month``, using only earlier bookings.

    An account's level is the median of its last twelve months, which is robust to a single large
    purchase. It is scaled by a seasonal factor shared by all accounts. ``naive_expense``, the last
    observed month's spend, is included as a baseline.
    """
    start_date = lit(first_month.replace(day=1))
    months_ago = (
        months_between(start_date, trunc("booking_date", "month"))
        .cast("int")
        .alias("age")
    )
    history = bookings.where(col("booking_date") < start_date)
    monthly_spend = history.groupBy(*ACCOUNT_KEY, months_ago).agg(
        (-money_sum("debit")).alias("spent")
    )
    spend_by_lag = map_from_entries(
        collect_list(when(col("age") <= 12, struct("age", "spent")))
    )
    accounts = monthly_spend.groupBy(*ACCOUNT_KEY).agg(
        F.max("age").alias("history_months"), spend_by_lag.alias("by_age")
    )

    lags = sequence(lit(1), least("history_months", lit(12)))
    recent_spend = accounts.withColumn(
        "recent",
        transform(lags, lambda lag: null_to_zero(try_element_at("by_age", lag))),
    )
    levels = materialized(
        with_columns_once(recent_spend.drop("by_age"), level=_median(col("recent")))
    )

    seasonal_factor = get(lit(_compute_seasonal_factors(levels)), col("ahead") % 12)
    return levels.withColumn("ahead", explode(lit(list(range(months))))).select(
        *ACCOUNT_KEY,
        year_month(add_months(start_date, "ahead")).alias("year_month"),
        "history_months",
        get("recent", 0).alias("naive_expense"),
        greatest(col("level") * seasonal_factor, lit(0.0)).alias("forecast_expense"),
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ).cast("double") / 2


def _compute_seasonal_factors(levels: DataFrame) -> list[float]:
    """Estimate factors for the next twelve months from the same months a year earlier, normalized to mean 1."""
    full_year_accounts = levels.where((F.size("recent") == 12) & (col("level") > 0))
    monthly_spend = full_year_accounts.select(
        "level", posexplode(reverse("recent")).alias("ahead", "spent")
    )
    ratio = greatest(least(col("spent") / col("level"), lit(MAX_SEASON_RATIO)), lit(0))
    monthly_stats = (
        monthly_spend.groupBy("ahead")
        .agg(F.sum(ratio.cast("decimal(9,6)")), F.count("*"))
        .collect()
    )
    means = [
        (float(total) + SEASON_PRIOR) / (count + SEASON_PRIOR)
        for _, total, count in sorted(monthly_stats)
    ] or [1.0] * 12
    return [mean * 12 / sum(means) for mean in means]
