"""Trends in monthly totals. The input comes from ``monthly_totals``, so windows have one row per month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    inline,
    shiftright,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.bookings import label_month, month_index
from tallyhouse.operators.totals import PIVOT_ROW_KEY
from tallyhouse.schema import ACCOUNT_KEY, CELL_KEY, EXPENSE, MONEY_SUM_TYPE


def compute_category_trends(monthly_totals: DataFrame) -> DataFrame:
    """Compute the previous-month, year-ago, year-to-date and trailing 12-month amounts for each monthly total."""
    category_window = Window.partitionBy(*PIVOT_ROW_KEY)

    def sum_over_range(order_by: str, start: int, end: int) -> Column:
        return (
            F.sum("amount")
            .over(category_window.orderBy(order_by).rangeBetween(start, end))
            .cast(MONEY_SUM_TYPE)
        )

    # As yyyyMM numbers, labels from different years are more than 11 apart, so the year-to-date frame stays in one year.
    order_columns = {"month": month_index(), "label": label_month()}
    return monthly_totals.withColumns(order_columns).select(
        *CELL_KEY,
        "amount",
        sum_over_range("month", -1, -1).alias("previous_month"),
        sum_over_range("month", -12, -12).alias("previous_year"),
        sum_over_range("label", -11, 0).alias("year_to_date"),
        sum_over_range("month", -11, 0).alias("trailing_year"),
    )


def find_unusual_category_months(
    monthly_totals: DataFrame, min_months: int = 6, factor: int = 3
) -> DataFrame:
    """Find months in which an account spent at least ``factor`` times its median for a category."""
    spending = monthly_totals.where((col("direction") == EXPENSE) & (col("amount") < 0))
    monthly_spend = struct((-col("amount")).alias("spent"), "year_month")
    spending_by_category = spending.groupBy(*ACCOUNT_KEY, "category").agg(
        sort_array(collect_list(monthly_spend)).alias("months"),
        count("*").alias("active_months"),
    )
    # Using twice the median keeps the value a decimal, so the comparison is exact at the threshold.
    month_count = size("months")
    twice_median = get("months.spent", shiftright(month_count - 1, 1)) + get(
        "months.spent", shiftright(month_count, 1)
    )
    median = col("twice_median").cast("double") / 2
    return (
        spending_by_category.where(col("active_months") >= min_months)
        .withColumn("twice_median", twice_median)
        .select(
            *ACCOUNT_KEY, "category", "active_months", "twice_median", inline("months")
        )
        .where(col("spent") * 2 >= col("twice_median") * factor)
        .select(
            *ACCOUNT_KEY,
            "category",
            "year_month",
            "spent",
            "active_months",
            median.alias("median_spent"),
            (col("spent") / median).alias("ratio"),
        )
    )
