"""Approximate aggregates across all accounts, using mergeable sketches that do not grow with the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from tallyhouse.schema import MONEY_TYPE

HLL_LOG2_BUCKETS = 14
KLL_SIZE = 8_192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counterparties(labelled_bookings: DataFrame) -> DataFrame:
    """Estimate distinct counterparties per category and month, with a standard error under 1%.

    Rows with a null month hold the per-category totals.
    """
    monthly_sketches = (
        labelled_bookings.where(isnotnull("counterparty"))
        .groupBy("category", "year_month")
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg(xxhash64("counterparty"), HLL_LOG2_BUCKETS).alias("sketch"),
        )
    )
    merged = monthly_sketches.groupingSets(
        [["category", "year_month"], ["category"]], "category", "year_month"
    ).agg(F.sum("bookings").alias("bookings"), hll_union_agg("sketch").alias("sketch"))
    # An unmerged sketch's estimate depends on row order; union it with itself to make it deterministic.
    return merged.withColumn(
        "counterparties", hll_sketch_estimate(hll_union("sketch", "sketch"))
    ).drop("sketch")


def estimate_amount_quantiles(labelled_bookings: DataFrame) -> DataFrame:
    """Estimate absolute amount quantiles per direction and category, with a rank error of about 0.05%.

    The sketch stores integer cents, so each estimate is the exact absolute amount of an actual booking.
    """
    cents = (F.abs("amount") * 100).cast("bigint")
    sketches = (
        labelled_bookings.where(isnotnull("amount"))
        .groupBy("direction", "category")
        .agg(
            count("*").alias("bookings"),
            kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
            / 100
        ).cast(MONEY_TYPE)
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")
