"""Time-based train/test split of manually labelled bookings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.operators.skew import collect_or_raise


def with_labels(bookings: DataFrame, labels: DataFrame, cutoff: date) -> DataFrame:
    """Add ``label`` and ``label_use``: ``train`` before the cutoff, ``test`` on or after it, ``none`` if unlabelled."""
    split_name = (
        when(isnull("label"), "none")
        .when(col("booking_date") < cutoff, "train")
        .otherwise("test")
    )
    booking_labels = labels.select("booking_id", col("category").alias("label"))
    return bookings.join(booking_labels, "booking_id", "left").withColumn(
        "label_use", split_name
    )


def split_labelled(
    bookings: DataFrame, labels: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled bookings into a training set (before the cutoff) and a test set (on or after it)."""
    labelled_df = with_labels(bookings, labels, cutoff).where(isnotnull("label"))
    is_train = col("booking_date") < cutoff
    return labelled_df.where(is_train), labelled_df.where(~is_train)


def category_names(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct categories in a column as a sorted list."""
    return sorted(
        row[column]
        for row in collect_or_raise(df.select(column).distinct(), "category names")
    )
