"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    After a plain ``withColumn``, predicate pushdown duplicates the whole expression for every reference
    to the column in a filter. Filters on a generator's output are not pushed down, so these columns come
    from a one-row ``inline``. Filters on the other columns are still pushed down to the scan.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
