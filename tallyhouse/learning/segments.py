"""Account segmentation by share of spending per category."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.bookings import money_sum
from tallyhouse.learning.labels import category_names
from tallyhouse.schema import ACCOUNT_KEY
from tallyhouse.scratch import materialized, new_scratch_path


def cluster_accounts_by_spending(
    categorized_df: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster accounts by their category shares with k-means. ``distance`` is measured to the segment's centroid."""
    expenses = categorized_df.where(col("debit") < 0)
    spending = materialized(
        expenses.groupBy(*ACCOUNT_KEY, "category").agg((-F.sum("debit")).alias("spent"))
    )
    categories = category_names(spending, "category")
    category_indices = spending.sparkSession.createDataFrame(
        list(enumerate(categories)), "index int, category string"
    )
    accounts = (
        spending.join(broadcast(category_indices), "category")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            money_sum("spent").alias("total_spent"),
            min_by("category", struct(-col("spent"), "category")).alias("top_category"),
            sort_array(
                collect_list(
                    struct("index", col("spent").cast("double").alias("spent"))
                )
            ).alias("parts"),
        )
    )
    summary_columns = (*ACCOUNT_KEY, "total_spent", "top_category")
    if not categories:
        return accounts.select(
            *summary_columns, lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    shares = transform("parts.spent", lambda spent: spent / col("total_spent"))
    profiles = accounts.select(
        *summary_columns, col("parts.index").alias("indices"), shares.alias("values")
    )
    features_df = _with_sparse_features(
        profiles.sortWithinPartitions(*ACCOUNT_KEY), len(categories)
    )
    # The block solver, which Spark would pick for many categories, fails with fewer profiles than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, solver="row", predictionCol="segment"
    )
    clustered_df = k_means.fit(features_df).transform(features_df)

    # Collects only one row per segment.
    centroids = dict(
        clustered_df.groupBy("segment").agg(Summarizer.mean(col("features"))).collect()
    )
    distances = (
        when(col("segment") == segment, _distance_to(centroid.toArray()))
        for segment, centroid in centroids.items()
    )
    return clustered_df.select(
        *summary_columns, "segment", coalesce(*distances).alias("distance")
    )


def _with_sparse_features(profiles: DataFrame, num_features: int) -> DataFrame:
    """Add a sparse ``features`` vector by writing ``indices`` and ``values`` to Parquet and reading as VectorUDT."""
    spark = profiles.sparkSession
    scratch_path = new_scratch_path(profiles.sparkSession, "profiles")
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_features).alias("size"),
        "indices",
        "values",
    )
    profiles.withColumn("features", vector_struct).write.parquet(scratch_path)
    return spark.read.schema(
        StructType([*profiles.schema, StructField("features", VectorUDT())])
    ).parquet(scratch_path)


def _distance_to(centroid: np.ndarray) -> Column:
    """Compute a sparse profile's Euclidean distance to a centroid, including categories absent from the profile."""

    def sum_of_squares(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)

    centroid_values = transform("indices", lambda index: lit(centroid)[index])
    absent_sum_sq = greatest(
        float(np.cumsum(centroid * centroid)[-1]) - sum_of_squares(centroid_values),
        lit(0.0),
    )
    return sqrt(
        sum_of_squares(zip_with("values", centroid_values, lambda x, y: x - y))
        + absent_sum_sq
    )
