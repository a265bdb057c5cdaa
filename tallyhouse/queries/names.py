"""Queries that match counterparty names across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import counterparties, similarity
from tallyhouse.queries.inputs import Inputs


def counterparty_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each payee's spelling variants and former names to one entity using shared bank details."""
    return counterparties.resolve_counterparty_entities(
        Inputs(spark, data_dir).ledger()
    )


def category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories to uncategorized bookings from the nearest categorized name of the same payee."""
    return counterparties.propagate_categories(Inputs(spark, data_dir).labelled())


def similar_counterparty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate names, where an exact keyword would match only one."""
    return similarity.find_similar_names(Inputs(spark, data_dir).ledger())
