"""Entity resolution for counterparty names whose bookings share bank details.

Names are linked through a shared IBAN or creditor ID rather than joined pairwise, so a detail used by
a million names produces only a million rows. Each iteration is materialized to the shared directory.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.operators.graphs import find_component_roots
from tallyhouse.operators.skew import join_summary
from tallyhouse.schema import NO_CATEGORY
from tallyhouse.scratch import materialized, staged, workspace

_BANK_DETAIL_COLUMNS = ("iban", "creditor_id")


def _extract_bank_details(bookings: DataFrame, name_key: Sequence[str]) -> DataFrame:
    """Return distinct pairs of ``name_key`` and non-empty bank ``detail``, prefixed with its source column."""
    prefixed = (
        when(col(column) != "", concat(lit(f"{column}:"), column))
        for column in _BANK_DETAIL_COLUMNS
    )
    details = bookings.select(*name_key, explode(array(*prefixed)).alias("detail"))
    return details.where(isnotnull("detail")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node of a component has no output row.
    """
    with workspace(edges.sparkSession) as work_dir:
        stored_edges = materialized(
            edges.selectExpr("node AS high", "root AS low").distinct(), work_dir
        )
        return materialized(find_component_roots(stored_edges, work_dir))


def resolve_counterparty_entities(bookings: DataFrame) -> DataFrame:
    """Group a payee's spelling variants and former names into an ``entity``, identified by the name that sorts first."""
    counts = materialized(
        bookings.where(isnotnull("counterparty"))
        .groupBy("counterparty", *_BANK_DETAIL_COLUMNS)
        .count()
    )
    details = _extract_bank_details(counts, ["counterparty"]).withColumnRenamed(
        "counterparty", "node"
    )
    detail_roots = details.groupBy("detail").agg(F.min("node").alias("root"))
    edges = join_summary(details, detail_roots, ["detail"]).where(
        col("node") != col("root")
    )
    roots = connected_components(edges).withColumnRenamed("node", "counterparty")

    resolved_names = materialized(
        counts.groupBy("counterparty")
        .agg(F.sum("count").alias("bookings"))
        .join(roots, "counterparty", "left")
        .select(
            "counterparty", coalesce("root", "counterparty").alias("entity"), "bookings"
        )
    )
    entity_totals = resolved_names.groupBy("entity").agg(
        F.count("*").alias("entity_names"), F.sum("bookings").alias("entity_bookings")
    )
    return join_summary(resolved_names, entity_totals, ["entity"]).select(
        "counterparty", "entity", "entity_names", "bookings", "entity_bookings"
    )


def propagate_categories(categorized: DataFrame) -> DataFrame:
    """Suggest categories for uncategorized bookings from the nearest categorized counterparty.

    Within a sub-account, each name with categorized bookings is seeded with its most frequent category. Categories
    propagate breadth-first over shared bank details, one hop per iteration; ties go to the category that sorts first.
    """
    name_key = ["sub_account", "counterparty"]
    detail_key = ["sub_account", "detail"]
    is_uncategorized = col("category") == NO_CATEGORY
    min_category = F.min("suggested_category").alias("suggested_category")

    with_counterparty = categorized.where(isnotnull("counterparty"))
    bookings = materialized(
        with_counterparty.select(
            "booking_id", *name_key, *_BANK_DETAIL_COLUMNS, "category"
        )
    )
    most_frequent = min_by("category", struct(-col("count"), "category")).alias(
        "suggested_category"
    )
    frontier = materialized(
        bookings.where(~is_uncategorized)
        .groupBy(*name_key, "category")
        .count()
        .groupBy(name_key)
        .agg(most_frequent)
    )

    suggestions = [frontier.withColumn("hops", lit(0))]
    previous_frontier = frontier
    with staged(_extract_bank_details(bookings, name_key)) as edges:
        for hops in count(1):
            detail_categories = (
                join_summary(edges, frontier, name_key)
                .groupBy(detail_key)
                .agg(min_category)
            )
            neighbours = (
                join_summary(edges, detail_categories, detail_key)
                .groupBy(name_key)
                .agg(min_category)
            )
            # A neighbour of the frontier is unvisited unless it is in one of the last two frontiers.
            visited = frontier.union(previous_frontier).select(*name_key)
            previous_frontier, frontier = frontier, materialized(
                neighbours.join(visited, name_key, "left_anti")
            )
            if frontier.isEmpty():
                break
            suggestions.append(frontier.withColumn("hops", lit(hops)))

    uncategorized = bookings.where(is_uncategorized).select("booking_id", *name_key)
    return join_summary(uncategorized, reduce(DataFrame.union, suggestions), name_key)
