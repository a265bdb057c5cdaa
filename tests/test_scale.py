"""Test the physical plans and hot-key handling that keep jobs parallel on large, skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tallyhouse.operators import skew
from tallyhouse.queries import accounts, merging, reports, rules
from tallyhouse.scratch import new_scratch_path, staged
from tallyhouse.sources.catalog import build_statement_catalog
from tallyhouse.sources.folders import read_statement_folder
from tallyhouse.sources.statements import read_bookings
from tests.support import (
    HISTORY_NAME,
    to_multiset,
    make_history_file,
    make_csv_line,
    get_physical_plan,
    run_reference_query,
)


@pytest.mark.parametrize(
    "query, hot_rows",
    [
        (accounts.running_balance, 100),
        (merging.newest_first, 100),
        (merging.consolidate_keeping_twins, 2),
    ],
)
def test_splitting_skewed_groups_does_not_change_results(
    spark, awkward_dir, monkeypatch, query, hot_rows
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", hot_rows)
    result_df = query(spark, awkward_dir)
    assert "stretch" in get_physical_plan(result_df)
    assert to_multiset(result_df.collect()) == to_multiset(
        run_reference_query(awkward_dir, query.__name__)
    )


def test_row_numbering_distributes_skewed_group_across_tasks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 1_000)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).withColumn("key", when(col("id") >= 10_000, col("id")))
    numbered_df = skew.with_row_number(df, ["key"], ["id"], "position")
    skewed_df = numbered_df.withColumn("task", spark_partition_id()).where(
        "key IS NULL"
    )
    assert skewed_df.where("position != id + 1").isEmpty()
    assert skewed_df.groupBy("task").count().agg(F.max("count")).first()[0] < 5_000


def test_all_skewed_groups_are_detected(spark):
    df = spark.range(24_005).withColumn("key", expr("IF(id < 24000, id % 12000, id)"))
    non_skewed_df, skewed_df = skew.split_skewed_groups(df, ["key"], max_rows=1)
    assert (non_skewed_df.count(), skewed_df.count()) == (5, 24_000)


def test_full_merge_shuffles_ledger_once(spark, awkward_dir, written_plans):
    merging.consolidate_ledger(spark, awkward_dir)
    assert written_plans[-1].count("Exchange") == 1


def test_rollback_does_not_shuffle_retained_rows(spark, awkward_dir, written_plans):
    merging.withdraw_downloads(spark, awkward_dir)
    above_union, below_union = written_plans[-1].split("Union", 1)
    assert "Exchange" not in above_union + below_union.partition("FileScan")[0]


@pytest.mark.parametrize("job", [reports.category_report])
def test_job_matches_keywords_once_and_reads_files_once(
    spark, awkward_dir, written_plans, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    job(spark, awkward_dir)
    assert sum("keyword_hits(" in plan for plan in written_plans) == 1
    assert sum(plan.count("content:binary") for plan in written_plans) <= 1


def test_join_summary_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") < 10_000, col("id"))
    )
    joined_df = skew.join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 20_000)
    plans = [
        get_physical_plan(
            spark.range(9).join(skew.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (5, 50_000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_file_content_is_scanned_once_for_bookings_and_pruned_for_catalog(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (tmp_path / HISTORY_NAME).write_bytes(make_history_file(make_csv_line()))
    files_df = read_statement_folder(spark, str(tmp_path))
    plan = get_physical_plan(read_bookings(files_df))
    assert plan.count("content:binary") == 1
    assert "content:binary" not in get_physical_plan(build_statement_catalog(files_df))


def test_categorize_avoids_shuffle_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(reports.categorize_bookings(spark, sample_dir))
    assert "Exchange" not in plan and "iban" not in plan


def test_category_filter_evaluates_matching_udf_once(spark, sample_dir):
    plan = get_physical_plan(rules.top_uncategorized_counterparties(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(counterparty)]" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_dedupe_uses_partial_aggregation_before_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(merging.dedupe_bookings(spark, sample_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parents[1]
        assert staged_df.count() == 3
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_scratch_path_on_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert new_scratch_path(mock_spark, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context), "job")
