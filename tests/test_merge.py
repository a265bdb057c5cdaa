"""Test keep-first merging, ledger storage, failure recovery and job idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators import merge
from tallyhouse.operators.categories import label_bookings, replace_rules
from tallyhouse.operators.merge import (
    MergeValidationError,
    append_bookings,
    consolidate,
    dedupe_bookings,
    find_missing_bookings,
    reconcile_merge,
)
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.plans.consolidation import (
    import_histories,
    merge_by_quarter,
    merge_and_validate,
    rebuild_ledger,
)
from tallyhouse.plans.corrections import reprocess_quarantine, roll_back_downloads
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import (
    BOOKING_COLUMNS,
    DOWNLOAD_KEY,
    DOWNLOAD_LINE_KEY,
    BOOKING_KEY,
)
from tallyhouse.sinks import tables
from tallyhouse.sinks.quarantine import RejectedRowsError, quarantine_table
from tallyhouse.sinks.tables import VersionedTable, ledger_table, write_ledger
from tests.support import (
    HISTORY_NAME,
    Stopped,
    to_multiset,
    make_booking,
    make_download_row,
    make_files_df,
    make_history_file,
    ledger,
    make_csv_line,
    get_physical_plan,
    run_reference_query,
    fail_before_publish,
    table,
    values,
)


def test_dedupe_keeps_first_record_and_treats_nulls_as_equal(spark):
    bookings_df = ledger(
        spark,
        make_booking(customer_ref="late", booking_id=9),
        make_booking(customer_ref="first", booking_id=2),
        make_booking(customer_ref="other account", sub_account="01"),
        make_booking(customer_ref="empty is not null", purpose=""),
    )
    assert values(dedupe_bookings(bookings_df), "customer_ref") == [
        ("empty is not null",),
        ("first",),
        ("other account",),
    ]
    assert dedupe_bookings(bookings_df, (*BOOKING_KEY, "customer_ref")).count() == 4


def test_history_takes_precedence_over_earlier_download(spark):
    history_df = ledger(spark, make_booking(customer_ref="stored")).withColumn(
        "downloaded_at", lit(datetime(2024, 6, 1))
    )
    new_df = ledger(spark, make_booking(customer_ref="new")).withColumn(
        "downloaded_at", lit(datetime(2024, 2, 1))
    )
    assert values(consolidate(history_df, new_df), "customer_ref") == [("stored",)]


def test_merge_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    merged_df = consolidate(inputs.ledger(), inputs.downloads())
    assert to_multiset(
        consolidate(
            merged_df.repartition(5), inputs.downloads().repartition(3)
        ).collect()
    ) == to_multiset(merged_df.collect())
    assert find_missing_bookings(inputs.downloads(), merged_df).isEmpty()


def test_schema_mismatch_and_row_loss_fail_validation(spark):
    history_df = ledger(spark, make_booking())
    new_df = ledger(spark, make_booking(), make_booking())
    with pytest.raises(MergeValidationError, match="bic, debit"):
        append_bookings(history_df, new_df.drop("bic").withColumn("debit", lit("1,00")))
    incomplete_df = append_bookings(history_df, new_df).where("is_new")
    assert values(
        reconcile_merge(history_df, new_df, incomplete_df), "combined_rows", "ok"
    ) == [(2, False)]


def test_merge_with_row_loss_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        merge,
        "append_bookings",
        lambda *dfs: append_bookings(*dfs).where("booking_id != 2"),
    )
    with pytest.raises(MergeValidationError, match="stands for 2 rows"):
        merge_and_validate(
            ledger(spark, make_booking()),
            ledger(spark, make_booking(), make_booking()),
            str(tmp_path),
        )
    assert not ledger_table(spark, str(tmp_path)).exists()


def test_import_with_mismatched_totals_is_not_published(spark, tmp_path, monkeypatch):
    original_write = VersionedTable._write
    monkeypatch.setattr(
        VersionedTable,
        "_write",
        lambda self, df, *args: original_write(self, df.drop("debit"), *args),
    )
    with pytest.raises(MergeValidationError, match="written table"):
        import_histories(
            make_files_df(spark, {HISTORY_NAME: make_history_file(make_csv_line())}),
            str(tmp_path),
        )
    assert not ledger_table(spark, str(tmp_path)).exists()


def test_rejected_rows_are_quarantined_once_and_removed_after_repair(spark, tmp_path):
    table_paths = f"{tmp_path}/ledger", f"{tmp_path}/quarantine"
    downloads_df = table(
        spark,
        "download_rows",
        [make_download_row(3, 6, debit="2-"), make_download_row(3, 7, debit="?")] * 2,
    )
    rebuild_ledger(ledger(spark, make_booking(debit="-1")), downloads_df, *table_paths)
    quarantine = quarantine_table(spark, table_paths[1])
    initial_rejects = values(quarantine.read(), "line_no", "reject_reason", "line_text")
    assert [row[:2] for row in initial_rejects] == [(6, "debit"), (7, "debit")]

    with fail_before_publish("quarantine/_published"), pytest.raises(Stopped):
        reprocess_quarantine(spark, *table_paths)
    reprocess_quarantine(spark, *table_paths)
    assert values(ledger_table(spark, table_paths[0]).read(), "debit") == [(-2,), (-1,)]
    assert (
        values(quarantine.read(), "line_no", "reject_reason", "line_text")
        == initial_rejects[1:]
    )


def test_rollback_matches_merge_without_rolled_back_downloads(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    is_faulty = xxhash64(*DOWNLOAD_KEY) < 0
    write_ledger(consolidate(inputs.ledger(), inputs.downloads()), str(tmp_path))
    assert not roll_back_downloads(
        str(tmp_path), inputs.downloads().where(is_faulty), inputs.downloads()
    ).isEmpty()
    assert roll_back_downloads(
        str(tmp_path), inputs.downloads().where(is_faulty), inputs.downloads()
    ).isEmpty()
    expected_df = consolidate(inputs.ledger(), inputs.downloads().where(~is_faulty))
    assert to_multiset(
        ledger_table(spark, str(tmp_path)).read().select(*expected_df.columns).collect()
    ) == to_multiset(expected_df.collect())


def test_interrupted_write_leaves_previous_version_readable(spark, tmp_path):
    write_ledger(ledger(spark, make_booking(purpose="old")), str(tmp_path))
    with fail_before_publish("00000002"), pytest.raises(Stopped):
        write_ledger(ledger(spark, make_booking(purpose="lost")), str(tmp_path))
    assert values(ledger_table(spark, str(tmp_path)).read(), "purpose") == [("old",)]
    assert values(
        write_ledger(ledger(spark, make_booking(purpose="new")), str(tmp_path)),
        "purpose",
    ) == [("new",)]


@pytest.mark.parametrize("limit, days_in_february", [(2, [1]), (1, [1, 2])])
def test_read_near_prunes_partitions_and_filters_by_key_for_small_batch(
    spark, tmp_path, monkeypatch, limit, days_in_february
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_HASHES", limit)
    batch = [make_booking("0001-01-01"), make_booking("2024-02-01")]
    write_ledger(
        ledger(spark, make_booking("2024-01-31"), make_booking("2024-02-02"), *batch),
        str(tmp_path),
    )
    pruned_df = ledger_table(spark, str(tmp_path)).read_near(
        ledger(spark, *batch), BOOKING_KEY
    )
    assert values(pruned_df, "booking_date") == [
        (date(1, 1, 1),),
        *((date(2024, 2, day),) for day in days_in_february),
    ]
    assert "PartitionFilters: [month" in get_physical_plan(pruned_df)


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOOSE_CHANGES", 3)
    versioned_table = VersionedTable(
        spark, str(tmp_path), {"name": "string", "value": "int"}, key=["name"]
    )
    for i, rows in enumerate(
        [[("a", 1), (None, 2)], [("a", None)], [("b", 3)], [(None, 4)]]
    ):
        versioned_table.write_change(
            spark.createDataFrame(rows, "name string, value int"), f"step-{i}"
        )
        assert versioned_table.ends_with(f"step-{i}") and not versioned_table.ends_with(
            f"step-{i - 1}"
        )
        assert to_multiset(
            versioned_table.read_latest_change().collect()
        ) == to_multiset(rows)
    assert values(versioned_table.read(), "name", "value") == [
        (None, 4),
        ("a", None),
        ("b", 3),
    ]
    assert not any("step-1" in path for path in versioned_table.read().inputFiles())


def test_small_changes_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOOSE_CHANGES", 2)
    versioned_table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    versioned_table.replace(spark.range(200_000))
    base_files = set(versioned_table.read().inputFiles())
    for i in range(1, 16):
        versioned_table.write_change(
            spark.range(-500 * i, -500 * (i - 1), 1, 1), f"batch-{i}"
        )
        assert versioned_table.ends_with(f"batch-{i}")
        current_files = set(versioned_table.read().inputFiles())
        assert base_files < current_files and len(current_files - base_files) <= 4
    assert values(versioned_table.read().where("id < 0"), "id") == [
        (i,) for i in range(-7500, 0)
    ]


def test_history_import_is_idempotent(spark, tmp_path):
    history_files_df = make_files_df(
        spark, {HISTORY_NAME: make_history_file(make_csv_line(), make_csv_line())}
    )
    import_histories(history_files_df, str(tmp_path))
    ledger_df = import_histories(history_files_df, str(tmp_path))
    assert values(ledger_df, "line_no", "debit") == [(2, Decimal(-1)), (3, Decimal(-1))]


def test_invalid_line_without_quarantine_fails_job_before_writing(spark, tmp_path):
    # The date is intentionally invalid.
    history_files_df = make_files_df(
        spark,
        {
            HISTORY_NAME: make_history_file(
                make_csv_line(), make_csv_line(booking_date="31.02.2024")
            )
        },
    )
    with pytest.raises(RejectedRowsError, match="'line_no': 3"):
        import_histories(history_files_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_quarterly_merge_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)

    def run_merge():
        return merge_by_quarter(
            inputs.ledger(),
            inputs.table("download_rows"),
            f"{tmp_path}/ledger",
            f"{tmp_path}/rejects",
        )

    with fail_before_publish("2024Q2"), pytest.raises(Stopped):
        run_merge()
    resumed_rows = to_multiset(run_merge().collect())
    replayed_df = run_merge()
    assert to_multiset(replayed_df.collect()) == resumed_rows

    inserted_df = replayed_df.where("merge_round IS NOT NULL").select(
        *DOWNLOAD_LINE_KEY, *BOOKING_COLUMNS, "merge_round"
    )
    assert to_multiset(inserted_df.collect()) == to_multiset(
        run_reference_query(awkward_dir, "incremental_ledger_merge")
    )
    imported_df = replayed_df.where("merge_round IS NULL").select(
        *inputs.ledger().columns
    )
    assert to_multiset(imported_df.collect()) == to_multiset(inputs.ledger().collect())
    rejected_df = (
        quarantine_table(spark, f"{tmp_path}/rejects")
        .read()
        .where(col("line_text").startswith("{"))
    )
    expected = {
        (*row[:5], row[-1])
        for row in run_reference_query(awkward_dir, "type_bookings")
        if row[-1]
    }
    assert to_multiset(
        values(rejected_df, *DOWNLOAD_LINE_KEY, "reject_reason")
    ) == to_multiset(expected)


def test_late_arriving_booking_in_large_batch_does_not_load_entire_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_HASHES", 2)
    batch = [
        make_booking("2022-01-01"),
        *(make_booking(f"2024-02-0{day}") for day in (1, 2, 3)),
    ]
    write_ledger(ledger(spark, make_booking("2022-01-02"), *batch), str(tmp_path))
    pruned_df = ledger_table(spark, str(tmp_path)).read_near(
        ledger(spark, *batch), BOOKING_KEY
    )
    assert values(pruned_df, "booking_date") == [
        (row["booking_date"],) for row in batch
    ]


def test_find_missing_bookings_sorts_only_after_single_shuffle(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(
        find_missing_bookings(inputs.downloads(), inputs.ledger())
    ).split("Exchange")
    assert "Sort" in post_shuffle_plan and "Sort" not in pre_shuffle_plan
