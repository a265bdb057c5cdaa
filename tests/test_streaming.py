"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.__main__ import main
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.streams import ingest_statement_stream
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import totals
from tests.support import (
    to_multiset,
    append_table_file,
    run_reference_query,
    fail_before_publish,
    read_stored_rows,
    values,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a helper that streams a table in three random batches, failing the second once to force a replay."""

    def run_batches(table_name, start_query, fail_at):
        rows = read_stored_rows(awkward_dir, table_name)
        random.Random(3).shuffle(rows)
        inbox_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")
        for batch_index in range(3):
            append_table_file(inbox_dir, table_name, rows[batch_index::3])
            if batch_index == 1:
                with fail_before_publish(fail_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start_query(
                        stream_table(spark, inbox_dir, table_name), job_dir
                    ).awaitTermination()
            else:
                start_query(
                    stream_table(spark, inbox_dir, table_name), job_dir
                ).awaitTermination()
        return job_dir

    return run_batches


def test_monthly_totals_bootstrap_from_history_with_one_shuffle(
    data, tmp_path, written_plans
):
    query = totals.track_monthly_totals(
        data.stream("download_rows"), data.ledger(), data.rules(), str(tmp_path)
    )
    query.awaitTermination()
    assert written_plans[0].count("Exchange") == 1


def test_balances_apply_bookings_and_opening_balances_exactly_once(spark, data, feed):
    output_dir = feed(
        "ledger_bookings",
        lambda df, job_dir: totals.track_balances(df, data.opening(), job_dir),
        "balances/_published",
    )
    balances_df = totals.balances_table(spark, output_dir).read()
    assert to_multiset(balances_df.collect()) == to_multiset(
        run_reference_query(data.data_dir, "stream_account_balances")
    )
