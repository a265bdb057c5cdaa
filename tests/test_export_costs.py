"""Test limits on per-file and per-booking export overhead. The accounts and statements are synthetic."""

import re
import stat
from contextlib import contextmanager
from tallyhouse.operators.categories import label_bookings
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.plans.statement_run import process_statements
from tallyhouse.sources.tables import empty_table
from tests.support import (
    HISTORY_NAME,
    make_booking,
    make_files_df,
    make_history_file,
    ledger,
    make_csv_line,
    rules,
    values,
)


@contextmanager
def started_commands(spark, folder):
    """Yield a list that is populated on exit with the command line of each process Spark spawned in the block."""
    commands = []
    recording = spark._jvm.jdk.jfr.Recording()
    recording.enable("jdk.ProcessStart")
    recording.start()
    try:
        yield commands
        path = spark._jvm.java.io.File(f"{folder}/processes.jfr").toPath()
        recording.dump(path)
    finally:
        recording.close()
    commands += [
        event.getString("command")
        for event in spark._jvm.jdk.jfr.consumer.RecordingFile.readAllEvents(path)
    ]


def test_statement_run_does_not_spawn_subprocess_per_account(spark, tmp_path):
    config_dfs = (
        empty_table(spark, name)
        for name in ("rule_files", "default_rules", "opening_balances")
    )
    with started_commands(spark, tmp_path) as commands:
        process_statements(
            make_files_df(spark, {HISTORY_NAME: make_history_file(make_csv_line())}),
            *config_dfs,
            str(tmp_path),
        )
    exports = [
        path.relative_to(tmp_path).parts[0]
        for path in tmp_path.glob("*/*/branch=*/*/*/*.csv")
    ]
    assert sorted(exports) == ["categorized", "history", "pivot"]
    assert [command for command in commands if "branch=" in command] == []
