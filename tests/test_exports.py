"""Byte-level and round-trip tests for CSV exports."""

import pytest
from tallyhouse.operators.totals import compute_daily_totals
from tallyhouse.queries import exports, reports
from tallyhouse.schema import DOWNLOAD_KEY
from tallyhouse.sources.tables import read_table
from tests.support import (
    to_multiset,
    ledger,
    run_reference_query,
    values,
)


def test_category_pivot_matches_monthly_totals(spark, data_dir):
    pivot_df = reports.category_pivot(spark, data_dir)
    expected_totals = run_reference_query(data_dir, "monthly_totals")
    months = pivot_df.columns[5:]
    assert months == sorted({row[3] for row in expected_totals})
    cells = (
        (*row[:3], month, *row[3:5], row[month])
        for row in pivot_df.collect()
        for month in months
    )
    assert to_multiset(cell for cell in cells if cell[-1] is not None) == to_multiset(
        (*row[:6], row[7]) for row in expected_totals
    )
