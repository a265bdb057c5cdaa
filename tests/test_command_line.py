"""Tests for the CLI ``query`` command, which lists and runs queries."""

import pytest

from tallyhouse.__main__ import main
from tallyhouse.queries.catalog import get_all_queries


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
