import pytest

from staycourse.catalog import discover_queries
from staycourse.cli import build_parser
from staycourse.sources.tables import read_table


def test_help_lists_all_queries():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_queries())
