"""Tests that the CLI dispatches to jobs with the given options."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailclock.cli import build_parser
from mailclock.queries.catalog import discover_queries
from tests.support import parse_datetime, rows, table, trigger

TENANT = "--tenant shop_users --country 22 61"
NOW = "--now 2024-01-31T00:00"
IO_ARGS = "--input {input} --output {output}"
INBOX_ARGS = "--inbox {feeds}/activity"


def test_every_job_and_query_is_documented():
    root = Path(__file__).parents[1]
    docs_text = (root / "README.md").read_text() + (
        root / "docs" / "queries.md"
    ).read_text()
    jobs = re.findall(r"(?m)^    ([a-z-]+)", build_parser().format_help())
    assert "rebuild" in jobs
    assert [
        name for name in (*jobs, *discover_queries()) if f"`{name}`" not in docs_text
    ] == []
