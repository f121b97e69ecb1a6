"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from namesake.cli import main
from namesake.jobs.cascade import review_table
from namesake.queries.catalog import QUERIES
from namesake.sources.tables import INPUT_SCHEMAS, read_table
from tests.support.odd_tables import START, write_table


def write_inputs(input_dir: Path, address: str = "1 Elm") -> None:
    """Write input tables containing one company and two variants of its name."""
    rows_by_table = {
        "registry_rows": [
            (1, 1, START.date(), "p", "Property & Casualty", "1", "Alder", address)
        ],
        "carrier_records": [(1, "Alder Co"), (2, "Alder Ltd")],
    }
    for table in INPUT_SCHEMAS:
        write_table(input_dir / f"{table}.parquet", table, rows_by_table.get(table, []))


def has_rows(directory: Path) -> bool:
    return any(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
