"""Small synthetic input tables with many edge cases.

Names use a small vocabulary to produce many duplicate keys, shared prefixes, near matches and
ties. A third of the records share one name, and every nullable column contains nulls.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from namesake.sources.tables import INPUT_SCHEMAS
from tests.support.brute_force import name_key

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
LOADS = (date(2025, 3, 2), date(2025, 3, 5), date(2025, 3, 6), date(2025, 3, 10))

_FIRST_WORDS = (
    "Alder",
    "Alderney",
    "Amber",
    "Birch",
    "Straße",
    "Émile",
    "🚗 Auto",
    "A_1",
    "A%",
)
_WORDS = (
    "Bay",
    "Valley",
    "Farm",
    "River",
    "North",
    "Old",
    "&",
    "National",
    "Fire",
    "O'Hara",
    "II",
)
_NAME_SUFFIXES = (
    "",
    " Insurance Company",
    " Ins. Co.",
    ", Inc.",
    " Mutual Ltd",
    " L.L.C.",
    " Re",
    " *",
)
_EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "...",
    "The",
    "The Insurance Company",
    "nan",
    "A",
    "Zed",
    "Bay " * 70,
)
_CATEGORIES = ("Property & Casualty",) * 8 + (
    "\tPROPERTY & CASUALTY ",
    "Foreign Property & Casualty",
    "Life",
    "",
    "<NA>",
    None,
)
_DATE_CELLS = (
    "2025-03-05",
    "2025-03-05 18:00:00",
    "2025-03-05 25:00:00",
    "2025-3-5",
    "\u00a03/5/2025 ",
    "2/30/2025",
    "3/5/25",
    "MARCH 5, 2025",
    "sep 05, 2025",
    "5-Mar-2025",
    "Updated 3/5/2025",
    "45721",
    "",
    None,
)
_LINKS = (
    "/files/Licensed%20Or%20Approved%20Companies.xls",
    "//cdn.example/a+b%3F.XLSX#top",
    "/doc/get/",
    "/?get=list",
    "/d/..xls",
    "/d/%20.xls",
    "/d/compa%C3%B1%C3%ADa%FF%2F100%.xls?v=1.2",
    "list.xls",
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input schema for `table_name`."""
    columns = dict(column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )
