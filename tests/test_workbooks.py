"""Round-trip tests for workbook decoding."""

import html
import re
from datetime import date
from io import BytesIO
from zipfile import ZipFile

import pytest
from namesake.queries.intake import (
    legacy_workbook_scan,
    workbook_quarantine,
    workbook_scan,
)
from tests.support.compare import frame, read_table_rows
from tests.support.workbooks import (
    ERROR,
    Formula,
)

SHEET = {
    0: [" padded ", "a & <b>", "Ünï 🚗 code", "ab then é"],
    3: [date(2025, 3, 5), date(1999, 12, 31), None, None, "after a gap", "", ERROR],
    4: [None, "", ERROR],
    7: [12345, -7, 2.5, 0.1, 2**40, 0, True, False],
    9: [Formula("stored"), Formula(1.25), Formula(True)],
}
LONG_SHEET = {row: [f"Company {row}", row] for row in range(400)}


def test_every_download_is_either_parsed_or_quarantined(spark, medium_dir):
    file_ids = [
        row.file_id
        for query in (workbook_scan, legacy_workbook_scan, workbook_quarantine)
        for row in query(spark, medium_dir).select("file_id").distinct().collect()
    ]
    downloads = read_table_rows(medium_dir, "workbook_files")
    assert sorted(file_ids) == sorted(download["file_id"] for download in downloads)


def extract_text_cells(content: bytes) -> dict[tuple[int, int], str]:
    """Extract the text cells from the XML of a workbook's first sheet using regexes."""
    archive = ZipFile(BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }

    def parse_text(xml: str) -> str:
        without_phonetics = re.sub("(?s)<rPh.*?</rPh>", "", xml)
        return html.unescape(
            "".join(re.findall("(?s)<t(?: [^>/]*)?>(.*?)</t>", without_phonetics))
        )

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["workbook.xml"])[1]
    rel_xml = re.search(
        f'<Relationship [^>]*Id="{rel_id}"[^>]*>', parts["workbook.xml.rels"]
    )[0]
    sheet = parts[re.search(r'([\w.]+\.xml)"', rel_xml)[1]]
    strings = re.findall("(?s)<si/>|<si>.*?</si>", parts.get("sharedStrings.xml", ""))
    cells = re.findall(
        r'(?s)<c r="([A-Z])(\d+)"[^>]* t="(s|inlineStr)"[^>/]*>(.*?)</c>', sheet
    )
    return {
        (int(row) - 1, ord(column) - ord("A")): text
        for column, row, kind, body in cells
        if (
            text := parse_text(
                strings[int(re.search(r"\d+", body)[0])] if kind == "s" else body
            )
        )
    }


def test_parsed_text_cells_match_workbook_xml(spark, medium_dir):
    contents = {
        row["file_id"]: row["content"]
        for row in read_table_rows(medium_dir, "workbook_files")
    }
    cells_by_row = {
        row[:2]: row.cells for row in workbook_scan(spark, medium_dir).collect()
    }
    expected = {
        (file_id, *position): text
        for file_id in {file_id for file_id, _ in cells_by_row}
        for position, text in extract_text_cells(contents[file_id]).items()
    }
    assert len(expected) > 1000
    assert {cell: cells_by_row[cell[:2]][cell[2]] for cell in expected} == expected
