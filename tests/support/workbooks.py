"""Build small XLSX and legacy XLS workbooks with known contents for tests.

A sheet maps zero-based row numbers to lists of text, numbers, booleans, dates, `Formula` results,
`ERROR` or None.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from datetime import date
from struct import pack
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

ERROR = object()
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Style 0 is plain, 1 a built-in date, 2 a custom date, 3 a number with date letters in a literal.
_STYLE_FORMATS = (0, 14, 164, 165)
_CUSTOM_FORMATS = {164: "mmmm d, yyyy", 165: '[Red]0 "days"'}


@dataclass(frozen=True)
class Formula:
    result: str | float | bool


def expected_grid(sheet: dict[int, list]) -> list[tuple[int, list]]:
    """Return the rows a decoder is expected to produce for the sheet."""

    def to_text(value):
        value = value.result if isinstance(value, Formula) else value
        return None if value in (None, "", ERROR) else str(value)

    grid = []
    for row, values in sheet.items():
        cells = [to_text(value) for value in values]
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            grid.append((row, cells))
    return grid


def _styled_number(
    value: date | float, column: int, uses_1904: bool
) -> tuple[int, float]:
    if not isinstance(value, date):
        return 3 * (column % 2), value
    epoch = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)
    return 1 + column % 2, (value - epoch).days + 0.75


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def xlsx_parts(sheet: dict[int, list], uses_1904: bool = False) -> dict[str, str]:
    """Build XLSX parts with shared and inline strings, storing the first sheet as sheet2.xml."""
    shared_strings = []

    def render_cell(column: int, value) -> str:
        formula = "<f>A1</f>" if isinstance(value, Formula) else ""
        value = value.result if formula else value
        if value is ERROR:
            return 't="e"><v>#N/A</v>'
        if isinstance(value, bool):
            return f't="b">{formula}<v>{int(value)}</v>'
        if not isinstance(value, str):
            style, number = _styled_number(value, column, uses_1904)
            return f's="{style}">{formula}<v>{number}</v>'
        if formula:
            return f't="str">{formula}<v>{escape(value)}</v>'
        runs = "".join(
            f"<r><rPr/><t>{escape(run)}</t></r>" for run in (value[:2], value[2:])
        )
        if column % 2:
            return f't="inlineStr"><is>{runs}<rPh><t>hint</t></rPh></is>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            f'<c r="{chr(ord("A") + column)}{row_number}" {render_cell(column, value)}</c>'
            for column, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(*relationships: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{elements}</Relationships>"

    def render_worksheet(rows: dict[int, list]) -> str:
        data = "".join(
            render_row(index + 1, values) for index, values in sorted(rows.items())
        )
        return f'<worksheet xmlns="{_MAIN}"><sheetData>{data}</sheetData></worksheet>'

    formats = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for n, code in _CUSTOM_FORMATS.items()
    )
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in _STYLE_FORMATS)
    return {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
            f'<workbookPr date1904="{int(uses_1904)}"/>'
            '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_MAIN}"><numFmts>{formats}</numFmts>'
            f"<cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/worksheets/sheet1.xml": render_worksheet({0: ["second sheet"]}),
        "xl/worksheets/sheet2.xml": render_worksheet(sheet),
        "xl/strings.xml": f'<sst xmlns="{_MAIN}">{"".join(shared_strings)}</sst>',
    }


def xlsx_bytes(sheet: dict[int, list], uses_1904: bool = False) -> bytes:
    return zip_parts(xlsx_parts(sheet, uses_1904))


def xls_bytes(sheet: dict[int, list], uses_1904: bool = False) -> bytes:
    """Build a BIFF8 workbook in which every shared string is split across two records."""
    shared_strings = []

    def encode_cell(row: int, column: int, value) -> bytes:
        cell_header = pack("<HHH", row, column, 0)
        if isinstance(value, Formula):
            if isinstance(value.result, str):
                formula_record = _encode_record(0x06, cell_header + pack("<6xh8x", -1))
                return formula_record + _encode_record(
                    0x207, _encode_text(value.result)
                )
            if isinstance(value.result, bool):
                return _encode_record(
                    0x06, cell_header + pack("<Bx?3xh8x", 1, value.result, -1)
                )
            return _encode_record(0x06, cell_header + pack("<d8x", value.result))
        if value is ERROR or isinstance(value, bool):
            return _encode_record(
                0x205, cell_header + pack("??", value is True, value is ERROR)
            )
        if isinstance(value, str):
            if column % 2:
                return _encode_record(0x204, cell_header + _encode_text(value))
            shared_strings.append(value)
            return _encode_record(
                0xFD, cell_header + pack("<I", len(shared_strings) - 1)
            )
        style, number = _styled_number(value, column, uses_1904)
        if isinstance(number, int) and abs(number) < 2**29:
            return _encode_record(
                0xBD, pack("<HHHiH", row, column, style, number << 2 | 2, column)
            )
        if isinstance(value, date):
            return _encode_record(
                0x27E, pack("<HHHi", row, column, style, int(number * 100) << 2 | 3)
            )
        return _encode_record(0x203, pack("<HHHd", row, column, style, number))

    cells = b"".join(
        encode_cell(row, column, value)
        for row, values in sheet.items()
        for column, value in enumerate(values)
        if value is not None
    )
    sst_chunks = [pack("<II", len(shared_strings), len(shared_strings))]
    for string in shared_strings:
        sst_chunks[-1] += _encode_text(string)[:2] + _encode_text(string[:2])[2:]
        if string[2:]:
            sst_chunks.append(_encode_text(string[2:])[2:])

    bof = _encode_record(0x809, pack("<H14x", 0x600))
    eof = _encode_record(0x0A, b"")
    workbook_globals = b"".join(
        (
            bof,
            _encode_record(0x22, pack("<H", uses_1904)),
            *(
                _encode_record(0x41E, pack("<H", n) + _encode_text(code))
                for n, code in _CUSTOM_FORMATS.items()
            ),
            *(_encode_record(0xE0, pack("<2xH16x", n)) for n in _STYLE_FORMATS),
            *(
                _encode_record(0x3C if n else 0xFC, chunk)
                for n, chunk in enumerate(sst_chunks)
            ),
        )
    )

    def encode_boundsheet(offset: int) -> bytes:
        return _encode_record(0x85, pack("<I2x", offset) + _encode_text("List"))

    workbook_globals += (
        encode_boundsheet(len(workbook_globals + encode_boundsheet(0) + eof)) + eof
    )
    return _build_compound_file(workbook_globals + bof + cells + eof)


def _encode_record(record_type: int, data: bytes) -> bytes:
    return pack("<HH", record_type, len(data)) + data


def _encode_text(value: str) -> bytes:
    utf16_bytes = value.encode("utf-16-le")
    body = b"\0" + value.encode() if value.isascii() else b"\1" + utf16_bytes
    return pack("<H", len(utf16_bytes) // 2) + body


def _build_compound_file(stream: bytes) -> bytes:
    """Wrap the stream in an OLE compound file. Sector order: FAT, directory, mini FAT, stream."""

    def encode_fat(*entries: int) -> bytes:
        return pack(f"<{len(entries)}i", *entries).ljust(512, b"\xff")

    def encode_directory_entry(name: str, start_sector: int, size: int) -> bytes:
        return name.encode("utf-16-le").ljust(116, b"\0") + pack(
            "<iQ", start_sector, size
        )

    body = stream + bytes(-len(stream) % 512)
    uses_mini_stream = len(stream) < 4096
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<22xHH10xii4xIiiiii", 9, 6, 1, 1, 4096, 2, 1, -2, 0, 0
    )
    directory = encode_directory_entry("Root Entry", 3, len(body))
    directory += encode_directory_entry(
        "Workbook", 0 if uses_mini_stream else 3, len(stream)
    )
    return b"".join(
        (
            header.ljust(512, b"\xff"),
            encode_fat(-3, -2, -2, *range(4, 3 + len(body) // 512), -2),
            directory.ljust(512, b"\0"),
            (
                encode_fat(*range(1, len(body) // 64), -2)
                if uses_mini_stream
                else encode_fat()
            ),
            body,
        )
    )
