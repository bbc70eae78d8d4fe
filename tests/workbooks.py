"""Helpers for building small XLSX workbooks in tests."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_ESCAPES = {"\r": "_x000D_", "\uffff": "_xFFFF_"}
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
    <numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
             <numFmt numFmtId="165" formatCode='0" days"'/></numFmts>
    <cellXfs><xf numFmtId="165"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>"""


class RichTextXml(str):
    """Raw inner XML of a string item containing rich text runs."""


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIP_TYPES_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{elements}</Relationships>"


def build_workbook(
    rows: Mapping[int, Sequence], shared: bool = True, use_1904_epoch: bool = False
) -> bytes:
    """Build a workbook with ``rows``, keyed by row number, on its first sheet, which is stored as ``sheet2.xml``."""
    shared_strings = []
    epoch = datetime(1904, 1, 1) if use_1904_epoch else datetime(1899, 12, 30)

    def build_cell_xml(row: int, column: int, value: object) -> str:
        address = f"{'A' if column > 25 else ''}{chr(ord('A') + column % 26)}{row}"
        if isinstance(value, datetime):
            return f'<c r="{address}" s="{1 + row % 2}"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_xml = (
            value
            if isinstance(value, RichTextXml)
            else f"<t>{escape(value, _ESCAPES)}</t>"
        )
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{row}">{"".join(build_cell_xml(row, *cell) for cell in enumerate(values))}</row>'
        for row, values in rows.items()
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}"><workbookPr date1904="{int(use_1904_epoch)}"/><sheets>
            <sheet name="data" sheetId="2" r:id="data"/><sheet name="notes" sheetId="1" r:id="notes"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {
                "notes": ("worksheet", "worksheets/sheet1.xml"),
                "data": ("worksheet", "/xl/worksheets/sheet2.xml"),
                "styles": ("styles", "styles.xml"),
                "strings": ("sharedStrings", "sharedStrings.xml"),
            }
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()
