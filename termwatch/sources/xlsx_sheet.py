"""Executor-side parsing of a workbook's first sheet. Spark has no built-in XLSX reader."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile

TEXT, NUMBER, DATE = "t", "n", "d"

# Ids of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAYS_FROM_1900_TO_1904 = 1462

Cell = tuple[str, str]


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells as (text, kind), keyed by column number.

    Numbers are formatted as their shortest decimal, and dates as the number of days since 1899-12-30.
    """
    with ZipFile(io.BytesIO(content)) as package:
        workbook_path = next(
            path
            for rel_type, path in _read_relationships(package, "").values()
            if rel_type == "officeDocument"
        )
        workbook = ElementTree.fromstring(package.read(workbook_path))
        relationships = _read_relationships(package, workbook_path)
        part_paths = dict(relationships.values())
        shared_strings = [
            _text(item)
            for item in _iter_elements(package, part_paths.get("sharedStrings"), "si")
        ]
        date_styles = _read_date_styles(package, part_paths.get("styles"))
        uses_1904_epoch = any(
            option.get("date1904") in ("1", "true")
            for option in workbook.iterfind("{*}workbookPr")
        )
        sheet_id = next(
            value
            for name, value in workbook.find("{*}sheets/{*}sheet").items()
            if name.endswith("}id")
        )

        row_number = 0
        for row in _iter_elements(package, relationships[sheet_id][1], "row"):
            row_number, column_number, cells = int(row.get("r", row_number + 1)), 0, {}
            value_tag = row.tag.removesuffix("row") + "v"
            for cell in row:
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                cell_type, text, kind = (
                    cell.get("t", "n"),
                    cell.findtext(value_tag),
                    TEXT,
                )
                if cell_type == "inlineStr":
                    text = "".join(map(_text, cell))
                elif text and cell_type == "s":
                    text = shared_strings[int(text)]
                elif text and cell_type == "n":
                    kind = DATE if cell.get("s", "0") in date_styles else NUMBER
                    text = _format_shortest_decimal(
                        text,
                        (
                            _DAYS_FROM_1900_TO_1904
                            if uses_1904_epoch and kind == DATE
                            else 0
                        ),
                    )
                if text:
                    cells[column_number] = (text, kind)
            yield row_number, cells


def _read_relationships(package: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part_path``, keyed by relationship id."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    paths = (
        posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        for rel in relationships
    )
    return {
        rel.get("Id"): (posixpath.basename(rel.get("Type")), path)
        for rel, path in zip(relationships, paths)
    }


def _iter_elements(
    package: ZipFile, part_path: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements named ``tag`` without loading the whole XML part into memory."""
    if part_path is not None:
        with package.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    if "_x" not in text:
        return text
    unescaped = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_date_styles(package: ZipFile, part_path: str | None) -> set[str]:
    if part_path is None:
        return set()
    styles = ElementTree.fromstring(package.read(part_path))
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("[dmyhs]", symbols, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_shortest_decimal(raw_value: str, offset: int) -> str:
    if raw_value.isdigit():
        # Avoid converting to float, which would lose precision on 64-bit ids.
        return str(int(raw_value) + offset)
    return format(Decimal(repr(float(raw_value) + offset)).normalize(), "f")
