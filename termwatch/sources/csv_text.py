"""Parse CSV text into records and fields within Spark tasks.

Spark's built-in reader is unsuitable for the input files: it matches columns across files by
position, rejects windows-1251 and cannot detect unterminated quotes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EMPTY_LINES = ("\n", "\r\n")

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_records(text: str, separator: str) -> tuple[list[str], str]:
    """Split ``text`` into records, keeping line endings, and return them with the unparsed remainder.

    The remainder starts at the record with an unterminated quote, if any. A quote opens a quoted
    value only at the start of a field; elsewhere it is a literal character.
    """
    if '"' not in text:
        *complete_lines, last_line = text.split("\n")
        return [line + "\n" for line in complete_lines] + [last_line] * bool(
            last_line
        ), ""
    if text.startswith('"') and text.count('"') == 1:
        return [], text
    field_char = rf"[^{re.escape(separator)}\n]"
    record_pattern = rf'(?:[^"\n]++|(?<!{field_char})"{_QUOTED_CONTENT_PATTERN}"|(?<={field_char})")*+(?:\n|\Z)'
    *records, _ = re.findall(rf"{record_pattern}|(?s:.+)", text)
    remainder = (
        records.pop()
        if records and not re.fullmatch(record_pattern, records[-1])
        else ""
    )
    return records, remainder


def read_csv(content: bytes, encoding: str, separator: str) -> pa.ListArray:
    """Parse CSV bytes into a list of fields per record, header first. Raise ValueError if the file is malformed.

    Empty lines are skipped. Empty fields become null unless they are quoted.
    """
    records, remainder = split_records(content.decode(encoding), separator)
    if remainder:
        raise ValueError("a quote is never closed")
    stripped_records = [
        record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")
        for record in records
    ]
    lines = pa.array(list(filter(None, stripped_records)), pa.string())

    # Split all lines in one vectorized Arrow call, then reparse only those that contain quotes.
    split_lines = pc.split_pattern(lines, separator)
    plain_records = pa.ListArray.from_arrays(
        split_lines.offsets,
        pc.if_else(pc.equal(split_lines.values, ""), None, split_lines.values),
    )
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    quoted_records = pa.array(
        [
            _split_quoted_fields(line, separator)
            for line in lines.filter(has_quote).to_pylist()
        ],
        plain_records.type,
    )
    record_indices = np.where(
        has_quote, len(lines) + has_quote.cumsum() - 1, np.arange(len(lines))
    )
    return pa.concat_arrays([plain_records, quoted_records]).take(record_indices)


def _split_quoted_fields(line: str, separator: str) -> list[str | None]:
    escaped_sep = re.escape(separator)
    matches = re.finditer(
        rf'(?:"({_QUOTED_CONTENT_PATTERN})")?([^{escaped_sep}]*){escaped_sep}',
        line + separator,
    )
    return [
        (
            (match[2] or None)
            if match[1] is None
            else match[1].replace('""', '"') + match[2]
        )
        for match in matches
    ]


def select_fields(records: pa.ListArray, field_indices: list[int]) -> pa.ListArray:
    """Select the fields at ``field_indices`` from each record, using null where the record is too short."""
    offsets = records.offsets.to_numpy()
    value_indices = offsets[:-1, None] + np.array(field_indices, int)
    values = records.values.take(
        pa.array(
            value_indices.ravel(), mask=(value_indices >= offsets[1:, None]).ravel()
        )
    )
    return pa.ListArray.from_arrays(
        np.arange(len(records) + 1) * len(field_indices), values
    )
