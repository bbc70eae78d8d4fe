"""Generator expressions for unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.functions.sql import string_literal, quoted


def explode_entries(entries: Mapping[str, Sequence[str]], *output_cols: str) -> Column:
    """Build a generator expression that emits one row per entry, with its key and SQL expressions as ``output_cols``."""
    rows = (
        zip((string_literal(key), *exprs), output_cols, strict=True)
        for key, exprs in entries.items()
    )
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for sql, name in row) + ")"
        for row in rows
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def melt(
    columns: Sequence[str], name_col: str, value_col: str, data_type: str
) -> Column:
    """Build a generator expression that unpivots ``columns``, casting values to ``data_type`` and preserving nulls."""
    return explode_entries(
        {column: [f"CAST({quoted(column)} AS {data_type})"] for column in columns},
        name_col,
        value_col,
    )
