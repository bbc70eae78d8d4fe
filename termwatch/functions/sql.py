"""Helpers for building expressions from SQL strings.

Long lists of similar expressions are written as SQL because each takes a single JVM call, whereas the
same expression built from ``Column`` operators takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    if "${" in name:
        raise ValueError(
            f"rename the column {name!r}: Spark SQL would read part of it as a variable"
        )
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def aliased_exprs(exprs_by_alias: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of alias to SQL expression."""
    return [
        F.expr(f"{sql} AS {quoted(alias)}") for alias, sql in exprs_by_alias.items()
    ]


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, treating each name literally."""
    return df.selectExpr(*map(quoted, columns))
