"""Test helpers for comparing results and building small source tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termwatch.sources.schemas import RECORD_SOURCES, SOURCES, get_schema_ddl
from termwatch.sources.tables import to_records

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(source: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's raw schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (field.name, _ARROW_TYPES[field.data_type]) for field in SOURCES[source]
        ),
    )


def make_raw_df(spark: SparkSession, source: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows), get_schema_ddl(source))


def make_records_df(
    spark: SparkSession, source: str, rows: Sequence[Mapping]
) -> DataFrame:
    return to_records(make_raw_df(spark, source, rows), source)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write one Parquet file per source and return the directory. Sources missing from ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, tables.get(source, [])),
            data_dir / f"{source}.parquet",
        )
    return str(data_dir)


def rows_of(table: DataFrame) -> list[dict]:
    return table.toArrow().to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for source in RECORD_SOURCES:
            connection.sql(
                f"CREATE VIEW {source} AS FROM read_parquet('{data_dir}/{source}.parquet')"
            )
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: DataFrame | Sequence[Mapping]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def sort_key(row: Mapping) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [0.0 if isinstance(value, float) else value for value in values]
        return repr(exact_values), [
            value for value in values if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"


def roc_auc(rows: Sequence[Mapping]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (dropout, non-dropout) pairs. Ties count as half."""
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in rows if row["is_dropout"] == label])
        for label in (1, 0)
    )
    return float(
        (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
