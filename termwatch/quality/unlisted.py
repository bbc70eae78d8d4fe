"""Detect unrecognised values that feature computation silently ignores or maps to a default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.operators.joins import union_by_name
from termwatch.operators.reshape import melt
from termwatch.session import create_local_dataframe
from termwatch.sources.tables import Tables
from termwatch.vocabulary import BUILDING_TYPES, GRADES, NO, TEST_TYPES, YES

_ACCEPTED_VALUES = {
    "assessments": {
        "test_type": list(TEST_TYPES),
        "grade": [grade.text for grade in GRADES],
        "has_choice": [YES, NO],
        "chosen": [YES, NO],
    },
    "swipes": {
        "building": [
            building_type.building
            for building_type in BUILDING_TYPES
            if building_type.building
        ]
    },
    "admissions": {"enrolled": [YES, NO]},
}
CHECKED_SOURCES = tuple(_ACCEPTED_VALUES)


def _normalize_text(text: Column) -> Column:
    """Lowercase text and strip whitespace and the diacritics on ё and й, which are often decomposed or omitted."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"[\s\p{Z}\p{M}]", ""), "ёй", "еи"
    )


def find_unlisted_values(tables: Tables) -> DataFrame:
    """Count rows per unlisted value; ``spelt_like`` is the accepted value it matches after normalization, if any."""
    count_dfs, accepted_rows = [], []
    for source, columns in _ACCEPTED_VALUES.items():
        unlisted_exprs = {
            name: F.when(~F.col(name).isin(accepted), F.col(name))
            for name, accepted in columns.items()
        }
        values = (
            tables[source]
            .withColumns(unlisted_exprs)
            .select(melt(list(columns), "column_name", "value", "string"))
        )
        grouped = values.dropna().groupBy(
            F.lit(source).alias("source"), "column_name", "value"
        )
        count_dfs.append(grouped.agg(F.count("*").alias("row_count")))
        accepted_rows += [
            (name, text) for name, accepted in columns.items() for text in accepted
        ]
    unlisted_df = union_by_name(count_dfs)
    accepted_df = create_local_dataframe(
        unlisted_df.sparkSession, accepted_rows, "listed_for string, spelt_like string"
    )
    join_condition = [
        F.col("column_name") == F.col("listed_for"),
        _normalize_text(F.col("value")) == _normalize_text(F.col("spelt_like")),
    ]
    return unlisted_df.join(accepted_df, join_condition, "left").drop("listed_for")
