"""Type inference for extra columns that are not in the expected schema.

Decoded rows store these fields as strings in the ``extras`` map. A column is numeric within a set of files if all
of its non-empty values in that set are plain decimal numbers. Otherwise it is a string and is preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.text import is_decimal_string
from termwatch.operators.joins import join_lookup
from termwatch.session import materialize
from termwatch.sources.schemas import MAX_EXTRA_COLUMNS

NUMBER, TEXT = "double", "string"


def infer_types(
    df: DataFrame, set_column: str, as_text: Collection[str] = ()
) -> DataFrame:
    """Scan all rows to infer the ``data_type`` and count the non-empty ``fields`` per set and extra ``header``."""
    cells_df = df.select(set_column, F.explode("extras").alias("header", "text"))
    text = _null_if_empty(F.col("text"))
    is_numeric = (F.count_if(~is_decimal_string(text)) == 0) & ~F.col("header").isin(
        list(as_text)
    )
    data_type = F.when(is_numeric, NUMBER).otherwise(TEXT).alias("data_type")
    return materialize(
        cells_df.groupBy(set_column, "header").agg(
            data_type, F.count(text).alias("fields")
        )
    )


def extras_to_arrays(df: DataFrame, set_column: str, types_df: DataFrame) -> DataFrame:
    """Replace ``extras`` with the set's sorted ``number_columns`` and ``text_columns`` and matching value arrays."""
    types_by_prefix = {"number": NUMBER, "text": TEXT}
    headers = (
        F.collect_list(F.when(F.col("data_type") == dtype, F.col("header")))
        for dtype in types_by_prefix.values()
    )
    headers_df = types_df.groupBy(set_column).agg(
        F.array(*map(F.sort_array, headers)).alias("_headers")
    )
    columns = {}
    for index, (prefix, data_type) in enumerate(types_by_prefix.items()):
        names = F.coalesce(F.col("_headers")[index], F.array())
        values = F.transform(
            names, lambda header: _null_if_empty(F.try_element_at("extras", header))
        )
        columns |= {
            f"{prefix}_columns": names,
            f"{prefix}_values": values.cast(f"array<{data_type}>"),
        }
    return (
        join_lookup(df, headers_df, [set_column], "left")
        .withColumns(columns)
        .drop("extras", "_headers")
    )


def extras_to_columns(
    df: DataFrame, set_column: str, types_df: DataFrame, reserved: Collection[str] = ()
) -> DataFrame:
    """Replace ``extras`` with a typed column per header, renamed only if the name collides or is invalid.

    A header with mixed types across sets produces a numeric column and a ``<header>_text`` column. Each is null
    in sets of the other type, so every set's model sees the type inferred for that set.
    """
    distinct_types = F.sort_array(
        F.collect_set(F.when(F.col("fields") > 0, F.col("data_type")))
    )
    header_types = (
        types_df.groupBy("header")
        .agg(distinct_types)
        .limit(MAX_EXTRA_COLUMNS + 1)
        .collect()
    )
    if len(header_types) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_EXTRA_COLUMNS} different headers"
        )

    used_names = {name.lower() for name in (*df.columns, *reserved, "_types")}
    columns = {}
    for header, data_types in sorted(header_types):
        text = _null_if_empty(F.try_element_at("extras", F.lit(header)))
        for data_type, suffix in zip(data_types or [NUMBER], ("", "_text")):
            name = header.replace("${", "{") + suffix
            while name.lower() in used_names:
                name += "_extra"
            used_names.add(name.lower())
            value = (
                F.when(F.col("_types")[header] == data_type, text)
                if len(data_types) > 1
                else text
            )
            columns[name] = value.try_cast(data_type)
    if mixed_type_headers := [
        header for header, data_types in header_types if len(data_types) > 1
    ]:
        type_map = F.map_from_entries(
            F.collect_list(F.struct("header", "data_type"))
        ).alias("_types")
        set_types_df = (
            types_df.filter(F.col("header").isin(mixed_type_headers))
            .groupBy(set_column)
            .agg(type_map)
        )
        df = join_lookup(df, set_types_df, [set_column], "left")
    return df.withColumns(columns).drop("extras", "_types")


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
