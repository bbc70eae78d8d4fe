"""Decode delivered files on the executors, one file or file split at a time.

Only cell parsing runs in Python. Type casts, date parsing and reports use Spark expressions.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, chain, dropwhile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwatch.functions.text import join_sorted
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.session import materialize, get_parallelism
from termwatch.sources import csv_text, xlsx_sheet

# Pickle these small modules by value so that executors do not need the package installed.
for _module in (csv_text, xlsx_sheet, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_ROWS_PER_BATCH = 10_000
# Files are hashed into buckets (lanes) of up to this many tasks and sorted by size per lane, avoiding a global sort.
_TASKS_PER_LANE = 64
_SHEET_ROW_SCHEMA = pa.schema(
    {"row_no": pa.int64(), "cells": pa.list_(pa.string()), "kinds": pa.string()}
)

# Data rows populate ``row_no``; the summary row for each file or split populates ``summary``.
_DECODED_SCHEMA = """
    file_id bigint, file_name string, row_no bigint, cells array<string>, kinds string,
    extras map<string, string>, surplus array<string>,
    summary struct<folder string, size_bytes bigint, ignored boolean, problem string,
                   data_rows bigint, missing array<string>>
"""


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a CSV file whose first record is the header."""

    headers: tuple[str, ...]
    encoding: str = "utf-8-sig"
    separator: str = ","
    suffix: str = ".csv"

    def read(self, content: bytes) -> tuple[list[str | None], Iterable[pa.Table]]:
        """Return the file's header and its data records mapped to the expected headers."""
        lines = csv_text.read_csv(content, self.encoding, self.separator)
        header = lines[:1].flatten().to_pylist()
        records = lines[1:]
        has_surplus = records.value_lengths().to_numpy() > len(header)
        valid_records = records.filter(~has_surplus)
        field_indices = [
            header.index(name) if name in header else len(header)
            for name in self.headers
        ]
        extra_headers = [
            name for name in dict.fromkeys(header) if name and name not in self.headers
        ]
        extras = csv_text.select_fields(
            valid_records, list(map(header.index, extra_headers))
        )
        accepted = {
            "row_no": np.flatnonzero(~has_surplus),
            "cells": csv_text.select_fields(valid_records, field_indices),
            "extras": pa.MapArray.from_arrays(
                extras.offsets,
                pa.array(extra_headers * len(valid_records), "string"),
                extras.values,
            ),
        }
        rejected = {
            "row_no": np.flatnonzero(has_surplus),
            "surplus": records.filter(has_surplus),
        }
        return header, [pa.table(accepted), pa.table(rejected)]


@dataclass(frozen=True)
class WorkbookLayout:
    """Layout of a workbook whose header is on ``header_row`` of the first sheet."""

    headers: tuple[str, ...]
    header_row: int = 1
    suffix: str = ".xlsx"

    def read(self, content: bytes) -> tuple[list[str], Iterable[pa.Table]]:
        """Return the sheet's header and the data rows that have a value in at least one expected column.

        Rows are decoded lazily, one batch at a time.
        """
        sheet = dropwhile(
            lambda row: row[0] < self.header_row, xlsx_sheet.read_first_sheet(content)
        )
        first_row = next(sheet, (self.header_row, {}))
        header = first_row[1] if first_row[0] == self.header_row else {}
        columns = {text: column for column, (text, _) in reversed(header.items())}

        def iter_data_rows() -> Iterator[dict]:
            for row_number, cells in chain([first_row], sheet):
                values, cell_types = zip(
                    *(
                        cells.get(columns.get(name), (None, xlsx_sheet.TEXT))
                        for name in self.headers
                    )
                )
                if row_number > self.header_row and any(values):
                    yield {
                        "row_no": row_number,
                        "cells": values,
                        "kinds": "".join(cell_types),
                    }

        batches = batched(iter_data_rows(), _ROWS_PER_BATCH)
        return list(columns), (
            pa.Table.from_pylist(rows, _SHEET_ROW_SCHEMA) for rows in batches
        )


Layout = CsvLayout | WorkbookLayout


def _decode_file(
    file: dict, layout: Layout | None, with_rows: bool
) -> Iterator[pa.Table]:
    ignored = layout is None or not file["file_name"].endswith(layout.suffix)
    file_keys = {name: file[name] for name in ("file_id", "file_name")}
    error_message = file["problem"]
    row_count = 0
    missing_headers = None
    if not ignored and file["content"]:
        try:
            header, batches = layout.read(file["content"])
            missing_headers = [name for name in layout.headers if name not in header]
            for batch in filter(len, batches):
                row_count += len(batch)
                if with_rows:
                    row_numbers = batch["row_no"].to_numpy() + file["first_record"]
                    columns = dict(
                        zip(batch.column_names, batch.columns), row_no=row_numbers
                    )
                    yield pa.table(
                        columns
                        | {
                            name: pa.repeat(value, len(batch))
                            for name, value in file_keys.items()
                        }
                    )
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt files raise many exception types in the zip, XML and text decoders; none should fail the job.
            error_message = f"{type(error).__name__}: {error}"
    diagnostics = {
        "ignored": ignored,
        "problem": error_message,
        "data_rows": row_count,
        "missing": missing_headers,
    }
    summary = {
        "folder": file["folder"],
        "size_bytes": file["size_bytes"],
        **diagnostics,
    }
    yield pa.Table.from_pylist([{**file_keys, "summary": summary}])


def decode(
    files: DataFrame, layouts: Mapping[str, Layout], with_rows: bool = True
) -> DataFrame:
    """Parse ``files`` into rows of cells, in the header order defined by each folder's layout.

    ``files`` must have ``file_id``, ``folder``, ``file_name`` and ``content``. Workbook rows are streamed as they
    are decoded, so a file that fails midway may emit partial output; ``decode_and_materialize`` filters it out.
    """
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_table = arrow_schema.empty_table()
        file_records = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for file in file_records:
            for table in _decode_file(file, layouts.get(file["folder"]), with_rows):
                aligned_table = pa.concat_tables(
                    [empty_table, table], promote_options="default"
                )
                yield from filter(len, aligned_table.to_batches(_ROWS_PER_BATCH))

    unsplit_defaults = {
        "size_bytes": F.length("content"),
        "first_record": F.lit(0),
        "problem": F.lit(None).cast("string"),
    }
    splits_df = files.withColumns(
        {
            name: value
            for name, value in unsplit_defaults.items()
            if name not in files.columns
        }
    )
    splits_df = splits_df.select(
        "file_id", "folder", "file_name", "content", *unsplit_defaults
    )
    # Decoding costs far more than shuffling the bytes, so repartition first to balance the load.
    num_partitions = get_parallelism(files.sparkSession)
    if all(isinstance(layout, WorkbookLayout) for layout in layouts.values()):
        return partition_by_size(splits_df, num_partitions).mapInArrow(
            decode_batches, schema
        )
    return splits_df.repartition(num_partitions, "file_id", "first_record").mapInArrow(
        decode_batches, schema
    )


def decode_and_materialize(
    files: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Materialize the result of ``decode``, keeping only the summary for files that failed to decode."""
    decoded_df = materialize(decode(files, layouts))
    partial_files_df = decoded_df.where(
        "summary.problem IS NOT NULL AND summary.data_rows > 0"
    ).select("file_id")
    if (
        all(isinstance(layout, CsvLayout) for layout in layouts.values())
        or partial_files_df.isEmpty()
    ):
        return decoded_df
    data_df = join_lookup(
        decoded_df.where("summary IS NULL"), partial_files_df, ["file_id"], "left_anti"
    )
    return union_by_name([data_df, decoded_df.where("summary IS NOT NULL")])


def partition_by_size(files: DataFrame, min_partitions: int) -> DataFrame:
    """Balance unsplittable files by ``size_bytes`` across at least ``min_partitions`` partitions, largest first.

    Hash partitioning ignores file size, so it can cause skew by assigning several large files to one task.
    """
    num_lanes = math.ceil(min_partitions / _TASKS_PER_LANE)
    tasks_per_lane = math.ceil(min_partitions / num_lanes)
    lane = F.col("lane")
    size = F.col("size")
    bucketed_df = files.select(
        "file_id",
        "size_bytes",
        F.pmod(F.xxhash64("file_id"), F.lit(num_lanes)).alias("lane"),
    )
    sizes_df = (
        bucketed_df.repartition(lane)
        .groupBy(lane, "file_id")
        .agg((F.sum("size_bytes") + 1).alias("size"))
    )
    lane_window = Window.partitionBy(lane)
    midpoint = F.sum(size).over(lane_window.orderBy(size.desc(), "file_id")) - size / 2
    partition_id = (
        lane * tasks_per_lane
        + F.floor(tasks_per_lane * midpoint / F.sum(size).over(lane_window))
    ).cast("int")
    assigned_df = join_lookup(
        files, sizes_df.select("file_id", partition_id.alias("task")), ["file_id"]
    )
    return assigned_df.repartitionById(num_lanes * tasks_per_lane, F.col("task")).drop(
        "task"
    )


def build_file_report(decoded_df: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per file with its status (``ok``, ``empty``, ``broken`` or ``ignored``) and missing headers.

    ``extra_fields`` lists additional summary fields to include.
    """
    summaries_df = decoded_df.where(F.col("summary").isNotNull()).select(
        "file_id", "file_name", "summary.*"
    )
    files = summaries_df.groupBy(
        "file_id", "folder", "file_name", "size_bytes", "ignored", "problem", "missing"
    ).agg(F.sum("data_rows").alias("data_rows"))
    status = (
        F.when(F.col("ignored"), "ignored")
        .when(F.col("problem").isNotNull(), "broken")
        .when(F.col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return files.select(
        "file_id",
        "folder",
        "file_name",
        "size_bytes",
        status.alias("status"),
        F.when(status.isin("ok", "empty"), F.col("data_rows")).alias("data_rows"),
        F.when(status == "ok", join_sorted(F.col("missing"))).alias("missing_headers"),
        "problem",
        *extra_fields,
    )
