"""Feature, train and test sets, partitioned by cohort and stored as Parquet or exported as CSV for other tools."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.text import folder_name
from termwatch.session import create_local_dataframe
from termwatch.sources import filesystem
from termwatch.sources.stored import VersionedTable

# The set name defaults to the cohort. This column overrides it, e.g. for sets read from standalone files.
SET_NAME_COLUMN = "set_name"
EMPTY, UNREADABLE = "empty", "unreadable"

# Used only to name the partition directory; the original set name is preserved in the data.
_SET_PARTITION_COLUMN = "cohort_set"

# Preserve whitespace, escape quotes by doubling, and write null as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def set_name_column(rows: DataFrame) -> Column:
    """Return the column that holds each row's set name."""
    return F.col(SET_NAME_COLUMN if SET_NAME_COLUMN in rows.columns else "cohort")


def _partition_by_set(rows: DataFrame, is_partitioned: bool = False) -> DataFrame:
    """Add the partition column and rebalance if needed, so small cohorts get one file and large ones many tasks."""
    keyed_df = rows.withColumn(
        _SET_PARTITION_COLUMN, folder_name(set_name_column(rows))
    )
    return (
        keyed_df
        if is_partitioned
        else keyed_df.hint("rebalance", _SET_PARTITION_COLUMN)
    )


@dataclass(frozen=True)
class CohortSets:
    """The sets of all cohorts under ``path``, replaced in a single atomic write.

    With ``csv_copies``, every version is also exported to a directory of the same name under ``path/csv``.
    """

    spark: SparkSession
    path: str
    csv_copies: bool = False

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, partition_by=[_SET_PARTITION_COLUMN]
        )

    def write(self, rows: DataFrame, is_partitioned: bool = False) -> DataFrame:
        """Replace all sets with ``rows`` and return the data read back from storage.

        Rows read from saved sets are already partitioned by set; use ``is_partitioned`` to skip the shuffle.
        """
        saved_df = self.table.replace(_partition_by_set(rows, is_partitioned)).drop(
            _SET_PARTITION_COLUMN
        )
        if self.csv_copies:
            export_csv_sets(
                saved_df, f"{self.path}/csv/{posixpath.basename(self.table.location())}"
            )
        return saved_df

    def read(self, cohort: str | None = None, skip_damaged: bool = False) -> DataFrame:
        """Read all sets, or a single cohort's set using partition pruning."""
        rows = self.table.read(ignoreCorruptFiles=str(skip_damaged))
        return (
            rows
            if cohort is None
            else rows.filter(F.col(_SET_PARTITION_COLUMN) == folder_name(F.lit(cohort)))
        ).drop(_SET_PARTITION_COLUMN)

    def find(
        self, read_csv: Callable[[str], tuple[DataFrame, DataFrame]]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the readable sets under ``path``, and the ``set_name`` and ``status`` of unusable ones.

        The directory may hold a versioned table, plain Parquet files with a ``cohort`` column, or CSV files, which
        are delegated to ``read_csv``. Return None if the directory is missing or has only uncommitted versions.
        """
        empty_report_df = create_local_dataframe(
            self.spark, [], f"{SET_NAME_COLUMN} string, status string"
        )
        if self.table.exists():
            return self.read(skip_damaged=True), empty_report_df
        if not filesystem.exists(self.spark, self.path) or self.table.is_begun():
            return None
        reader = self.spark.read.option("pathGlobFilter", "*.parquet")
        escaped_path = filesystem.escape_glob(self.path)
        if not reader.load(
            escaped_path, "binaryFile", recursiveFileLookup=True
        ).isEmpty():
            return (
                reader.load(escaped_path, "parquet", recursiveFileLookup=False),
                empty_report_df,
            )
        return read_csv(self.path)


def export_csv_sets(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header to the new directory ``path``, partitioned by set."""
    _partition_by_set(rows).write.options(**CSV_OPTIONS).partitionBy(
        _SET_PARTITION_COLUMN
    ).csv(path)
