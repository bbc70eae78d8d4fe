"""Import CSV feature sets written by another pipeline as input for downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.sql import quoted
from termwatch.session import run_concurrently
from termwatch.sources.feature_sets import SET_NAME_COLUMN
from termwatch.sources.set_files import SetFiles
from termwatch.sources.stored import save
from termwatch.stages.config import Config
from termwatch.stages.record import Outputs

SET_AREAS = ("features", "train", "test")


def import_sets(
    spark: SparkSession,
    config: Config,
    family: str,
    folder: str,
    area: str = "features",
) -> SetFiles:
    """Overwrite a family's sets in one of ``SET_AREAS`` with typed sets from ``folder``, and return them as read.

    The per-set column report is saved under ``reports/import/<area>/<family>/columns``. Empty or unreadable
    files are listed in the sibling ``skipped`` report.
    """
    outputs = Outputs(spark, config)
    report_dir = f"{config.area('reports')}/import/{area}/{family}"
    set_files = outputs.read_set_files(family, folder)
    run_concurrently(
        spark,
        lambda: outputs.sets(area, family).write(
            nullify_empty_strings(set_files.typed())
        ),
        lambda: save(set_files.column_report(), f"{report_dir}/columns"),
        lambda: save(set_files.skipped(), f"{report_dir}/skipped"),
    )
    return set_files


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, except in the cohort and set name; most tools write both the same way."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in ("cohort", SET_NAME_COLUMN)
    ]
    return df.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in string_columns}
    )
