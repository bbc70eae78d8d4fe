import math
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termwatch import cli
from termwatch.models.saved import ModelSet
from termwatch.models.settings import ModelSettings
from termwatch.plans import sql
from tests.support import rows_of

FAST_SETTINGS = ModelSettings(rounds=2, depth=2)


def index_by_set(report_df):
    rows = rows_of(report_df)
    rows_by_set = {(row["family"], row["cohort"]): row for row in rows}
    assert len(rows_by_set) == len(rows), "a set is reported twice"
    return rows_by_set


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_cli_trains_from_input_folders(spark, small_dir, tmp_path, capsys):
    for file in pq.read_table(f"{small_dir}/export_files.parquet").to_pylist():
        (tmp_path / file["folder"]).mkdir(exist_ok=True)
        (tmp_path / file["folder"] / file["file_name"]).write_bytes(file["content"])
    (tmp_path / "targets" / "extra.csv").write_text(
        "student_id,study_stream\n1,evening\n"
    )
    config_path = tmp_path / "run.toml"
    config_path.write_text(f"""
        output = "{tmp_path}/out"
        families = ["static"]
        folders = {{ targets = "{tmp_path}/targets", admissions = "{tmp_path}/admissions" }}
        locations = {{ models = "{tmp_path}/elsewhere" }}
        model = {{ rounds = 1 }}
    """)
    cli.main(["run", str(config_path)])
    assert "2023_autumn гр 000001" in capsys.readouterr().out
    assert (
        "study_stream"
        in ModelSet.load(
            spark, f"{tmp_path}/elsewhere/static"
        ).encoder.inputs.categories
    )
