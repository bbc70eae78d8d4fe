"""Tests for importing feature sets saved by other tools. All files, including corrupt ones, are synthetic."""

import pytest

from termwatch import cli
from termwatch.sources.stored import VersionedTable
from tests.support import rows_of

PART_FILE_TEMPLATE = "part-0000{}-00000000-0000-0000-0000-000000000000.c000.csv"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def make_feature_set(last_room):
    """Return a 30-row CSV in which the undeclared ``score`` column determines the label."""
    rooms = [*(f"0{n % 3}" for n in range(29)), last_room]
    rows = [
        f"{n},{n + 100},4.5,2.0,{n % 2}.0,{n % 2}.{n:02d},{room}"
        for n, room in enumerate(rooms)
    ]
    return "\n".join(["Unnamed: 0,id,GPA,exam,is_dropout,score,room", *rows])


@pytest.mark.parametrize("area", ["features", "test"])
def test_cli_imports_sets_and_prints_columns(spark, tmp_path, capsys, area):
    config = f'output = "{tmp_path}/out"\nlocations = {{ features = "{tmp_path}/out/features" }}'
    write_files(tmp_path, {"run.toml": config, "old/a.csv": "id,essay\n1,2.5\n"})
    cli.main(
        [
            "import-sets",
            f"{tmp_path}/run.toml",
            "static",
            f"{tmp_path}/old",
            "--area",
            area,
        ]
    )
    assert "essay" in capsys.readouterr().out
    (row,) = rows_of(VersionedTable(spark, f"{tmp_path}/out/{area}/static").read())
    assert (row["essay"], row["num_times_enrolled"]) == (2.5, 0)
