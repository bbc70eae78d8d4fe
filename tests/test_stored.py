from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termwatch import session
from termwatch.session import create_local_dataframe
from termwatch.sources import filesystem, stored
from termwatch.sources.feature_sets import CohortSets
from termwatch.sources.stored import VersionedTable
from tests.support import assert_same_rows, rows_of


def pairs(spark, rows):
    return create_local_dataframe(spark, rows, "key string, value int")


def collect_key_values(df):
    return {row["key"]: row["value"] for row in rows_of(df)}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name] {x}"))
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(pairs(spark, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("stop"))
                .otherwise("b")
                .alias("key")
            )
        )
    assert collect_key_values(table.read()) == {"a": 1}

    assert collect_key_values(table.replace(pairs(spark, []))) == {}
    assert collect_key_values(original_df) == {"a": 1}
    assert len(table.superseded()) == 1


def test_replayed_append_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    for version, rows in [
        (0, []),
        (1, [("a", 1)]),
        (1, [("a", 1)]),
        (2, [("a", 2)]),
        (3, []),
    ]:
        table.append(pairs(spark, rows), version)
    assert_same_rows(table.read(), [{"key": "a", "value": 1}, {"key": "a", "value": 2}])


def test_compaction_preserves_rows_and_append_idempotency(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    rows = [("a", 1), ("a", 1), (None, 2)]
    for version in range(3):
        table.append(pairs(spark, rows), version)
    for _ in range(2):
        table.compact()
        table.append(pairs(spark, rows), 2)
        assert (
            table.last_version(),
            len(table.superseded()),
            len(table.read().inputFiles()),
        ) == (2, 3, 2)
    table.append(pairs(spark, [("b", 3)]), 3)
    assert_same_rows(table.read(), pairs(spark, [*rows * 3, ("b", 3)]))


def test_append_existence_checks_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    call_counts = []
    monkeypatch.setattr(filesystem, "exists", Mock(wraps=filesystem.exists))
    for version in range(6):
        filesystem.exists.reset_mock()
        table.append(pairs(spark, [("a", version)]), version)
        call_counts.append(filesystem.exists.call_count)
    assert call_counts[1] == call_counts[-1] > 0


def test_rewrite_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_CHANGES_PER_REWRITE", 3)
    table, expected = VersionedTable(spark, str(tmp_path), key=["key"]), {}
    steps = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({None: 2}, ["a"]),
        ({"a": 3}, [None]),
        ({"c": 4}, ["b"]),
        ({"b": 5}, []),
    ]
    for version, (upserts, deleted_keys) in enumerate(steps):
        table.upsert(
            pairs(spark, upserts.items()),
            version,
            pairs(spark, [(key, 0) for key in deleted_keys]),
            note=version,
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_same_rows(
            table.read(),
            [{"key": key, "value": value} for key, value in expected.items()],
        )
    assert (table.note(), len(table.superseded())) == (4, 3)


def test_cohort_names_round_trip_unchanged(spark, tmp_path):
    names = [
        "2023_spring",
        "007",
        "",
        " ",
        "осень/23 %=*",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = create_local_dataframe(
        spark, list(enumerate(names)), "target_id long, cohort string"
    )
    cohort_sets = CohortSets(spark, str(tmp_path))
    assert_same_rows(cohort_sets.write(df), df)
    assert rows_of(cohort_sets.read("осень/23 %=*")) == [
        {"target_id": 4, "cohort": "осень/23 %=*"}
    ]
    assert Path(cohort_sets.table.location(), "cohort_set=2023_spring").is_dir()


def test_new_shared_path_uses_configured_folder(spark):
    assert session.new_shared_path(spark, "work").startswith(
        spark.conf.get(session.SHARED_FOLDER_SETTING)
    )


def test_scratch_scope_deletes_only_its_own_temporary_files(spark):
    shared_dir = Path(session.get_shared_folder(spark))
    df = pairs(spark, [("a", 1)])
    outer_df = session.materialize(df)
    paths_before = set(shared_dir.iterdir())
    with session.scratch_scope(spark):
        (inner_df,) = session.run_concurrently(spark, lambda: session.materialize(df))
        path = session.new_shared_path(spark, "result")
        saved_df = stored.save(inner_df, path)
    assert set(shared_dir.iterdir()) == paths_before | {Path(path)}
    assert collect_key_values(outer_df) == collect_key_values(saved_df) == {"a": 1}


def test_shared_folder_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(mock_spark)


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["id"], bucket_by="id")
    table.upsert(spark.range(200).selectExpr("id", "'old' AS value"))
    table.upsert(
        spark.range(0, 200, 2).selectExpr("id", "'new' AS value"),
        removed=spark.range(9, 10),
    )
    unrelated_files = []
    for file in tmp_path.rglob("*.parquet"):
        bucket_keys = {
            row["id"]
            for part in tmp_path.glob(f"*/{file.parent.name}")
            for row in pq.read_table(part).to_pylist()
        }
        if not bucket_keys & {7, 8, 9}:
            unrelated_files.append(file)
    for file in unrelated_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"junk" * 50)
    assert unrelated_files and dict(table.read_for(spark.range(7, 10)).collect()) == {
        7: "old",
        8: "new",
    }
