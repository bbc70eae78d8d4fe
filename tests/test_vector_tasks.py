"""Vectors are built in tasks that do not grow with the data. All rows are made up for the test."""

from termwatch.models import vectors
from termwatch.models.settings import ModelSettings
from termwatch.session import materialize
from tests.test_task_sizes import NUM_ROWS, max_task_row_fraction, force_small_tasks


def test_vectors_with_rare_values_are_assembled_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    feature_exprs = "string(id % 3) AS level", "string(id DIV 2) AS room"
    df = spark.range(NUM_ROWS).selectExpr(
        "id AS target_id",
        "'m' AS model",
        "int(id % 6 < 2) AS is_dropout",
        *feature_exprs,
    )
    df = materialize(df)
    encoder = vectors.TargetEncoder.fit(
        df, ModelSettings(), str(tmp_path / "encodings")
    )
    monkeypatch.setattr(vectors, "_BROADCAST_BYTES", 5_000)
    with force_small_tasks(spark, 3 * NUM_ROWS):
        assert max_task_row_fraction(encoder.encode(df)) < 0.25
