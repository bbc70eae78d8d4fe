"""Binning vectors into the blocks that boosting reads. All vectors are made up for the test."""

import numpy as np

from termwatch.models import passes
from termwatch.models.binning import BinGrid
from termwatch.models.train_sets import TrainSet
from termwatch.session import materialize
from tests.support import session_settings


def test_save_blocks_preserves_all_rows_without_sorting(spark, monkeypatch, capsys):
    columns = (
        "id AS target_id",
        "if(id < 60, 'a', 'b') AS model",
        "int(id % 2) AS label",
    )
    vectors_df = spark.range(100).selectExpr(
        *columns, "array(double(id % 10), 0D, double(id DIV 10)) AS slots"
    )
    train_sets = [TrainSet("a", "a", 60, 30, 30), TrainSet("b", "b", 40, 20, 20)]
    borders = np.arange(32) + 0.5
    grids = [
        BinGrid(np.array(slots), np.tile(borders, (len(slots), 1)))
        for slots in ([0, 2], [2, 1, 0])
    ]

    def explain_and_materialize(df, options):
        df.explain()
        return materialize(df, options)

    monkeypatch.setattr(passes, "materialize", explain_and_materialize)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        blocks_df = passes._save_blocks(vectors_df, train_sets, grids, [3, 2], 2)
    blocks = list(passes._unpack_blocks(blocks_df.toArrow().to_batches()))
    rows = [
        (block.number, label, *bins)
        for block in blocks
        for label, bins in zip(block.labels, block.bins.T)
    ]
    expected = [
        (0, n % 2, n % 10, n // 10) if n < 60 else (1, n % 2, n // 10, 0, n % 10)
        for n in range(100)
    ]
    assert sorted(block.number for block in blocks) == [0, 0, 0, 1, 1]
    assert sorted(rows) == sorted(expected)
    assert "Sort" not in capsys.readouterr().out
