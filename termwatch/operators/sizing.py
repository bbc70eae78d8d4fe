"""Partition sizing by row count for sorts and aggregations.

Spark sizes tasks by compressed bytes. Logs and counts compress well and explodes multiply rows, so a single task
can end up with millions of rows. For operations that hold their rows in memory, the partition count therefore
scales with the data while the partition size stays bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.termwatch.taskRows"
DEFAULT_TASK_ROWS = 500_000


def repartition_for_load(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` for an operation that processes about ``estimated_rows`` rows in total.

    A subsequent window, aggregation or join on the same keys needs no further shuffle. If the rows fit in one task
    per core, partitioning is left to Spark. The row count does not affect results, so it need not be exact.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        estimated_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df
    )
