"""Column expressions for the dropout label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.vocabulary import LABEL


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is 0 or 1, meaning the outcome is known. Never returns null."""
    return F.col(label_col).isNotNull() & F.col(label_col).isin(0, 1)


def count_dropouts(label_col: str = LABEL) -> Column:
    """Return an aggregate expression that counts rows labelled 1."""
    return F.count_if(F.col(label_col) == 1)
