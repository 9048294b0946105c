"""Keep-one-row-per-key operators.

Both use ``max_by`` over a struct of the whole row, an aggregate that Spark
combines map-side: a key that holds a large share of all rows is reduced
inside each input partition before the shuffle, so no task ever receives
all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str], best: Column) -> DataFrame:
    """One row per ``keys``: the row with the largest ``best`` (a struct sorts field by field).

    Build ``best`` so that it is total, e.g. ``struct(score, -id)`` for
    "largest score, ties to the smallest id". NULL fields sort lowest.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(row, best).alias("_best")).select("_best.*")


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value."""
    return keep_best(df, keys, -F.col(order))
