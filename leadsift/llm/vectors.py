"""Vectors of whole numbers: read from embedding tables, and their exact inner products in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsift.session import written

#: Each component x becomes floor(STEPS * x).
STEPS = 256
#: Queries that are sent to all tasks at once, at most.
QUERIES_AT_ONCE = 1 << 15
#: Rows that a task handles at a time.
SLICE_ROWS = 4096


@dataclass
class Vectors:
    """A written table (id, vector, extra columns) with its size, the longest vector's components and the largest length squared."""

    table: DataFrame
    rows: int
    width: int
    square: float


def integer_vectors(table: DataFrame, key: str, vector: str, extra: tuple[str, ...] = ()) -> Vectors:
    """Vectors of ``table`` in whole numbers, one row per id.

    Rows without id or vector, with a component that is null or not finite, or with a null in an extra
    column take no part. Of rows with the same id the least counts. Shorter vectors count as if zeros
    followed.
    """
    x = F.col(vector)
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(STEPS * v.cast("double")))
    rows = table.filter(usable).select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"), *extra).dropna()
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", *extra)).alias("r")).select("id", "r.*")
    # Dealt by the extra columns, so that rows alike in them are searched together.
    rows = written(rows.repartitionByRange(*extra, F.xxhash64("id")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    size = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    return Vectors(rows, size[0], size[1] or 0, size[2] or 0.0)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow list column as rows of ``width`` whole numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy()[offsets[0] : offsets[-1]]
    n = np.diff(offsets)
    out = np.zeros((len(n), width), np.int64)
    out[np.arange(width) < n[:, None]] = values
    return out


def exact_kind(largest: float) -> type:
    """The fastest number type in which sums of products up to ``largest`` are exact."""
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
