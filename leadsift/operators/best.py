"""The k best entries of each row: kept while a task runs, and merged over tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One in so many entries is searched first, for scores that the search over all entries need not go below.
FIRST_SHARE = 64

SCHEMA = "row int, id bigint, score bigint"


def lowest(kind: type) -> float | int:
    """A score below all others, in whole numbers or floating point."""
    return -np.inf if kind is float else np.iinfo(np.int64).min


class Best:
    """The ``k`` highest scores of each row so far, equal scores by smaller id.

    ``least`` is a score that each row's k-th best entry is known to reach; lower entries are not kept.
    """

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.row, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, least.dtype)

    def add(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Offer entries; an id may occur once in a row."""
        good = score >= self.least[row]
        if not good.any():
            return
        row, ids, score = (np.concatenate(x) for x in ((self.row, row[good]), (self.id, ids[good]), (self.score, score[good])))
        order = np.lexsort((ids, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == self.k - 1
        self.least[row[last]] = np.maximum(self.least[row[last]], score[order[last]])
        kept = place < self.k
        self.row, self.id, self.score = row[kept], ids[order[kept]], score[order[kept]]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.row.astype(np.int32)), pa.array(self.id), pa.array(self.score)], names=["row", "id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best entries of each row, with their rank from 1."""
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def best_entries(search: Callable[[DataFrame, np.ndarray], DataFrame], entries: DataFrame, rows: int, k: int, kind: type = int) -> DataFrame:
    """The ``k`` best entries (row, id, score, rank) of each of ``rows`` rows.

    ``search(entries, least)`` returns row, id and score of all entries that can be among the best of
    what it is given, but for scores below the row's ``least``. It runs over a share of the entries
    first: their k-th best scores are reached by the result too, so each task of the second run, over
    all entries, returns only the few that surpass them.
    """
    least = np.full(rows, lowest(kind), np.dtype(kind))
    share = entries.filter(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0)
    first = ranked(search(share, least), k).filter(F.col("rank") == k).select("row", "score").toArrow()
    least[first["row"].to_numpy()] = first["score"].to_numpy()
    return ranked(search(entries, least), k)


def batches(queries: DataFrame, size: int, most: int) -> list[DataFrame]:
    """``queries`` (with a column id) in parts of ``most / 2`` on average, by hash; ``size`` is their number."""
    parts = -(-2 * size // most)
    return [queries.filter(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)) == i) for i in range(parts)]
