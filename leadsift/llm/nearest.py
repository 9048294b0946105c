"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a fixed set of pivots are computed once and stored. By the triangle
inequality the distance between a query and a candidate is at least the largest difference of their
distances to any pivot, which caps their inner product. Candidates are evaluated in the order of these
caps until the next cap lies below the query's k-th best score: all others are ruled out unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.vectors import QUERIES_AT_ONCE, SLICE_ROWS, Vectors, exact_kind, integer_vectors, matrix
from leadsift.operators.best import SCHEMA, Best, batches, best_entries
from leadsift.session import written

PIVOTS = 48
#: Pivots are chosen from so many vectors, far from one another.
PIVOT_SAMPLE = 2048
#: Queries bounded at a time, and candidates evaluated before the caps are looked at again.
QUERY_BLOCK = 64
STEP = 256


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    a, b = points.astype(np.float64), pivots.astype(np.float64)
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows of the sample, each the farthest from those before it."""
    if not len(sample):
        return sample
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def pivot_table(vectors: Vectors) -> tuple[DataFrame, np.ndarray]:
    """The vectors with a column away, their distances to the pivots; and the pivots."""
    sample = vectors.table.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots, width = choose_pivots(matrix(sample["vector"], vectors.width), PIVOTS), vectors.width

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            away = distances(matrix(part.column("vector"), width), pivots)
            ends = np.arange(len(away) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(away.ravel()))], names=["id", "vector", "away"])

    return written(vectors.table.select("id", "vector").mapInArrow(run, "id bigint, vector array<bigint>, away array<double>"), "pivot-table"), pivots


def evaluate(best: Best, first: int, queries: tuple[np.ndarray, ...], rows: tuple[np.ndarray, ...], slack: float) -> None:
    """Offer ``best`` the rows that can be among the best of a block of queries; ``first`` is the block's first query."""
    own, vector, square, away = queries
    ids, candidates, squares, places = rows
    apart = np.zeros((len(own), len(ids)), np.float32)
    for a, b in zip(away.T, places.T, strict=True):
        np.maximum(apart, np.abs(a[:, None] - b), out=apart)
    caps = (square[:, None] + squares - apart.astype(np.float64) ** 2) / 2 + slack
    order = np.argsort(-caps, axis=1)
    caps = np.take_along_axis(caps, order, 1)
    for at in range(0, len(ids), STEP):
        open_ = np.flatnonzero(caps[:, at] >= best.least[first : first + len(own)])
        if not len(open_):
            return
        some = order[open_, at : at + STEP]
        score = np.matmul(candidates[some], vector[open_][:, :, None])[:, :, 0].astype(np.int64)
        floor = best.least[first + open_]
        if score.shape[1] > best.k:  # one place more, as the query itself may be among them
            floor = np.maximum(floor, np.partition(score, -best.k - 1, axis=1)[:, -best.k - 1])
        row, column = np.nonzero((score >= floor[:, None]) & (ids[some] != own[open_, None]))
        best.add(first + open_[row], ids[some[row, column]], score[row, column])


def nearest(table: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows of ``table`` with the highest inner product, for each query.

    Components are taken as floor(256 * x), scores are exact whole numbers (up to 64 bits), and equal
    scores come by smaller id. ``queries`` names the ids of the rows to search for. Returns query_id,
    rank (from 1), the key column and score. Which rows take no part is said at ``integer_vectors``;
    an empty table, or one with a single row, gives no rows.
    """
    vectors = integer_vectors(table, key, vector)
    entries, pivots = pivot_table(vectors)
    width, kind = vectors.width, exact_kind(vectors.square)
    slack = 1 + 1e-5 * vectors.square  # distances are compared in single precision
    asked = written(entries.join(queries.select(F.col(key).cast("bigint").alias("id")), "id", "left_semi"), "queries")

    def answers(batch: DataFrame) -> DataFrame:
        part = batch.toArrow()
        own, whole = part["id"].to_numpy(), matrix(part["vector"], width)
        square, away = (whole.astype(np.float64) ** 2).sum(1), distances(whole, pivots).astype(np.float32)
        whole = whole.astype(kind)

        def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
            def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                best = Best(k, least)
                for part in parts:
                    for at in range(0, part.num_rows, SLICE_ROWS):
                        cut = part.slice(at, SLICE_ROWS)
                        candidates = matrix(cut.column("vector"), width)
                        squares = (candidates.astype(np.float64) ** 2).sum(1)
                        held = (cut.column("id").to_numpy(), candidates.astype(kind), squares, matrix_of_doubles(cut.column("away")))
                        for i in range(0, len(own), QUERY_BLOCK):
                            block = slice(i, i + QUERY_BLOCK)
                            evaluate(best, i, (own[block], whole[block], square[block], away[block]), held, slack)
                yield best.batch()

            return rows.mapInArrow(run, SCHEMA)

        found = best_entries(search, entries, len(own), k)
        names = batch.sparkSession.createDataFrame(pa.table({"row": pa.array(np.arange(len(own), dtype=np.int32)), "query_id": own}))
        return found.join(F.broadcast(names), "row").select("query_id", "rank", F.col("id").alias(key), "score")

    parts = [answers(batch) for batch in batches(asked, asked.count(), QUERIES_AT_ONCE)]
    return reduce(DataFrame.union, parts) if parts else table.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")


def matrix_of_doubles(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long lists, in single precision."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float32)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(table, table.filter("vec_id % 50 = 0"), 5)
