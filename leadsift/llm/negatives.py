"""Hard negatives for contrastive training: rows of another label that score high, but not too high.

Candidates are searched through cover trees. A further component gives all candidates the same length,
so that a higher inner product with an anchor means a smaller distance. Every node of a tree knows the
largest distance from its centre to a candidate below it; together with the anchor's distance to the
centre that bounds the scores below the node from both sides. The descent skips nodes whose scores lie
outside an anchor's windows or below what it has already found, takes the most promising leaves first
and verifies their candidates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.nearest import distances
from leadsift.llm.vectors import QUERIES_AT_ONCE, SLICE_ROWS, Vectors, exact_kind, integer_vectors, matrix
from leadsift.operators.best import SCHEMA, Best, batches, best_entries, lowest
from leadsift.session import written

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Candidates of a leaf on average, and the factor by which distances shrink from level to level.
LEAF_ROWS = 64
SHRINK = 1.3
#: Anchors that descend together.
ANCHOR_BLOCK = 1024


@dataclass
class Level:
    """Nodes of one level: centres, covering radii, and each node's parent in the level above."""

    centre: np.ndarray
    radius: np.ndarray
    parent: np.ndarray


def cover_tree(points: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """Levels of a cover tree over the points, the root first, and each point's leaf in the last level.

    Centres are points, each the farthest from those before it. A level holds the centres that were
    farther from all before them than its distance, so they are centres of every level below it too.
    """
    chosen, apart = [0], []
    to = [distances(points, points[:1])[:, 0]]
    away = to[0]
    while len(chosen) * LEAF_ROWS < len(points) and away.max() > 0:
        chosen.append(int(away.argmax()))
        apart.append(away.max())
        to.append(distances(points, points[chosen[-1:]])[:, 0])
        away = np.minimum(away, to[-1])
    to = np.stack(to, 1)
    sizes, limit = [1], apart[0] if apart else 0
    while sizes[-1] < len(chosen):
        limit /= SHRINK
        if (size := 1 + sum(a > limit for a in apart)) > sizes[-1]:
            sizes.append(size)

    leaf = node = to.argmin(1)
    levels = []
    for size, above in zip(sizes[::-1], [*sizes[-2::-1], 1], strict=True):
        radius = np.zeros(size)
        np.maximum.at(radius, node, to[np.arange(len(points)), node])
        parent = to[chosen[:size], :above].argmin(1)
        levels.append(Level(points[chosen[:size]], radius, parent))
        node = parent[node]
    return levels[::-1], leaf


@dataclass
class Anchors:
    """Anchors with the windows of scores, both ends included, that each asks for."""

    ids: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def same_length(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more component, which gives each the length squared ``square``."""
    whole = vectors.astype(np.float64)
    return np.column_stack([whole, np.sqrt(np.maximum(square - (whole * whole).sum(1), 0))])


def descend(best: Best, anchors: Anchors, block: slice, tree: tuple[list[Level], np.ndarray], rows: tuple[np.ndarray, ...], square: float, alike: bool) -> None:
    """Offer ``best`` all candidates of a tree that can be among the best of a window of the anchors in ``block``."""
    ids, label, candidates = rows
    levels, leaf = tree
    vector = anchors.vector[block]
    whole = np.column_stack([vector.astype(np.float64), np.zeros(len(vector))])
    length = (whole * whole).sum(1)[:, None] + square
    lowest, highest = anchors.lowest[block], anchors.highest[block]
    windows = lowest.shape[1]
    slack = 1 + 1e-7 * square
    entry = (block.start + np.arange(len(vector)))[:, None] * windows + np.arange(windows)

    def wanted(least: np.ndarray, most: np.ndarray, some: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Whether scores from ``least`` to ``most`` may hold one that a window still lacks."""
        floor = np.maximum(lowest[some], best.least[entry[some]])
        return np.any([(most >= floor[:, w, None]) & (least <= highest[some][:, w, None]) for w in range(windows)], axis=0)

    open_ = np.isin(anchors.label[block], label)[:, None] if alike else np.ones((len(vector), 1), bool)
    for level in levels:
        apart = distances(whole, level.centre)
        most = (length - np.maximum(apart - level.radius, 0) ** 2) / 2 + slack
        least = (length - (apart + level.radius) ** 2) / 2 - slack
        open_ = open_[:, level.parent] & wanted(least, most)
    order = np.argsort(leaf, kind="stable")
    ends = np.searchsorted(leaf[order], np.arange(most.shape[1] + 1))
    for node in np.argsort(-np.where(open_, most, -np.inf).max(0, initial=-np.inf)):
        some = np.flatnonzero(open_[:, node])
        some = some[wanted(least[some, node, None], most[some, node, None], some)[:, 0]] if len(some) else some
        if not len(some):
            continue
        below = order[ends[node] : ends[node + 1]]
        score = (vector[some] @ candidates[below].T).astype(np.int64)
        fit = ((anchors.label[block][some, None] == label[below]) == alike) & (anchors.ids[block][some, None] != ids[below])
        floor = np.maximum(lowest[some], best.least[entry[some]])
        inside = fit[:, None] & (score[:, None] >= floor[:, :, None]) & (score[:, None] <= highest[some][:, :, None])
        row, window, column = np.nonzero(inside)
        best.add(entry[some[row], window], ids[below[column]], score[row, column])


def windowed(vectors: Vectors, anchors: Anchors, k: int, alike: bool) -> DataFrame:
    """The ``k`` best candidates in each window: row (anchor number times windows plus window), rank, id and score.

    ``alike`` asks for candidates of the anchor's label, else for those of all other labels.
    """
    width, square, kind = vectors.width, vectors.square, exact_kind(vectors.square)
    anchors = Anchors(anchors.ids, anchors.label, anchors.vector.astype(kind), anchors.lowest, anchors.highest)

    def search(entries: DataFrame, least: np.ndarray) -> DataFrame:
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(k, least)
            for part in parts:
                for at in range(0, part.num_rows, SLICE_ROWS):
                    cut = part.slice(at, SLICE_ROWS)
                    candidates = matrix(cut.column("vector"), width)
                    tree = cover_tree(same_length(candidates, square))
                    rows = cut.column("id").to_numpy(), cut.column("label").to_numpy(), candidates.astype(kind)
                    for i in range(0, len(anchors.ids), ANCHOR_BLOCK):
                        descend(best, anchors, slice(i, i + ANCHOR_BLOCK), tree, rows, square, alike)
            yield best.batch()

        return entries.select("id", "label", "vector").mapInArrow(run, SCHEMA)

    return best_entries(search, vectors.table, anchors.lowest.size, k)


def hard_negatives(table: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in the score window.

    Scores are exact inner products of the components floor(256 * x); equal scores come by smaller id.
    A negative scores at least LOWEST and at most HIGHEST percent of the positive. ``anchors`` names
    the ids of the rows to mine for; ``table`` has a column label. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; an anchor without positives, or a positive
    without negatives in its window, gives no row. Which rows take no part is said at
    ``vectors.integer_vectors``.
    """
    vectors = integer_vectors(table, key, vector, ("label",))
    asked = written(vectors.table.join(anchors.select(F.col(key).cast("bigint").alias("id")), "id", "left_semi"), "anchors")

    def mined(batch: DataFrame) -> DataFrame:
        part = batch.toArrow()
        ids, label, whole = part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], vectors.width)
        everything = np.full((len(ids), 1), lowest(int)), np.full((len(ids), 1), np.iinfo(np.int64).max)
        found = windowed(vectors, Anchors(ids, label, whole, *everything), POSITIVES, True).toArrow()
        row, place, positive, score = (found[c].to_numpy() for c in ("row", "rank", "id", "score"))
        low, high = np.ones((len(ids), POSITIVES), np.int64), np.zeros((len(ids), POSITIVES), np.int64)
        low[row, place - 1], high[row, place - 1] = -(-LOWEST * score // 100), HIGHEST * score // 100
        names = {"row": row * POSITIVES + place - 1, "anchor_id": ids[row], "positive_id": positive, "positive_score": score}
        names = batch.sparkSession.createDataFrame(pa.table(names))
        negatives = windowed(vectors, Anchors(ids, label, whole, low, high), NEGATIVES, False)
        return negatives.join(F.broadcast(names), "row").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )

    parts = [mined(batch) for batch in batches(asked, asked.count(), QUERIES_AT_ONCE)]
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return reduce(DataFrame.union, parts) if parts else table.sparkSession.createDataFrame([], schema)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    Every seventh embedding has its label moved on by one of ten, as noise that mining must stand.
    """
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    noisy = table.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(noisy, noisy.filter("vec_id % 50 = 0"))
