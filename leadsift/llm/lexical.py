"""Ranked lexical search of a corpus for many items at once, by two trees.

An item's score of a document is a sum over the item's terms of the term's weight times a number that
grows with the term's occurrences in the document. Items and documents are arranged in trees whose
nodes hold, per term, the largest value below them. The product of two nodes' maxima bounds all scores
between their items and documents. Where the bound lies below the weakest k-th best score of the items
below a node, the whole batch of pairs is ruled out; all others are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.words import FOLD, Texts, span_hashes, text_slices
from leadsift.operators.best import SCHEMA, Best, batches, best_entries
from leadsift.session import written

BEST = 50
#: Entries, and with them terms, of the items searched for at once, at most on average.
TERMS_AT_ONCE = 1 << 15
#: Documents of a tree, and children of a node; leaves hold so many documents, or items.
TREE_DOCUMENTS = 4096
CHILDREN = 8
LEAF_DOCUMENTS, LEAF_ITEMS = 64, 8
LEVELS = 3

#: Bytes of terms: ASCII letters and digits, and all bytes of other characters.
TERM = np.zeros(256, bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of a slice in order, A-Z folded, and the row of each."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = TERM[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return span_hashes(FOLD[texts.data], starts, ends), np.searchsorted(texts.offsets, starts, "right") - 1


def item_terms(items: DataFrame) -> DataFrame:
    """id and terms (distinct hashes) of each item; items without a term are left out."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(parts):
            terms, row = terms_of(texts)
            both = np.unique(np.stack([row.view(np.uint64), terms]), axis=1)
            ends = np.searchsorted(both[0], np.arange(len(texts) + 1, dtype=np.uint64)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(both[1].view(np.int64)))
            yield pa.RecordBatch.from_arrays([texts.rows.column("id"), lists], names=["id", "terms"])

    return items.mapInArrow(run, "id bigint, terms array<bigint>").filter("size(terms) > 0")


def matching_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """id, number of terms n, and numbers and counts of the terms in ``vocabulary`` (sorted) of each document with a term."""
    some = np.zeros(1 << 20, bool)
    some[vocabulary >> np.uint64(44)] = True

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(parts):
            terms, row = terms_of(texts)
            n = np.bincount(row, minlength=len(texts))
            likely = some[terms >> np.uint64(44)]
            terms, row = terms[likely], row[likely]
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[place] == terms
            key, count = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(key, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (key % len(vocabulary), count)]
            rows = pa.RecordBatch.from_arrays([texts.rows.column("id"), pa.array(n), *lists], names=["id", "n", "terms", "counts"])
            yield rows.filter(pa.array(n > 0))

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, counts array<int>")


def weights(matches: DataFrame, documents: int, size: int) -> np.ndarray:
    """Weight of each term of the vocabulary: the rarer in documents, the higher."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for part in parts:
            seen += np.bincount(part.column("terms").flatten().to_numpy(), minlength=size)
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(seen[term])], names=["term", "df"])

    rows = matches.select("terms").mapInArrow(run, "term int, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, np.int64)
    df[rows["term"].to_numpy()] = rows["df"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(x) + 1))) for x in df], np.int64)


def maxima(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of a tree over leaves with values per term, the root's first; a node holds its children's largest values."""
    levels = [leaves]
    for _ in range(LEVELS - 1):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN), axis=0))
    return levels[::-1]


class Items:
    """Items in the order of their tree: terms, ids and the tree's levels."""

    def __init__(self, terms: list[np.ndarray], weight: np.ndarray):
        # Items with the same rarest term stand together.
        rarest = [t[np.argmax(weight[t])] for t in terms]
        self.order = np.argsort(rarest, kind="stable")
        self.terms = [terms[i] for i in self.order]
        self.weight = weight
        leaves = np.zeros((-(-len(terms) // LEAF_ITEMS), len(weight)))
        for i, t in enumerate(self.terms):
            leaves[i // LEAF_ITEMS, t] = weight[t]
        self.levels = maxima(leaves)


def search_tree(best: Best, items: Items, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, value: np.ndarray) -> None:
    """Offer ``best`` all documents of one tree that can be among the best of an item.

    Document i holds the terms ``terms[ends[i]:ends[i + 1]]`` with the given values.
    """
    size = len(ids)
    # Documents with the same weightiest term stand together, copies next to each other.
    row = np.repeat(np.arange(size), np.diff(ends))
    weighty = np.lexsort((terms, -items.weight[terms] * value, row))
    first = np.flatnonzero(np.diff(ends))
    main = np.full(size, -1)
    main[first] = terms[weighty[ends[first]]]
    place = np.empty(size, np.int64)
    place[np.argsort(main, kind="stable")] = np.arange(size)
    row, ids = place[row], ids[np.argsort(place)]

    leaves = np.zeros((-(-size // LEAF_DOCUMENTS), len(items.weight)))
    np.maximum.at(leaves, (row // LEAF_DOCUMENTS, terms), value)
    for depth, (above, below) in enumerate(zip(items.levels, maxima(leaves), strict=True)):
        if depth:
            open_ = np.repeat(np.repeat(open_, CHILDREN, 0)[: len(above)], CHILDREN, 1)[:, : len(below)]
        else:
            open_ = np.ones((len(above), len(below)), bool)
        bound = np.zeros(open_.shape)
        a, b = open_.any(1), open_.any(0)
        bound[np.ix_(a, b)] = above[a] @ below[b].T
        # The weakest k-th best score of the items below each node.
        under = LEAF_ITEMS * CHILDREN ** (LEVELS - 1 - depth)
        weakest = np.minimum.reduceat(best.least[items.order], np.arange(0, len(items.order), under))
        open_ &= (bound > 0) & (bound >= weakest[:, None])

    order = np.argsort(terms, kind="stable")
    row, value = row[order], value[order]
    begin = np.searchsorted(terms[order], np.arange(len(items.weight) + 1))
    for leaf in np.flatnonzero(open_.any(1)):
        own = range(leaf * LEAF_ITEMS, min((leaf + 1) * LEAF_ITEMS, len(items.terms)))
        promising = np.argsort(-np.where(open_[leaf], bound[leaf], 0), kind="stable")[: open_[leaf].sum()]
        # The most promising eighth first: its scores may rule out the rest.
        for part in (promising[: -(-len(promising) // 8)], promising[-(-len(promising) // 8) :]):
            use = np.zeros(len(leaves), bool)
            use[part[bound[leaf, part] >= best.least[items.order[own]].min()]] = True
            if not use.any():
                break
            for i in own:
                held = np.concatenate([np.arange(begin[t], begin[t + 1]) for t in items.terms[i]])
                held = held[use[row[held] // LEAF_DOCUMENTS]]
                term = order[held]
                score = np.bincount(row[held], items.weight[terms[term]] * value[held], minlength=size).astype(np.int64)
                found = np.flatnonzero((score > 0) & (score >= best.least[items.order[i]]))
                best.add(np.full(len(found), items.order[i]), ids[found], score[found])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents (id, text) with the highest scores above 0 for each item (id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z folded; an item's terms count once
    each. Rare terms weigh more, further occurrences in a document add less and less, and long
    documents need more of them. All values are whole numbers, so the order does not depend on how
    documents are dealt; equal scores come by smaller id. Returns item_id, rank (from 1), doc_id and
    score. Null and empty texts have no terms; rows without id take no part; an id may repeat, then
    each of its rows counts on its own.
    """
    spark = docs.sparkSession
    docs, items = (t.select(F.col("id").cast("bigint").alias("id"), "text").filter("id is not null") for t in (docs, items))
    asked = written(item_terms(items), "item-terms")
    entries = asked.agg(F.sum(F.size("terms"))).first()[0] or 0

    def answers(batch: DataFrame) -> DataFrame | None:
        part = batch.toArrow()
        if not len(part):
            return None
        held = part["terms"].combine_chunks()
        vocabulary, number = np.unique(held.flatten().to_numpy().view(np.uint64), return_inverse=True)
        terms = np.split(number.ravel(), np.cumsum(held.value_lengths().to_numpy())[:-1])
        matches = written(matching_terms(docs, vocabulary), "matching-terms")
        documents, length = matches.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            return None
        known = Items(terms, weights(matches, documents, len(vocabulary)))

        def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
            def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                best = Best(k, least)
                for part in parts:
                    for at in range(0, part.num_rows, TREE_DOCUMENTS):
                        cut = part.slice(at, TREE_DOCUMENTS)
                        count = cut.column("counts").flatten().to_numpy().astype(np.int64)
                        each = cut.column("terms").value_lengths().to_numpy()
                        m = 50 + 50 * cut.column("n").to_numpy() * documents // length
                        value = 1_000_000_000 * count // (1000 * count + 20 * np.repeat(m, each))
                        search_tree(best, known, cut.column("id").to_numpy(), np.append(0, np.cumsum(each)), cut.column("terms").flatten().to_numpy(), value)
                yield best.batch()

            return rows.mapInArrow(run, SCHEMA)

        found = best_entries(search, matches, len(terms), k)
        names = spark.createDataFrame(pa.table({"row": pa.array(np.arange(len(terms), dtype=np.int32)), "item_id": part["id"]}))
        return found.join(F.broadcast(names), "row").select("item_id", "rank", F.col("id").alias("doc_id"), "score")

    parts = [x for x in map(answers, batches(asked, entries, TERMS_AT_ONCE)) if x is not None]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark question."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return ranked_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text"))
