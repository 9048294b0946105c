"""Exact nearest neighbours among sets of whole numbers, such as fingerprint bits.

The sets to search are dealt by the nearest of a few pivot sets and by size, so that sets read together
are alike. For such a slice the smallest and largest size and distance to each pivot bound how close any
of its sets can be to a query. Slices that cannot improve on what a query has found are skipped; of the
others all shared members are counted. Queries go to the tasks in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsift.operators.best import Best, batches, best_entries
from leadsift.session import written

PIVOTS = 8
#: Pivots are chosen from so many sets, far from one another.
PIVOT_SAMPLE = 512
QUERIES_AT_ONCE = 1 << 14
#: Sets bounded together, and queries compared with them at a time.
SLICE_SETS = 1024
#: Files of sets for each task that can run at the same time.
PARTS_PER_TASK = 4
QUERY_BLOCK = 1024
#: Share of sets from which on a member counts as frequent.
OFTEN = 0.06


@dataclass
class Sets:
    """Sets in one array: row i holds ``members[ends[i]:ends[i + 1]]``, each member once."""

    ids: np.ndarray
    members: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Sets:
        held = rows["members"]
        held = held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held
        return cls(rows["id"].to_numpy(), held.flatten().to_numpy(), np.append(0, np.cumsum(held.value_lengths().to_numpy())).astype(np.int64))

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.ends)

    def take(self, rows: np.ndarray) -> Sets:
        size = self.size[rows]
        return Sets(self.ids[rows], self.members[ranges(self.ends[rows], size)], np.append(0, np.cumsum(size)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of the given starts and sizes, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def shared(a: Sets, b: Sets) -> np.ndarray:
    """Number of common members of every set in ``a`` with every set in ``b``.

    Members that many sets of ``b`` have are counted by a matrix product, the others along their few holders.
    """
    names, place, held = np.unique(b.members, return_inverse=True, return_counts=True)
    known = np.flatnonzero(np.isin(a.members, names))
    asked, row = np.searchsorted(names, a.members[known]), np.repeat(np.arange(len(a)), a.size)[known]
    holder = np.repeat(np.arange(len(b)), b.size)
    often = held > OFTEN * len(b)
    column = np.cumsum(often) - 1

    def dense(sets: int, at: np.ndarray, member: np.ndarray) -> np.ndarray:
        found = np.zeros((sets, often.sum()), np.float32)
        found[at[often[member]], column[member[often[member]]]] = 1
        return found

    both = dense(len(a), row, asked) @ dense(len(b), holder, place).T
    rare = ~often[asked]
    asked, row = asked[rare], row[rare]
    # Short numbers sort much faster.
    order = np.argsort(place.astype(np.uint16) if len(names) < 1 << 16 else place, kind="stable")
    holders, first = holder[order], np.cumsum(held) - held
    pair = np.repeat(row * len(b), held[asked]) + holders[ranges(first[asked], held[asked])]
    return both + np.bincount(pair, minlength=both.size).reshape(both.shape).astype(np.float32)


def tanimoto(both: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of common members among all members of two sets; 0 for two empty ones."""
    return both / np.maximum(a + b - both, 1)


def agreement(both: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minus the number of members that only one of two sets has."""
    return (2 * both - a - b).astype(float)


#: For each measure of closeness: its value for sets with itself, from which a distance counts, the best value that the sizes allow,
#: and the number of common members from which on sets are so close.
MEASURES = {
    "tanimoto": (
        tanimoto, 1.0, lambda a, low, high: np.minimum(a, high) / np.maximum(np.maximum(a, low), 1),
        lambda least, a, b: (lambda share: share * a + share * b)(np.maximum(least, 0) / (1 + np.maximum(least, 0))),
    ),
    "agreement": (
        agreement, 0.0, lambda a, low, high: -np.maximum(np.maximum(low - a, a - high), 0.0),
        lambda least, a, b: (least + a) / 2 + b / 2,
    ),
}


def compared(a: Sets, b: Sets, measure: str) -> np.ndarray:
    return MEASURES[measure][0](shared(a, b).astype(float), a.size[:, None], b.size)


def choose_pivots(sample: Sets, measure: str) -> Sets:
    """Some sets of the sample, each the least close to those before it."""
    chosen = [0] if len(sample) else []
    close = compared(sample, sample.take(np.array(chosen, int)), measure).max(1, initial=-np.inf)
    while chosen and len(chosen) < PIVOTS and close.min() < MEASURES[measure][1]:
        chosen.append(int(close.argmin()))
        close = np.maximum(close, compared(sample, sample.take(np.array(chosen[-1:])), measure)[:, 0])
    return sample.take(np.array(chosen, int))


def dealt(sets: DataFrame, pivots: Sets, measure: str) -> DataFrame:
    """The sets written so that those near the same pivot and of like size stand together."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            near = compared(Sets.of(part), pivots, measure).argmax(1) if part.num_rows else np.zeros(0)
            yield part.append_column("near", pa.array(near.astype(np.int32)))

    keyed = sets.mapInArrow(run, "id bigint, members array<bigint>, near int")
    # Comparing takes far longer than reading, so even small tables are dealt to all tasks.
    parts = PARTS_PER_TASK * sets.sparkSession.sparkContext.defaultParallelism
    return written(keyed.repartitionByRange(parts, "near", F.size("members"), F.xxhash64("id")).sortWithinPartitions("near", F.size("members")), "dealt-sets")


def offer(best: Best, queries: Sets, part: Sets, to_pivots: np.ndarray, pivots: Sets, measure: str, other: bool) -> None:
    """Offer ``best`` the sets of one slice for all queries that they may be close enough to."""
    closeness, same, allowed, needed = MEASURES[measure]
    apart = same - compared(part, pivots, measure)
    least = np.maximum(to_pivots - apart.max(0, initial=0), apart.min(0, initial=np.inf) - to_pivots).max(1, initial=0)
    cap = np.minimum(same - least, allowed(queries.size, part.size.min(), part.size.max())) + 1e-9
    near, size, found = np.flatnonzero(cap >= best.least), part.size, []
    for some in np.split(near, range(QUERY_BLOCK, len(near), QUERY_BLOCK)) if len(near) else []:
        own = queries.take(some)
        both, own_size = shared(own, part), own.size[:, None]
        # Slightly fewer than needed, as this is not exact; the exact closeness decides.
        fit = both >= needed(best.least[some, None], own_size, size).astype(np.float32) * np.float32(1 - 1e-5) - np.float32(1e-3)
        crowded = np.flatnonzero(fit.sum(1) > best.k + 1)
        if len(crowded):  # one place more, as the query itself may be among them
            close = closeness(both[crowded].astype(float), own_size[crowded], size)
            fit[crowded] &= close >= np.partition(close, -best.k - 1, axis=1)[:, -best.k - 1, None]
        row, column = np.nonzero(fit)
        if other:
            row, column = (x[own.ids[row] != part.ids[column]] for x in (row, column))
        found.append((some[row], part.ids[column], closeness(both[row, column].astype(float), own_size[row, 0], size[column])))
    if found:
        best.add(*(np.concatenate(x) for x in zip(*found)))


def nearest_sets(queries: DataFrame, q_key: str, refs: DataFrame, r_key: str, k: int, measure: str, members: str = "bits", other: bool = False) -> DataFrame:
    """The ``k`` closest reference sets of each query: q_key, rank (from 1), neighbour and closeness.

    Equally close ones come by smaller key. ``measure`` names one of MEASURES. With ``other`` a query
    does not find the reference with its own key. Null sets count as empty; keys are unique.
    """
    spark = queries.sparkSession
    held = F.coalesce(F.array_distinct(F.col(members).cast("array<bigint>")), F.array().cast("array<bigint>")).alias("members")
    asked = written(queries.select(F.col(q_key).cast("bigint").alias("id"), held), "asked-sets")
    sets = refs.select(F.col(r_key).cast("bigint").alias("id"), held)
    sample = Sets.of(sets.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toArrow())
    pivots = choose_pivots(sample, measure)
    entries = dealt(sets, pivots, measure).select("id", "members")

    def answers(batch: DataFrame) -> DataFrame:
        own = Sets.of(batch.toArrow())
        to_pivots = MEASURES[measure][1] - compared(own, pivots, measure)

        def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
            def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                best = Best(k, least)
                for part in parts:
                    for at in range(0, part.num_rows, SLICE_SETS):
                        offer(best, own, Sets.of(part.slice(at, SLICE_SETS)), to_pivots, pivots, measure, other)
                yield best.batch()

            return rows.mapInArrow(run, "row int, id bigint, score double")

        found = best_entries(search, entries, len(own), k, float).withColumnsRenamed({"id": "neighbour", "score": "closeness"})
        names = spark.createDataFrame(pa.table({"row": pa.array(np.arange(len(own), dtype=np.int32)), q_key: own.ids}))
        return found.join(F.broadcast(names), "row").select(q_key, "rank", "neighbour", "closeness")

    parts = [answers(batch) for batch in batches(asked, asked.count(), QUERIES_AT_ONCE)] if len(sample) else []
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], f"{q_key} bigint, rank int, neighbour bigint, closeness double")
