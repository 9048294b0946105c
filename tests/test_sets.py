"""Exact set search against brute force, on crowded, copied and empty sets."""

from __future__ import annotations

import numpy as np
import pytest

from leadsift.operators import sets


def made_up_sets(n: int, seed: int = 4) -> dict[int, set[int]]:
    rng = np.random.default_rng(seed)
    cores = [set(map(int, rng.integers(0, 2048, 40))) for _ in range(5)]
    found = {}
    for i in range(n):
        core = cores[i % 5]
        found[i] = {b for b in core if rng.random() < 0.9} | set(map(int, rng.integers(0, 2048, int(rng.integers(0, 9)))))
        if i % 4 == 0:
            found[i] = cores[0]
    return found | {n: set(), n + 1: set(), n + 2: {5}, n + 3: set(range(2000))}


@pytest.mark.parametrize("measure", ["tanimoto", "agreement"])
def test_nearest_sets_equal_all_pairs(spark, measure, monkeypatch):
    monkeypatch.setattr(sets, "SLICE_SETS", 32)
    monkeypatch.setattr(sets, "QUERIES_AT_ONCE", 100)
    held = made_up_sets(300)
    refs = spark.createDataFrame([(i, sorted(s)) for i, s in held.items()], "rid bigint, bits array<int>")
    asked = refs.filter("rid % 3 = 0").withColumnRenamed("rid", "qid")
    got = {(r["qid"], r["rank"]): (r["neighbour"], r["closeness"]) for r in sets.nearest_sets(asked, "qid", refs, "rid", 4, measure, other=True).collect()}

    def close(a, b):
        return (len(a & b) / len(a | b) if a | b else 0.0) if measure == "tanimoto" else -float(len(a ^ b))

    want = {}
    for q in (i for i in held if i % 3 == 0):
        best = sorted((-close(held[q], s), i) for i, s in held.items() if i != q)[:4]
        want |= {(q, r + 1): (i, -c) for r, (c, i) in enumerate(best)}
    assert got == want


def test_unlike_sets_are_skipped(monkeypatch):
    """A slice of sets far from the query's best is not compared with it."""
    rng = np.random.default_rng(1)
    low = [sorted(set(rng.integers(0, 100, 30))) for _ in range(200)]
    high = [sorted(set(rng.integers(1000, 1100, 30))) for _ in range(200)]

    def pack(rows):
        return sets.Sets(np.arange(len(rows)), np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows])))

    queries, pivots = pack(low[:50]), pack([low[0], high[0]])
    best = sets.Best(1, np.full(50, 0.9))
    compared = []
    shared = sets.shared
    monkeypatch.setattr(sets, "shared", lambda a, b: compared.append(len(a) * len(b)) or shared(a, b))
    to_pivots = 1 - sets.compared(queries, pivots, "tanimoto")
    sets.offer(best, queries, pack(high), to_pivots, pivots, "tanimoto", False)
    assert sum(compared) < 50 * 200 / 2


def test_small_tables_are_searched_by_all_tasks(spark):
    held = made_up_sets(300)
    refs = spark.createDataFrame([(i, sorted(s)) for i, s in held.items()], "id bigint, members array<bigint>")
    pivots = sets.Sets(np.arange(1), np.array(sorted(held[0])), np.array([0, len(held[0])]))
    entries = sets.dealt(refs, pivots, "tanimoto")
    assert entries.selectExpr("input_file_name() AS f").distinct().count() >= spark.sparkContext.defaultParallelism
    assert entries.count() == len(held)
