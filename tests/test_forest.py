"""Forests on sparse features: against a plain tree, and the same however nodes are shared out."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leadsift.operators import forest
from leadsift.operators.forest import Growth, grow_forest


def made_rows(n: int, width: int, steps: int) -> list[tuple[int, float, list[int]]]:
    """Rows made up for the test: the label follows two features, with some noise."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        held = {b: rng.randrange(steps) for b in range(width) if rng.random() < 0.3}
        rows.append((i, float((held.get(1, -1) >= steps // 2) != (3 in held) or rng.random() < 0.1), [b * steps + s for b, s in held.items()]))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, label double, members array<int>")


def nodes(grown) -> dict:
    return {(r["tree"], r["node"]): (r["bit"], r["step"], round(r["value"], 9), round(r["gain"], 6)) for r in grown.nodes.collect()}


def plain_tree(rows, node: int, g: Growth) -> dict:
    """The tree that tries every feature and step at each node."""
    labels = [y for _, y, _ in rows]
    spread = lambda ys: sum(y * y for y in ys) - sum(ys) ** 2 / len(ys)
    best = (0.0, -1, 0)
    for b in range(g.width) if node < 1 << g.depth else ():
        for s in range(g.steps):
            on = [y for _, y, held in rows if any(m // g.steps == b and m % g.steps >= s for m in held)]
            off = [y for _, y, held in rows if not any(m // g.steps == b and m % g.steps >= s for m in held)]
            if on and off and spread(labels) - spread(on) - spread(off) > best[0] + 1e-9:
                best = (spread(labels) - spread(on) - spread(off), b, s)
    gain, b, s = best
    found = {(0, node): (b, s, round(sum(labels) / len(labels), 9), round(gain, 6))}
    if b >= 0:
        side = [any(m // g.steps == b and m % g.steps >= s for m in held) for _, _, held in rows]
        for child in (0, 1):
            found |= plain_tree([r for r, on in zip(rows, side) if on == child], 2 * node + child, g)
    return found


@pytest.mark.parametrize("steps", [1, 3])
def test_tree_equals_plain_one(spark, steps):
    rows, g = made_rows(150, 9, steps), Growth(1, 4, 9, 9, steps, bootstrap=False)
    assert nodes(grow_forest(table(spark, rows), g)) == plain_tree(rows, 1, g)


def test_large_nodes_are_split_alike(spark, monkeypatch):
    rows, g = table(spark, made_rows(400, 12, 2)), Growth(4, 5, 4, 12, 2)
    whole = nodes(grow_forest(rows, g))
    assert len({tree for tree, _ in whole}) == 4
    for most in (60, 0):
        monkeypatch.setattr(forest, "BRANCH_ROWS", most)
        assert nodes(grow_forest(rows.repartition(5), g)) == whole


def test_smaller_forest_is_part_of_a_larger_one(spark):
    rows = table(spark, made_rows(300, 12, 1))
    large, small = (grow_forest(rows, Growth(trees, depth, 4, 12)) for trees, depth in ((6, 6), (2, 3)))
    both = rows.select(large.answers("members", ((2, 3), (0, None))).alias("a"), small.answers("members").alias("b"), "label").collect()
    assert all(abs(r["a"][0] - r["b"][0]) < 1e-9 for r in both)
    assert sum((r["a"][1] > 0.5) == r["label"] for r in both) > 0.8 * len(both)


def test_a_large_branch_grows_in_pieces_into_the_same_tree(monkeypatch):
    """Nodes too large for a table of features are split one by one, with the same cuts."""
    rng = np.random.default_rng(3)
    held = [np.flatnonzero(rng.random(40) < 0.3) for _ in range(900)]
    members = np.concatenate([h * 7 + rng.integers(0, 7, len(h)) for h in held]).astype(np.int16)
    rows = forest.Sets(np.arange(900), members, np.append(0, np.cumsum([len(h) for h in held])))
    label = np.array([float(3 in h or 5 in h and 8 in h) for h in held])
    growth = forest.Growth(trees=1, depth=8, tried=10, width=40, steps=7)
    whole = forest.small_branch(rows, np.ones(900), label, 0, 1, growth).sort_by("node")
    monkeypatch.setattr(forest, "TABLE_ROWS", 100)
    assert whole.num_rows > 20 and forest.branch(rows, np.ones(900), label, 0, 1, growth).sort_by("node").equals(whole)
