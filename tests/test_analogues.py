"""Analogues by a common core, on small made-up molecules and against all pairs."""

from __future__ import annotations

import random

from leadsift.operators.graph import cores
from leadsift.plans.analogues import potency_changes
from tests.test_series import carbon_graphs, ring

RING = ring(0, 1, 2, 3, 4, 5)


def test_cores_of_substituted_rings(spark):
    molecules = {
        1: [*RING, (0, 6)],
        2: [*RING, (7, 3), (6, 7)],
        3: [*RING, (0, 6), (3, 7)],
        4: RING,
        5: [*RING, (0, 6), (7, 8)],
    }
    found = {}
    for r in cores(carbon_graphs(spark, molecules)).collect():
        found.setdefault(r.mol_key, {})[r.core_key] = r.core_atoms
    assert {k: sorted(v.values()) for k, v in found.items()} == {1: [6], 2: [6, 7], 3: [7]}
    assert set(found[1]) < set(found[2]) and not set(found[2]) & set(found[3])


def test_changes_equal_all_pairs(spark):
    draw = random.Random(2)
    potency = {i: draw.choice([5.0, 5.5, 6.0, 7.25]) for i in range(40)}
    held = {i: {draw.randrange(25) for _ in range(draw.randint(1, 3))} for i in potency}
    rows = [(i, potency[i], str(c), c % 7) for i, some in held.items() for c in some]
    found = {tuple(r) for r in potency_changes(spark.createDataFrame(rows, "activity_id long, pic50 double, core_key string, core_atoms int")).collect()}
    expected = set()
    for i in potency:
        others = [k for k in potency if k != i and held[k] & held[i]]
        if others:
            best, worst = max(others, key=lambda k: (potency[k], -k)), min(others, key=lambda k: (potency[k], k))
            expected.add((i, best, potency[best] - potency[i], worst, potency[worst] - potency[i], max(c % 7 for c in held[i] & held[best])))
    assert found == expected
