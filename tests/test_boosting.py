"""Boosted stumps on bit sets, checked against a brute-force numpy SAMME."""

from __future__ import annotations

import math
import random

import numpy as np

from leadsift.operators.learn import boost_stumps


def samme_numpy(x: np.ndarray, y: np.ndarray, rounds: int):
    """Plain SAMME over every single-bit split, weights kept as an explicit vector."""
    n, d = x.shape
    w = np.full(n, 1.0 / n)
    out = []
    for _ in range(rounds):
        best = None
        for j in range(d):
            on = x[:, j] == 1
            if on.all() or (~on).all():
                continue
            g = 0.0
            leaves = []
            for side in (~on, on):
                a, b = w[side & (y == 0)].sum(), w[side & (y == 1)].sum()
                g += (a + b) - (a * a + b * b) / (a + b)
                leaves.append(1 if b > a else 0)
            if best is None or g < best[0] - 1e-15:
                best = (g, j, leaves[0], leaves[1])
        _, j, left, right = best
        pred = np.where(x[:, j] == 1, right, left)
        miss = pred != y
        err = w[miss].sum() / w.sum()
        if err <= 0:
            out.append(((j, left, right), 1.0))
            break
        if err >= 0.5:
            break
        alpha = math.log((1 - err) / err)
        out.append(((j, left, right), alpha))
        w = w * np.exp(alpha * miss)
        w = w / w.sum()
    return out


def test_boosting_matches_numpy(spark):
    rnd = random.Random(7)
    d = 12
    rows = []
    for i in range(160):
        bits = sorted({b for b in range(d) if rnd.random() < 0.35})
        score = (3 in bits) + (5 in bits) - (8 in bits) + rnd.random() * 0.9
        rows.append((i, int(score >= 1.0), bits))
    # Odd rows: an empty bit set and a repeated row.
    rows.append((160, 1, []))
    rows.append((161, rows[0][1], rows[0][2]))
    df = spark.createDataFrame(rows, "id long, label int, bits array<int>")
    ens = boost_stumps(df.select("label", "bits"), rounds=15, checkpoint_every=4)

    x = np.array([[1 if b in r[2] else 0 for b in range(d)] for r in rows])
    y = np.array([r[1] for r in rows])
    expected = samme_numpy(x, y, 15)
    assert ens.stumps == [s for s, _ in expected]
    assert np.allclose(ens.alphas, [a for _, a in expected], rtol=1e-9)

    got = {r.id: (r.prob_active, r.pred) for r in ens.score(df).collect()}
    total = sum(a for _, a in expected)
    for r in rows:
        vote = sum(a * (right if bit in r[2] else left) for (bit, left, right), a in expected)
        share = vote / total
        assert math.isclose(got[r[0]][0], share, rel_tol=1e-9, abs_tol=1e-12)
        assert got[r[0]][1] == int(share > 0.5)


def test_boosting_stops_on_perfect_stump(spark):
    rows = [(1, [0]), (1, [0, 2]), (0, [1]), (0, [])]
    df = spark.createDataFrame(rows, "label int, bits array<int>")
    ens = boost_stumps(df, rounds=10)
    assert ens.stumps == [(0, 0, 1)] and ens.alphas == [1.0]


def test_bits_to_dense_matches_membership(spark):
    from pyspark.sql import functions as F

    from leadsift.operators.learn import bits_to_dense

    rows = [(0, [3, 1, 7]), (1, []), (2, None), (3, [0, 9]), (4, [5, 5, 2]), (5, [-1, 4, 12])]
    df = spark.createDataFrame(rows, "id int, bits array<int>")
    got = {r.id: r.v for r in df.select("id", bits_to_dense("bits", 10).alias("v")).collect()}
    for i, bits in rows:
        on = {b for b in (bits or []) if 0 <= b < 10}
        assert got[i] == [1.0 if j in on else 0.0 for j in range(10)]
    assert df.select(F.size(bits_to_dense("bits", 2048))).distinct().collect()[0][0] == 2048
