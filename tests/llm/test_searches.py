"""Ranked and nearest searches against brute force over all pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from leadsift.llm import lexical, negatives, nearest, vectors


def vector_rows(n: int, width: int = 8, seed: int = 3) -> list[tuple]:
    """Made-up vectors: a crowd, close groups, many copies of one, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        x = rng.normal(size=width) if i % 3 else centres[i % 6] + 0.01 * rng.normal(size=width)
        x = centres[0] if i % 5 == 1 else x
        rows.append((i, [float(v) for v in x / np.linalg.norm(x)], int(i % 4 if i % 5 != 1 else 2), "other"))
    odd = [(n, None, 1, "a"), (n + 1, [0.5, None] * (width // 2), 1, "b"), (n + 2, [math.nan] * width, 1, "c"), (n + 3, [math.inf] * width, 1, "d"), (None, [0.1] * width, 1, "e")]
    return [*rows, *odd, (n + 50, [0.0] * width, None, "f"), (n + 51, [0.9], 3, "g"), (0, rows[0][1], rows[0][2], "copy")]


SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def whole(rows: list[tuple], labelled: bool) -> dict[int, tuple[list[int], int]]:
    out = {}
    for i, x, label, _ in rows:
        if i is not None and x is not None and all(v is not None and math.isfinite(v) for v in x) and (label is not None or not labelled):
            out[i] = ([math.floor(256 * float(np.float32(v))) for v in x], label)
    return out


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.mark.parametrize(("n", "k"), [(300, 5), (3, 5), (1, 2), (0, 5)])
def test_nearest_equals_all_pairs(spark, n, k):
    rows = vector_rows(n) if n else []
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in nearest.nearest(table, table.filter("vec_id % 7 = 0"), k).select("query_id", "rank", "vec_id", "score").collect())
    held = whole(rows, False)
    want = []
    for q in (q for q in held if q % 7 == 0):
        best = sorted((-product(held[q][0], x), i) for i, (x, _) in held.items() if i != q)[:k]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == sorted(want)


@pytest.mark.parametrize("n", [400, 4, 0])
def test_negatives_equal_all_pairs(spark, n):
    rows = vector_rows(n, seed=5) if n else []
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, table.filter("vec_id % 9 = 0")).collect())
    held = whole(rows, True)
    want = []
    for a in (a for a in held if a % 9 == 0):
        scored = sorted((-product(held[a][0], x), i, label) for i, (x, label) in held.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == held[a][1]][:5]:
            fit = [(-s, i) for s, i, label in scored if label != held[a][1] and -50 * p <= -100 * s <= -95 * p][:3]
            want += [(a, positive, r + 1, i, -p, s) for r, (s, i) in enumerate(fit)]
    assert got == sorted(want)
    assert got or not n > 4


def test_long_vectors_stay_exact(spark):
    rows = [(i, [float(1 << 20) + i, float(i * 1000)], 0, "") for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score string")
    got = {r["vec_id"]: r["score"] for r in nearest.nearest(table, table.filter("vec_id = 3"), 40).collect()}
    assert got == {i: product([256 * int(v) for v in x], [256 * int(v) for v in rows[3][1]]) for i, x, _, _ in rows if i != 3}


def test_cover_tree_bounds_hold():
    points = np.random.default_rng(1).normal(size=(700, 5))
    points[100:400] = points[0]
    levels, node = negatives.cover_tree(points)
    for level in levels[::-1]:
        away = np.linalg.norm(points - level.centre[node], axis=1)
        assert np.all(away <= level.radius[node] + 1e-6)
        node = level.parent[node]
    assert not node.any() and len(levels) > 1


TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 50 + 50 * sum(c.values()) * n // length
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & set(c)}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_ranking_equals_all_pairs(spark, monkeypatch):
    # Made-up words; some documents are copies, one is very long, some are empty or null.
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("wo", "Rü", "x9", "ÉÉ", "k") for b in range(60)]
    share = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " - ".join(rng.choice(words, n, p=share / share.sum()))

    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(500)]
    docs += [(i, docs[i % 3][1]) for i in range(500, 560)] + [(600, ""), (601, None), (602, "!? ..."), (603, text(60_000)), (604, "a\x00b,c_d")]
    items = [(i, text(12)) for i in range(30)] + [(40, docs[7][1]), (41, None), (42, "nothingalike"), (43, "B c")]
    for name, n in (("LEAF_DOCUMENTS", 4), ("TREE_DOCUMENTS", 256), ("TERMS_AT_ONCE", 300)):
        monkeypatch.setattr(lexical, name, n)
    frames = [spark.createDataFrame([(*r, "x") for r in rows], "id bigint, text string, score string") for rows in (docs, items)]
    got = lexical.ranked_documents(*frames, k=9).select("item_id", "rank", "doc_id", "score")
    assert sorted(tuple(r) for r in got.collect()) == ranked_by_force(docs, items, 9)
    nothing = frames[0].filter("id < 0")
    assert lexical.ranked_documents(nothing, frames[1]).count() == 0
    assert lexical.ranked_documents(frames[0], nothing).count() == 0


def test_vector_rules(spark):
    table = spark.createDataFrame(vector_rows(20), SCHEMA)
    held = vectors.integer_vectors(table, "vec_id", "embedding", ("label",))
    assert held.rows == 21 and held.width == 8
