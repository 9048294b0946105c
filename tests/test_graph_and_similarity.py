"""Structure keys, fingerprints, descriptors and similarity searches."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from leadsift.operators.graph import fingerprints, molecule_graphs, structure_keys
from leadsift.operators.similarity import approx_nearest_tanimoto, knn_bits, knn_dense, nearest_tanimoto
from leadsift.plans import molecules as M
from leadsift.sources.tables import SCHEMAS
from tests.conftest import assert_same_as_sql

# Made-up molecules: 1 and 2 are the same chain renumbered, 3 differs by one bond order,
# 4 has no atoms, 5 has a bond to a missing atom.
ATOMS = [
    (1, 0, "C", False, 0, 3), (1, 1, "C", False, 0, 2), (1, 2, "O", False, 0, 1),
    (2, 0, "O", False, 0, 1), (2, 1, "C", False, 0, 2), (2, 2, "C", False, 0, 3),
    (3, 0, "C", False, 0, 3), (3, 1, "C", False, 0, 2), (3, 2, "O", False, 0, 1),
    (5, 0, "N", False, 0, 2),
]
BONDS = [(1, 0, 1, 1.0), (1, 1, 2, 1.0), (2, 1, 0, 1.0), (2, 2, 1, 1.0), (3, 0, 1, 1.0), (3, 1, 2, 2.0), (5, 0, 3, 1.0)]


def _graphs(spark):
    mols = spark.createDataFrame([(k, f"s{k}") for k in (1, 2, 3, 4, 5)], SCHEMAS["molecules"])
    atoms = spark.createDataFrame(ATOMS + ATOMS[:2], SCHEMAS["mol_atoms"])
    bonds = spark.createDataFrame(BONDS, SCHEMAS["mol_bonds"])
    return molecule_graphs(mols, atoms, bonds)


def test_structure_key_invariant_under_renumbering(spark):
    keys = {r.mol_key: r.structure_key for r in structure_keys(_graphs(spark)).collect()}
    assert keys[1] == keys[2]
    assert keys[1] != keys[3]


def test_fingerprint_rules(spark):
    fp = {r.mol_key: r for r in fingerprints(_graphs(spark)).collect()}
    assert fp[1].bits == fp[2].bits and fp[1].parsed_ok
    assert fp[1].bits == sorted(set(fp[1].bits)) and all(0 <= b < 2048 for b in fp[1].bits)
    assert fp[1].bits != fp[3].bits
    assert not fp[4].parsed_ok and fp[4].bits == []
    assert not fp[5].parsed_ok and fp[5].bits == []


def test_descriptors_match_sql(spark, sf001):
    assert_same_as_sql(M.molecule_descriptors(spark, sf001), sf001, M.DESCRIPTORS_SQL)


def test_duplicate_structures_groups(spark, sf001):
    d = M.duplicate_structures(spark, sf001).collect()
    groups: dict[int, list[int]] = {}
    for r in d:
        groups.setdefault(r.representative, []).append(r.mol_key)
    for rep, members in groups.items():
        assert rep == min(members)
    assert any(len(m) > 1 for m in groups.values())
    sizes = {r.mol_key: r.group_size for r in d}
    assert all(sizes[m] == len(ms) for ms in groups.values() for m in ms)


def _tanimoto(a, b):
    a, b = set(a), set(b)
    u = len(a | b)
    return 0.0 if u == 0 else len(a & b) / u


def _random_sets(rnd, n, offset):
    return [(offset + i, sorted(rnd.sample(range(40), rnd.randint(0, 8)))) for i in range(n)]


def test_nearest_tanimoto_matches_brute_force(spark):
    rnd = random.Random(9)
    q = _random_sets(rnd, 25, 0) + [(99, [])]
    r = _random_sets(rnd, 40, 1000) + [(1000 + 500, [])]
    qd = spark.createDataFrame(q, "qid long, bits array<int>")
    rd = spark.createDataFrame(r, "rid long, bits array<int>")
    got = {x.qid: (x.max_similarity, x.nn_rid) for x in nearest_tanimoto(qd, "qid", rd, "rid").collect()}
    for qid, qb in q:
        best = max((_tanimoto(qb, rb), -rid) for rid, rb in r)
        assert math.isclose(got[qid][0], best[0]) and got[qid][1] == -best[1]
    approx = {x.qid: x for x in approx_nearest_tanimoto(qd, "qid", rd, "rid").collect()}
    rb = dict(r)
    for qid, qb in q:
        a = approx[qid]
        assert a.max_similarity <= got[qid][0] + 1e-12
        if a.nn_rid is not None:
            assert math.isclose(a.max_similarity, _tanimoto(qb, rb[a.nn_rid]))


def test_approximate_search_moves_no_pairs(spark, capsys):
    rnd = random.Random(6)
    qd = spark.createDataFrame(_random_sets(rnd, 20, 0), "qid long, bits array<int>")
    rd = spark.createDataFrame(_random_sets(rnd, 20, 1000), "rid long, bits array<int>")
    approx_nearest_tanimoto(qd, "qid", rd, "rid").explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("q_id" in line and "r_id" in line for line in moved)


def test_knn_bits_matches_brute_force(spark):
    rnd = random.Random(4)
    pts = _random_sets(rnd, 30, 0)
    df = spark.createDataFrame(pts, "id long, bits array<int>")
    got = {}
    for x in knn_bits(df, "id", df, "id", 5, exclude_self=True).collect():
        got.setdefault(x.id, []).append((x.rank, x.neighbour, x.distance))
    for pid, b in pts:
        d = sorted((math.sqrt(len(set(b) ^ set(ob))), oid) for oid, ob in pts if oid != pid)[:5]
        mine = [(dist, nb) for _, nb, dist in sorted(got[pid])]
        assert [nb for _, nb in mine] == [oid for _, oid in d]


def test_knn_dense_matches_brute_force(spark):
    rnd = random.Random(2)
    pts = [(i, [float(rnd.randint(0, 30)), float(rnd.randint(0, 5)), rnd.random() * 3]) for i in range(60)]
    pts += [(100, list(pts[0][1]))]
    df = spark.createDataFrame(pts, "k long, v array<double>")
    got = {}
    for x in knn_dense(df, "k", "v", 5).collect():
        got.setdefault(x.k, []).append((x.rank, x.neighbour))
    for pid, v in pts:
        d = sorted((math.dist(v, ov), oid) for oid, ov in pts if oid != pid)[:5]
        assert [nb for _, nb in sorted(got[pid])] == [oid for _, oid in d]


def _clustered_sets(rnd, n, offset, universe=90):
    """Sets around a few centres (near copies), plus common bits most sets hold."""
    centres = [set(rnd.sample(range(universe), 25)) for _ in range(4)]
    out = []
    for i in range(n):
        s = set(centres[i % 4]) if rnd.random() < 0.7 else set(rnd.sample(range(universe), rnd.randint(1, 30)))
        s = {b for b in s if rnd.random() < 0.85} | set(rnd.sample(range(universe), rnd.randint(0, 4))) | {0, 1}
        out.append((offset + i, sorted(s)))
    return out


def test_nearest_tanimoto_every_round(spark):
    rnd = random.Random(21)
    q = _clustered_sets(rnd, 70, 0) + [(500, []), (501, [200, 201])]
    r = _clustered_sets(rnd, 90, 1000)
    r += [(2000, list(r[0][1])), (1999, list(r[0][1]))]  # exact copies tie; the smaller key wins
    qd = spark.createDataFrame(q, "qid long, bits array<int>")
    rd = spark.createDataFrame(r, "rid long, bits array<int>")
    got = {x.qid: (x.max_similarity, x.nn_rid) for x in nearest_tanimoto(qd, "qid", rd, "rid").collect()}
    assert len(got) == len(q)
    for qid, qb in q:
        best = max((_tanimoto(qb, rb), -rid) for rid, rb in r)
        assert math.isclose(got[qid][0], best[0]) and got[qid][1] == -best[1], qid


def test_knn_bits_queries_against_references(spark):
    rnd = random.Random(5)
    q = _clustered_sets(rnd, 40, 0) + [(900, [])]
    r = _clustered_sets(rnd, 60, 1000) + [(1500, []), (1501, [3])]
    qd = spark.createDataFrame(q, "id long, bits array<int>")
    rd = spark.createDataFrame(r, "rid long, bits array<int>")
    got = {}
    for x in knn_bits(qd, "id", rd, "rid", 7).collect():
        got.setdefault(x.id, []).append((x.rank, x.neighbour, x.distance))
    for pid, b in q:
        d = sorted((len(set(b) ^ set(ob)), oid) for oid, ob in r)[:7]
        mine = sorted(got[pid])
        assert [nb for _, nb, _ in mine] == [oid for _, oid in d], pid
        assert all(math.isclose(dist, math.sqrt(e)) for (_, _, dist), (e, _) in zip(mine, d))


def test_knn_bits_fewer_references_than_k(spark):
    q = spark.createDataFrame([(1, [1, 2]), (2, [])], "id long, bits array<int>")
    r = spark.createDataFrame([(10, [2]), (11, [5, 6, 7])], "rid long, bits array<int>")
    got = sorted((x.id, x.rank, x.neighbour) for x in knn_bits(q, "id", r, "rid", 7).collect())
    assert got == [(1, 1, 10), (1, 2, 11), (2, 1, 10), (2, 2, 11)]


def test_knn_bits_long_sets_use_short_prefixes(spark):
    rnd = random.Random(11)
    centres = [set(rnd.sample(range(400), 80)) for _ in range(3)]
    pts = []
    for i in range(45):
        s = {b for b in centres[i % 3] if rnd.random() < 0.8} | set(rnd.sample(range(400), rnd.randint(0, 30)))
        pts.append((i, sorted(s)))
    df = spark.createDataFrame(pts, "id long, bits array<int>")
    got = {}
    for x in knn_bits(df, "id", df, "id", 5, exclude_self=True).collect():
        got.setdefault(x.id, []).append((x.rank, x.neighbour))
    for pid, b in pts:
        d = sorted((len(set(b) ^ set(ob)), oid) for oid, ob in pts if oid != pid)[:5]
        assert [nb for _, nb in sorted(got[pid])] == [oid for _, oid in d], pid
