"""Selectivity, agreement of sources and enrichment on small made-up rows, and on the tables."""

from __future__ import annotations

import math
from statistics import median

from leadsift.plans import potency
from leadsift.plans.molecules import dedup_table


def test_selectivity(spark):
    rows = [(1, "M", 7.0), (1, "M", 6.0), (1, "B", 5.0), (1, "A", 5.0), (2, "M", 5.0), (3, "A", 9.0), (4, "M", 4.0), (4, "C", 8.0), (4, "C", 8.5)]
    got = {tuple(r) for r in potency.selectivity(spark.createDataFrame(rows, "mol_key bigint, target_id string, pic50 double"), "M").collect()}
    assert got == {(1, 7.0, 2, "A", 5.0, 2.0), (4, 4.0, 1, "C", 8.5, -4.5)}


def test_main_potency_equals_the_deduplicated_one(spark, sf0001):
    best = {r["pic50"] for r in dedup_table(spark, sf0001).collect()}
    rows = potency.selectivity_profile(spark, sf0001).collect()
    assert all(any(math.isclose(r["main_pic50"], p) for p in best) for r in rows)


def test_agreement(spark):
    a = [(1, 5.0), (1, 6.0), (1, 6.0), (2, 5.0), (3, 4.0), (3, 5.0)]
    b = [(1, 7.0), (3, 4.0), (4, 4.0)]
    frames = [spark.createDataFrame(rows, "mol_key bigint, pic50 double") for rows in (a, b)]
    got = {tuple(r) for r in potency.agreement(*frames).collect()}
    assert got == {(1, 3, 1, 6.0, 7.0, 1.0), (3, 2, 1, 4.5, 4.0, -0.5)}


def test_source_agreement_of_tables(spark, sf0001):
    rows = potency.source_agreement(spark, sf0001).collect()
    assert len({r["mol_key"] for r in rows}) == len(rows)
    assert all(math.isclose(r["difference"], r["external_pic50"] - r["train_pic50"], abs_tol=1e-12) for r in rows)
    assert not rows or median(abs(r["difference"]) for r in rows) < 10


def test_enrichment(spark):
    values = [1.0, 2.0, 2.0, 3.0, None, None, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    active = [True, False, True, False, True, False, False, True, False, False, False, False]
    rows = [(f"l{i:02}", a, v) for i, (a, v) in enumerate(zip(active, values, strict=True))]
    got = potency.enrichment(spark.createDataFrame(rows, "ligand string, active boolean, value double"), "x").first()
    last = lambda v: math.inf if v is None else v
    pairs = [(last(p) < last(n)) + (last(p) == last(n)) / 2 for _, a, p in rows if a for _, b, n in rows if not b]
    top = sorted(rows, key=lambda r: (last(r[2]), r[0]))[:2]
    assert tuple(got)[:3] == ("x", 12, 4)
    assert math.isclose(got["auc"], sum(pairs) / len(pairs)) and math.isclose(got["enrichment"], (sum(a for _, a, _ in top) / 2) / (4 / 12))
    none = potency.enrichment(spark.createDataFrame([], "ligand string, active boolean, value double"), "x").first()
    assert tuple(none) == ("x", 0, 0, None, None)


def test_enrichment_of_tables(spark, sf0001):
    rows = potency.screening_enrichment(spark, sf0001).collect()
    assert [r["ranking"] for r in rows] == ["dock", "cls", "reg", "consensus"] and len({r["n_known"] for r in rows}) == 1
