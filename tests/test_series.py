"""Exact structure keys, ring frameworks and reports on the training compounds."""

from __future__ import annotations

import datetime

import pytest

from leadsift.operators.graph import frameworks, molecule_graphs, structure_keys
from leadsift.plans.series import formulas, repeated_measurements, yearly_sets
from leadsift.sources.tables import SCHEMAS


def carbon_graphs(spark, edges: dict[int, list[tuple[int, int]]]):
    atoms = [(k, i, "C", False, 0, 1) for k, e in edges.items() for i in sorted({at for pair in e for at in pair})]
    bonds = [(k, a, b, 1.0) for k, e in edges.items() for a, b in e]
    molecules = spark.createDataFrame([(k, str(k)) for k in edges], SCHEMAS["molecules"])
    return molecule_graphs(molecules, spark.createDataFrame(atoms, SCHEMAS["mol_atoms"]), spark.createDataFrame(bonds, SCHEMAS["mol_bonds"]))


def ring(*atoms: int) -> list[tuple[int, int]]:
    return list(zip(atoms, atoms[1:] + atoms[:1], strict=True))


FUSED = [*ring(0, 1, 2, 3, 4, 5), (5, 6), (6, 7), (7, 8), (8, 9), (9, 0)]
LINKED = [*ring(0, 1, 2, 3, 4), *ring(5, 6, 7, 8, 9), (0, 5)]


def test_fused_and_linked_rings_have_two_keys(spark):
    renumbered = [(9 - a, 9 - b) for a, b in FUSED]
    keys = {r.mol_key: r.structure_key for r in structure_keys(carbon_graphs(spark, {1: FUSED, 2: LINKED, 3: renumbered})).collect()}
    assert keys[1] == keys[3] != keys[2]


def test_frameworks_keep_rings_and_links(spark):
    tailed = [*LINKED, (3, 10), (10, 11)]
    found = {r.mol_key: r for r in frameworks(carbon_graphs(spark, {1: LINKED, 2: tailed, 3: [(0, 1), (1, 2)]})).collect()}
    assert found[1].framework_key == found[2].framework_key
    assert [found[k].framework_atoms for k in (1, 2, 3)] == [10, 10, 0]


def test_formulas_count_hydrogens(spark):
    assert formulas(carbon_graphs(spark, {1: [(0, 1)]})).first().formula == "C2 H2"


def test_spread_within_assays(spark):
    rows = [("s", "a", 5.0), ("s", "a", 7.0), ("t", "a", 6.1), ("t", "a", 6.1), ("t", "a", 6.1), ("u", "a", 4.0), ("s", "b", 6.0)]
    found = {r.structure_key: r for r in repeated_measurements(spark.createDataFrame(rows, "structure_key string, assay_id string, pic50 double")).collect()}
    assert set(found) == {"s", "t"}
    assert (found["s"].n, found["s"].n_classes, found["t"].sd_pic50) == (2, 2, 0.0)
    assert found["s"].assay_sd == found["t"].assay_sd == pytest.approx((2 / 3) ** 0.5)


def test_sets_by_year(spark):
    rows = [("s", 2001, 4.0), ("s", 2003, 6.5), ("s", 2003, 3.0), ("t", 2003, 5.5)]
    keyed = spark.createDataFrame([(k, datetime.datetime(y, 5, 1), p) for k, y, p in rows], "structure_key string, loaded_at timestamp, pic50 double")
    assert [tuple(r) for r in yearly_sets(keyed, keyed).orderBy("year").collect()] == [
        (2001, 1, 1, 1, 0, 0, 1, 0),
        (2002, 0, 1, 0, 0, 0, 1, 0),
        (2003, 3, 2, 1, 1, 1, 0, 1),
    ]
