"""Contacts and superposition against brute force on small made-up atom tables."""

from __future__ import annotations

import math

import numpy as np

from leadsift.operators.geometry import apply_transform, superpose
from leadsift.sources.lines import atom_records, hetero_records

REC_COLS = "structure string, line_no int, rec string, name string, resn string, chain string, resi string, elem string, x double, y double, z double"
LIG_COLS = "ligand string, line_no int, name string, elem string, x double, y double, z double, structure string"


def test_superposition_recovers_rotation(spark):
    rnd = np.random.default_rng(0)
    ref = rnd.normal(size=(12, 3)) * 5
    q, _ = np.linalg.qr(rnd.normal(size=(3, 3)))
    if np.linalg.det(q) < 0:
        q[:, 0] *= -1
    t = np.array([3.0, -2.0, 10.0])
    tgt = ref @ q.T + t
    rows = [("T", *map(float, r), *map(float, s)) for r, s in zip(ref, tgt)]
    pairs = spark.createDataFrame(rows, "target string, rx double, ry double, rz double, tx double, ty double, tz double")
    fit = superpose(pairs, "target")
    moved = pairs.join(fit, "target").select("tx", "ty", "tz", *apply_transform(pairs, "rx", "ry", "rz")).collect()
    for r in moved:
        assert math.dist((r.x, r.y, r.z), (r.tx, r.ty, r.tz)) < 1e-6
    f = fit.first()
    rot = np.array([[f[f"r{i}{j}"] for j in (1, 2, 3)] for i in (1, 2, 3)])
    assert abs(np.linalg.det(rot) - 1.0) < 1e-9


def test_hetero_records_read_back(spark):
    atoms = [("t", "CHA", "501", "C", 1.25, -20.5, 103.125), ("t", "FE", "501", "FE", -0.001, 0.0, 7.0)]
    lines = hetero_records(spark.createDataFrame(atoms, "target string, name string, resi string, elem string, x double, y double, z double"), "HEM")
    read = atom_records(lines, "value").orderBy("name")
    assert [tuple(r) for r in read.select("target", "name", "resi", "elem", "x", "y", "z").collect()] == atoms
    assert {r.resn for r in read.collect()} == {"HEM"}
