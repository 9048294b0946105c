"""Compound files and molecule records as delivered, and the models applied to them."""

from __future__ import annotations

import numpy as np
import pytest

from leadsift.operators.learn import with_sparse_features
from leadsift.operators.saved import load_model
from leadsift.plans.files import file_metrics, known_label
from leadsift.plans.registration import register
from leadsift.plans.training import ridge_model
from leadsift.operators.graph import structure_keys
from leadsift.sources.compounds import read_compounds, without_structures
from leadsift.sources.records import read_record, record_graphs
from leadsift.sources.tables import SCHEMAS

# Made-up files in every format that the reader knows.
FILES = [
    (1, "a.CSV", 'remark,SMILES,class,molecule_id\r\n"two\r\nlines, ""x""", CCO ,Active,M1\r\n\r\nplain,,2.0,\r\nshort,CC\r\n'),
    (2, "b.smi", "# header\n\nCCO first name\nCC\r\n"),
    (3, "c.lst", " CC O \n  \nN"),
    (4, "d.csv", "id,structure\n1,CC\n"),
    (5, "e.csv", ""),
]


def test_files_of_all_formats(spark):
    files = spark.createDataFrame(FILES, SCHEMAS["compound_files"])
    rows = sorted(tuple(r) for r in read_compounds(files).select("file_id", "position", "id", "smiles", "label", "labelled").collect())
    assert rows == [
        (1, 0, "M1", "CCO", "Active", True),
        (1, 1, None, None, "2.0", True),
        (1, 2, None, "CC", None, True),
        (2, 2, "first", "CCO", None, False),
        (2, 3, "mol3", "CC", None, False),
        (3, 0, "mol0", "CC O", None, False),
        (3, 2, "mol2", "N", None, False),
    ]
    assert [r.file_id for r in without_structures(files).orderBy("file_id").collect()] == [4, 5]


def test_labels_in_words_and_codes(spark):
    cells = ["active", "Active", "1", "1.0", "inactive", "Intermediate", "0", "2", "ACTIVE", "3", "", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, label string").select("i", known_label().alias("k"))
    assert [r.k for r in rows.orderBy("i").collect()] == [1, 1, 1, 1, 0, 0, 0, 0, None, None, None, None]


def test_metrics_per_file(spark):
    rows = [(1, 1, 0.9, "active"), (1, 0, 0.9, "active"), (1, 0, 0.1, "inactive"), (1, None, 0.5, "active"), (2, None, 0.5, "active")]
    found = {r.file_id: r for r in file_metrics(spark.createDataFrame(rows, "file_id bigint, truth int, prob_active double, pred_class string")).collect()}
    assert (found[1].n_rows, found[1].n_labelled, found[1].n_active) == (4, 3, 1)
    assert (found[1].accuracy, found[1].precision, found[1].recall, found[1].auc) == (pytest.approx(2 / 3), 0.5, 1.0, 0.75)
    assert found[2].n_labelled == 0 and found[2].accuracy is None and found[2].auc is None


def record(name: str, atoms: list[str], bonds: list[tuple[int, int, int]], *more: str) -> str:
    lines = [name, "", "", f"{len(atoms):3}{len(bonds):3}  0"]
    lines += [f"{0:10.4f}{0:10.4f}{0:10.4f} {a:<3} 0" for a in atoms] + [f"{a:3}{b:3}{t:3}  0" for a, b, t in bonds]
    return "\n".join([*lines, *more, "M  END"])


def test_record_with_hydrogens_and_charges():
    atoms, bonds = read_record(record("x", ["H", "O", "C"], [(1, 2, 1), (2, 3, 4)], "M  CHG  1   2  -1"))
    assert atoms == [
        {"atom_idx": 1, "element": "O", "aromatic": True, "formal_charge": -1, "h_count": 1},
        {"atom_idx": 2, "element": "C", "aromatic": True, "formal_charge": 0, "h_count": 0},
    ]
    assert bonds == [{"atom_a": 1, "atom_b": 2, "bond_order": 1.5}]


@pytest.mark.parametrize("text", ["", "name\n\n", record("x", ["C"], [(1, 2, 1)]), "\n".join(record("x", ["C", "C"], []).split("\n")[:5])])
def test_unreadable_records(text):
    assert read_record(text) is None


def test_registration(spark, tmp_path):
    texts = [record(" ", ["C", "O"], [(1, 2, 1)]), record("b", ["O", "C"], [(1, 2, 1)]), record("c", ["C", "N"], [(1, 2, 1)]), record("d", ["N", "C"], [(2, 1, 1)]), "broken"]
    records = spark.createDataFrame([(i, "f.sdf", i, t) for i, t in enumerate(texts)], SCHEMAS["mol_records"])
    known = structure_keys(record_graphs(records.filter("record_id = 1")), "record_id").selectExpr("record_id + 70 as mol_key", "structure_key")
    rows = register(records, known, str(tmp_path / "out")).orderBy("record_id").collect()
    assert [tuple(r) for r in rows] == [
        (0, "Molecule_1", "known", 71, 0, 2),
        (1, "b", "known", 71, 0, 2),
        (2, "c", "new", None, 2, 2),
        (3, "d", "new", None, 2, 2),
        (4, "broken", "invalid", None, None, None),
    ]
    assert spark.read.parquet(str(tmp_path / "out/new_atoms")).count() == 2
    assert spark.read.parquet(str(tmp_path / "out/invalid_records")).count() == 1


def test_ridge_equals_the_closed_form(spark):
    rng = np.random.default_rng(1)
    bits = (rng.random((60, 12)) < 0.4).astype(float)
    potency = bits @ rng.normal(size=12) + 6 + rng.normal(size=60)
    rows = [([int(j) for j in np.flatnonzero(x)], float(v)) for x, v in zip(bits, potency, strict=True)]
    model = ridge_model(with_sparse_features(spark.createDataFrame(rows, "bits array<int>, pic50 double"), kept=range(12)))
    centred = bits - bits.mean(0)
    exact = np.linalg.solve(centred.T @ centred + np.eye(12), centred.T @ (potency - potency.mean()))
    assert np.allclose(model.coefficients.toArray(), exact, atol=1e-9)


def test_absent_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "none"))
