"""Text fingerprints, numbered lines of files on disk and suggestions for unreadable structures."""

from __future__ import annotations

from hashlib import md5

import pytest

from leadsift.functions.text import text_fingerprint
from leadsift.operators.similarity import nearest_tanimoto
from leadsift.plans.library import read_library
from leadsift.plans.suggestions import smiles_suggestions, suggested
from leadsift.sources.compounds import read_compounds
from leadsift.sources.folders import numbered_lines, whole_files

TEXTS = ["CC(=O)Oc1ccccc1C(=O)O", "ab", "", None, "αβγδε", "aaaaaaaa", "CC(=O)Oc1ccccc1C(=O)N"]


def runs(text: str, k: int) -> set[str]:
    return {text[i : i + k] for i in range(max(len(text) - k + 1, 1))}


def test_text_fingerprint(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id bigint, text string").select("id", text_fingerprint("text").alias("bits"))
    for row in rows.collect():
        text = TEXTS[row["id"]]
        assert row["bits"] == ([] if text is None else sorted({int(md5(r.encode()).hexdigest()[:15], 16) % 2048 for r in runs(text, 3)}))
    near = nearest_tanimoto(rows.filter("id = 6"), "id", rows.filter("id < 6").withColumnRenamed("id", "ref"), "ref").first()
    assert near["nn_ref"] == 0 and near["max_similarity"] > 0.6


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "4096")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_line_numbers_across_splits(spark, tmp_path, small_splits):
    lines = [f"C{'C' * (i % 90)}" + (f" name{i}" if i % 3 else "") if i % 7 else "# note" * (i % 2) for i in range(3000)]
    (tmp_path / "large one.smi").write_text("\n".join(lines))
    (tmp_path / "b+c.smi").write_text("N\r\nO x\r\n")
    read = numbered_lines(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() > 1 and (tmp_path / "large one.smi").stat().st_size > 20 * 4096
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read.collect()}
    assert got == {("large one.smi", i): line for i, line in enumerate(lines)} | {("b+c.smi", 0): "N", ("b+c.smi", 1): "O x"}
    ids = {(r["line_no"]): r["id"] for r in read_library(read.filter("file_name = 'large one.smi'")).collect()}
    assert ids == {i: f"name{i}" if i % 3 else f"mol{i}" for i in range(3000) if i % 7}


def test_whole_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,smiles\n1,"C\nC"\n')
    (tmp_path / "b.smi").write_text("CC two\n")
    rows = read_compounds(whole_files(spark, str(tmp_path))).collect()
    assert sorted((r["id"], r["smiles"]) for r in rows) == [("1", "C\nC"), ("two", "CC")]


def test_suggestions(spark):
    texts = spark.createDataFrame([("CC(=O)Oc9ccccc9X", 2), ("zzzzzz", 1), ("ab", 3)], "smiles string, n_rows bigint")
    known = spark.createDataFrame([(5, "CC(=O)Oc1ccccc1C"), (3, "CC(=O)Oc2ccccc2C"), (9, "ab1"), (8, "ab")], "mol_key bigint, smiles string")
    got = {r["smiles"]: (r["n_rows"], r["mol_key"], r["suggestion"], round(r["similarity"], 6)) for r in suggested(texts, known).collect()}
    a, b = runs("CC(=O)Oc0ccccc0X", 4), runs("CC(=O)Oc0ccccc0C", 4)
    assert got == {
        "CC(=O)Oc9ccccc9X": (2, 3, "CC(=O)Oc2ccccc2C", round(len(a & b) / len(a | b), 6)),
        "zzzzzz": (1, None, None, 0.0),
        "ab": (3, 8, "ab", 1.0),
    }


def test_suggestions_of_tables(spark, sf0001):
    rows = smiles_suggestions(spark, sf0001).collect()
    assert rows and len({r["smiles"] for r in rows}) == len(rows)
    assert all((r["mol_key"] is None) == (r["similarity"] == 0) for r in rows)
