"""Molecule records for docking, and the running best table in buckets."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from leadsift.operators.graph import structure_keys
from leadsift.plans.ligands import distinct_structures, docking_ligands
from leadsift.plans.library import library_read
from leadsift.plans.molecules import fingerprint_table, smiles_lookup, structure_key_table
from leadsift.sources.records import read_record, record_body, record_graphs
from leadsift.sources.tables import activities
from leadsift.streaming.refresh import current_buckets, running_best


def atom(i: int, element: str = "C", aromatic: bool = False, charge: int = 0, hydrogens: int = 0) -> dict:
    return {"atom_idx": i, "element": element, "aromatic": aromatic, "formal_charge": charge, "h_count": hydrogens}


def bond(a: int, b: int, order: float = 1.0) -> dict:
    return {"atom_a": a, "atom_b": b, "bond_order": order}


def test_record_round_trip():
    atoms = [atom(0, hydrogens=3), atom(4, "N", charge=1, hydrogens=2), atom(7, "Cl", charge=-1)]
    body = record_body(atoms, [bond(0, 4), bond(7, 4, 2.0)])
    read = read_record("a name\n" + body)
    assert read == ([{**a, "atom_idx": i} for i, a in enumerate(atoms)], [bond(0, 1), bond(2, 1, 2.0)])
    assert record_body([], []) is None
    assert record_body([atom(0, aromatic=True)], []) is None
    assert record_body([atom(0), atom(1)], [bond(0, 1, 2.5)]) is None
    assert record_body([atom(i, hydrogens=2) for i in range(400)], [bond(i, i + 1) for i in range(399)]) is None
    many = [atom(i, "N", charge=1 + i % 3) for i in range(20)]
    assert read_record("x\n" + record_body(many, []))[0] == many


def test_distinct_structures(spark):
    rows = spark.createDataFrame([("b", 0, "x", "C"), ("a", 5, "y", "C"), ("a", 7, "z", "N"), ("a", 9, "w", "O")], "file_name string, line_no int, id string, smiles string")
    assert sorted(r["id"] for r in distinct_structures(rows).collect()) == ["w", "y", "z"]
    assert sorted(r["id"] for r in distinct_structures(rows, 2).collect()) == ["y", "z"]


def test_ligands_of_the_library(spark, sf0001):
    found = docking_ligands(spark, sf0001)
    rows = found.collect()
    assert rows and len({r["name"] for r in rows}) == len(rows)
    assert all(r["record"].startswith(r["name"] + "\n") for r in rows)
    readable = distinct_structures(library_read(spark, sf0001)).join(smiles_lookup(spark, sf0001), "smiles").join(fingerprint_table(spark, sf0001).filter("parsed_ok"), "mol_key")
    assert len(rows) == readable.count()
    keys = structure_keys(record_graphs(found.select(F.col("mol_key").alias("record_id"), F.col("record").alias("text"))), "record_id")
    same = keys.withColumnRenamed("record_id", "mol_key").join(structure_key_table(spark, sf0001), ["mol_key", "structure_key"])
    assert same.count() == len(rows)


def test_running_best_rewrites_touched_buckets_only(spark, sf0001, tmp_path):
    lookup = smiles_lookup(spark, sf0001).select(F.col("smiles").alias("_lookup_smiles"), "structure_key")
    source, table = str(tmp_path / "in"), str(tmp_path / "best")
    rows = activities(spark, sf0001)
    some = rows.orderBy("activity_id").limit(rows.count() // 2)
    some.coalesce(1).write.parquet(f"{source}/a")
    before = running_best(spark, f"{source}/*", lookup, table, buckets=64).collect()
    first = current_buckets(spark, table)
    kept_files = {f: f.stat().st_mtime for f in Path(table).rglob("*.parquet")}
    # A later batch with a single, most potent row for a known structure.
    best = max(before, key=lambda r: r["pic50"])
    again = rows.filter(F.col("activity_id") == best["activity_id"]).limit(1)
    again.withColumns({"activity_id": F.lit(10**12), "standard_value": F.lit("0.0001")}).coalesce(1).write.parquet(f"{source}/b")
    after = {r["structure_key"]: r for r in running_best(spark, f"{source}/*", lookup, table, buckets=64).collect()}
    second = current_buckets(spark, table)
    assert sum(first[b] != second[b] for b in first) == 1 and set(first) == set(second)
    assert after[best["structure_key"]]["activity_id"] == 10**12
    assert {k: tuple(r) for k, r in after.items() if k != best["structure_key"]} == {r["structure_key"]: tuple(r) for r in before if r["structure_key"] != best["structure_key"]}
    assert all(f.stat().st_mtime == t for f, t in kept_files.items())
