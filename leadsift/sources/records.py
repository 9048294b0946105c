"""Delivered molecule records (V2000 text, one row per record) to atom and bond arrays."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from leadsift.sources.sdf import BOND_ORDERS

GRAPH_SCHEMA = (
    "record_id bigint, atoms array<struct<atom_idx:int,element:string,aromatic:boolean,formal_charge:int,h_count:int>>, "
    "bonds array<struct<atom_a:int,atom_b:int,bond_order:double>>"
)
_ATOMS = pa.list_(pa.struct([("atom_idx", pa.int32()), ("element", pa.string()), ("aromatic", pa.bool_()), ("formal_charge", pa.int32()), ("h_count", pa.int32())]))
_BONDS = pa.list_(pa.struct([("atom_a", pa.int32()), ("atom_b", pa.int32()), ("bond_order", pa.float64())]))


def read_record(text: str) -> tuple[list[dict], list[dict]] | None:
    """Atoms and bonds of a record, or None where it cannot be read.

    Hydrogen atoms only count in h_count of the atom that they are bonded to. Atoms of an aromatic bond
    are aromatic. A record is unreadable if its counts, an atom line or a bond line is, or if a bond
    names an atom that is not there.
    """
    lines = text.replace("\r", "").split("\n")
    try:
        n_atoms, n_bonds = int(lines[3][:3]), int(lines[3][3:6])
        if n_atoms < 0 or n_bonds < 0:
            return None
        elements = []
        for line in (lines[4 + i] for i in range(n_atoms)):
            for at in (0, 10, 20):
                float(line[at : at + 10])
            elements.append(line[31:34].strip())
        bonds = []
        for line in (lines[4 + n_atoms + i] for i in range(n_bonds)):
            bonds.append((int(line[:3]) - 1, int(line[3:6]) - 1, BOND_ORDERS[int(line[6:9])]))
        charges = {}
        for line in lines[4 + n_atoms + n_bonds :]:
            if line.startswith("M  END"):
                break
            if line.startswith("M  CHG"):
                charges |= {int(a) - 1: int(c) for a, c in re.findall(r"(\d+) +([+-]?\d+)", line[9:])}
    except (IndexError, KeyError, ValueError):
        return None
    if not all(elements) or any(not 0 <= at < n_atoms for a, b, _ in bonds for at in (a, b)):
        return None
    hydrogens = Counter()
    for a, b, _ in bonds:
        hydrogens[a] += elements[b] == "H"
        hydrogens[b] += elements[a] == "H"
    aromatic = {at for a, b, order in bonds if order == BOND_ORDERS[4] for at in (a, b)}
    atoms = [
        {"atom_idx": i, "element": e, "aromatic": i in aromatic, "formal_charge": charges.get(i, 0), "h_count": hydrogens[i]}
        for i, e in enumerate(elements)
        if e != "H"
    ]
    return atoms, [{"atom_a": a, "atom_b": b, "bond_order": order} for a, b, order in bonds if "H" not in (elements[a], elements[b])]


def record_graphs(records: DataFrame) -> DataFrame:
    """record_id, atoms and bonds of every record; both are null for a record that cannot be read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_record(text or "") or (None, None) for text in batch.column("text").to_pylist()]
            atoms, bonds = [r[0] for r in read], [r[1] for r in read]
            yield pa.RecordBatch.from_arrays([batch.column("record_id"), pa.array(atoms, _ATOMS), pa.array(bonds, _BONDS)], names=["record_id", "atoms", "bonds"])

    return records.select("record_id", "text").mapInArrow(run, GRAPH_SCHEMA)


def record_body(atoms: list[dict], bonds: list[dict]) -> str | None:
    """All lines of a record after its name, with hydrogens as atoms; None for a molecule that no record can hold.

    ``read_record`` gives the same atoms and bonds back. That rules out more than 999 atoms or bonds,
    other bond orders, and aromatic atoms without an aromatic bond.
    """
    place = {a["atom_idx"]: i for i, a in enumerate(atoms, 1)}
    types = {order: code for code, order in BOND_ORDERS.items()}
    lines = [(place.get(b["atom_a"]), place.get(b["atom_b"]), types.get(b["bond_order"])) for b in bonds]
    elements = [a["element"] or "" for a in atoms]
    for a in atoms:
        for _ in range(a["h_count"] or 0):
            elements.append("H")
            lines.append((place[a["atom_idx"]], len(elements), 1))
    if not elements or max(len(elements), len(lines)) > 999 or any(None in line for line in lines):
        return None
    charges = [(place[a["atom_idx"]], a["formal_charge"]) for a in atoms if a["formal_charge"]]
    text = "\n".join([
        "  leadsift",
        "",
        f"{len(elements):3}{len(lines):3}  0  0  0  0  0  0  0  0999 V2000",
        *(f"{0:10.4f}{0:10.4f}{0:10.4f} {e:<3} 0  0  0  0  0  0  0  0  0  0  0  0" for e in elements),
        *(f"{a:3}{b:3}{kind:3}  0" for a, b, kind in lines),
        *(f"M  CHG{len(part):3}" + "".join(f"{at:4}{c:4}" for at, c in part) for part in (charges[i : i + 8] for i in range(0, len(charges), 8))),
        "M  END\n",
    ])
    numbered = [{**a, "atom_idx": i} for i, a in enumerate(atoms)]
    linked = [{"atom_a": place[b["atom_a"]] - 1, "atom_b": place[b["atom_b"]] - 1, "bond_order": b["bond_order"]} for b in bonds]
    return text if read_record(f"name\n{text}") == (numbered, linked) else None


def record_bodies(graphs: DataFrame) -> DataFrame:
    """mol_key, n_atoms (with hydrogens) and body of the record of each molecule that a record can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [record_body(*graph) for graph in zip(batch.column("atoms").to_pylist(), batch.column("bonds").to_pylist(), strict=True)]
            sizes = [int(body.split("\n")[2][:3]) if body else None for body in bodies]
            yield pa.RecordBatch.from_arrays([batch.column("mol_key"), pa.array(sizes, pa.int32()), pa.array(bodies, pa.string())], names=["mol_key", "n_atoms", "body"])

    return graphs.select("mol_key", "atoms", "bonds").mapInArrow(run, "mol_key bigint, n_atoms int, body string").filter("body is not null")
