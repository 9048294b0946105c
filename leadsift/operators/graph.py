"""Molecular graphs: structure keys and circular fingerprints.

Each molecule's atoms and bonds are gathered into two arrays with one
shuffle keyed by molecule (a group is one molecule, so its size is bounded
by the molecule, not by the data). Fingerprint rounds then run as Spark
higher-order functions on those arrays, inside the JVM, with no further
shuffle however many rounds are needed.

Fingerprint bits are hashes of an atom's own colour and the sorted list of (bond order, neighbour
colour) pairs, so they do not depend on how atoms are numbered. Structure keys describe a whole graph
under a numbering that follows from the graph alone: a small function per molecule finds it, and
different graphs never share a key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 2048
FINGERPRINT_RADIUS = 2


def molecule_graphs(molecules: DataFrame, atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """One row per molecule: mol_key, atoms (sorted by atom_idx), bonds and the columns of ``with_neighbours``.

    Repeated atom or bond rows (exact copies) count once.
    """
    a = atoms.groupBy("mol_key").agg(
        F.array_sort(
            F.collect_set(F.struct("atom_idx", "element", "aromatic", "formal_charge", "h_count"))
        ).alias("atoms")
    )
    b = bonds.groupBy("mol_key").agg(F.collect_set(F.struct("atom_a", "atom_b", "bond_order")).alias("bonds"))
    g = molecules.select("mol_key").join(a, "mol_key", "left").join(b, "mol_key", "left")
    empty_atoms = F.array().cast(a.schema["atoms"].dataType)
    empty_bonds = F.array().cast(b.schema["bonds"].dataType)
    g = g.select(
        "mol_key",
        F.coalesce("atoms", empty_atoms).alias("atoms"),
        F.coalesce("bonds", empty_bonds).alias("bonds"),
    )
    return with_neighbours(g)


def with_neighbours(g: DataFrame) -> DataFrame:
    """Graphs (atoms, bonds) with idx, parsed_ok and adj.

    ``parsed_ok`` is true when the molecule has at least one atom and every
    bond names atoms that exist. ``adj`` lists, per atom position, its
    neighbours as (bond order, 1-based neighbour position); bonds to missing
    atoms are left out.
    """
    g = g.withColumn("idx", F.transform("atoms", lambda x: x.atom_idx))
    g = g.withColumn(
        "parsed_ok",
        (F.size("atoms") > 0)
        & F.forall("bonds", lambda e: F.array_contains("idx", e.atom_a) & F.array_contains("idx", e.atom_b)),
    )
    adj = F.transform(
        "atoms",
        lambda x: F.filter(
            F.transform(
                F.filter("bonds", lambda e: (e.atom_a == x.atom_idx) | (e.atom_b == x.atom_idx)),
                lambda e: F.struct(
                    e.bond_order.alias("order"),
                    F.array_position(
                        "idx", F.when(e.atom_a == x.atom_idx, e.atom_b).otherwise(e.atom_a)
                    ).cast("int").alias("pos"),
                ),
            ),
            lambda n: n.pos > 0,
        ),
    )
    return g.withColumn("adj", adj)


def _refine(colours: Column, adj: Column, tag: int) -> Column:
    """One refinement round: hash own colour with the sorted (bond order, neighbour colour) list."""
    return F.transform(
        adj,
        lambda nbrs, i: F.xxhash64(
            F.lit(tag),
            F.element_at(colours, i + 1),
            F.array_sort(F.transform(nbrs, lambda n: F.struct(n.order, F.element_at(colours, n.pos)))),
        ),
    )


def _atom_invariants() -> Column:
    return F.transform(
        "atoms",
        lambda x, i: F.xxhash64(
            F.lit(0), x.element, x.aromatic, x.formal_charge, x.h_count, F.size(F.element_at("adj", i + 1))
        ),
    )


Neighbours = list[list[tuple[float, int]]]


def _ranked(values: list) -> list[int]:
    order = {v: i for i, v in enumerate(sorted(set(values)))}
    return [order[v] for v in values]


def _surroundings(colours: list[int], neighbours: Neighbours) -> list[tuple]:
    return [(c, tuple(sorted((order, colours[at]) for order, at in near))) for c, near in zip(colours, neighbours, strict=True)]


def _refined(colours: list[int], neighbours: Neighbours) -> list[int]:
    """Tell atoms apart by their neighbours' colours until that splits no colour any more."""
    while True:
        finer = _ranked(_surroundings(colours, neighbours))
        if len(set(finer)) == len(set(colours)):
            return finer
        colours = finer


def canonical_form(labels: list[tuple], neighbours: Neighbours) -> str:
    """A text that is equal for two labelled graphs only if a renumbering maps one onto the other.

    While atoms are tied, each atom of the first tied colour is singled out in turn, and the choice
    with the smallest outcome stays. Atoms with equal outcomes are taken as interchangeable, which
    holds in molecules; elsewhere one graph could get two texts, but two graphs never share one.
    """
    colours = _refined(_ranked(labels), neighbours)
    while True:
        tied = [c for c, n in Counter(colours).items() if n > 1]
        if not tied:
            break
        first = min(tied)
        outcomes = []
        for chosen in (i for i, c in enumerate(colours) if c == first):
            split = _refined([2 * c + (c == first and i != chosen) for i, c in enumerate(colours)], neighbours)
            outcomes.append((sorted(_surroundings(split, neighbours)), chosen, split))
        colours = min(outcomes)[2]
    return repr((sorted(zip(colours, labels, strict=True)), sorted(_surroundings(colours, neighbours))))


def _joined(atoms: list[dict], bonds: list[dict]) -> Neighbours:
    """Neighbours (bond order, place) of each atom; bonds to missing atoms are left out."""
    place = {a["atom_idx"]: i for i, a in enumerate(atoms)}
    near: Neighbours = [[] for _ in atoms]
    for bond in bonds:
        a, b = place.get(bond["atom_a"]), place.get(bond["atom_b"])
        if a is not None and b is not None:
            near[a].append((bond["bond_order"], b))
            near[b].append((bond["bond_order"], a))
    return near


def _per_graph(graphs: DataFrame, key: str, describe: Callable[[list[dict], list[dict]], tuple], columns: dict[str, str]) -> DataFrame:
    """``key`` and the ``columns`` (name and type) that ``describe`` returns for the atoms and bonds of each graph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(a, b) for a, b in zip(batch.column("atoms").to_pylist(), batch.column("bonds").to_pylist(), strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, zip(*found, strict=True))], names=[key, *columns])

    schema = ", ".join([f"{key} bigint", *(f"{name} {kind}" for name, kind in columns.items())])
    return graphs.select(key, "atoms", "bonds").mapInArrow(run, schema)


def structure_keys(graphs: DataFrame, key: str = "mol_key") -> DataFrame:
    """``key`` and structure_key: equal exactly for graphs equal up to atom numbering."""

    def describe(atoms: list[dict], bonds: list[dict]) -> tuple[str]:
        labels = [(a["element"] or "", bool(a["aromatic"]), a["formal_charge"] or 0, a["h_count"] or 0) for a in atoms]
        return (sha256(canonical_form(labels, _joined(atoms, bonds)).encode()).hexdigest(),)

    return _per_graph(graphs, key, describe, {"structure_key": "string"})


def frameworks(graphs: DataFrame) -> DataFrame:
    """mol_key, framework_key and framework_atoms: rings and the chains that link them.

    Atoms with fewer than two remaining neighbours go until none is left. Charges and hydrogens do
    not count; all molecules without a ring share the empty framework.
    """

    def describe(atoms: list[dict], bonds: list[dict]) -> tuple[str, int]:
        near = _joined(atoms, bonds)
        left = {i: {at for _, at in near[i]} for i in range(len(atoms))}
        loose = [i for i, others in left.items() if len(others) < 2]
        while loose:
            gone = loose.pop()
            for other in left.pop(gone, ()):
                if other in left:
                    left[other].discard(gone)
                    loose += [other] * (len(left[other]) == 1)
        place = {i: k for k, i in enumerate(sorted(left))}
        labels = [(atoms[i]["element"] or "", bool(atoms[i]["aromatic"])) for i in place]
        rest = [[(order, place[at]) for order, at in near[i] if at in place] for i in place]
        return sha256(canonical_form(labels, rest).encode()).hexdigest(), len(place)

    return _per_graph(graphs, "mol_key", describe, {"framework_key": "string", "framework_atoms": "bigint"})


def _parts(near: Neighbours, a: int, b: int) -> set[int]:
    """The atoms that can be reached from ``a`` without the bond to ``b``."""
    seen, todo = {a}, [a]
    while todo:
        at = todo.pop()
        new = {other for _, other in near[at] if {at, other} != {a, b}} - seen
        seen |= new
        todo += new
    return seen


def cores(graphs: DataFrame) -> DataFrame:
    """mol_key, core_key and core_atoms of what is left of each molecule when one substituent is cut off.

    Single bonds outside rings are cut one at a time; the larger part is a core if it has at least twice
    as many atoms as the other. Equal keys mean equal cores, cut at the same atom. A molecule in several
    pieces has no cores.
    """

    def of(atoms: list[dict], near: Neighbours) -> set[tuple[str, int]]:
        found = set()
        for a, b in ((a, b) for a, others in enumerate(near) for order, b in others if order == 1):
            core = _parts(near, a, b)
            rest = len(atoms) - len(core)
            if b in core or len(core) < 2 * rest or len(_parts(near, b, a)) != rest:
                continue
            place = {i: k for k, i in enumerate(sorted(core))}
            labels = [(atoms[i]["element"] or "", bool(atoms[i]["aromatic"]), atoms[i]["formal_charge"] or 0, atoms[i]["h_count"] or 0, i == a) for i in place]
            form = canonical_form(labels, [[(order, place[at]) for order, at in near[i] if at in place] for i in place])
            found.add((sha256(form.encode()).hexdigest(), len(core)))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph = zip(*(batch.column(c).to_pylist() for c in ("mol_key", "atoms", "bonds")), strict=True)
            rows = [(key, *core) for key, atoms, bonds in graph for core in of(atoms, _joined(atoms, bonds))]
            columns = (pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.int32())))
            yield pa.RecordBatch.from_arrays([*columns], names=["mol_key", "core_key", "core_atoms"])

    return graphs.select("mol_key", "atoms", "bonds").mapInArrow(run, "mol_key bigint, core_key string, core_atoms int")


def fingerprints(graphs: DataFrame, n_bits: int = FINGERPRINT_BITS, radius: int = FINGERPRINT_RADIUS) -> DataFrame:
    """mol_key, parsed_ok, bits: sorted distinct on-bits of the circular environments of radius 0..radius."""
    g = graphs.withColumn("_layer0", _atom_invariants())
    for r in range(1, radius + 1):
        # Each layer is its own column, so the next round reads it instead of recomputing it.
        g = g.withColumn(f"_layer{r}", _refine(F.col(f"_layer{r - 1}"), F.col("adj"), r + 1))
    layers = [F.col(f"_layer{r}") for r in range(radius + 1)]
    bits = F.array_sort(F.array_distinct(F.transform(F.concat(*layers), lambda h: F.pmod(h, F.lit(n_bits)).cast("int"))))
    return g.select(
        "mol_key",
        "parsed_ok",
        F.when(F.col("parsed_ok"), bits).otherwise(F.array().cast("array<int>")).alias("bits"),
    )
