"""Forests of decision trees on sparse feature sets, such as fingerprint bits.

A row lists only the features that it has, each with a step between 0 and 1, so that a tree's cuts cost what
the rows hold and not the width of the fingerprint. Nodes with very many rows are split by sums that all tasks
add up. A smaller node's rows meet in one task, which grows the rest of that branch. Random choices depend on
row ids, trees and nodes alone, never on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsift.operators.sets import Sets, ranges
from leadsift.session import written

#: Rows of a node that one task may hold; larger nodes are split by all tasks together.
BRANCH_ROWS = 1_000_000
#: Rows whose features a task looks up in a table; larger nodes of a branch are split by a pass over what their rows hold.
TABLE_ROWS = 100_000
#: Parts of all branches for each task that can run at the same time.
PARTS_PER_TASK = 8
#: Rows led down the trees at a time.
ROWS_AT_ONCE = 2048
#: Sums that a task gathers before it passes them on.
SUMS_AT_ONCE = 1 << 23
NODE = "tree int, node int, bit int, step int, value double, gain double"
#: Chance of at most 0, 1, 2, ... draws of a row when as many rows are drawn as there are.
DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


@dataclass(frozen=True)
class Growth:
    """How trees grow: each node tries ``tried`` of ``width`` features, whose values come in ``steps`` steps above 0."""

    trees: int
    depth: int
    tried: int
    width: int
    steps: int = 1
    bootstrap: bool = True
    seed: int = 42


def scattered(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, the same for the same input."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(ids: np.ndarray, tree: int, g: Growth) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row."""
    if not g.bootstrap:
        return np.ones(len(ids))
    chance = scattered(ids.astype(np.uint64) ^ scattered(np.array([g.seed * 1_000_003 + tree]))) >> np.uint64(11)
    return np.searchsorted(DRAWS, chance / 2.0**53, "right").astype(float)


def tried_features(tree: int, nodes: np.ndarray, g: Growth) -> np.ndarray:
    """The features that each node tries, in ascending order."""
    if g.tried >= g.width:
        return np.tile(np.arange(g.width), (len(nodes), 1))
    own = scattered(nodes.astype(np.uint64) ^ scattered(np.array([g.seed * 1_000_003 + tree, 1]))[:1])
    order = scattered(own[:, None] ^ np.arange(g.width, dtype=np.uint64))
    return np.sort(np.argpartition(order, g.tried - 1, axis=1)[:, : g.tried], axis=1)


def node_sums(sets: Sets, node: np.ndarray, weight: np.ndarray, label: np.ndarray, features: np.ndarray, g: Growth) -> np.ndarray:
    """Draws and labels of the rows at each node that have a feature step which it tries: 2 x nodes x features x steps."""
    nodes, tried = features.shape
    slot = np.full((nodes, g.width), -1, np.int32)
    np.put_along_axis(slot, features, np.arange(tried, dtype=np.int32)[None], 1)
    feature, step = np.divmod(sets.members, g.steps)
    row = np.repeat(np.arange(len(sets)), sets.size)
    at = slot[node[row], feature]
    some = np.flatnonzero(at >= 0)
    place, row = (node[row[some]] * tried + at[some]) * g.steps + step[some], row[some]
    return np.stack([np.bincount(place, v[row], nodes * tried * g.steps) for v in (weight, weight * label)]).reshape(2, nodes, tried, g.steps)


def best_cuts(weight: np.ndarray, label: np.ndarray, sums: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and step whose cut lowers the labels' squared deviation most, and by how much (0: no cut helps).

    For labels 0 and 1 this is half of what the cut takes from the weighted Gini impurity.
    """
    on, on_label = sums[..., ::-1].cumsum(-1)[..., ::-1]
    off, off_label = weight[:, None, None] - on, label[:, None, None] - on_label
    both = (on > 0) & (off > 0)
    explained = np.where(both, on_label**2 / np.where(both, on, 1) + off_label**2 / np.where(both, off, 1), -np.inf).reshape(len(weight), -1)
    best = explained.argmax(1)
    before = label**2 / weight
    gain = explained[np.arange(len(best)), best] - before
    feature, step = np.divmod(best, sums.shape[-1])
    return features[np.arange(len(best)), feature], step, np.where(gain > 1e-10 * (1 + before), gain, 0.0)


def steps_of(sets: Sets, width: int, steps: int) -> np.ndarray:
    """Per row and feature: 0 without the feature, else its step counted from 1. The last column stays 0."""
    feature, step = np.divmod(sets.members, steps)
    found = np.zeros((len(sets), width + 1), np.int8)
    found[np.repeat(np.arange(len(sets)), sets.size), feature] = step + 1
    return found


def chosen_cut(weight: np.ndarray, labels: np.ndarray, sums: np.ndarray, tree: int, node: int, g: Growth) -> tuple[int, int, float, float]:
    """A node's feature, step, mean label and gain; feature -1 makes it a leaf. ``labels`` are times ``weight``, ``sums`` those of all features."""
    n, total, square = weight.sum(), labels.sum(), (labels * labels).sum()
    if node < 1 << g.depth and square - total**2 / n > 1e-10 * (1 + square):
        features = tried_features(tree, np.array([node]), g)
        bit, step, gain = (c[0] for c in best_cuts(np.array([n]), np.array([total]), sums.reshape(2, 1, g.width, g.steps)[:, :, features[0]], features))
        if gain > 0:
            return int(bit), int(step), total / n, gain
    return -1, 0, total / n, 0.0


def node_table(nodes: list[tuple]) -> pa.Table:
    columns = zip(pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("bit", pa.int32()), ("step", pa.int32()), ("value", pa.float64()), ("gain", pa.float64())]), zip(*nodes))
    return pa.table({field.name: pa.array(np.array(values), field.type) for field, values in columns})


def small_branch(sets: Sets, weight: np.ndarray, label: np.ndarray, tree: int, root: int, g: Growth) -> pa.Table:
    """All nodes at and below ``root``; the children of node i are 2 i and 2 i + 1."""
    found, size, labels = steps_of(sets, g.width, g.steps), sets.size, weight * label

    def counted(rows: np.ndarray) -> np.ndarray:
        held = sets.members[ranges(sets.ends[rows], size[rows])]
        return np.stack([np.bincount(held, np.repeat(v[rows], size[rows]), g.width * g.steps) for v in (weight, labels)])

    nodes, everything = [], np.arange(len(sets))
    pending = [(root, everything, counted(everything))]
    while pending:
        node, rows, sums = pending.pop()
        bit, step, value, gain = chosen_cut(weight[rows], labels[rows], sums, tree, node, g)
        if bit >= 0:
            has = found[rows, bit] > step
            off, on = rows[~has], rows[has]
            # The larger side's sums are what the smaller side leaves of the whole.
            less = counted(min(off, on, key=len)) if 2 * node < 1 << g.depth else sums
            rest = sums - less
            pending += [(2 * node, off, less if len(off) <= len(on) else rest), (2 * node + 1, on, rest if len(off) <= len(on) else less)]
        nodes.append((tree, node, bit, step, value, gain))
    return node_table(nodes)


def branch(sets: Sets, weight: np.ndarray, label: np.ndarray, tree: int, root: int, g: Growth) -> pa.Table:
    """``small_branch`` for any number of rows: nodes with more than TABLE_ROWS are split one by one, in little memory."""
    nodes, below, pending = [], [], [(root, sets, weight, label)]
    while pending:
        node, sets, weight, label = pending.pop()
        if len(sets) <= TABLE_ROWS:
            below.append(small_branch(sets, weight, label, tree, node, g))
            continue
        size, labels, sums = sets.size, weight * label, np.zeros((2, g.width * g.steps))
        for at in range(0, len(sets), 4 * ROWS_AT_ONCE):
            some = slice(at, at + 4 * ROWS_AT_ONCE)
            held = sets.members[sets.ends[at] : sets.ends[min(some.stop, len(sets))]]
            sums += [np.bincount(held, np.repeat(v[some], size[some]), g.width * g.steps) for v in (weight, labels)]
        bit, step, value, gain = chosen_cut(weight, labels, sums, tree, node, g)
        nodes.append((tree, node, bit, step, value, gain))
        if bit >= 0:
            holding = np.flatnonzero((sets.members >= bit * g.steps + step) & (sets.members <= (bit + 1) * g.steps - 1))
            has = np.zeros(len(sets), bool)
            has[np.searchsorted(sets.ends, holding, "right") - 1] = True
            for side, rows in enumerate((~has, has)):
                own = Sets(sets.ids[rows], sets.members[np.repeat(rows, size)], np.append(0, np.cumsum(size[rows])))
                pending.append((2 * node + side, own, weight[rows], label[rows]))
    return pa.concat_tables([*below, *([node_table(nodes)] if nodes else [])])


class Paths:
    """Trees as arrays, to lead rows from the roots to their nodes."""

    def __init__(self, nodes: pa.Table, width: int):
        tree, node = nodes["tree"].to_numpy().astype(np.int64), nodes["node"].to_numpy().astype(np.int64)
        order = np.lexsort((node, tree))
        key = (tree << 32 | node)[order]
        bit = nodes["bit"].to_numpy()[order]
        self.width, self.trees = width, tree[order][node[order] == 1]
        self.roots, self.node = np.flatnonzero(node[order] == 1), node[order]
        # A leaf asks for a feature that no row has, and leads to itself.
        self.bit = np.where(bit < 0, width, bit).astype(np.int32)
        self.step = nodes["step"].to_numpy()[order].astype(np.int8)
        self.off = np.where(bit < 0, np.arange(len(key)), np.searchsorted(key, (tree << 32 | 2 * node)[order])).astype(np.int32)
        self.value, self.gain = nodes["value"].to_numpy()[order], nodes["gain"].to_numpy()[order]
        self.levels = int(node.max(initial=1)).bit_length() - 1

    def ends(self, found: np.ndarray, root: int, depth: int | None = None) -> np.ndarray:
        """Where each row arrives below ``root`` after ``depth`` steps, or at a leaf."""
        at, start, flat = np.full(len(found), root), np.arange(len(found)) * found.shape[1], found.ravel()
        for _ in range(self.levels if depth is None else min(depth, self.levels)):
            at = self.off[at] + (flat[start + self.bit[at]] > self.step[at])
        return at


class Forest:
    """Grown trees: one row per tree and node, with the node's mean label."""

    def __init__(self, nodes: DataFrame, width: int):
        self.nodes, self.numFeatures = nodes, width

    @cached_property
    def paths(self) -> Paths:
        return Paths(self.nodes.toArrow(), self.numFeatures)

    @property
    def importances(self) -> np.ndarray:
        """Each feature's share of what the cuts gained, averaged over the trees."""
        p = self.paths
        tree = np.searchsorted(p.roots, np.arange(len(p.bit)), "right") - 1
        gains = np.bincount(tree, p.gain, len(p.roots))[tree]
        shares = np.bincount(p.bit, p.gain / np.where(gains > 0, gains, 1), self.numFeatures + 1)[: self.numFeatures]
        return shares / (shares.sum() or 1)

    def answers(self, features: str | Column, cuts: tuple[tuple[int, int | None], ...] = ((0, None),)) -> Column:
        """Mean answers of the trees for rows that list their features, as an array.

        There is one answer for each pair in ``cuts``: of the first so many trees (0: all), cut off at that depth.
        """
        paths = self.nodes.sparkSession.sparkContext.broadcast(self.paths)

        @F.arrow_udf("array<double>")
        def answer(held: pa.Array) -> pa.Array:
            p = paths.value
            sets = Sets.of({"id": pa.array(np.arange(len(held))), "members": held})
            means = np.zeros((len(held), len(cuts)))
            depths = {depth for _, depth in cuts}
            for at in range(0, len(held), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                found = steps_of(sets.take(np.arange(len(held))[part]), p.width, 1) * np.int8(127)
                for tree, root in zip(p.trees, p.roots):
                    value = {depth: p.value[p.ends(found, root, depth)] for depth in depths}
                    for i, (trees, depth) in enumerate(cuts):
                        if not trees or tree < trees:
                            means[part, i] += value[depth]
            means /= [max(int((p.trees < trees).sum()) if trees else len(p.trees), 1) for trees, _ in cuts]
            return pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * len(cuts), pa.array(means.ravel()))

        return answer(F.coalesce(features if isinstance(features, Column) else F.col(features), F.array().cast("array<int>")))


def led(parts: Iterator[pa.RecordBatch], top: Paths, wanted: np.ndarray, g: Growth) -> Iterator[tuple[int, np.ndarray, Sets, np.ndarray, np.ndarray]]:
    """Per tree and some rows: those drawn that arrive at a wanted node, with that node, draws and labels."""
    for part in parts:
        for at in range(0, part.num_rows, 4 * ROWS_AT_ONCE):
            some = part.slice(at, 4 * ROWS_AT_ONCE)
            sets, label = Sets.of(some), some["label"].to_numpy()
            found = steps_of(sets, g.width, g.steps) if top.levels else np.zeros((len(sets), 1), np.int8)
            for tree, root in zip(top.trees, top.roots):
                end, weight = top.ends(found, root), draws(sets.ids, tree, g)
                rows = np.flatnonzero(wanted[end] & (weight > 0))
                if len(rows):
                    yield int(tree), end[rows], sets.take(rows), weight[rows], label[rows]


def split_together(rows: DataFrame, top: Paths, large: np.ndarray, g: Growth) -> pa.Table:
    """The best cut of each large node, by sums over all rows: tree, node, bit, step, gain, and draws and labels on both sides."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[tuple[int, int], np.ndarray] = {}

        def batch() -> pa.RecordBatch:
            keys = np.array(list(gathered), np.int32).reshape(-1, 2)
            return pa.record_batch({"tree": keys[:, 0], "node": keys[:, 1], "sums": pa.array([v.tobytes() for v in gathered.values()], pa.binary())})

        for tree, end, sets, weight, label in led(parts, top, large, g):
            ends, node = np.unique(end, return_inverse=True)
            sums = node_sums(sets, node, weight, label, tried_features(tree, top.node[ends], g), g)
            totals = np.stack([np.bincount(node, v) for v in (weight, weight * label)], axis=1)
            for i, name in enumerate(top.node[ends]):
                own = np.append(totals[i], sums[:, i])
                gathered[tree, int(name)] = gathered.get((tree, int(name)), 0) + own
            if len(gathered) * (2 + 2 * g.tried * g.steps) > SUMS_AT_ONCE:
                yield batch()
                gathered.clear()
        yield batch()

    def choose(part: pa.Table) -> pa.Table:
        tree, node = part["tree"][0].as_py(), part["node"][0].as_py()
        total = sum(np.frombuffer(v.as_py()) for v in part["sums"])
        features = tried_features(tree, np.array([node]), g)
        sums = total[2:].reshape(2, 1, g.tried, g.steps)
        bit, step, gain = best_cuts(total[:1], total[1:2], sums, features)
        on = sums[:, 0, np.searchsorted(features[0], bit[0]), step[0] :].sum(-1)
        return pa.table({"tree": part["tree"][:1], "node": part["node"][:1], "bit": bit.astype(np.int32), "step": step.astype(np.int32), "gain": gain, "weight": total[:1], "label": total[1:2], "on": on[:1], "on_label": on[1:]})

    sums = rows.mapInArrow(add, "tree int, node int, sums binary")
    return sums.groupBy("tree", "node").applyInArrow(choose, "tree int, node int, bit int, step int, gain double, weight double, label double, on double, on_label double").toArrow()


def top_nodes(rows: DataFrame, g: Growth) -> tuple[pa.Table, np.ndarray]:
    """Nodes down to where each branch fits a task, and for each whether its branch is still to grow."""
    nodes = {(tree, 1): (-1, 0, 0.0, 0.0) for tree in range(g.trees)}
    size = dict.fromkeys(nodes, rows.count())
    done = set()

    def table() -> pa.Table:
        keys, values = np.array(list(nodes), np.int32), list(zip(*nodes.values()))
        return pa.table({"tree": keys[:, 0], "node": keys[:, 1], "bit": np.array(values[0], np.int32), "step": np.array(values[1], np.int32), "value": np.array(values[2], float), "gain": np.array(values[3], float)})

    while large := {key for key in nodes if key not in done and size[key] > BRANCH_ROWS}:
        top = Paths(table(), g.width)
        tree = np.repeat(top.trees, np.diff(np.append(top.roots, len(top.node))))
        for r in split_together(rows, top, np.array([(t, n) in large for t, n in zip(tree.tolist(), top.node.tolist())]), g).to_pylist():
            key, cut = (r["tree"], r["node"]), r["gain"] > 0
            nodes[key] = (r["bit"] if cut else -1, r["step"] if cut else 0, r["label"] / r["weight"], r["gain"])
            for side, weight, label in ((0, r["weight"] - r["on"], r["label"] - r["on_label"]), (1, r["on"], r["on_label"])) if cut else ():
                child = (r["tree"], 2 * r["node"] + side)
                nodes[child], size[child] = (-1, 0, label / weight, 0.0), weight
                if child[1] >= 1 << g.depth:
                    done.add(child)
        done |= large
    return table(), np.array([key not in done for key in nodes])


def grow_forest(rows: DataFrame, g: Growth) -> Forest:
    """A forest on rows of id, label and members: feature * steps + step for each feature that a row has."""
    nodes, open_ = top_nodes(rows, g)
    top = Paths(nodes, g.width)
    order = np.lexsort((nodes["node"].to_numpy(), nodes["tree"].to_numpy()))
    wanted = open_[order]

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, end, sets, weight, label in led(parts, top, wanted, g):
            order = np.argsort(end, kind="stable")
            ends, first = np.unique(end[order], return_index=True)
            groups = np.split(order, first[1:])
            packed = {"members": [], "sizes": [], "weights": [], "labels": []}
            for rows_ in groups:
                own = sets.take(rows_)
                for name, values in zip(packed, (own.members.astype(np.int32 if g.width * g.steps > 1 << 15 else np.int16), own.size.astype(np.int32), weight[rows_].astype(np.int8), label[rows_])):
                    packed[name].append(values.tobytes())
            yield pa.record_batch({"tree": np.full(len(ends), tree, np.int32), "node": top.node[ends].astype(np.int32)} | {k: pa.array(v, pa.binary()) for k, v in packed.items()})

    def finish(part: pa.Table) -> pa.Table:
        members, sizes, weights, labels = (
            np.frombuffer(b"".join(part[name].to_pylist()), kind)
            for name, kind in (("members", np.int32 if g.width * g.steps > 1 << 15 else np.int16), ("sizes", np.int32), ("weights", np.int8), ("labels", float))
        )
        sets = Sets(np.arange(len(sizes)), members, np.append(0, np.cumsum(sizes)))
        return branch(sets, weights.astype(float), labels, part["tree"][0].as_py(), part["node"][0].as_py(), g)

    sent = rows.mapInArrow(send, "tree int, node int, members binary, sizes binary, weights binary, labels binary")
    # Growing takes far longer than moving the rows, so branches are dealt finely however small they are.
    dealt = sent.repartition(PARTS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism, "tree", "node")
    grown = dealt.groupBy("tree", "node").applyInArrow(finish, NODE)
    above = nodes.filter(pa.array(~open_))
    if above.num_rows:
        grown = grown.union(rows.sparkSession.createDataFrame(above))
    return Forest(written(grown, "trees"), g.width)
