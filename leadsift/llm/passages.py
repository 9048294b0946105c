"""Removing passages that already occur in an earlier document, byte for byte.

Any string of 50 bytes contains an anchor: the 20 bytes with the least hash among those inside it.
Equal strings have equal anchors, so only passages around anchors that several documents share need
comparing, and they meet in one task by their anchor. There the order of all suffixes is built
column by column, from the last byte to the first: each round puts one more byte before every
passage, re-sorts the suffixes stably by that byte and updates the lengths of their common
prefixes. Suffixes that share 50 bytes or more then stand side by side.

Passages first meet as pairs of 64-bit hashes. Those that an earlier document has too are settled
by that alone, so copied text is never moved; only where different passages share an anchor are
their bytes cut out and sorted, once per distinct passage. A short template with other text around it
makes ever more distinct passages around one anchor; beyond a fixed number their strings are counted
one by one, so that no task has to hold them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.words import Texts, mixed, span_hashes, text_slices
from leadsift.session import written

LENGTH = 50
ANCHOR = 20
#: Places at which an anchor can lie in a string, and the bytes around an anchor that such strings cover.
PLACES = LENGTH - ANCHOR + 1
SPAN = LENGTH + PLACES - 1
#: Passages sorted together; anchors that occur more often are not sorted.
TOGETHER = 50_000
#: Passages that a task deals out at a time.
DEALT_TOGETHER = 500_000
#: Bits of an anchor's hash that tell groups apart (a clash only joins two groups), and those that name its part.
KEY_BITS = 44
PART_BITS = 12
#: A passage without its bytes; those with equal anchor and digest are equal. ``shift`` is what the start of the text cuts off.
PASSAGE = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("begin", "<i4"), ("length", "<i4"), ("shift", "<i4")])

_U = np.uint64


def _spread(values: np.ndarray, better: np.ufunc) -> np.ndarray:
    """Best of each ``PLACES`` (31) values in a row."""
    for step in (1, 2, 4, 8, 15):
        values = better(values[:-step], values[step:])
    return values


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the text and hash of every anchor."""
    n = len(texts.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((n + 1,), np.uint64, padded, strides=(1,))
    m = n - ANCHOR + 1
    hashes = mixed(mixed(mixed(eights[:m]) ^ eights[8 : 8 + m]) ^ (eights[12 : 12 + m] >> _U(1)) ^ (eights[12 : 12 + m] << _U(63)))
    least = _spread(hashes, np.minimum)
    inside = np.zeros(n + 1, np.int64)  # strings that would cross into the next text do not count
    ends = texts.offsets[1:]
    np.add.at(inside, np.maximum(ends - LENGTH + 1, texts.offsets[:-1]), 1)
    np.subtract.at(inside, ends, 1)
    least[np.cumsum(inside)[: len(least)] > 0] = 0
    around = np.concatenate([np.zeros(PLACES - 1, np.uint64), least, np.zeros(PLACES - 1, np.uint64)])
    at = np.flatnonzero(_spread(around, np.maximum) == hashes)
    row = np.searchsorted(texts.offsets, at, "right") - 1
    return row, at - texts.offsets[row], hashes[at].view(np.int64)


def shared_strings(passages: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each passage and place, whether the 50 bytes there also occur in a passage of a smaller document.

    ``passages`` has one row of ``SPAN`` symbols per passage; 0 stands for no byte.
    """
    rows = len(passages)
    found = np.zeros((rows, PLACES), bool)
    order, common = np.arange(rows), np.zeros(rows, np.uint8)
    for column in range(SPAN - 1, -1, -1):
        symbols = passages[order, column]
        new = np.argsort(symbols, kind="stable")
        levels = [common]
        while 2 ** len(levels) <= rows:
            step = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        # The common prefix of two suffixes is one more than the least between them in the order before.
        a, b = new[:-1] + 1, new[1:] + 1
        same = symbols[new[:-1]] == symbols[new[1:]]
        common = np.zeros(rows, np.uint8)
        size = np.where(same, b - a, 1)
        level = np.frexp(size)[1] - 1
        for k in np.unique(level[same]):
            use = np.flatnonzero(same & (level == k))
            common[use + 1] = np.minimum(levels[k][a[use]], levels[k][b[use] - 2**k]) + 1
        order = order[new]
        if column < PLACES:
            first = np.flatnonzero(np.append(True, common[1:] < LENGTH))
            least = np.minimum.reduceat(docs[order], first)
            found[order, column] = docs[order] > np.repeat(least, np.diff(np.append(first, rows)))
    whole = np.lib.stride_tricks.sliding_window_view(passages > 0, LENGTH, 1).all(2)
    return found & whole


def _passages(texts: Texts) -> np.ndarray:
    """The passage around each anchor of a slice."""
    row, at, anchor = anchors(texts)
    begin, end = np.maximum(at - PLACES + 1, 0), np.minimum(at + LENGTH, np.diff(texts.offsets)[row])
    found = np.zeros(len(row), PASSAGE)
    found["anchor"] = mixed(anchor.view(np.uint64)) >> _U(64 - KEY_BITS)
    found["shift"] = begin - (at - PLACES + 1)
    found["digest"] = span_hashes(texts.data, texts.offsets[row] + begin, texts.offsets[row] + end) ^ found["shift"].astype(np.uint64)
    found["doc"] = texts.rows.column("doc_id").to_numpy()[row]
    found["begin"], found["length"] = begin, end - begin
    return found


def _by_passage(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages ordered by anchor, digest and document, and for each the least document that has it."""
    found = found[np.lexsort((found["begin"], found["doc"], found["digest"], found["anchor"]))]
    new = np.append(True, (found["anchor"][1:] != found["anchor"][:-1]) | (found["digest"][1:] != found["digest"][:-1]))[: len(found)]
    return found, found["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]


def _joined(found: np.ndarray) -> np.ndarray:
    """Repeated passages of the same documents as longer ones, where their strings follow each other."""
    found = found[np.lexsort((found["begin"], found["doc"]))]
    last = found["begin"].astype(np.int64) + found["length"] - LENGTH
    document = np.cumsum(np.append(0, found["doc"][1:] != found["doc"][:-1]))[: len(found)]
    reach = np.maximum.accumulate(last + (document << 32)) - (document << 32)
    first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (found["begin"][1:] > reach[:-1] + 1))[: len(found)])
    joined = found[first]
    joined["length"] = reach[np.append(first[1:], len(found))[: len(first)] - 1] + LENGTH - joined["begin"]
    return joined


def _packed(found: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, as equal bytes side by side take little room."""
    return found.view(np.uint8).reshape(len(found), PASSAGE.itemsize).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(PASSAGE.itemsize, len(packed) // PASSAGE.itemsize).T.copy().view(PASSAGE).ravel()


def _dealt(docs: DataFrame) -> DataFrame:
    """Passages of all documents in groups by anchor: part, found and repeated (both packed).

    What an earlier document of the same task already has is known to be repeated, and needn't meet the others.
    """

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        found, least = _by_passage(np.concatenate(held))
        repeated = _joined(found[found["doc"] > least])
        found = found[found["doc"] == least]
        part = (found["anchor"] >> _U(KEY_BITS - PART_BITS)).astype(np.int32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        ends, shares = np.append(first, len(part)), np.linspace(0, len(repeated), len(first) + 1, dtype=int)
        packed = [[_packed(rows[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)] for rows, cuts in ((found, ends), (repeated, shares))]
        return pa.RecordBatch.from_arrays([pa.array(part[first]), *(pa.array(x, pa.binary()) for x in packed)], names=["part", "found", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for texts in text_slices(batches):
            held.append(_passages(texts))
            if sum(map(len, held)) >= DEALT_TOGETHER:
                yield deal(held)
                held = []
        if held:
            yield deal(held)

    return docs.filter("doc_id is not null").mapInArrow(run, "part int, found binary, repeated binary")


def _met(dealt: DataFrame) -> DataFrame:
    """Repeated passages, and those to compare: doc_id, begins (places in the text), length, shift, anchor (null if repeated) and many."""

    def rows(found: np.ndarray, compare: bool, many: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (found["anchor"][1:] != found["anchor"][:-1]) | (found["digest"][1:] != found["digest"][:-1]) | (found["doc"][1:] != found["doc"][:-1]))
        first = np.flatnonzero(new[: len(found)]) if compare else np.arange(len(found))
        begins = pa.ListArray.from_arrays(pa.array(np.append(first, len(found)).astype(np.int32)), pa.array(found["begin"]))
        anchor = pa.array(found["anchor"][first].astype(np.int64)) if compare else pa.nulls(len(first), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(found["doc"][first]), begins, pa.array(found["length"][first]), pa.array(found["shift"][first]), anchor, pa.array(many[first])], names=["doc_id", "begins", "length", "shift", "anchor", "many"])

    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, least = _by_passage(np.concatenate(held))
        again = _joined(found[found["doc"] > least])
        yield rows(again, False, np.zeros(len(again), bool))
        found = found[found["doc"] == least]
        if len(found):
            group = np.flatnonzero(np.append(True, found["anchor"][1:] != found["anchor"][:-1]))
            size = np.diff(np.append(group, len(found)))
            differ = np.minimum.reduceat(found["doc"], group) < np.maximum.reduceat(found["doc"], group)
            differ = np.repeat(differ, size)
            yield rows(found[differ], True, np.repeat(size > TOGETHER, size)[differ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        part = None
        for batch in batches:
            for now, found, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != part and held:
                    yield from settle(held)
                    held = []
                part = now
                held.append(_unpacked(found))
                if repeated:
                    known = _unpacked(repeated)
                    yield rows(known, False, np.zeros(len(known), bool))
        if held:
            yield from settle(held)

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(run, "doc_id bigint, begins array<int>, length int, shift int, anchor bigint, many boolean")


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """The row of each entry of a column of lists, and the entries."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def _cut(places: DataFrame) -> DataFrame:
    """The bytes of each passage: doc_id, anchor, begins, shift and passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            row, found = _flat(texts.rows.column("places"))
            begins = found.field("begins")
            begin = pc.list_element(begins, 0).to_numpy()
            size = np.clip(np.diff(texts.offsets)[row] - begin, 0, found.field("length").to_numpy())  # rows of one id may differ in length
            ends = np.append(0, np.cumsum(size))
            data = texts.data[np.repeat(texts.offsets[row] + begin - ends[:-1], size) + np.arange(ends[-1])]
            passage = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id").take(pa.array(row)), found.field("anchor"), begins, found.field("shift"), passage], names=["doc_id", "anchor", "begins", "shift", "passage"])

    return places.mapInArrow(run, "doc_id bigint, anchor bigint, begins array<int>, shift int, passage binary")


def _sorted_groups(passages: DataFrame) -> DataFrame:
    """Strings of distinct passages that a smaller document has too: doc_id, begins and starts (places in the passage)."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        size = pc.binary_length(table["passage"]).to_numpy()
        symbols = np.zeros((len(size), SPAN), np.uint16)
        shift = table["shift"].to_numpy()
        column = np.arange(SPAN) - shift[:, None]  # anchors stand in one column
        symbols[(column >= 0) & (column < size[:, None])] = np.frombuffer(b"".join(table["passage"].to_pylist()), np.uint8).astype(np.uint16) + 1
        found = shared_strings(symbols, table["doc_id"].to_numpy())
        some = np.flatnonzero(found.any(1))
        at = np.nonzero(found[some])
        ends = np.append(0, np.cumsum(found[some].sum(1)))
        starts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((at[1] - shift[some][at[0]]).astype(np.int32)))
        rows = table.select(["doc_id", "begins"]).take(pa.array(some)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns), starts], names=["doc_id", "begins", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                table = pa.Table.from_batches(held)
                keys = table["anchor"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if cut:
                    yield settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if sum(b.num_rows for b in held):
            yield settle(pa.Table.from_batches(held))

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id bigint, begins array<int>, starts array<int>")


def _counted_strings(passages: DataFrame) -> DataFrame:
    """The same as ``_sorted_groups`` for groups of any size, at the cost of moving every string."""
    at = F.sequence(F.lit(0), F.length("passage") - LENGTH)
    strings = F.transform(at, lambda s: F.substring(F.col("passage"), s + 1, F.lit(LENGTH)))
    strings = passages.filter(F.length("passage") >= LENGTH).select("doc_id", "begins", F.posexplode(strings).alias("start", "string"))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).filter("least < last")
    return strings.join(least, "string").filter("doc_id > least").select("doc_id", "begins", F.array("start").alias("starts"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that an earlier document already has.

    A byte goes if a string of 50 bytes covers it that also starts in a document with a smaller
    doc_id; strings are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept (the remaining UTF-8 bytes, which may end inside a character). A null
    text is empty; rows with equal doc_id do not count as earlier than each other; other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    met = written(_met(_dealt(docs)), "met-passages")

    def cut_out(many: bool) -> DataFrame:
        places = met.filter(F.col("anchor").isNotNull() & (F.col("many") == many))
        return _cut(docs.join(places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "begins", "length", "shift")).alias("places")), "doc_id"))

    partly = _sorted_groups(cut_out(False))
    if met.filter("many").limit(1).count():
        partly = partly.unionByName(_counted_strings(cut_out(True)))
    starts = F.explode(F.flatten(F.transform("begins", lambda b: F.transform("starts", lambda s: b + s))))
    partly = partly.select("doc_id", starts.alias("begin")).withColumn("length", F.lit(LENGTH))
    repeated = met.filter("anchor is null").select("doc_id", F.explode("begins").alias("begin"), "length").unionByName(partly)
    repeated = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "length")).alias("repeated"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            row, found = _flat(texts.rows.column("repeated"))
            begin = found.field("begin").to_numpy().astype(np.int64)
            end = np.minimum(begin + found.field("length").to_numpy(), np.diff(texts.offsets)[row])
            row, begin, end = (x[end - begin >= LENGTH] for x in (row, begin, end))
            cover = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(cover, texts.offsets[row] + begin, 1)
            np.subtract.at(cover, texts.offsets[row] + end, 1)
            gone = np.cumsum(cover[:-1]) > 0
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[heads] = gone[heads]
            ends = np.append(0, np.cumsum(texts.sums(~gone)))
            kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[~gone])])
            columns = [texts.rows.column("doc_id"), *(pa.array(x) for x in (np.diff(texts.offsets), texts.sums(gone), texts.sums(opens))), kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(repeated, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents, with a checksum in place of the bytes."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
