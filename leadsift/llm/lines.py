"""Removing lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join over the words of lines. Words are ordered by rarity, and two lines
can only reach the wanted Jaccard similarity if the rarest words of one (its prefix) include one of
the rarest words of the other. The lines of a word meet in one task, where length, position and bitmap
bounds leave few pairs; these are verified on the whole word sets.

A line goes if any earlier line is similar, so not all pairs are needed. Lines with equal words
count as one. Each line is first verified against the earliest line that the bounds allow, which
settles large groups of near copies; only lines that fail there and have other candidates meet all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.words import Texts, mixed, text_slices, words_of
from leadsift.operators.sets import ranges
from leadsift.session import written

SIMILARITY = 0.8
#: Word frequencies are kept for so many hash values, in steps of powers of two. The table is
#: bounded; where words share a value they only count as less rare, which costs time, not matches.
FREQUENCY_SLOTS = 1 << 24
#: Lines of one word compared in one task; the lines of more frequent words are dealt into pairs of blocks.
TOGETHER = 1 << 15
#: Prefix words in one bucket on average, and pairs bounded at a time.
BUCKET_WORDS = 1 << 19
PAIRS_AT_ONCE = 1 << 20
#: Longer lines count as this long where lines are sorted by length.
LONGEST = (1 << 20) - 1
#: One prefix word of a line: the group in which it meets others, the line, its size, the word's place and the line's bitmap.
ENTRY = np.dtype([("group", "<u8"), ("doc", "<i8"), ("line", "<i4"), ("n", "<i4"), ("place", "<i4"), ("asked", "?"), ("b0", "<u8"), ("b1", "<u8")])
#: Documents with lines to verify are told from the rest by this many hash values.
ASKED_SLOTS = 1 << 22

_U = np.uint64


def _line_sets(texts: Texts) -> tuple[np.ndarray, ...]:
    """Distinct words (32-bit) of all lines, where each line begins, its row and number in the row, and its signature.

    The signature comes from the whole 64-bit hashes of the words, so that it tells lines apart whose
    shortened words happen to be equal.
    """
    words = words_of(texts, lower=True)
    breaks = np.flatnonzero(texts.data == 10)
    line = np.searchsorted(breaks, words.starts) + words.row_of()
    keys, place = np.unique((line.astype(np.uint64) << _U(32)) | (words.hashes >> _U(32)), return_index=True)
    first = np.searchsorted(breaks, texts.offsets[:-1]) + np.arange(len(texts))
    lines, start = np.unique((keys >> _U(32)).astype(np.int64), return_index=True)
    row = np.searchsorted(first, lines, "right") - 1
    spread = mixed(words.hashes[place] + _U(1))
    signature = np.add.reduceat(spread, start) if len(start) else spread
    return (keys & _U(0xFFFFFFFF)).astype(np.uint32), np.append(start, len(keys)), row, lines - first[row], signature


def _levels(rows: DataFrame, words: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """For each slot of word hashes four times the logarithm of the number of such words; 0 for one at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FREQUENCY_SLOTS, np.int32)
        for found in words(batches):
            slots, n = np.unique(found % FREQUENCY_SLOTS, return_counts=True)
            seen[slots] += n.astype(np.int32)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(seen[slots])], names=["slot", "n"])

    counts = rows.mapInArrow(run, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n"))
    levels = counts.filter("n > 1").select("slot", F.ceil(F.log2("n") * 4).cast("short").alias("level")).toArrow()
    table = np.zeros(FREQUENCY_SLOTS, np.uint8)
    table[levels["slot"].to_numpy()] = levels["level"].to_numpy()
    return table


def rarity(docs: DataFrame) -> np.ndarray:
    """How many lines hold each word, as ``_levels``."""
    return _levels(docs.select("text"), lambda batches: (_line_sets(texts)[0] for texts in text_slices(batches)))


def line_rows(docs: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """One row per line with a word: its place, signature, bitmap and the prefix words that others may share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            tokens, start, row, number, signature = _line_sets(texts)
            n = np.diff(start)
            line = np.repeat(np.arange(len(n)), n)
            level = levels[tokens % FREQUENCY_SLOTS]
            spread = mixed(tokens.astype(np.uint64))
            bit = (spread >> _U(8)) & _U(127)
            maps = []
            for k in (0, 1):  # a bit tells whether an odd number of words fall on it, so that long lines do not fill the map
                part = np.where(bit >> _U(6) == k, _U(1) << (bit & _U(63)), _U(0))
                maps.append((np.bitwise_xor.reduceat(part, start[:-1]) if len(n) else part).view(np.int64))
            order = np.argsort((line.astype(np.uint64) << _U(40)) | (level.astype(np.uint64) << _U(32)) | tokens)
            place = np.arange(len(tokens)) - start[:-1][line]
            prefix = n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1
            shared = (place < prefix[line]) & (level[order] > 0)
            ends = np.append(0, np.cumsum(np.bincount(line[shared], minlength=len(n)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id").take(pa.array(row)),
                    pa.array(number.astype(np.int32)),
                    pa.array(signature.view(np.int64)),
                    pa.array(n.astype(np.int32)),
                    *map(pa.array, maps),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[order][shared].view(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(place[shared].astype(np.int32))),
                ],
                names=["doc_id", "line", "signature", "n", "b0", "b1", "prefix", "places"],
            )

    schema = "doc_id bigint, line int, signature bigint, n int, b0 bigint, b1 bigint, prefix array<int>, places array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _dealt(lines: DataFrame, levels: np.ndarray, buckets: int) -> DataFrame:
    """The prefix words of lines by bucket, as packed entries.

    ``levels`` tells how often a word occurs in prefixes; words without a level meet no other line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("prefix").flatten().to_numpy().view(np.uint32)
            row = np.repeat(np.arange(batch.num_rows), batch.column("prefix").value_lengths().to_numpy())
            level = levels[words % FREQUENCY_SLOTS]
            use = np.flatnonzero(level)
            blocks = np.ceil(2.0 ** (level[use] / 4) / TOGETHER).astype(np.int64)
            own = (mixed(batch.column("signature").to_numpy().view(np.uint64))[row[use]] % blocks.astype(np.uint64)).astype(np.int64)
            own, other, use = np.repeat(own, blocks), ranges(np.zeros(len(use), np.int64), blocks), np.repeat(use, blocks)
            pair = np.minimum(own, other) << 32 | np.maximum(own, other)
            entries = np.zeros(len(use), ENTRY)
            entries["group"] = mixed(mixed(words[use] + _U(1)) ^ pair.astype(np.uint64))
            entries["place"] = batch.column("places").flatten().to_numpy()[use]
            for name, column in (("doc", "doc_id"), ("line", "line"), ("n", "n"), ("asked", "asked"), ("b0", "b0"), ("b1", "b1")):
                entries[name] = batch.column(column).to_numpy(zero_copy_only=False).astype(ENTRY[name])[row[use]]
            bucket = (entries["group"] % _U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            some, first = np.unique(bucket[order], return_index=True)
            # Bytes of equal weight stand together, as they compress better that way.
            packed = [np.ascontiguousarray(part.view(np.uint8).reshape(len(part), -1).T).tobytes() for part in np.split(entries[order], first[1:])] if len(some) else []
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(packed, pa.binary())], names=["bucket", "entries"])

    return lines.mapInArrow(run, "bucket bigint, entries binary").repartition("bucket").sortWithinPartitions("bucket")


def _unpacked(packed: list[bytes]) -> np.ndarray:
    parts = (np.frombuffer(p, np.uint8).reshape(ENTRY.itemsize, -1) for p in packed)
    return np.ascontiguousarray(np.concatenate(list(parts), axis=1).T).view(ENTRY).ravel()


def possible_pairs(entries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Later and earlier entry of all pairs that share a group and whose sizes, places and bitmaps allow the similarity."""
    size = np.minimum(entries["n"], LONGEST).astype(np.uint64)
    group = entries["group"] << _U(20)
    order = np.argsort(group | size)
    entries, size, group = entries[order], size[order], group[order]
    first = np.searchsorted(group | size, group | np.ceil(similarity * size - 1e-9).astype(np.uint64))
    count = np.arange(len(entries)) - first
    n, doc, line, asked = (np.ascontiguousarray(entries[c]) for c in ("n", "doc", "line", "asked"))
    b0, b1 = np.ascontiguousarray(entries["b0"]), np.ascontiguousarray(entries["b1"])
    left = n - entries["place"]
    total = np.append(0, np.cumsum(count))
    found, at = [], 0
    while at < len(entries):
        to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        a, b = np.repeat(np.arange(at, to), count[at:to]), ranges(first[at:to], count[at:to])
        both = n[a] + n[b]
        # The words before the first shared one differ, so what both have from there on bounds the overlap.
        fit = np.flatnonzero(np.minimum(left[a], left[b]) >= similarity / (1 + similarity) * both - 1e-9)
        a, b, both = a[fit], b[fit], both[fit]
        # Each differing bit stands for a word that only one line has.
        differing = np.bitwise_count(b0[a] ^ b0[b]).astype(np.int64) + np.bitwise_count(b1[a] ^ b1[b])
        fit = np.flatnonzero(differing <= both - 2 * np.ceil(similarity / (1 + similarity) * both - 1e-9))
        a, b = a[fit], b[fit]
        later = (doc[a] > doc[b]) | ((doc[a] == doc[b]) & (line[a] > line[b]))
        a, b = np.where(later, a, b), np.where(later, b, a)
        fit = asked[a] & ((doc[a] != doc[b]) | (line[a] != line[b]))
        found.append(np.stack([a[fit], b[fit]]))
        at = to
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return order[a], order[b]


def candidates(lines: DataFrame, levels: np.ndarray, similarity: float, earliest: bool) -> DataFrame:
    """Earlier lines (other_doc, other_line) that each asked line (doc_id, line) may be similar to.

    With ``earliest`` only the first of them comes from each task, and ``more`` tells whether there were others.
    """
    words = float((2.0 ** (levels[levels > 0] / 4)).sum())

    def settle(packed: list[bytes]) -> pa.RecordBatch:
        entries = _unpacked(packed)
        a, b = possible_pairs(entries, similarity)
        doc, line, other_doc, other_line = entries["doc"][a], entries["line"][a], entries["doc"][b], entries["line"][b]
        order = np.lexsort((other_line, other_doc, line, doc))
        doc, line, other_doc, other_line = doc[order], line[order], other_doc[order], other_line[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (line[1:] != line[:-1]))[: len(doc)]
        differs = np.append(True, new[1:] | (other_doc[1:] != other_doc[:-1]) | (other_line[1:] != other_line[:-1]))[: len(doc)]
        more = np.zeros(len(doc), bool)
        if earliest and len(doc):
            start = np.flatnonzero(new)
            more[start] = np.add.reduceat(differs.astype(np.int64), start) > 1
        keep = new if earliest else differs
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (doc, line, other_doc, other_line, more)], names=["doc_id", "line", "other_doc", "other_line", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("bucket").to_pylist(), batch.column("entries").to_pylist(), strict=True))
        for _, together in groupby(rows, lambda row: row[0]):
            yield settle([packed for _, packed in together])

    return _dealt(lines, levels, 1 + int(words / BUCKET_WORDS) * 2 + 64).mapInArrow(run, "doc_id bigint, line int, other_doc bigint, other_line int, more boolean")


def word_sets(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Word sets (doc_id, line, words) of the lines that ``asked`` names."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ASKED_SLOTS))
    slots = np.zeros(ASKED_SLOTS, bool)
    slots[asked.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (batch.filter(pa.array(slots[batch.column("slot").to_numpy()])) for batch in batches)
        for texts in text_slices(some):
            tokens, start, row, number, signature = _line_sets(texts)
            sets = pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(tokens.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(signature.view(np.int64)), sets],
                names=["doc_id", "line", "own", "words"],
            )

    found = docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id bigint, line int, own bigint, words array<int>")
    return found.join(asked, ["doc_id", "line"], "left_semi").dropDuplicates(["doc_id", "line"])


def _distinct(lines: DataFrame) -> DataFrame:
    """The first of all lines with the same words."""
    detail = F.struct("doc_id", "line", "n", "b0", "b1", "prefix", "places")
    return lines.groupBy("signature").agg(F.min(detail).alias("first")).select("signature", "first.*")


def _with_words(lines: DataFrame, levels: np.ndarray) -> DataFrame:
    """Lines with a prefix word that has a level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            row = np.repeat(np.arange(batch.num_rows), prefix.value_lengths().to_numpy())
            found = levels[prefix.flatten().to_numpy().view(np.uint32) % FREQUENCY_SLOTS] > 0
            yield batch.filter(pa.array(np.bincount(row[found], minlength=batch.num_rows) > 0))

    return lines.mapInArrow(run, lines.schema)


def _verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The lines (doc_id, line, signature) of pairs that reach the similarity on the whole word sets."""
    asked = pairs.select("doc_id", "line").union(pairs.select("other_doc", "other_line")).distinct()
    sets = written(word_sets(docs, written(asked, "asked-lines")), "line-sets")
    other = sets.select(F.col("doc_id").alias("other_doc"), F.col("line").alias("other_line"), F.col("own").alias("other_own"), F.col("words").alias("other_words"))
    both = F.size(F.array_intersect("words", "other_words"))
    enough = both >= similarity * (F.size("words") + F.size("other_words") - both) - 1e-9
    # Short lines of other words can have equal shortened words; their signatures differ.
    enough &= (F.least(F.size("words"), F.size("other_words")) > both) | (F.size("words") != F.size("other_words")) | (F.col("own") == F.col("other_own"))
    joined = pairs.join(sets, ["doc_id", "line"]).join(other, ["other_doc", "other_line"])
    return joined.filter(enough).select("doc_id", "line", F.col("own").alias("signature")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines (doc_id, line from 0) that have an earlier similar line in the corpus.

    Lines are ordered by doc_id and number. Similar means a Jaccard similarity of their sets of
    words (A-Z folded) of at least ``similarity``. Lines without a word never repeat; rows with the
    same doc_id count as copies of one document and do not repeat each other.
    """
    docs = docs.select("doc_id", "text")
    lines = written(line_rows(docs, rarity(docs), similarity), "lines")
    levels = _levels(lines.select("prefix"), lambda batches: (b.column("prefix").flatten().to_numpy().view(np.uint32) for b in batches))

    found = candidates(_distinct(lines).withColumn("asked", F.lit(True)), levels, similarity, earliest=True)
    other = F.struct("other_doc", "other_line")
    found = found.groupBy("doc_id", "line").agg(F.min(other).alias("other"), (F.max("more") | (F.min(other) != F.max(other))).alias("more"))
    found = written(found.select("doc_id", "line", "other.*", "more"), "first-pairs")
    near = written(_verified(found.drop("more"), docs, similarity), "near-lines")

    rest = written(found.filter("more").join(near, ["doc_id", "line"], "left_anti").select("doc_id", "line", F.lit(True).alias("asked")), "unsettled-lines")
    if not rest.isEmpty():
        wanted = lines.join(rest, ["doc_id", "line"], "left_semi").select(F.explode("prefix").alias("word"))
        slots = wanted.select(F.pmod("word", F.lit(FREQUENCY_SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
        some = np.zeros_like(levels)
        some[slots] = levels[slots]
        again = _distinct(_with_words(lines, some)).join(rest, ["doc_id", "line"], "left").withColumn("asked", F.col("asked").isNotNull())
        pairs = written(candidates(again, some, similarity, earliest=False).drop("more").distinct(), "line-pairs")
        near = near.union(_verified(pairs, docs, similarity))

    near = near.select("signature", F.lit(True).alias("near")).distinct()
    settled = lines.groupBy("signature").agg(F.min(F.struct("doc_id", "line")).alias("first")).join(near, "signature", "left")
    again = F.struct("doc_id", "line") != F.col("first")
    return lines.select("doc_id", "line", "signature").join(settled, "signature").filter(again | F.col("near")).select("doc_id", "line").distinct()


def without_repeats(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts.

    All columns stay; n_lines and n_removed are added in place of any such columns. A null text
    stays null, and a text that loses every line becomes empty.
    """
    gone = repeated_lines(docs, similarity).groupBy("doc_id").agg(F.collect_list("line").alias("gone"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get("all_lines", i)), "\n"))
    return (
        docs.drop("n_lines", "n_removed", "gone", "all_lines")
        .join(gone, "doc_id", "left")
        .withColumn("all_lines", F.split("text", "\n"))  # a column of its own, so that a text is split once and not for each line
        .withColumns({"n_lines": F.coalesce(F.size("all_lines"), F.lit(0)), "n_removed": F.coalesce(F.size("gone"), F.lit(0)), "text": text})
        .drop("gone", "all_lines")
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat earlier ones."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
