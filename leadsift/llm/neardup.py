"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of five-word shingles. In each run every document follows the few of its
shingles whose hash, given the path so far, is small enough; similar documents share most shingles
and so likely a path. Documents with the same path form a bucket. Buckets too large for one task are split
again by further shared shingles, others are compared by brute force on the whole sets. Independent runs
repeat this until a pair at the threshold is found with the wanted probability.

Documents with equal sets count as one. A bucket that stays large after all splits holds a large
group of near copies: it is compared in blocks, and only counts and one link per document and group
leave the task, never all pairs.

Most documents of a bucket merely share a passage. Short sketches of the sets leave them out before
the whole sets are brought together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.components import components
from leadsift.llm.words import mixed, text_slices, window_hashes, words_of
from leadsift.session import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Shingles that a document follows on average, in a run and when a bucket is split.
FOLLOWED = 1.0
SPLIT_FOLLOWED = 4.0
SPLITS = 2
#: Documents that a task compares with one another. Only larger buckets are split: each split puts a
#: document in several buckets, which for a group of near copies stay as large as before.
BLOCK = 4096
#: Up to so many documents, all parts of their sketches are compared at once.
SMALL_BUCKET = 64
#: Rows of a bucket's matrix filled at a time.
ROWS_AT_ONCE = 256
#: Smallest shingle in each part of the hash range, and the share of parts that must agree to compare
#: whole sets; documents at the threshold miss it by more than four standard deviations.
SKETCH_PARTS = 64
SKETCH_SHARE = 0.55
#: Shingles compared at a time in a bucket, which bounds its matrix.
COLUMNS = 4096

_U = np.uint64


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, signature, n and shingles (32-bit) of each text; a text of 1 to 4 words is one shingle.

    The signature comes from whole 64-bit shingles, so that it tells sets apart whose shortened shingles
    happen to be equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            words = words_of(texts)
            hashes, first = window_hashes(words, SHINGLE_WORDS)
            rows = words.row_of()
            size = np.diff(words.offsets)
            short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
            whole = [hash_of(words.hashes[words.offsets[i] : words.offsets[i + 1]]) for i in short]
            row = np.concatenate([rows[first], short]).astype(np.uint64)
            hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
            keys, place = np.unique((row << _U(32)) | (hashes >> _U(32)), return_index=True)
            start = np.searchsorted(keys >> _U(32), np.arange(len(texts) + 1, dtype=np.uint64))
            shingles = (keys & _U(0xFFFFFFFF)).astype(np.uint32)
            total = np.append(_U(0), np.cumsum(mixed(hashes[place] + _U(1))))
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id"),
                    pa.array((total[start[1:]] - total[start[:-1]]).view(np.int64)),
                    pa.array(np.diff(start).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(shingles.view(np.int32))),
                    pa.array([x.tobytes() for x in sketches(keys, len(texts))], pa.binary()),
                ],
                names=["doc_id", "signature", "n", "shingles", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, signature bigint, n int, shingles array<int>, sketch binary")


def sketches(keys: np.ndarray, rows: int) -> np.ndarray:
    """For sorted keys (row, shingle): a byte of each row's smallest shingle in each part, 0 for none."""
    part, first = np.unique(keys >> _U(26), return_index=True)
    found = np.zeros(rows * SKETCH_PARTS, np.uint8)
    found[part.astype(np.int64)] = 1 + (keys[first] & _U(0xFFFFFFFF)) % _U(255)
    return found.reshape(rows, SKETCH_PARTS)


def plausible(bucket: pa.Table) -> np.ndarray:
    """Which documents of a bucket have another whose sketch agrees."""
    found = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_PARTS)
    found, copies = np.unique(found, axis=0, return_inverse=True) if len(found) > SMALL_BUCKET else (found, np.arange(len(found)))
    rows, parts = len(found), np.ascontiguousarray(found.T)
    empty = (found == 0).astype(np.float32)
    near = np.zeros(rows, bool)
    for at in range(0, rows, ROWS_AT_ONCE):
        own = slice(at, at + ROWS_AT_ONCE)
        if rows <= SMALL_BUCKET:
            same = (found[:, None] == found).sum(2)
        else:
            same = np.zeros((len(found[own]), rows), np.uint8)
            for part in parts:
                same += part[own, None] == part
        # Parts that both lack are equal, but say nothing.
        lacking = empty[own] @ empty.T
        alike = same - lacking >= SKETCH_SHARE * (SKETCH_PARTS - lacking)
        np.fill_diagonal(alike[:, at:], False)
        near[own] = alike.any(1)
    copies = copies.ravel()
    return (near | (np.bincount(copies, minlength=rows) > 1))[copies]


def likely_members(bucket: pa.Table) -> pa.Table:
    """The plausible documents of a bucket, with a column same that is equal for buckets with equal comparisons."""
    kept = bucket.filter(pa.array(plausible(bucket))).drop_columns("sketch")
    if bucket["i"][0] == bucket["j"][0]:
        same = mixed(kept["doc_id"].to_numpy().astype(np.uint64)).sum(dtype=np.uint64, keepdims=True)
    else:  # only pairs across the two blocks count, which other buckets deal out differently
        same = mixed(np.array([bucket["path"][0].as_py()]).view(np.uint64) + _U(bucket["i"][0].as_py() << 32 | bucket["j"][0].as_py()))
    return kept.append_column("same", pa.array(np.repeat(same.view(np.int64), len(kept))))


def hash_of(hashes: np.ndarray) -> int:
    """One hash of a short run of word hashes."""
    return int(mixed(np.bitwise_xor.reduce(mixed(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64)), keepdims=True))[0])


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of an Arrow list column of 32-bit integers, as unsigned numbers."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[offsets[0] : offsets[-1]].view(np.uint32), offsets - offsets[0]


def followed(shingles: np.ndarray, offsets: np.ndarray, paths: np.ndarray, average: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and new path of each shingle that a row follows from its path."""
    n = np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    step = mixed(shingles.astype(np.uint64) ^ paths[row])
    chosen = np.flatnonzero((step >> _U(11)).astype(np.float64) * 2.0**-53 < average / n[row])
    return row[chosen], mixed(step[chosen] + _U(1))


def _paths(sets: DataFrame, average: float, runs: int | None) -> DataFrame:
    """Paths (doc_id, path) that documents follow, from each run's start or from their column path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = lists(batch.column("shingles"))
            for k in range(runs or 1):
                paths = mixed(np.full(batch.num_rows, k + 1, np.uint64)) if runs else batch.column("path").to_numpy().view(np.uint64)
                row, path = followed(shingles, offsets, paths, average)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(path.view(np.int64))], names=["doc_id", "path"])

    return sets.mapInArrow(run, "doc_id bigint, path bigint")


def overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of shared shingles for all pairs of rows."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    values, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((rows, rows), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        part = np.zeros((rows, min(COLUMNS, int(shared.sum()) - at)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        found += part @ part.T
    return found


def least_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that chains of links lead to from each row; a row's links are followed once."""
    least, left = ids.copy(), linked.any(1)
    for first in np.argsort(ids, kind="stable"):
        new = np.array([first] if left[first] else [], np.int64)
        while len(new):
            least[new], left[new] = ids[first], False
            new = np.flatnonzero(linked[new].any(0) & left)
    return least


def compare(bucket: pa.Table, similarity: float) -> pa.Table:
    """Documents of a bucket with links, their number of links and the least document that chains of links lead to.

    A pair that shares several buckets counts in the one with the least path only. In a pair of
    blocks only pairs across the blocks count.
    """
    ids = bucket["doc_id"].to_numpy()
    shingles, offsets = lists(bucket["shingles"].combine_chunks())
    n = np.diff(offsets)
    both = overlaps(shingles, offsets)
    signature, linked = bucket["signature"].to_numpy(), np.zeros(both.shape, bool)
    for at in range(0, len(n), ROWS_AT_ONCE):
        strip = slice(at, at + ROWS_AT_ONCE)
        linked[strip] = both[strip] >= similarity * (n[strip, None] + n - both[strip]) - 1e-6
        # Short texts of other words can have equal shortened shingles; their signatures differ.
        linked[strip] &= (both[strip] < np.maximum(n[strip, None], n)) | (signature[strip, None] == signature)
    np.fill_diagonal(linked, False)
    block = bucket["block"].to_numpy()
    if bucket["i"][0].as_py() != bucket["j"][0].as_py():
        linked &= block[:, None] != block
    own = bucket["path"][0].as_py()
    paths = bucket["paths"].combine_chunks()
    path, row = paths.values.to_numpy()[paths.offsets[0].as_py() : paths.offsets[-1].as_py()], np.repeat(np.arange(len(n)), np.diff(paths.offsets.to_numpy()))
    row, path = row[path < own], path[path < own]
    for p in np.unique(path):
        rows = row[path == p]
        if len(rows) > 1:
            linked[np.ix_(rows, rows)] = False
    degree = linked.sum(1)
    some = degree > 0
    return pa.table({"doc_id": ids[some], "links": degree[some], "least": least_linked(linked, ids)[some]})


def _by_bucket(members: DataFrame, handle: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each bucket (path, i, j) of at least two rows; small results are emitted together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            parts = [x for x in (rest, batch) if x is not None]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = np.stack([table[c].to_numpy() for c in ("path", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), table.num_rows]
            if batch is not None:
                rest = table.slice(cuts[-2]).combine_chunks().to_batches()[0]
                cuts.pop()
            found = [handle(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

    return members.repartition("path", "i", "j").sortWithinPartitions("path", "i", "j").mapInArrow(run, schema)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Returns doc_id, class_id (the least doc_id that chains of similar documents lead to), n_copies
    (rows with the same set of shingles, this one included) and n_links (other sets at least
    ``similarity`` alike). A pair at the threshold is found with probability ``recall``, closer
    ones with more; found pairs are exact. Texts without words and null texts are alone in their
    class; rows with the same doc_id are copies of one document.
    """
    sets = written(shingle_sets(docs), "shingle-sets")
    copies = written(sets.filter("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies")), "copies")
    runs = math.ceil(-math.log(1 - recall) / (similarity * FOLLOWED))

    small, level = None, written(_paths(sets, FOLLOWED, runs).join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").distinct(), "paths")
    for split in range(SPLITS + 1):
        sizes = level.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        level = written(level.join(sizes, "path"), "buckets")
        done = level if split == SPLITS else level.filter(F.col("size") <= BLOCK)
        small = done if small is None else small.unionByName(done)
        if split < SPLITS:
            large = level.filter(F.col("size") > BLOCK).select("doc_id", "path")
            if large.isEmpty():
                break
            level = written(_paths(large.join(sets, "doc_id").select("doc_id", "path", "shingles"), SPLIT_FOLLOWED, None).distinct(), "paths")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    dealt = small.withColumns({"blocks": blocks, "block": block}).select("doc_id", "path", "block", F.inline(pairs))
    sketched = dealt.join(sets.select("doc_id", "sketch").dropDuplicates(["doc_id"]), "doc_id")
    kept = written(_by_bucket(sketched, likely_members, "doc_id bigint, path bigint, block int, i int, j int, same bigint"), "likely-members")
    # Small groups meet in most runs: of buckets with the same documents, one is compared.
    once = kept.groupBy("same").agg(F.min(F.struct("path", "i", "j")).alias("bucket")).select("bucket.*")
    members = written(kept.drop("same").join(once, ["path", "i", "j"], "left_semi").select("doc_id", "path", "block", "i", "j"), "bucket-members")
    # Once written, its size is known: where it is small, the far larger sets are not moved for the join.
    paths = written(members.groupBy("doc_id").agg(F.collect_set("path").alias("paths")), "bucket-paths")
    held = sets.select("doc_id", "signature", "shingles").join(paths, "doc_id").dropDuplicates(["doc_id"])
    found = _by_bucket(members.join(held, "doc_id"), lambda bucket: compare(bucket, similarity), "doc_id bigint, links bigint, least bigint")
    found = written(found, "links")

    classes = components(found.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    known = copies.join(links.withColumnRenamed("doc_id", "first"), "first", "left").join(classes.withColumnRenamed("node", "first"), "first", "left")
    return sets.select("doc_id", "signature", "n").join(known, "signature", "left").select(
        "doc_id",
        F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("n") > 0, F.col("n_copies")).otherwise(1).alias("n_copies"),
        F.when(F.col("n") > 0, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of every class of near duplicates."""
    return docs.join(near_duplicates(docs).filter("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
