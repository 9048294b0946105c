"""Scoring texts with a log-bilinear language model.

The model predicts a word's class from the word before it: the frequent words are classes of their
own, all others share classes by their ending. The score of class w after class h is
``context[h] @ target[w] + bias[w]``; training uses noise-contrastive estimation. Within a class of
rarer words, a word's share follows its add-one smoothed count. One unseen word per class has a
share too, so the probabilities add up to one.

Everything the model knows of the corpus are counts over all training texts: of words (a Spark
aggregation as large as the vocabulary) and of class pairs (one bounded matrix, to which the
expected noise-contrastive gradient is applied as a whole). Tasks carry the counts of the
``HEAD_WORDS`` most frequent words; the counts of all rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.words import FOLD, Texts, Words, mixed, range_sums, text_slices, words_of
from leadsift.session import written

HEAD_WORDS = 1 << 17
MODEL_WORDS = 448
ENDINGS = 64
DIMENSIONS = 32
NOISE = 20
STEPS = 400
#: Word counts gathered per task before they are handed to Spark.
GATHERED = 1 << 21

_U = np.uint64


def word_keys(texts: Texts, words: Words) -> np.ndarray:
    """Key of each word: its hash, with the class of its last two bytes in the lowest bits."""
    last = FOLD[texts.data[words.ends - 1]].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, FOLD[texts.data[words.ends - 2]], 0).astype(np.uint64)
    ending = mixed(last | (before << _U(8)) | _U(1 << 20)) % _U(ENDINGS)
    return ((words.hashes & ~_U(ENDINGS - 1)) | ending).astype(np.int64)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sum key counts within a task and emit them in parts of bounded size."""
    parts, size = [], 0
    for keys, counts in found:
        parts.append((keys, counts))
        size += len(keys)
        if size > GATHERED:
            parts = [_summed(parts)]
            size = len(parts[0][0])
            if size > GATHERED // 2:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, parts[0])), names=["key", "n"])
                parts, size = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _summed(parts))), names=["key", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word key occurs in the texts (A-Z folded)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = ((texts, words_of(texts, lower=True)) for texts in text_slices(batches))
        return _counted(np.unique(word_keys(*x), return_counts=True) for x in slices)

    return docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of frequent words, at most ``most``, in order of their keys.

    The least count to pass is chosen from a histogram over powers of 2 ** (1 / 8), so no more than
    ``most`` rows reach the Spark driver.
    """
    step = F.floor(F.log2("n") * 8)
    steps = sorted(((int(s), int(c)) for s, c in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, least = 0, None
    for at, size in steps:
        total += size
        if total > most:
            break
        least = at
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = counts.filter(step >= least).select("key", "n").toArrow()
    keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def places(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted array ``among``, and whether it is there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def train(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = STEPS) -> np.ndarray:
    """Natural log-probabilities [class before, class] fitted to a matrix of pair counts.

    Noise-contrastive estimation with ``noise`` noise words per word drawn by their frequency. Its
    gradient over the whole corpus is the expectation under the counts; Adam takes ``steps`` steps.
    """
    size = len(pairs)
    if not pairs.any():
        return np.full((size, size), -np.log(size))
    weight = pairs / pairs.sum()
    unigram = (weight.sum(0) + 1e-9) / (weight.sum(0) + 1e-9).sum()
    expected = noise * weight.sum(1)[:, None] * unigram
    shift = np.log(noise * unigram)
    draw = np.random.default_rng(0)
    values = [draw.normal(0, 0.1, (size, dimensions)), draw.normal(0, 0.1, (size, dimensions)), np.log(unigram)]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        context, target, bias = values
        is_data = 1 / (1 + np.exp(shift - bias - context @ target.T))
        slope = weight * (1 - is_data) - expected * is_data
        for k, grad in enumerate((slope @ target, slope.T @ context, slope.sum(0))):
            means[k] = 0.9 * means[k] + 0.1 * grad
            squares[k] = 0.99 * squares[k] + 0.01 * grad**2
            rate = 0.05 * (1 - step / (steps + 1))
            values[k] = values[k] + rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-10)
    context, target, bias = values
    scores = context @ target.T + bias
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


@dataclass
class Model:
    """What a task needs to score texts; logarithms are decimal."""

    own: np.ndarray  # keys of words that are classes of their own, sorted
    head: np.ndarray  # keys of frequent words, sorted
    head_counts: np.ndarray
    end_count: int
    total: int
    distinct: int
    shares: np.ndarray | None = None  # per ending class: log10 of the sum of smoothed counts
    table: np.ndarray | None = None  # log10 probability [class before, class]

    def classes(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Class of each word, with the end of text after each row's words."""
        at, own = places(keys, self.own)
        found = np.where(own, at, MODEL_WORDS + (keys & (ENDINGS - 1)))
        return np.insert(found, offsets[1:], MODEL_WORDS + ENDINGS)


def pair_counts(docs: DataFrame, model: Model) -> np.ndarray:
    """How often each class follows each other class; an end of text stands before every text."""
    size = MODEL_WORDS + ENDINGS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for texts in text_slices(batches):
            words = words_of(texts, lower=True)
            classes = model.classes(word_keys(texts, words), words.offsets)
            before = np.concatenate([[size - 1], classes[:-1]])
            seen += np.bincount(before * size + classes, minlength=size * size)
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], names=["pair", "n"])

    rows = docs.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(training: DataFrame) -> tuple[Model, DataFrame]:
    """Count and train on all given texts; returns the model and the table of word counts."""
    counts = written(word_counts(training), "word-counts")
    head, head_counts = frequent(counts, HEAD_WORDS)
    own = np.sort(head[np.lexsort((head, -head_counts))[:MODEL_WORDS]])
    ends = training.count()
    sums = {int(r[0]): (int(r[1]), int(r[2])) for r in counts.groupBy(F.col("key").bitwiseAND(ENDINGS - 1)).agg(F.sum("n"), F.count("*")).collect()}
    total, distinct = (sum(x[k] for x in sums.values()) + (ends, ends > 0)[k] for k in (0, 1))
    model = Model(own, head, head_counts, ends, total, int(distinct))
    own_counts = head_counts[places(own, head)[0]] if len(own) else np.zeros(0)
    mass = np.array([sum(sums.get(k, (0, 0))) + 1 for k in range(ENDINGS)], float)
    mass -= np.bincount(own & (ENDINGS - 1), own_counts + 1, ENDINGS)
    model.shares = np.log10(mass)
    model.table = train(pair_counts(training, model)) / np.log(10)
    return model, counts


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text, by word frequency alone and by the model.

    The model learns from the rows where ``held_out`` is false. A text's tokens are its words
    (A-Z folded) and one end. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score and score. A null or empty text has the end token only;
    equal rows are scored each on its own; without training rows base_score is 0 and all classes
    are equally likely; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model, counts = fit(docs.filter(~F.col("held_out")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        per_token = np.log10(model.total + model.distinct + 1)
        end_log = np.log10(model.end_count + 1)
        for texts in text_slices(batches):
            words = words_of(texts, lower=True)
            keys = word_keys(texts, words)
            at, known = places(keys, model.head)
            logs = np.where(known, np.log10(model.head_counts[at] + 1.0), 0) if len(model.head) else np.zeros(len(keys))
            n_tokens = np.diff(words.offsets) + 1
            classes = model.classes(keys, words.offsets)
            steps = model.table[np.concatenate([classes[-1:], classes[:-1]]), classes]
            within = np.where(places(keys, model.own)[1], 0, logs - model.shares[keys & (ENDINGS - 1)])
            rare = ~known
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(texts))),
                    texts.rows.column("doc_id"),
                    texts.rows.column("held_out"),
                    pa.array(n_tokens),
                    pa.array(range_sums(known, words.offsets) + int(model.end_count > 0)),
                    pa.array(range_sums(logs, words.offsets) + end_log - n_tokens * per_token),
                    pa.array(range_sums(steps, np.concatenate([[0], np.cumsum(n_tokens)])) + range_sums(within, words.offsets)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(range_sums(rare, words.offsets))]).astype(np.int32)), pa.array(keys[rare])),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"],
            )
            row += len(texts)

    schema = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, base double, model double, rare array<bigint>"
    scored = written(docs.mapInArrow(run, schema), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counts, "key")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that a seventh of them are held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
