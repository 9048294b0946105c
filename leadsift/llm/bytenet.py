"""Quality classifier: a small convolutional network over the bytes of whole texts.

Each text is covered by overlapping chunks of 256 bytes. Learned filters slide over the bytes of a
chunk, each filter keeps its largest response there, and a small dense layer turns these and the
chunk's size into its log-odds. The mean over all chunks gives the probability of the text. Training runs in
numpy on a bounded sample of labelled rows; every text is scored whole, in Spark tasks that carry
only the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from leadsift.llm.words import Texts, text_slices

WIDTH = 6
FILTERS = 24
HIDDEN = 16
EMBEDDING = 8
BLOCK = 128
CHUNK = 2 * BLOCK
#: The training sample: at most so many documents of each label, and so many chunks of each.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHUNKS = 4
EPOCHS = 16
BATCH = 64
KEEP_SCORE = 0.7
#: Blocks scored at a time, which bounds the memory of a task.
BLOCKS_AT_ONCE = 256


@dataclass
class ByteNet:
    """Filters as tables of byte pairs: the response at a byte is the sum of three table rows."""

    pairs: np.ndarray  # [WIDTH // 2, 65536, FILTERS]
    dense: np.ndarray  # [FILTERS + 2, HIDDEN], the last two for the chunk's size and a constant
    out: np.ndarray  # [HIDDEN + 1], the last for a constant

    def log_odds(self, texts: Texts) -> np.ndarray:
        """Log-odds of label 1 for each text of a slice."""
        size = np.diff(texts.offsets)
        shift = np.arange(len(size)) * WIDTH  # zero bytes stand between texts
        begin = texts.offsets[:-1] + shift
        data = np.zeros(len(texts.data) + len(size) * WIDTH + WIDTH, np.uint8)
        data[np.arange(len(texts.data)) + np.repeat(shift, size)] = texts.data
        pair = data[:-1].astype(np.uint16) << 8 | data[1:]
        blocks = np.maximum(-(-size // BLOCK), 1)
        first = np.cumsum(blocks) - blocks
        starts = np.repeat(begin - first * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
        stops = np.minimum(starts + BLOCK, np.repeat(begin + np.maximum(size, 1), blocks))
        best = np.empty((len(starts), FILTERS), np.float32)
        for i in range(0, len(starts), BLOCKS_AT_ONCE):
            a, b = starts[i : i + BLOCKS_AT_ONCE], stops[i : i + BLOCKS_AT_ONCE]
            n = b[-1] - a[0]
            found = self.pairs[0].take(pair[a[0] : a[0] + n], 0)
            for k in range(1, WIDTH // 2):
                found += self.pairs[k].take(pair[a[0] + 2 * k : a[0] + 2 * k + n], 0)
            edges = np.stack([a, b], 1).ravel() - a[0]
            best[i : i + len(a)] = np.maximum.reduceat(found, edges[:-1], axis=0)[::2]
        last = np.zeros(len(starts), bool)
        last[first + blocks - 1] = True
        chunks = np.maximum(best, np.where(last[:, None], best, np.roll(best, -1, 0)))
        covered = stops - starts + np.where(last, 0, np.roll(stops - starts, -1))
        odds = np.maximum(features(chunks, covered) @ self.dense, 0) @ self.out[:-1] + self.out[-1]
        counted = ~last | np.repeat(blocks == 1, blocks)  # the last block is part of the chunk before it
        return np.add.reduceat(odds * counted, first) / np.add.reduceat(counted, first)


def features(best: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Inputs of the dense layer: the largest responses, the share of the chunk that has text, and one."""
    return np.column_stack([np.maximum(best, 0), np.maximum(size, 1) / CHUNK, np.ones(len(best))]).astype(np.float32)


def constant(share: float) -> ByteNet:
    """A network that gives every text the same probability."""
    share = min(max(share, 1e-6), 1 - 1e-6)
    return ByteNet(np.zeros((WIDTH // 2, 65536, FILTERS), np.float32), np.zeros((FILTERS + 2, HIDDEN), np.float32), np.append(np.zeros(HIDDEN), np.log(share / (1 - share))))


def train(chunks: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> ByteNet:
    """Fit filters to chunks (zero-padded rows of ``CHUNK`` bytes) by Adam; both labels weigh the same."""
    if len(labels) == 0 or labels.min() == labels.max():
        return constant(float(labels.mean()) if len(labels) else 0.5)
    draw = np.random.default_rng(0)
    weigh = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    span = WIDTH * EMBEDDING
    values = [draw.normal(0, 0.5, (256, EMBEDDING)), draw.normal(0, span**-0.5, (span, FILTERS)), draw.normal(0, (FILTERS / 2) ** -0.5, (FILTERS + 2, HIDDEN)), draw.normal(0, 0.2, HIDDEN + 1)]
    values = [v.astype(np.float32) for v in values]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    padded = np.pad(chunks, ((0, 0), (0, WIDTH)))
    step, steps = 0, epochs * -(-len(labels) // BATCH)
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            embedding, filters, dense, out = values
            codes = np.lib.stride_tricks.sliding_window_view(padded[rows], WIDTH, 1)[:, :CHUNK]
            windows = embedding[codes].reshape(len(rows), CHUNK, span)
            found = windows @ filters
            found[np.arange(CHUNK)[None] >= np.maximum(sizes[rows], 1)[:, None]] = -np.inf
            where = found.argmax(1)
            best = np.take_along_axis(found, where[:, None], 1)[:, 0]
            inputs = features(best, sizes[rows])
            hidden = np.maximum(inputs @ dense, 0)
            error = (1 / (1 + np.exp(-(hidden @ out[:-1] + out[-1]))) - labels[rows]) * weigh[rows] / len(rows)
            to_hidden = error[:, None] * out[:-1] * (hidden > 0)
            back = (to_hidden @ dense.T)[:, :FILTERS] * (best > 0)
            chosen = windows[np.arange(len(rows))[:, None], where]
            to_bytes = np.zeros_like(embedding)
            spread = (back[:, :, None] * filters.T).reshape(len(rows), FILTERS, WIDTH, EMBEDDING)
            np.add.at(to_bytes, codes[np.arange(len(rows))[:, None], where], spread)
            grads = [to_bytes, np.einsum("rf,rfs->sf", back, chosen), inputs.T @ to_hidden, np.append(error @ hidden, error.sum())]
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for k, grad in enumerate(grads):
                means[k] = 0.9 * means[k] + 0.1 * grad
                squares[k] = 0.99 * squares[k] + 0.01 * grad**2
                values[k] = values[k] - rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    embedding, filters, dense, out = values
    single = np.einsum("be,kef->kbf", embedding, filters.reshape(WIDTH, EMBEDDING, FILTERS))
    pairs = single[0::2, :, None] + single[1::2, None]
    return ByteNet(pairs.reshape(WIDTH // 2, 65536, FILTERS).astype(np.float32), dense, out)


def sample_chunks(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS, per_document: int = SAMPLE_CHUNKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks, their sizes and labels from a bounded sample of ``docs`` (doc_id, text) with labels.

    Documents are taken in the order of a hash of their id, so that only ids and labels are joined
    before the texts of the chosen ones are read. Chunks come from places spread over the text: a long
    document teaches from so many places only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            chunks, labels = [], []
            for i, label in enumerate(texts.rows.column("label").to_pylist()):
                text = texts.text(i)
                for at in sorted(set(np.linspace(0, max(len(text) - CHUNK, 0), per_document, dtype=int).tolist())):
                    chunks.append(text[at : at + CHUNK])
                    labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary()), pa.array(labels, pa.int32())], names=["chunk", "label"])

    order = F.xxhash64("doc_id")
    known = docs.select("doc_id").join(labels, "doc_id")
    parts = [known.filter(F.col("label") == k).select("doc_id", "label").orderBy(order, "doc_id").limit(documents) for k in (0, 1)]
    ids = parts[0].unionByName(parts[1]).distinct()
    rows = docs.join(F.broadcast(ids), "doc_id").select("text", "label").mapInArrow(cut, "chunk binary, label int").toArrow()
    found = sorted(zip(rows["chunk"].to_pylist(), rows["label"].to_pylist(), strict=True))
    chunks = np.frombuffer(b"".join(c.ljust(CHUNK, b"\0") for c, _ in found), np.uint8).reshape(-1, CHUNK)
    return chunks, np.array([len(c) for c, _ in found]), np.array([k for _, k in found], np.float32)


def classify(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Probability of label 1 for every whole text.

    ``labels`` has doc_id and label (0 or 1, others and nulls are left out); rows of ``docs``
    where ``held_out`` is true teach nothing. Returns all columns of ``docs`` except clashing ones,
    with held_out, score and predicted (1 from a score of 0.7). A null or empty text gets a
    score as any other; equal texts get equal scores; without labels every score is 0.5, and with
    one label only it is that label's.
    """
    docs = docs.drop("held_out", "score", "predicted", "label").withColumn("held_out", held_out)
    net = train(*sample_chunks(docs.filter(~F.col("held_out")).select("doc_id", "text"), labels.select("doc_id", "label").filter("label in (0, 1)")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            score = 1 / (1 + np.exp(-net.log_odds(texts).astype(np.float64)))
            columns = [*texts.rows.columns, pa.array(score), pa.array((score >= KEEP_SCORE).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*texts.rows.schema.names, "score", "predicted"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return docs.mapInArrow(run, schema)


def quality_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = quality_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return classify(docs, labels, held_out).select("doc_id", "held_out", "score", "predicted")
