"""Packing documents into fixed-length token sequences by concatenating and cutting.

All documents stand in one long row of tokens, each followed by an end token, and the row is cut
every ``SEQUENCE_TOKENS`` tokens. A first pass writes each document's token ids with its place
inside its partition; a prefix sum over the partition totals (one row per partition) then gives
every document its place in the whole row, and the cuts follow from that place alone. No document
is moved, so a source or text that holds much of the corpus is no hot key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsift.llm.vocabulary import TextTokens
from leadsift.llm.words import text_slices
from leadsift.session import written

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text as little-endian 32-bit integers, with the end id last.

    Returns doc_id, part (the partition), before (tokens of the partition before this document),
    doc_tokens and ids. A null or empty text has the end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = TextTokens(tokenizer_file), TaskContext.get().partitionId(), 0
        for texts in text_slices(batches):
            size, ids = tokens.of(texts)
            ends = np.cumsum(size)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            n = np.diff(ends, prepend=0) + 1
            offsets = np.concatenate([[0], np.cumsum(n * 4)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id"),
                    pa.array(np.full(len(n), part, np.int64)),
                    pa.array(before + np.cumsum(n) - n),
                    pa.array(n),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ],
                names=["doc_id", "part", "before", "doc_tokens", "ids"],
            )
            before += int(n.sum())

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, part bigint, before bigint, doc_tokens bigint, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens without gaps.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian 32-bit integers), doc_tokens, sequence_id, offset (place in the sequence)
    and padded_length: the length to pad the piece's sequence to. Only the last sequence can be
    short; it is padded to ``length`` unless its size is a power of two. An empty table gives no
    pieces; repeated rows are packed as often as they occur; columns other than doc_id and text
    are ignored.
    """
    tokens = written(token_ids(docs, tokenizer_file, end_id), "token-ids")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    places = written(totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base")), "places")
    total = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    tail = total % length
    tail_padded = tail if tail & (tail - 1) == 0 and tail else length

    first, last = (F.floor(x / length) for x in (F.col("at"), F.col("at") + F.col("doc_tokens") - 1))

    def piece(sequence):
        start = F.greatest(F.lit(0), sequence * length - F.col("at"))
        size = F.least(F.col("doc_tokens"), (sequence + 1) * length - F.col("at")) - start
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(sequence.alias("sequence_id"), start.alias("start"), size.alias("length"), ids.alias("ids"))

    return (
        tokens.join(places, "part")
        .withColumn("at", F.col("base") + F.col("before"))
        .select("doc_id", "doc_tokens", "at", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
        .select(
            "doc_id",
            "piece.start",
            "piece.length",
            "piece.ids",
            "doc_tokens",
            "piece.sequence_id",
            (F.col("at") + F.col("piece.start") - F.col("piece.sequence_id") * length).alias("offset"),
            F.when(F.col("piece.sequence_id") == total // length, tail_padded).otherwise(length).cast("long").alias("padded_length"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents, with a checksum in place of the token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length")
