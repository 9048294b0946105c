"""Quality rules from tokenizer fertility.

A vocabulary learnt on clean text cuts clean text into few, varied tokens. Text it cuts into many
short tokens, bytes it has no piece for, or few distinct tokens repeated over and over, is likely
markup, spam or damage. What is usual depends on the language and on the length of the text, so
the bands of accepted values come from all documents of the same language and size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.vocabulary import piece_words
from leadsift.llm.words import SPACE, Texts, Words, mixed, range_sums, text_slices, window_hashes, words_of
from leadsift.session import written

TOKENIZER = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A value is rejected beyond this many interquartile ranges from the quartiles of its group.
BAND_WIDTH = 2.5
#: The interquartile range counts as at least this much, so that small or uniform groups reject nothing ordinary.
LEAST_RANGE = {"chars_per_token": 0.08, "byte_share": 0.02, "entropy": 0.14}
#: Scripts by the first bytes of their UTF-8 code points; all else is "other".
SCRIPTS = {"latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF], "cyrillic": range(0xD0, 0xD4), "arabic": range(0xD8, 0xDC), "east_asian": range(0xE3, 0xEE)}

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SCRIPT = {name: np.isin(np.arange(256), list(lead)) for name, lead in SCRIPTS.items()}
_COLUMNS = "doc_id bigint, lang string, script string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_tokens bigint, chars_per_token double, byte_share double, entropy double"


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, width: int = REPEAT_WORDS) -> np.ndarray:
    """Per row, the words inside windows that occur twice or more in the row."""
    hashes, first = window_hashes(words, width)
    hashes = mixed(hashes + mixed(words.row_of()[first].astype(np.uint64)))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.offsets) - 1, np.int64)
    again = first[twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + width, 1)
    return range_sums(np.cumsum(cover[:-1]) > 0, words.offsets)


def token_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Entropy in bits of each row's token distribution; 0 for a row without tokens."""
    n = np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    keys, counts = np.unique((row << 32) | ids, return_counts=True)
    each = np.bincount(keys >> 32, counts * np.log2(counts), len(n))
    return np.log2(np.maximum(n, 1)) - each / np.maximum(n, 1)


def measure(texts: Texts, model_file: str) -> dict[str, np.ndarray]:
    """The measures of each row of a slice."""
    tokens, is_byte = piece_words(model_file)
    words = words_of(texts)
    size, ids = tokens.of(texts, words)
    at = np.concatenate([[0], np.cumsum(size)])[words.offsets]
    n_tokens = np.diff(at)
    word_chars = texts.sums(~SPACE[texts.data] & (texts.data & 0xC0 != 0x80))
    scripts = np.array([texts.sums(lead[texts.data]) for lead in _SCRIPT.values()])
    return {
        "script": np.where(scripts.max(0) > 0, np.array(list(_SCRIPT))[scripts.argmax(0)], "other"),
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": texts.sums(_SYMBOL[texts.data]),
        "n_dup_lines": np.array([repeated_lines(texts.text(i)) for i in range(len(texts))]),
        "n_repeat_words": repeated_words(words),
        "n_tokens": n_tokens,
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "byte_share": range_sums(is_byte[ids], at) / np.maximum(n_tokens, 1),
        "entropy": token_entropy(ids, at),
    }


def fertility(docs: DataFrame, model_file: str) -> DataFrame:
    """Measures of every whole text and the verdict of the rules.

    Returns per document: doc_id, lang, script, the measures, ``base_failed`` (fewer than 20
    words, or more than 30 % of them in repeated 8-word windows) and ``kept``: false if the base
    rules fail or a fertility measure lies outside the band of its group. A group holds the
    documents of one language (of one script where the language is null) whose token counts lie
    within the same power of two. A null text counts as empty and fails; equal rows get equal
    verdicts; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            found = measure(texts, model_file)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), texts.rows.column("lang"), *map(pa.array, found.values())], names=["doc_id", "lang", *found])

    measures = written(docs.select("doc_id", "lang", "text").mapInArrow(run, _COLUMNS), "fertility")
    group = [F.coalesce("lang", "script").alias("group"), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).alias("size")]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    bands = written(measures.groupBy(*group).agg(*(F.percentile_approx(c, [0.25, 0.75], 1000).alias(f"{c}_band") for c in LEAST_RANGE)), "bands")

    def inside(c: str):
        low, high = F.col(f"{c}_band")[0], F.col(f"{c}_band")[1]
        slack = BAND_WIDTH * F.greatest(high - low, F.lit(LEAST_RANGE[c]))
        return F.col(c).between(low - slack, high + slack)

    within = inside("chars_per_token") & inside("byte_share") & inside("entropy")
    return (
        measures.select("*", *group)
        .join(bands, ["group", "size"])
        .select(*measures.columns, base_failed.alias("base_failed"), (~base_failed & within).alias("kept"))
    )


def document_fertility(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Fertility measures and verdicts of all documents."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return fertility(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
