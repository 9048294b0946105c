"""Cases that large corpora hold: equal shortened hashes, broken markup, special tokens, and the whole pipeline."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from leadsift.llm import html, lines, neardup, packing
from leadsift.llm.vocabulary import TextTokens
from leadsift.llm.words import text_slices, words_of

_U = np.uint64


def slice_of(texts: list[str]):
    return next(text_slices(iter([pa.RecordBatch.from_pydict({"text": texts})])))


@pytest.fixture(scope="module")
def clashing_words() -> list[str]:
    """Different made-up words whose hashes share the first 32 bits."""
    names = [f"w{i}x" for i in range(400_000)]
    hashes = np.concatenate([words_of(slice_of([" ".join(names[i : i + 100_000])])).hashes for i in range(0, len(names), 100_000)])
    order = np.argsort(hashes >> _U(32), kind="stable")
    short = hashes[order] >> _U(32)
    pairs = np.flatnonzero(short[1:] == short[:-1])
    assert len(pairs)
    return [names[order[j]] for i in pairs for j in (i, i + 1)]


def test_lines_with_equal_short_hashes_stay(spark, clashing_words):
    docs = spark.createDataFrame([(i, f"{w}\n{w} and more") for i, w in enumerate(clashing_words)], "doc_id bigint, text string")
    assert lines.without_repeats(docs).filter("n_removed > 0").count() == 0


def test_texts_with_equal_short_hashes_stay(spark, clashing_words):
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(clashing_words)), "doc_id bigint, text string"))
    assert found.filter("class_id != doc_id or n_copies > 1 or n_links > 0").count() == 0


@pytest.mark.parametrize("broken", ["<b ", "<!x ", "</b ", "<b '", "<script></script ", "<!-- "])
def test_unended_tags_take_linear_time(broken):
    page = "<p>Before the break.</p>" + broken * (1_000_000 // len(broken))
    begin = time.process_time()
    assert html.tags_of(page)[:2]
    assert time.process_time() - begin < 3


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = ["It's A <|endoftext|> test", "J̌ak T̈ W̊ H̱ome", "École ÉCOLE", "", "<|ENDOFTEXT|> |endoftext|", "x" * 3000 + " 12,5%", "İstanbul ΣΑΣ"]
    n, ids = TextTokens(path).of(slice_of(texts))
    plain = Tokenizer.from_file(path)
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_pipeline(spark, sf0001):
    """Every stage keeps columns and drops only what it should; all kept tokens are packed."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    from leadsift.session import written

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "test-stage")
        assert docs.columns == columns, name
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept and kept <= before, name
        before = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == before
    fill = pieces.groupBy("sequence_id").agg({"length": "sum"}).orderBy("sequence_id").collect()
    assert all(r[1] == packing.SEQUENCE_TOKENS for r in fill[:-1])
