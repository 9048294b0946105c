"""Text operators on small made-up tables with odd rows: nulls, empty and long texts, copies, clashing columns."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadsift.llm import bilinear, bytenet, components, decontaminate, fertility, html, lines, neardup, packing, passages, preferences
from leadsift.session import written

WORDS = [a + b for a in "ka to mi re su lo ne vi".split() for b in "n ra sti lle mo pa ghe du".split()]


def _prose(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, copies, near copies, shared passages, repeated words, null, empty and white-space texts."""
    draw = random.Random(5)
    found = [_prose(draw, draw.randint(1, 120)) + "\n" + _prose(draw, 30) for _ in range(60)]
    base = found[3].split(" ")
    found += [found[0], found[1], " ".join(["other", *base[1:]]), found[5] + "\n" + found[6], "word " * 400, None, "", " \n\t ", "été à ça " * 9, _prose(draw, 6000)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "other column") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def _raw(text):
    return (text or "").encode()


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=256).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        assert [x for _, ids in sorted(own[i]) for x in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for k, found in sequences.items():
        ends = [0, *(a + n for a, n in sorted(found))]
        assert [a for a, _ in sorted(found)] == ends[:-1] and (ends[-1] == 256 or k == max(sequences))
    assert packing.pack(docs.limit(0), path).count() == 0


def test_fertility_base_measures(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], fertility.TOKENIZER)
    for r in fertility.fertility(docs, path).collect():
        words = _raw(texts[r.doc_id]).split()
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        again = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_language_model_base_score_and_normalisation(docs, texts):
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*_raw(t).lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in bilinear.score(docs, F.col("doc_id") % 5 == 0).collect():
        tokens = [*_raw(texts[r.doc_id]).lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), rel_tol=1e-9)
    assert np.allclose(np.exp(bilinear.train(np.array([[5.0, 1, 0], [0, 2, 2], [1, 1, 1]]), steps=50)).sum(1), 1)


def test_repeated_passages_around_a_common_template(spark, monkeypatch):
    # Made-up texts: a template of 36 bytes with other text around it, in part repeated; the limit is lowered to fit them.
    draw = random.Random(8)
    ends = [_prose(draw, 12) for _ in range(6)]
    texts = {i: f"{_prose(draw, 12)} read more about this on our pages, {ends[i % 6] if i % 3 else _prose(draw, 12)}" for i in range(40)}
    sizes, sort = [], passages._sorted_groups

    def sorted_groups(firsts):
        sizes.extend(r["count"] for r in firsts.groupBy("anchor").count().collect())
        return sort(firsts)

    monkeypatch.setattr(passages, "TOGETHER", 10)
    monkeypatch.setattr(passages, "_sorted_groups", sorted_groups)
    test_repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string"), texts)
    assert 0 < max(sizes) <= 10


def test_copied_passages_are_settled_without_their_bytes(spark, monkeypatch):
    draw = random.Random(9)
    text = _prose(draw, 200)  # made up for the test
    compared, sort = [], passages._sorted_groups

    def sorted_groups(found):
        compared.append(found.count())
        return sort(found)

    monkeypatch.setattr(passages, "_sorted_groups", sorted_groups)
    texts = dict.fromkeys(range(6), text)
    test_repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3), texts)
    assert compared == [0]


def test_repeated_passages(docs, texts):
    seen = {}
    found = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    for i, text in texts.items():
        data = _raw(text)
        gone = {k for a in range(len(data) - 49) if seen.setdefault(data[a : a + 50], i) < i for k in range(a, a + 50)}
        assert sha256(bytes(found[i].kept)).digest() == sha256(bytes(c for k, c in enumerate(data) if k not in gone)).digest()
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), len(gone), sum(k - 1 not in gone for k in gone))


def test_repeated_lines(docs, texts):
    seen, gone = [], set()
    for i, text in texts.items():
        for k, line in enumerate(_raw(text).lower().split(b"\n")):
            words = set(line.split())
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                    gone.add((i, k))
                seen.append(words)
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(docs).collect()} == gone
    left = {r.doc_id: r for r in lines.without_repeats(docs).collect()}
    assert left[65].text is None and left[60].text == "" and left[10].text == texts[10] and left[10].score == "other column"


def test_repeated_lines_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(lines, "TOGETHER", 3)
    monkeypatch.setattr(lines, "PAIRS_AT_ONCE", 5)
    test_repeated_lines(docs, texts)


def test_lines_unlike_their_first_candidate(spark, monkeypatch):
    # Made-up lines of words from a small set: with bounds that let every pair pass, first candidates mostly fail.
    monkeypatch.setattr(lines.np, "bitwise_count", lambda bits: np.zeros(len(bits), np.uint8))
    draw = random.Random(4)
    texts = {i: " ".join(draw.sample(WORDS[:14], 10)) for i in range(60)}
    test = [(i, set(t.split())) for i, t in texts.items()]
    gone = {i for i, s in test if any(k < i and len(s & o) >= 0.8 * len(s | o) for k, o in test)}
    assert {r.doc_id for r in lines.repeated_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()} == gone


def test_near_duplicate_classes(docs, texts):
    found = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert [found[i].class_id for i in (60, 61, 62, 64, 65, 66, 67)] == [0, 1, 3, 64, 65, 66, 67]
    assert found[0].n_copies == 2 and found[62].n_links == found[3].n_links == 1 and found[10].n_links == 0


def test_near_copies_enter_few_buckets(spark, monkeypatch):
    """All links of a large group of near copies are found, and its documents are dealt out a few times each."""
    # Made-up texts: the same 100 words with one of them changed.
    texts = [(i, " ".join(f"w{k}" if k != i % 100 else f"own{i}" for k in range(100))) for i in range(150)]
    dealt = {}

    def counted(df, name):
        dealt[name] = written(df, name)
        return dealt[name]

    monkeypatch.setattr(neardup, "written", counted)
    found = neardup.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_copies, r.n_links) for r in found} == {(0, 1, 149)}
    assert dealt["likely-members"].count() < 40 * len(texts)


def test_chain_of_near_duplicates_in_one_bucket():
    # Made-up sets: only neighbours in the chain 1-3-4-2 are alike.
    sets = {doc: list(range(2 * k, 2 * k + 20)) for k, doc in enumerate((1, 3, 4, 2))}
    ids = sorted(sets)
    bucket = pa.table({"doc_id": ids, "signature": ids, "path": [7] * 4, "block": [0] * 4, "i": [0] * 4, "j": [0] * 4, "shingles": pa.array([sets[i] for i in ids], pa.list_(pa.int32())), "paths": [[7]] * 4})
    assert neardup.compare(bucket, 0.8).to_pylist() == [{"doc_id": i, "links": n, "least": 1} for i, n in ((1, 1), (2, 1), (3, 2), (4, 2))]


def test_components_of_chains(spark):
    # Made-up edges: a long chain in shuffled order, a star and a pair.
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), *((500, 501 + k) for k in range(20)), (900, 901)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 if n < 200 else 900 if n >= 900 else 500 for e in edges for n in e}


def test_benchmark_leaks_with_other_values(spark):
    # Made-up question, and versions of it with its own, other and inconsistent numbers.
    asked = "a farmer sells 12 crates of ripe plums each day and keeps 12 more for the market so how many are left"
    rows = [(1, "text before. " + asked + " and after"), (2, asked.replace("12", "35")), (3, asked.replace("12", "35", 1)), (4, "nothing of this kind stands here at all"), (5, None), (6, "")]
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, asked), (8, "short one"), (9, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.exact) for r in found.collect()} == {(1, 7, True), (2, 7, False)}


def test_benchmark_leaks_after_signs_that_stand_alone(spark):
    # Made-up question with a repeated number, and copies among and with signs set apart by spaces.
    asked = "a farmer sells 12 crates of ripe plums each day and keeps 12, how many are left?"
    rows = [(1, "text before ... and , more ? " + asked), (2, "... " + asked.replace(",", " ,").replace("?", " ?"))]
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, asked), (8, "... " + asked)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.at, r.share, r.exact) for r in found.collect()} == {(d, i, at, 1.0, True) for d, at in ((1, 4), (2, 0)) for i in (7, 8)}


def test_benchmark_leaks_of_short_cut_and_name_rich_questions(spark):
    # Made-up questions: eight words, one that documents cut off at their start, and one of names and numbers.
    asked = {1: "Which river flows past the old salt mill?", 2: "please tell how many ripe plums the farmer sells on a dry day", 3: "Anna 12 Bob 13 Carl 14 Dora 15 Emil 16"}
    rows = [(10 * k + i, "so " * k + text) for i, text in asked.items() for k in range(4)] + [(100, asked[2].split(" ", 2)[2]), (101, asked[3].replace("1", "2"))]
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*asked.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.at, r.exact) for r in found.collect()} == {(10 * k + i, i, k, True) for i in asked for k in range(4)} | {(100, 2, -2, True)}


def test_preference_segments(spark):
    # Made-up turns: a shared question, two answers; a second pair without a rejected side.
    rows = [(1, s, 0, "user", "Why?") for s in preferences.SIDES] + [(1, "chosen", 1, "assistant", "Because <|end|>"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, None, "x"), (None, "chosen", 0, "user", "x")]
    found = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string"))
    assert {(r.pair_id, r.part, r.turn, r.segment, r.trained) for r in found.collect()} == {
        (1, "prompt", 0, "<|user|>\nWhy?<|end|>\n", False),
        (1, "chosen", 1, "<|assistant|>\nBecause < |end|><|end|>\n", True),
        (1, "rejected", 1, "<|assistant|>\n<|end|>\n", True),
        (2, "chosen", 0, "<|unknown|>\nx<|end|>\n", False),
    }


def test_quality_network_on_held_out_texts(spark):
    # Made-up texts: prose is good, shouted words with marks are not.
    draw = random.Random(3)
    rows = [(i, _prose(draw, 60) if i % 3 else " ".join(w.upper() + "!!" for w in _prose(draw, 40).split()), int(i % 3 > 0)) for i in range(600)]
    both = spark.createDataFrame([*rows, (1000, None, 1), (1001, "", None)], "doc_id long, text string, label int")
    found = bytenet.classify(both.drop("label"), both.select("doc_id", "label"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2).filter("held_out and doc_id < 1000").collect()
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in found) >= 0.95 * len(found)
    assert {r.score for r in bytenet.classify(both.drop("label"), both.select("doc_id", "label").limit(0), F.lit(False)).collect()} == {0.5}


def test_main_text_of_pages(spark):
    # Made-up pages.
    article = "<article><h1>Plums &amp; pears</h1><p>Both   grow well in cool,\nwet years, as the farmers say.<p>They keep until spring, if stored well.</article>"
    page = f"<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>Shop</a></li></ul></nav>{article}<footer>&copy; us</footer></body></html>"
    found = {r.page_id: r.text for r in html.main_text(spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")).collect()}
    assert found == {1: "Plums & pears Both grow well in cool, wet years, as the farmers say. They keep until spring, if stored well.", 2: "", 3: ""}


def test_main_text_of_pages_with_open_elements(spark):
    # Made-up pages: end tags left out, the whole body in a form, and a formula.
    first, last = "Both grow well in cool, wet years, as the farmers of the valley say.", "They keep until spring, if stored well, and taste best in March."
    article = f"<article><p>{first}</p>{{}}<p>{last}</p></article>"
    pages = [
        f"<html><head><title>x</title><body>{article.format('')}",
        f"<head><meta name=a>{article.format('')}",
        f"<body><form action=/><input type=hidden>{article.format('')}</form></body>",
        *(f"<body><div><{x}>Go</div>{article.format('')}" for x in ("button", "select><option", "svg")),
        f"<body><button>Go{article.format('<button><div>Share</div></button>')}",
        f"<body>{article.format('<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds, as shown.</p>')}",
    ]
    found = {r.page_id: r.text for r in html.main_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()}
    assert found == {i: f"{first} So x=2 holds, as shown. {last}" if "math" in p else f"{first} {last}" for i, p in enumerate(pages)}
