"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, all else is folded
to lower-case words. Windows of template words are joined by hash, and each hit is checked along
the whole question: enough template words must agree, and a value of the question must stand for
the same value throughout the document's version. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.session import written

WINDOW = 8
#: Words of a window that must not be placeholders. Questions without such a window are found by their own words.
LEAST_LITERAL = 4
#: Share of a question's template words that must agree in place.
LEAST_SHARE = 0.6

SPACE = " \\t\\n\\x0B\\f\\r"
SPACES = f"[{SPACE}]+"
SIGNS = "[.,;:!?\"'()]+"
NUMBER, UNIT, NAME = "⟨number⟩", "⟨unit⟩", "⟨name⟩"
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent|%"


def template(text: Column) -> Column:
    """The template words of a text. Signs that stand alone are no words."""
    # A capitalised word inside a sentence is a name.
    named = F.regexp_replace(text, "(?<=[\\p{L}\\p{N},;] )\\p{Lu}\\p{Ll}+", NAME)
    numbered = F.regexp_replace(named, "[+-]?[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    united = F.regexp_replace(numbered, f"(?<={NUMBER} ?)(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", UNIT)
    return F.array_remove(F.split(F.lower(F.regexp_replace(united, SIGNS, "")), SPACES), "")


def own_words(text: Column) -> Column:
    """The words of a text as they stand, without signs around them, each at the place of its template word."""
    return F.array_remove(F.split(F.regexp_replace(text, f"(?<![^{SPACE}]){SIGNS}|{SIGNS}(?![^{SPACE}])", ""), SPACES), "")


def windows(words: Column) -> Column:
    """Place and hash of every window."""
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, WINDOW)).alias("hash")))


def is_slot(word: Column) -> Column:
    return word.contains("⟨")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one row per document and
    question: doc_id, item_id, at (first word of the question's place, below 0 if the document starts
    inside the question), share (of template words that agree) and exact (all values are the
    question's own). Questions of fewer than eight words
    are too short to tell and never match; null and empty texts match nothing; repeated rows add
    nothing; other columns are ignored.
    """
    questions = benchmark.select("item_id", "text", template(F.col("text")).alias("question"), own_words(F.col("text")).alias("values"))
    questions = written(questions.dropDuplicates(["item_id"]), "questions")
    # Inside a sentence the question's first word may look like a name.
    inside = template(F.concat(F.lit("a "), "text"))
    forms = questions.select("item_id", F.explode(F.array("question", F.slice(inside, 2, F.size("question")))).alias("form"))
    literal = F.size(F.filter(F.slice("form", F.col("at") + 1, WINDOW), lambda x: ~is_slot(x))) >= LEAST_LITERAL
    known = forms.select("item_id", "form", F.inline(windows(F.col("form")))).filter(literal)
    known = written(known.select("item_id", F.col("at").alias("item_at"), "hash").distinct(), "question-windows")
    rest = questions.join(known, "item_id", "left_anti").select("item_id", F.inline(windows(F.col("values"))))
    rest = written(rest.withColumnRenamed("at", "item_at"), "own-windows")

    def places(words: Column, wanted: DataFrame) -> DataFrame:
        seen = docs.select("doc_id", words.alias("words")).select("doc_id", F.inline(windows(F.col("words"))))
        return seen.join(wanted, "hash").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at"))

    found = places(template(F.col("text")), known).unionByName(places(own_words(F.col("text")), rest)).distinct()
    found = written(found, "question-places")
    texts = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")

    def along(column: str, at: Column) -> Column:
        return F.slice(F.col(column), F.greatest(at, F.lit(0)) + 1, F.size("question"))

    asked = [along(c, -F.col("at")).alias(c) for c in ("question", "values")]
    here = [along(c, F.col("at")).alias(name) for c, name in (("doc_template", "here"), ("doc_words", "own"))]
    pairs = F.filter(F.arrays_zip(*asked, *here), lambda x: x["question"] == x["here"])
    slots = F.transform(F.filter("pairs", lambda x: is_slot(x["question"])), lambda x: F.struct(x["values"].alias("asked"), x["own"].alias("own")))
    return (
        texts.select("doc_id", template(F.col("text")).alias("doc_template"), own_words(F.col("text")).alias("doc_words"))
        .join(found, "doc_id")
        .join(questions, "item_id")
        .select("doc_id", "item_id", "at", F.size("question").alias("n"), pairs.alias("pairs"))
        .select("doc_id", "item_id", "at", (F.size("pairs") / F.col("n")).alias("share"), slots.alias("slots"))
        .filter(F.col("share") >= LEAST_SHARE)
        .filter(F.size(F.array_distinct("slots")) == F.size(F.array_distinct(F.transform("slots", lambda x: x["asked"]))))
        .withColumn("exact", F.forall("slots", lambda x: x["asked"] == x["own"]))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", "exact", (-F.col("at")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.share", "best.exact")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question."""
    return docs.join(leaks(docs, benchmark), "doc_id", "left_anti")


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark questions found in all documents."""
    return leaks(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
