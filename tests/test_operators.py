"""Operators on small literal frames, checked against brute-force Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadsift.operators.dedup import keep_best
from leadsift.operators.metrics import binary_summary, class_report, confusion_counts, regression_summary, roc_pr_points
from leadsift.operators.rank import add_rank, prefix_sums
from leadsift.operators.split import balanced_weights, exact_share_split


def test_prefix_sums_match_python(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 5), rnd.choice(["a", "b", "c"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, w long, g string")
    out = prefix_sums(df, [F.col("id").asc()], {"s": F.col("w")}, ["g"]).collect()
    for r in out:
        before = sum(w for i, w, g in rows if g == r.g and i < r.id)
        assert r.s_before == before and r.s_upto == before + r.w
        assert r.s_total == sum(w for _, w, g in rows if g == r.g)


def test_rank_min_average_and_nulls(spark):
    vals = [3.0, 1.0, 1.0, None, 2.0, None, 5.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    asc = {r.id: r.r for r in add_rank(df, "v", "r", ascending=True, nulls="bottom").collect()}
    assert asc == {0: 4, 1: 1, 2: 1, 3: 6, 4: 3, 5: 6, 6: 5}
    desc = {r.id: r.r for r in add_rank(df, "v", "r", ascending=False).collect()}
    assert desc == {0: 2, 1: 4, 2: 4, 3: None, 4: 3, 5: None, 6: 1}
    avg = {r.id: r.r for r in add_rank(df, "v", "r", method="average").collect()}
    assert avg[1] == avg[2] == 1.5 and avg[4] == 3.0


def test_keep_best_ties_and_null_scores(spark):
    rows = [("k", 1, 5.0), ("k", 2, 5.0), ("k", 3, 4.0), ("n", 7, None), ("n", 6, None), ("m", 9, None), ("m", 10, 1.0)]
    df = spark.createDataFrame(rows, "key string, id long, s double")
    got = {r.key: r.id for r in keep_best(df, ["key"], F.struct(F.col("s"), -F.col("id"))).collect()}
    assert got == {"k": 1, "n": 6, "m": 10}


def _mwu_reference(a, b):
    allv = sorted(a + b)
    ranks = {}
    i = 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j] == allv[i]:
            j += 1
        ranks[allv[i]] = (i + 1 + j) / 2.0
        i = j
    n1, n2 = len(a), len(b)
    u1 = sum(ranks[x] for x in a) - n1 * (n1 + 1) / 2
    ties = sum(c**3 - c for c in [allv.count(x) for x in set(allv)])
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    u = max(u1, n1 * n2 - u1)
    z = (u - n1 * n2 / 2 - 0.5) / sigma
    return u1, min(1.0, math.erfc(z / math.sqrt(2)))


def test_golden_confusion_metrics(spark):
    rows = [(0, 0)] * 142 + [(0, 1)] * 37 + [(1, 0)] * 30 + [(1, 1)] * 398
    df = spark.createDataFrame(rows, "t int, p int").withColumn("s", F.col("p").cast("double"))
    m = binary_summary(df, "t", "s", "p").first()
    assert round(m.accuracy, 6) == 0.889621 and round(m.precision, 6) == 0.914943 and round(m.recall, 6) == 0.929907
    rep = {r.metric: r for r in class_report(confusion_counts(df, "t", "p")).collect()}
    assert rep["support"].inactive == 179 and rep["support"].active == 428
    assert math.isclose(rep["recall"].inactive, 142 / 179)


def test_average_precision_step_sum_and_auc(spark):
    df = spark.createDataFrame(
        [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.2)], "t int, s double"
    ).withColumn("p", (F.col("s") >= 0.5).cast("int"))
    m = binary_summary(df, "t", "s", "p").first()
    assert round(m.average_precision, 6) == 0.755556
    pairs = [(a, b) for a in [0.9, 0.8, 0.2] for b in [0.8, 0.3]]
    assert math.isclose(m.auc, sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / 6)
    one = spark.createDataFrame([(1, 0.4), (1, 0.6)], "t int, s double").withColumn("p", F.lit(1))
    assert binary_summary(one, "t", "s", "p").first().auc is None
    pts = {r.threshold: r for r in roc_pr_points(df, "t", "s").collect()}
    assert (pts[0.8].tp, pts[0.8].fp) == (2, 1)


def test_regression_summary(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, None), (4.0, 3.0)], "y double, f double")
    r = regression_summary(df, "y", "f").first()
    y, f = np.array([1.0, 2.0, 4.0]), np.array([1.5, 2.0, 3.0])
    assert math.isclose(r.rmse, math.sqrt(((y - f) ** 2).mean()))
    assert math.isclose(r.r2, 1 - ((y - f) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert regression_summary(df.where("y > 10"), "y", "f").count() == 0


@pytest.mark.parametrize("n_a, n_b", [(37, 5), (1, 1), (10, 0)])
def test_exact_share_split_counts_and_repeatability(spark, n_a, n_b):
    rows = [(i, "a") for i in range(n_a)] + [(1000 + i, "b") for i in range(n_b)]
    df = spark.createDataFrame(rows, "id long, c string")
    s1 = {r.id: r.is_test for r in exact_share_split(df, "id", 7, 0.2, ["c"]).collect()}
    s2 = {r.id: r.is_test for r in exact_share_split(df.repartition(5), "id", 7, 0.2, ["c"]).collect()}
    assert s1 == s2
    for c, n in (("a", n_a), ("b", n_b)):
        ids = [i for i, cc in rows if cc == c]
        assert sum(s1[i] for i in ids) == math.ceil(0.2 * n)


def test_balanced_weights(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 2, "c string")
    w = {r.c: r.weight for r in balanced_weights(df, "c").collect()}
    assert w == {"a": 8 / (2 * 6), "b": 8 / (2 * 2)}


def test_running_totals_keep_every_row_of_wide_tables(spark):
    wide = spark.range(200_000).select("id", F.xxhash64("id").alias("h"), *(F.repeat(F.sha1(F.col("id").cast("string")), k).alias(f"text{k}") for k in (1, 3, 6)))
    for merge in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
        placed = prefix_sums(wide, [F.col("h").asc()], {"one": F.lit(1)})
        row = placed.agg(F.count("*"), F.countDistinct("one_before"), F.min("one_before"), F.max("one_before"), F.max("one_total")).first()
        assert tuple(row) == (200_000, 200_000, 0, 199_999, 200_000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
