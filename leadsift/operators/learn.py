"""Spark ML helpers: bit sets to feature vectors, boosting of stumps, probability columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsift.operators.graph import FINGERPRINT_BITS
from leadsift.session import ensure_checkpoint_dir


def bits_to_dense(bits: str | Column, n_bits: int = FINGERPRINT_BITS) -> Column:
    """0/1 doubles of length n_bits from an on-bit array (NULL counts as empty).

    Built in one pass over the sorted bits: a run of zeros before each on-bit,
    then the trailing zeros, so the cost is n_bits + |bits| per row rather
    than a membership test per position.
    """
    raw = F.coalesce(F.col(bits) if isinstance(bits, str) else bits, F.array().cast("array<int>"))
    b = F.array_sort(F.array_distinct(F.filter(raw, lambda x: (x >= 0) & (x < n_bits))))
    runs = F.transform(
        b,
        lambda x, j: F.concat(
            F.array_repeat(F.lit(0.0), x - F.when(j == 0, F.lit(-1)).otherwise(F.element_at(b, j)) - 1), F.array(F.lit(1.0))
        ),
    )
    last = F.coalesce(F.array_max(b), F.lit(-1))
    return F.concat(F.flatten(runs), F.array_repeat(F.lit(0.0), F.lit(n_bits - 1) - last))


def features_from_bits(bits: str | Column, n_bits: int = FINGERPRINT_BITS) -> Column:
    return array_to_vector(bits_to_dense(bits, n_bits))


def with_sparse_features(df: DataFrame, bits: str = "bits", kept: Sequence[int] = range(FINGERPRINT_BITS)) -> DataFrame:
    """``df`` with the on-bits as a sparse 0/1 vector in column features; feature i is the bit ``kept[i]``."""
    words = df.withColumn("_words", F.col(bits).cast("array<string>"))
    counts = CountVectorizerModel.from_vocabulary([str(i) for i in kept], inputCol="_words", outputCol="features")
    return counts.setBinary(True).transform(words).drop("_words")


def kept_features(bits: str | Column = "bits", kept: Sequence[int] = range(FINGERPRINT_BITS)) -> Column:
    """The on-bits that are among ``kept``, each once and as its place there."""
    own = F.array_distinct(F.col(bits) if isinstance(bits, str) else bits)
    if list(kept) == list(range(FINGERPRINT_BITS)):
        return own
    place = dict(zip(kept, range(len(kept))))
    places = F.split(F.lit(" ".join(str(place.get(b, -1)) for b in range(FINGERPRINT_BITS))), " ").cast("array<int>")
    return F.filter(F.transform(own, lambda b: F.get(places, b)), lambda i: i >= 0)


def positive_probability(prob_col: str = "probability") -> Column:
    """Probability of class 1 from a Spark ML probability vector."""
    return F.element_at(vector_to_array(F.col(prob_col)), 2)


def max_probability(prob_col: str = "probability") -> Column:
    return F.array_max(vector_to_array(F.col(prob_col)))


class StumpEnsemble:
    """Boosted decision stumps on fingerprint bits (SAMME, two classes).

    A stump splits on one bit: rows with the bit off get ``left``, rows with
    it on get ``right`` (bit -1 is a single leaf). The ensemble is a short
    list of (bit, left, right, alpha) held on the driver (one entry per round).
    """

    def __init__(self, stumps: list[tuple[int, int, int]], alphas: list[float]):
        self.stumps = stumps
        self.alphas = alphas

    @property
    def rounds(self) -> int:
        return len(self.stumps)

    def vote(self, bits: str = "bits") -> Column:
        """Weighted vote share of the stumps for class 1, in [0, 1]."""
        return _weighted_sum(self.stumps, self.alphas, bits, lambda p: p) / F.lit(sum(self.alphas) or 1.0)

    def score(self, df: DataFrame, bits: str = "bits") -> DataFrame:
        """Add prob_active (vote share) and pred (1 when the class-1 vote is strictly larger)."""
        return df.withColumn("prob_active", self.vote(bits)).withColumn("pred", (F.col("prob_active") > 0.5).cast("int"))

    def table(self, spark) -> DataFrame:
        rows = [(i, b, l, r, float(a)) for i, ((b, l, r), a) in enumerate(zip(self.stumps, self.alphas))]
        return spark.createDataFrame(rows, "round int, bit int, left_class int, right_class int, alpha double")


def _stump_prediction(stump: tuple[int, int, int], bits: str) -> Column:
    bit, left, right = stump
    if bit < 0:
        return F.lit(left)
    return F.when(F.array_contains(F.col(bits), bit), F.lit(right)).otherwise(F.lit(left))


def _weighted_sum(stumps, alphas, bits: str, term) -> Column:
    total = F.lit(0.0)
    for stump, alpha in zip(stumps, alphas):
        total = total + F.lit(alpha) * term(_stump_prediction(stump, bits)).cast("double")
    return total


def _best_stump(per_bit: list, n: int, w0: float, w1: float) -> tuple[tuple[int, int, int], float]:
    """The stump of least weighted Gini impurity (ties: smaller bit) and its weighted error.

    ``per_bit`` rows carry (bit, rows with the bit on, their class-0 and
    class-1 weight); the bit-off side is the total minus the bit-on side. A
    split needs rows on both sides; each leaf predicts its heavier class
    (ties: class 0).
    """

    def impurity(a: float, b: float) -> float:
        t = a + b
        return 0.0 if t <= 0.0 else t - (a * a + b * b) / t

    best = None
    for r in sorted(per_bit, key=lambda r: r["bit"]):
        k = r["n"]
        if k == 0 or k == n:
            continue
        r0, r1 = r["w0"] or 0.0, r["w1"] or 0.0
        l0, l1 = max(w0 - r0, 0.0), max(w1 - r1, 0.0)
        g = impurity(l0, l1) + impurity(r0, r1)
        if best is None or g < best[0] - 1e-15:
            best = (g, int(r["bit"]), l0, l1, r0, r1)
    if best is None:
        leaf = 1 if w1 > w0 else 0
        return (-1, leaf, leaf), min(w0, w1)
    _, bit, l0, l1, r0, r1 = best
    left, right = (1 if l1 > l0 else 0), (1 if r1 > r0 else 0)
    miss = (l0 if left == 1 else l1) + (r0 if right == 1 else r1)
    return (bit, left, right), miss


def boost_stumps(train: DataFrame, label: str = "label", bits: str = "bits", rounds: int = 100, checkpoint_every: int = 10) -> StumpEnsemble:
    """SAMME boosting of depth-1 trees over fingerprint bits on weighted rows.

    Weights start equal; each round fits the stump of least weighted Gini
    impurity, err = weighted share of wrong rows, alpha = log((1 - err) / err);
    wrong rows are multiplied by exp(alpha) and all weights renormalised to
    sum 1. Stops after ``rounds`` or when err is 0 (that stump is kept with
    weight 1) or >= 0.5 (that stump is dropped).

    A row's weight is exp(lw - c): lw is the alpha sum of the stumps that got
    the row wrong (a column of the row's bits and label) and c the driver-side
    log of the running total, updated in closed form each round. Each round is
    one aggregation of weights per on-bit and class, combined map-side, that
    returns at most one row per fingerprint bit plus one total row; the table
    with lw is checkpointed every few rounds so the expression stays short.
    """
    ensure_checkpoint_dir(train.sparkSession)
    data = train.select(F.col(label).cast("int").alias("_y"), F.col(bits).alias("_bits"), F.lit(0.0).alias("_lw"))
    stumps: list[tuple[int, int, int]] = []
    alphas: list[float] = []
    pending: list[tuple[tuple[int, int, int], float]] = []
    log_total = 0.0
    for r in range(rounds):
        lw = F.col("_lw") + _weighted_sum([p[0] for p in pending], [p[1] for p in pending], "_bits", lambda p: (p != F.col("_y")))
        w = F.exp(lw - F.lit(log_total))
        ex = data.select(F.col("_y"), w.alias("_w"), F.explode(F.concat(F.array(F.lit(-1)), F.col("_bits"))).alias("bit"))
        agg = ex.groupBy("bit").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0.0)).alias("w0"),
            F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0.0)).alias("w1"),
        ).collect()
        tot = next((a for a in agg if a["bit"] == -1), None)
        if tot is None or tot["n"] == 0:
            break
        w0, w1 = tot["w0"] or 0.0, tot["w1"] or 0.0
        total = w0 + w1
        stump, miss = _best_stump([a for a in agg if a["bit"] >= 0], tot["n"], w0, w1)
        err = miss / total if total > 0 else 0.0
        if err <= 0.0:
            stumps.append(stump)
            alphas.append(1.0)
            break
        if err >= 0.5:
            break
        alpha = math.log((1.0 - err) / err)
        stumps.append(stump)
        alphas.append(alpha)
        pending.append((stump, alpha))
        log_total += math.log(total * (1.0 - err) + total * err * math.exp(alpha))
        if len(pending) >= checkpoint_every:
            data = data.select("_y", "_bits", (F.col("_lw") + _weighted_sum(
                [p[0] for p in pending], [p[1] for p in pending], "_bits", lambda p: (p != F.col("_y")))).alias("_lw")).checkpoint()
            pending = []
    return StumpEnsemble(stumps, alphas)
