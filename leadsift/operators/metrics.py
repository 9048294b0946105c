"""Model-quality metrics as aggregations.

Confusion counts are one global aggregate. Score-based metrics (ROC AUC,
average precision, curve points) come from the table of distinct scores
with their positive and negative counts, whose running totals along the
descending score order are taken with ``prefix_sums`` (no single-task
window). Every ratio divides with ``try_divide`` and the documented value
for an empty denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsift.operators.rank import prefix_sums


def _div0(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def _one(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1).select(F.lit(0).alias("_g"))


def confusion_counts(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: tp, fp, fn, tn (bigint) of 0/1 truth against 0/1 prediction, keyed by ``_g``."""
    t, p = F.col(truth) == 1, F.col(pred) == 1
    c = df.groupBy(F.lit(0).alias("_g")).agg(
        F.count_if(t & p).alias("tp"),
        F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"),
        F.count_if(~t & ~p).alias("tn"),
    )
    c = _one(df).join(c, "_g", "left")
    return c.select("_g", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in ("tp", "fp", "fn", "tn")])


def count_metrics() -> list[Column]:
    """accuracy, precision, recall, f1, mcc from columns tp, fp, fn, tn (0 on empty denominators)."""
    tp, fp, fn, tn = [F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn")]
    n = tp + fp + fn + tn
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return [
        _div0(tp + tn, n).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _div0(tp * tn - fp * fn, mcc_den).alias("mcc"),
    ]


def score_curve(df: DataFrame, truth: str, score: str) -> DataFrame:
    """Per distinct score (descending): threshold, pos, neg at it, tp, fp at or above it, P, N."""
    s = df.where(F.col(score).isNotNull())
    counts = s.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).cast("long").alias("pos"),
        F.count_if(F.col(truth) != 1).cast("long").alias("neg"),
    )
    p = prefix_sums(counts, [F.col("threshold").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    return p.select(
        "threshold",
        "pos",
        "neg",
        F.col("tp_upto").alias("tp"),
        F.col("fp_upto").alias("fp"),
        F.col("tp_total").alias("P"),
        F.col("fp_total").alias("N"),
    )


def roc_pr_points(df: DataFrame, truth: str, score: str) -> DataFrame:
    """ROC and precision-recall points, one per distinct score."""
    c = score_curve(df, truth, score)
    tpr = F.try_divide(F.col("tp"), F.col("P"))
    return c.select(
        "threshold",
        "tp",
        "fp",
        tpr.alias("tpr"),
        F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        tpr.alias("recall"),
    )


def ranking_metrics(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row keyed by ``_g``: auc (ties count one half) and average_precision (step sum)."""
    c = score_curve(df, truth, score)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    neg_below = F.col("N") - F.col("fp")
    agg = c.groupBy(F.lit(0).alias("_g")).agg(
        F.sum(pos * (neg_below + 0.5 * neg)).alias("_pairs"),
        F.sum(pos * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return _one(df).join(agg, "_g", "left").select(
        "_g",
        F.when(both, F.col("_pairs") / (F.col("P") * F.col("N"))).alias("auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
    )


def binary_summary(df: DataFrame, truth: str, score: str, pred: str) -> DataFrame:
    """One row: n, accuracy, precision, recall, f1, mcc, auc, average_precision."""
    cm = confusion_counts(df, truth, pred)
    rk = ranking_metrics(df, truth, score)
    j = cm.join(rk, "_g")
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return j.select(n.cast("long").alias("n"), *count_metrics(), "auc", "average_precision")


def class_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1-score, support with accuracy, macro and weighted averages.

    ``cm`` holds tp, fp, fn, tn with 'active' as the positive class.
    """
    tp, fp, fn, tn = [F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn")]
    n = tp + fp + fn + tn
    acc = _div0(tp + tn, n)
    # class 'inactive' as positive: its tp is tn, its fp is fn, its fn is fp.
    p_act, r_act = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p_ina, r_ina = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f_act, f_ina = _div0(2 * tp, 2 * tp + fp + fn), _div0(2 * tn, 2 * tn + fn + fp)
    s_act, s_ina = tp + fn, tn + fp

    def row(metric: str, ina: Column, act: Column, accuracy: Column, weighted: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            ina.alias("inactive"),
            act.alias("active"),
            accuracy.alias("accuracy"),
            ((ina + act) / 2.0).alias("macro_avg"),
            weighted.alias("weighted_avg"),
        )

    def w(ina: Column, act: Column) -> Column:
        return _div0(ina * s_ina + act * s_act, s_ina + s_act)

    rows = F.array(
        row("precision", p_ina, p_act, acc, w(p_ina, p_act)),
        row("recall", r_ina, r_act, acc, w(r_ina, r_act)),
        row("f1-score", f_ina, f_act, acc, w(f_ina, f_act)),
        row("support", s_ina, s_act, n, w(s_ina, s_act)),
    )
    return cm.select(F.explode(rows).alias("r")).select("r.*")


def regression_summary(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row n, rmse, mae, r2 over rows with both values; no row when there are none."""
    s = df.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    e = F.col(yhat) - F.col(y)
    agg = s.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.where(F.col("n") > 0).select(
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )
