"""Docking output: best scores, mode tables, consensus hit ranking and the top of the hit list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsift.functions.potency import nan_to_null
from leadsift.functions.text import file_safe_stem
from leadsift.operators.rank import add_rank, prefix_sums
from leadsift.plans.external import CLASSIFIER_RUN, REGRESSOR_RUN
from leadsift.session import output_path, stored, written
from leadsift.sources.lines import NUMBER, VINA_RESULT, log_files, pose_files
from leadsift.sources.tables import model_scores, pose_lines

# Consensus weights of the docking, classifier and regressor ranks, in tenths: sums of whole numbers
# keep scores equal that are equal in exact arithmetic.
TENTHS = {"dock_rank": 6, "cls_rank": 2, "reg_rank": 2}
TOP_N = 50
POSE_TOP_N = 10
CORRELATION_TOP_N = 100


def pose_scores(lines: DataFrame) -> DataFrame:
    """One row per pose file: path, ligand, name, affinity of its first result line (NULL without one)."""
    p = pose_files(lines)
    hit = F.col("text").contains(VINA_RESULT)
    g = p.groupBy("path", "ligand", "name").agg(F.min_by(F.col("text"), F.when(hit, F.col("line_no"))).alias("_first"))
    value = F.regexp_extract(F.col("_first"), r"REMARK VINA RESULT:\s*(" + NUMBER + ")", 1)
    aff = F.when(F.col("_first").isNotNull() & (value != ""), value.try_cast("double"))
    return g.select("path", "ligand", "name", aff.alias("affinity_kcal_per_mol"))


def docking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best docking score per pose file; also written sorted best first, nulls last."""
    scores = pose_scores(pose_lines(spark, data_dir))
    out = output_path(spark, data_dir, "docking_scores")
    scores.orderBy(F.col("affinity_kcal_per_mol").asc_nulls_last(), "path").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


MODE_ROW = r"^\s*([0-9]+)\s+(" + NUMBER + r")\s+(" + NUMBER + r")\s+(" + NUMBER + r")\s*$"


def log_modes(lines: DataFrame) -> DataFrame:
    """Mode table rows of docking logs: ligand, mode, affinity, rmsd_lb, rmsd_ub."""
    logs = log_files(lines)
    sep = logs.where(F.col("text").contains("-----+")).groupBy("path").agg(F.min("line_no").alias("_sep"))
    body = logs.join(sep, "path").where((F.col("line_no") > F.col("_sep")) & F.col("text").rlike(MODE_ROW))

    def g(i: int):
        return F.regexp_extract("text", MODE_ROW, i)

    return body.select(
        "ligand",
        g(1).cast("int").alias("mode"),
        g(2).cast("double").alias("affinity"),
        g(3).cast("double").alias("rmsd_lb"),
        g(4).cast("double").alias("rmsd_ub"),
    )


def docking_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_modes(pose_lines(spark, data_dir))


def docking_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ligand with a log or a pose file: mode count, best and worst log affinity, pose affinity, agreement."""
    lines = pose_lines(spark, data_dir)
    ligands_with_log = log_files(lines).select("ligand").distinct()
    modes = log_modes(lines).groupBy("ligand").agg(
        F.count(F.lit(1)).alias("n_modes"),
        F.min_by("affinity", "mode").alias("_first_mode_aff"),
        F.min("mode").alias("_first_mode"),
        F.max("affinity").alias("worst_affinity"),
    )
    logs = ligands_with_log.join(modes, "ligand", "left").select(
        "ligand",
        F.coalesce("n_modes", F.lit(0)).cast("long").alias("n_modes"),
        F.when(F.col("_first_mode") == 1, F.col("_first_mode_aff")).alias("best_affinity"),
        "worst_affinity",
    )
    poses = pose_scores(lines).select("ligand", F.col("affinity_kcal_per_mol").alias("pose_affinity"))
    j = logs.join(poses, "ligand", "full")
    agrees = F.coalesce(F.abs(F.col("best_affinity") - F.col("pose_affinity")) < 0.001, F.lit(False))
    return j.select(
        "ligand",
        F.coalesce("n_modes", F.lit(0)).cast("long").alias("n_modes"),
        "best_affinity",
        "worst_affinity",
        "pose_affinity",
        agrees.alias("agrees"),
    )


def predictions_by_stem(scores: DataFrame) -> DataFrame:
    """Per file-safe stem of the prediction id: largest classifier probability and regressor pIC50."""
    s = scores.withColumn("stem", file_safe_stem("id"))
    return s.groupBy("stem").agg(
        F.max(F.when(F.col("run_name") == CLASSIFIER_RUN, nan_to_null("prob_active"))).alias("prob_active"),
        F.max(F.when(F.col("run_name") == REGRESSOR_RUN, nan_to_null("pred_pic50"))).alias("pred_pic50"),
    )


def weighted(ranks: Sequence[str]) -> Column:
    """Weighted sum of rank columns in whole tenths, NULL when one is NULL."""
    return sum((F.col(r).cast("bigint") * TENTHS[r] for r in ranks), F.lit(0))


def rank_hits(scores: DataFrame, predictions: DataFrame | None) -> DataFrame:
    """Consensus hit list from docking scores and (optional) predictions per stem.

    dock_rank: min rank of affinity ascending, NULL affinities share the rank
    after the last; cls_rank and reg_rank: min rank of the value descending,
    NULL stays NULL; consensus = weighted sum, NULL when a part is NULL.
    Without a prediction table the consensus is the docking rank alone.
    """
    base = scores.select("ligand", "name", "affinity_kcal_per_mol")
    if predictions is not None:
        base = base.join(predictions, base["name"] == predictions["stem"], "left").drop("stem")
    else:
        base = base.withColumn("prob_active", F.lit(None).cast("double")).withColumn("pred_pic50", F.lit(None).cast("double"))
    base = written(base, "hits")
    r = add_rank(base, "affinity_kcal_per_mol", "dock_rank", ascending=True, nulls="bottom")
    r = add_rank(r, "prob_active", "cls_rank", ascending=False)
    r = add_rank(r, "pred_pic50", "reg_rank", ascending=False)
    if predictions is not None:
        consensus = weighted(list(TENTHS)) / sum(TENTHS.values())
    else:
        consensus = F.col("dock_rank").cast("double")
    return r.select(
        "ligand", "affinity_kcal_per_mol", "dock_rank", "prob_active", "cls_rank", "pred_pic50", "reg_rank",
        consensus.alias("consensus_score"),
    )


def hit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consensus hit list of all docked ligands, written once per run."""

    def build() -> DataFrame:
        return rank_hits(pose_scores(pose_lines(spark, data_dir)), predictions_by_stem(model_scores(spark, data_dir)))

    return stored(spark, data_dir, "hits", build)


def hit_order() -> list:
    """Consensus ascending (NULL last), then dock rank, then ligand."""
    return [F.col("consensus_score").asc_nulls_last(), F.col("dock_rank").asc_nulls_last(), F.col("ligand").asc()]


def hit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full consensus hit list (also written sorted by consensus, then dock rank)."""
    hits = hit_table(spark, data_dir)
    out = output_path(spark, data_dir, "hit_ranking")
    hits.orderBy(*hit_order()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def robust_hits(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Consensus scores and positions with both, one or none of the prediction runs, and who stays in the best ``n``."""
    hits = hit_table(spark, data_dir).select("ligand", "dock_rank", "cls_rank", "reg_rank")
    cases = {"both": ("cls_rank", "reg_rank"), "cls": ("cls_rank",), "reg": ("reg_rank",), "dock": ()}
    for case, runs in cases.items():
        parts = ("dock_rank", *runs)
        total = weighted(parts)
        hits = hits.withColumn(f"sum_{case}", total).withColumn(f"score_{case}", total / sum(TENTHS[r] for r in parts))
        place = prefix_sums(hits.select("ligand", "dock_rank", f"sum_{case}"), [F.col(f"sum_{case}").asc_nulls_last(), F.col("dock_rank"), F.col("ligand")], {"_one": F.lit(1)})
        hits = hits.join(place.select("ligand", F.col("_one_upto").cast("bigint").alias(f"pos_{case}")), "ligand")
    robust = F.lit(True)
    for case in cases:
        robust &= F.col(f"score_{case}").isNotNull() & (F.col(f"pos_{case}") <= n)
    return hits.select("ligand", *[f"score_{c}" for c in cases], *[f"pos_{c}" for c in cases], robust.alias("robust"))


def top_of(hits: DataFrame, n: int) -> DataFrame:
    """The first ``n`` hits with their 1-based position (a top-k: at most n rows reach the window)."""
    top = hits.orderBy(*hit_order()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*hit_order())).cast("int"))


def top_hits(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    t = top_of(hit_table(spark, data_dir), n)
    return t.select(
        "position", "ligand", "affinity_kcal_per_mol", "dock_rank", "prob_active", "cls_rank", "pred_pic50", "reg_rank",
        "consensus_score",
    )


def top_poses(spark: SparkSession, data_dir: str, n: int = POSE_TOP_N) -> DataFrame:
    """All pose-file lines of the best ``n`` hits (hits without a pose file contribute nothing)."""
    top = top_of(hit_table(spark, data_dir), n).select("position", "ligand")
    poses = pose_files(pose_lines(spark, data_dir))
    # At most n rows: broadcast.
    return poses.join(F.broadcast(top), "ligand").select("position", "ligand", "line_no", "text")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation; NULL where a column does not vary."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def dock_vs_potency(spark: SparkSession, data_dir: str, n: int = CORRELATION_TOP_N) -> DataFrame:
    """Pearson, Spearman and least-squares line of predicted pIC50 on affinity over the n best-docked ligands."""
    hits = hit_table(spark, data_dir).where(
        F.col("affinity_kcal_per_mol").isNotNull() & F.col("pred_pic50").isNotNull()
    )
    best = hits.orderBy("affinity_kcal_per_mol", "ligand").limit(n).select(
        F.col("affinity_kcal_per_mol").alias("x"), F.col("pred_pic50").alias("y")
    )
    # At most n rows from here on, so plain windows are bounded.
    def avg_rank(c: str):
        w = Window.orderBy(c)
        tie = Window.partitionBy(c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(tie) - 1) / 2.0

    ranked = best.select("x", "y", avg_rank("x").alias("rx"), avg_rank("y").alias("ry"))
    agg = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("n_used"),
        correlation("x", "y").alias("r"),
        correlation("rx", "ry").alias("rho"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("vx"),
    )
    ok = (F.col("n_used") >= 2) & (F.col("vx") > 0)
    return agg.select(
        "n_used",
        F.when(ok, nan_to_null("r")).alias("pearson_r"),
        F.when(ok, nan_to_null("rho")).alias("spearman_rho"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
    )


# Reference SQL (DuckDB) for the docking-file jobs.
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

DOCKING_SCORES_SQL = r"""
WITH p AS (SELECT path, line_no, text FROM pose_lines WHERE ends_with(path, '_out.pdbqt')),
f AS (SELECT path, arg_min(text, line_no) FILTER (WHERE contains(text, 'REMARK VINA RESULT:')) AS first FROM p GROUP BY path),
g AS (SELECT path, left(path, length(path) - 10) AS ligand, first FROM f)
SELECT path, ligand, regexp_extract(ligand, '([^/]*)$', 1) AS name,
       TRY_CAST(NULLIF(regexp_extract(first, 'REMARK VINA RESULT:\s*(""" + _NUM + r""")', 1), '') AS DOUBLE)
         AS affinity_kcal_per_mol
FROM g
"""

DOCKING_MODES_SQL = r"""
WITH l AS (SELECT path, line_no, text FROM pose_lines WHERE ends_with(path, '.log')),
s AS (SELECT path, min(line_no) AS sep FROM l WHERE contains(text, '-----+') GROUP BY path),
m AS (SELECT left(l.path, length(l.path) - 4) AS ligand, text FROM l JOIN s ON l.path = s.path
      WHERE l.line_no > s.sep
        AND regexp_full_match(text, '\s*([0-9]+)\s+(""" + _NUM + r""")\s+(""" + _NUM + r""")\s+(""" + _NUM + r""")\s*'))
SELECT ligand,
       regexp_extract(text, '^\s*([0-9]+)', 1)::INT AS mode,
       string_split_regex(trim(text, ' \t'), '\s+')[2]::DOUBLE AS affinity,
       string_split_regex(trim(text, ' \t'), '\s+')[3]::DOUBLE AS rmsd_lb,
       string_split_regex(trim(text, ' \t'), '\s+')[4]::DOUBLE AS rmsd_ub
FROM m
"""

DOCKING_MODE_SUMMARY_SQL = r"""
WITH modes AS (""" + DOCKING_MODES_SQL + r"""),
scores AS (""" + DOCKING_SCORES_SQL + r"""),
logs AS (SELECT DISTINCT left(path, length(path) - 4) AS ligand FROM pose_lines WHERE ends_with(path, '.log')),
ms AS (SELECT ligand, count(*) AS n_modes, min(mode) AS first_mode, arg_min(affinity, mode) AS first_aff,
              max(affinity) AS worst_affinity FROM modes GROUP BY ligand),
l AS (SELECT logs.ligand, coalesce(ms.n_modes, 0) AS n_modes,
             CASE WHEN ms.first_mode = 1 THEN ms.first_aff END AS best_affinity, ms.worst_affinity
      FROM logs LEFT JOIN ms ON logs.ligand = ms.ligand)
SELECT coalesce(l.ligand, s.ligand) AS ligand, coalesce(l.n_modes, 0)::BIGINT AS n_modes, l.best_affinity, l.worst_affinity,
       s.affinity_kcal_per_mol AS pose_affinity,
       coalesce(abs(l.best_affinity - s.affinity_kcal_per_mol) < 0.001, false) AS agrees
FROM l FULL JOIN scores s ON l.ligand = s.ligand
"""
