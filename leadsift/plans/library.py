"""Screening library files: lines to compounds, identifier checks, file-safe unique names, score summaries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsift.functions.potency import ic50_nm_from_pic50, strip_outer
from leadsift.functions.text import file_safe_stem
from leadsift.operators.dedup import keep_best
from leadsift.operators.rank import prefix_sums
from leadsift.operators.stats import quantiles_wide
from leadsift.plans.external import CLASSIFIER_RUN, REGRESSOR_RUN
from leadsift.session import written
from leadsift.sources.tables import library_lines, model_scores


def read_library(lines: DataFrame) -> DataFrame:
    """Compound rows from library lines: file_name, line_no, id, smiles.

    Blank lines and lines whose first non-blank character is '#' are skipped
    but keep their numbers. The rest splits on runs of white space: the first
    token is the structure, the second (if any) the id, else 'mol' + line_no.
    """
    s = strip_outer("line")
    kept = lines.where((s != "") & ~s.startswith("#"))
    tokens = F.split(strip_outer("line"), r"\s+")
    return kept.select(
        "file_name",
        "line_no",
        F.when(F.size(tokens) > 1, tokens.getItem(1)).otherwise(F.concat(F.lit("mol"), F.col("line_no").cast("string"))).alias("id"),
        tokens.getItem(0).alias("smiles"),
    )


def library_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_library(library_lines(spark, data_dir))


def library_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used on two or more lines, with line and structure counts and the first place they occur."""
    lib = library_read(spark, data_dir)
    g = lib.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_distinct("smiles").cast("long").alias("n_smiles"),
        F.min(F.struct("file_name", "line_no")).alias("first"),
    )
    return g.where(F.col("n_lines") >= 2).select(
        "id", "n_lines", "n_smiles", F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line")
    )


# A stem that reads as another stem plus '_<k>' (k as the counter writes it: no leading zero).
_SUFFIXED = r"^(.+)_([1-9][0-9]{0,17})$"


def _claim_names(pdf: pd.DataFrame) -> pd.DataFrame:
    """The sequential naming rule over the rows of one family that can meet a conflict.

    Rows come with their position ``idx`` among the rows of their stem. Rows
    of a stem left out between two given rows took the next candidates in
    turn without meeting a taken name, so the counter just advances past them.
    ``k`` is 0 for a row named by its bare stem, else the suffix it got.
    """
    pdf = pdf.sort_values(["file_name", "line_no"], kind="stable")
    used: set[str] = set()
    nxt: dict[str, int] = {}
    last: dict[str, int] = {}
    names, ks = [], []
    for stem, idx in zip(pdf["stem"], pdf["idx"]):
        k = nxt.get(stem, 1) + max(int(idx) - last.get(stem, -1) - 1, 0)
        if stem not in used:
            name, got = stem, 0
        else:
            while f"{stem}_{k}" in used:
                k += 1
            name, got = f"{stem}_{k}", k
            k += 1
        nxt[stem], last[stem] = k, int(idx)
        used.add(name)
        names.append(name)
        ks.append(got)
    out = pdf[["file_name", "line_no", "id", "stem", "idx"]].copy()
    out["name"] = names
    out["k"] = ks
    return out


def _suffixed(stem: Column, k: Column) -> Column:
    return F.when(k == 0, stem).otherwise(F.concat_ws("_", stem, k.cast("string")))


def unique_names(rows: DataFrame) -> DataFrame:
    """Add ``stem`` (file-safe id) and ``name`` (unique over all rows, in (file_name, line_no) order).

    The first row of a stem gets the stem, later rows stem_1, stem_2, ...,
    skipping names an earlier row already holds. Every row gets its position
    ``idx`` among the rows of its stem (running counts across range
    partitions, so a very frequent id is spread over many tasks). Without
    conflicts row idx is named stem_idx. Candidates of two different stems
    never coincide; a conflict needs a literal stem t = s_k next to stem s.
    Only the rows of s that can reach candidate k (idx in [k - c - 1, k],
    c = conflicts of s below k) and the first row of each stem are named by
    the sequential rule, grouped by family (the stem without trailing
    '_<number>' parts); that group holds a few rows per conflict, however
    many rows the family has. Every other row continues from the nearest
    sequentially named row of its stem before it.
    """
    s = rows.withColumn("stem", file_safe_stem("id")).withColumn("_family", F.regexp_replace("stem", r"(_[0-9]+)+$", ""))
    pos = prefix_sums(s, [F.col("file_name").asc(), F.col("line_no").asc()], {"_one": F.lit(1)}, ["stem"])
    pos = pos.select("file_name", "line_no", "id", "stem", "_family", F.col("_one_before").cast("long").alias("idx"))
    stems = pos.select("_family", "stem").distinct()
    lits = stems.where(F.col("stem").rlike(_SUFFIXED)).select(
        "_family",
        F.regexp_extract("stem", _SUFFIXED, 1).alias("base"),
        F.regexp_extract("stem", _SUFFIXED, 2).cast("long").alias("k"),
    )
    conflicts = lits.join(stems.select("_family", F.col("stem").alias("base")), ["_family", "base"])
    below = Window.partitionBy("_family", "base").orderBy("k")
    windows = conflicts.select(
        "_family", F.col("base").alias("stem"), (F.col("k") - (F.row_number().over(below) - 1) - 1).alias("lo"), F.col("k").alias("hi")
    )
    in_window = (pos["_family"] == windows["_family"]) & (pos["stem"] == windows["stem"]) & pos["idx"].between(windows["lo"], windows["hi"])
    hot_families = conflicts.select("_family").distinct()
    fam_rows = pos.join(hot_families, "_family", "left_semi")
    sent = fam_rows.where(F.col("idx") == 0).unionByName(fam_rows.where(F.col("idx") > 0).join(windows, in_window, "left_semi"))
    named = sent.groupBy("_family").applyInPandas(
        _claim_names, "file_name string, line_no int, id string, stem string, idx long, name string, k long"
    )
    named = written(named, "claimed-names")
    anchors = named.groupBy("stem").agg(F.sort_array(F.collect_list(F.struct("idx", "k"))).alias("_anchors"))
    rest = pos.join(
        named.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    ).join(anchors, "stem", "left")
    a = F.element_at(F.filter("_anchors", lambda x: x["idx"] < F.col("idx")), -1)
    k = F.when(F.col("_anchors").isNull(), F.col("idx")).otherwise(a["k"] + F.col("idx") - a["idx"])
    named_rest = rest.select("file_name", "line_no", "id", "stem", _suffixed(F.col("stem"), k).alias("name"))
    return named_rest.unionByName(named.select("file_name", "line_no", "id", "stem", "name"))


def ligand_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_names(library_read(spark, data_dir))


def best_scores_by_id(scores: DataFrame) -> DataFrame:
    """Per id: prob_active and pred_class of the classifier row with the largest probability
    (ties to the smallest score_id), and the largest regressor pIC50."""
    cls = scores.where(F.col("run_name") == CLASSIFIER_RUN).select("id", "score_id", "prob_active", "pred_class")
    best_cls = keep_best(cls, ["id"], F.struct(F.col("prob_active"), -F.col("score_id"))).select("id", "prob_active", "pred_class")
    reg = scores.where(F.col("run_name") == REGRESSOR_RUN).groupBy("id").agg(F.max("pred_pic50").alias("pred_pic50"))
    return best_cls.join(reg, "id", "full")


def predicted_active_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """pIC50 spread of ids predicted active, with the matching IC50 range in nM."""
    best = best_scores_by_id(model_scores(spark, data_dir))
    active = best.where((F.lower(strip_outer("pred_class")) == "active") & F.col("pred_pic50").isNotNull())
    v = active.select(F.lit(0).alias("_g"), "pred_pic50")
    agg = v.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.min("pred_pic50").alias("mn"), F.max("pred_pic50").alias("mx"), F.avg("pred_pic50").alias("mean")
    )
    med = quantiles_wide(v, "pred_pic50", {"median": 0.5}, ["_g"])
    one = spark.range(1).select(F.lit(0).alias("_g"))
    row = one.join(agg, "_g", "left").join(med, "_g", "left")
    return row.select(
        F.coalesce("n", F.lit(0)).cast("long").alias("n_active"),
        F.col("mn").alias("min_pic50"),
        F.col("mx").alias("max_pic50"),
        F.col("mean").alias("mean_pic50"),
        F.col("median").alias("median_pic50"),
        ic50_nm_from_pic50("mx").alias("min_ic50_nm"),
        ic50_nm_from_pic50("mn").alias("max_ic50_nm"),
    )


# Reference SQL (DuckDB) for the library jobs.
_LIBRARY_ROWS = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS s FROM library_lines),
k AS (SELECT file_name, line_no, string_split_regex(s, '\s+') AS t FROM l WHERE s <> '' AND NOT starts_with(s, '#')),
lib AS (SELECT file_name, line_no, CASE WHEN len(t) > 1 THEN t[2] ELSE 'mol' || line_no::VARCHAR END AS id, t[1] AS smiles FROM k)
"""

LIBRARY_ROWS_SQL = _LIBRARY_ROWS + "SELECT * FROM lib"

LIBRARY_ID_COLLISIONS_SQL = _LIBRARY_ROWS + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) AS rn FROM lib)
SELECT id, count(*)::BIGINT AS n_lines, count(DISTINCT smiles)::BIGINT AS n_smiles,
       max(file_name) FILTER (WHERE rn = 1) AS first_file, max(line_no) FILTER (WHERE rn = 1) AS first_line
FROM ranked GROUP BY id HAVING count(*) >= 2
"""

PREDICTED_ACTIVE_SQL = r"""
WITH c AS (
  SELECT id, prob_active, pred_class,
         row_number() OVER (PARTITION BY id ORDER BY prob_active DESC NULLS LAST, score_id) AS rn
  FROM model_scores WHERE run_name = 'cls_forest_v1'),
r AS (SELECT id, max(pred_pic50) AS pred_pic50 FROM model_scores WHERE run_name = 'reg_forest_v1' GROUP BY id),
b AS (SELECT coalesce(c.id, r.id) AS id, c.pred_class, r.pred_pic50 FROM (SELECT * FROM c WHERE rn = 1) c FULL JOIN r ON c.id = r.id),
a AS (SELECT pred_pic50 AS v FROM b
      WHERE lower(regexp_replace(pred_class, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = 'active' AND pred_pic50 IS NOT NULL)
SELECT count(*)::BIGINT AS n_active, min(v) AS min_pic50, max(v) AS max_pic50, avg(v) AS mean_pic50,
       quantile_cont(v, 0.5) AS median_pic50, pow(10, 9 - max(v)) AS min_ic50_nm, pow(10, 9 - min(v)) AS max_ic50_nm
FROM a
"""
