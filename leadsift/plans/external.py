"""External validation set: cleaning, potency, overlap removal, scoring joins and metrics.

Compounds are matched by structure key (graph identity), not by text, so an
external compound written differently from its training record is still
recognised as overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import is_active, nan_to_null, pic50_with_units, strip_outer
from leadsift.operators.dedup import keep_first
from leadsift.operators.metrics import (
    binary_summary,
    class_report,
    confusion_counts,
    regression_summary,
    roc_pr_points,
)
from leadsift.operators.split import seeded_sample
from leadsift.plans.molecules import keyed_by_smiles, keyed_potency
from leadsift.session import output_path, stored
from leadsift.sources.tables import external_activities, model_scores

CLASSIFIER_RUN = "cls_forest_v1"
REGRESSOR_RUN = "reg_forest_v1"
SAMPLE_SEED = 42
SAMPLE_SIZE = 200


def choose_potency(ext: DataFrame) -> DataFrame:
    """pic50 from pchembl_value when the table has that column, else from value and unit."""
    if "pchembl_value" in ext.columns:
        return ext.withColumn("pic50", nan_to_null("pchembl_value"))
    return ext.withColumn("pic50", pic50_with_units("standard_value", "standard_units"))


def prepared(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaned external table with its side outputs (invalid and overlap rows)."""
    ext = external_activities(spark, data_dir).withColumn("_smiles", strip_outer("canonical_smiles"))
    keyed = keyed_by_smiles(ext, spark, data_dir, "_smiles")
    invalid = ext.join(keyed.select("ext_id"), "ext_id", "left_anti")
    first = keep_first(keyed, ["structure_key"], "ext_id")
    first = choose_potency(first).withColumn("is_active", is_active("pic50"))
    training = keyed_potency(spark, data_dir).select("structure_key").distinct()
    kept = first.join(training, "structure_key", "left_anti")
    overlap = first.join(training, "structure_key", "left_semi")
    cols = ["ext_id", "structure_key", "canonical_smiles", "pic50", "is_active"]
    return {"clean": kept.select(*cols, "mol_key"), "invalid": invalid.drop("_smiles"), "overlap": overlap.select(*cols)}


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned external table (written once per run), with mol_key."""
    return stored(spark, data_dir, "external_prepare", lambda: prepared(spark, data_dir)["clean"])


def external_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned external compounds; also writes the counts of invalid and overlapping rows."""
    parts = prepared(spark, data_dir)
    clean = prepared_table(spark, data_dir)
    counts = parts["invalid"].agg(F.count(F.lit(1)).alias("n")).select(
        F.col("n").cast("long").alias("invalid_structure_rows"),
        parts["overlap"].agg(F.count(F.lit(1))).scalar().cast("long").alias("overlap_rows"),
    )
    counts.coalesce(1).write.mode("errorifexists").json(output_path(spark, data_dir, "external_prepare_counts"))
    return clean.drop("mol_key")


def external_potency_from_units(spark: SparkSession, data_dir: str) -> DataFrame:
    ext = external_activities(spark, data_dir)
    p = pic50_with_units("standard_value", "standard_units")
    return ext.select("ext_id", "standard_value", "standard_units", p.alias("pic50")).withColumn(
        "is_active", is_active("pic50")
    )


def external_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Strictly filtered external records, first per exact structure text, at most ``n`` by seeded hash."""
    ext = external_activities(spark, data_dir)
    strict = ext.where(
        (F.col("assay_type") == "B")
        & (F.col("standard_units") == "nM")
        & (F.col("standard_relation") == "=")
        & (F.col("target_organism") == "Homo sapiens")
        & F.col("pchembl_value").isNotNull()
        & F.col("standard_type").isin("IC50", "Ki")
        & F.col("canonical_smiles").isNotNull()
        & (F.col("canonical_smiles") != "")
    ).select("ext_id", "canonical_smiles", "standard_type", "pchembl_value", "assay_id")
    first = keep_first(strict, ["canonical_smiles"], "ext_id")
    return seeded_sample(first, "ext_id", seed, n)


def structure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per structure key: largest classifier probability and largest regressor pIC50 of the score files."""
    s = model_scores(spark, data_dir).where(F.col("parsed_ok"))
    keyed = keyed_by_smiles(s, spark, data_dir, "smiles")
    return keyed.groupBy("structure_key").agg(
        F.max(F.when(F.col("run_name") == CLASSIFIER_RUN, F.col("prob_active"))).alias("prob_active"),
        F.max(F.when(F.col("run_name") == REGRESSOR_RUN, F.col("pred_pic50"))).alias("pred_pic50"),
    )


def external_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    ext = prepared_table(spark, data_dir)
    sc = structure_scores(spark, data_dir)
    j = ext.join(sc, "structure_key", "left")
    pred = F.when(F.col("prob_active") >= 0.5, F.lit(1)).when(F.col("prob_active") < 0.5, F.lit(0))
    return j.select("ext_id", "is_active", "pic50", "prob_active", pred.alias("pred_active"), "pred_pic50")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = external_scored(spark, data_dir).where(F.col("pred_active").isNotNull())
    return confusion_table(confusion_counts(s, "is_active", "pred_active"))


def confusion_table(cm: DataFrame) -> DataFrame:
    """Two rows (true inactive, true active) from one row of tp, fp, fn, tn."""
    rows = F.array(
        F.struct(F.lit("inactive").alias("true_label"), F.col("tn").alias("pred_inactive"), F.col("fp").alias("pred_active")),
        F.struct(F.lit("active").alias("true_label"), F.col("fn").alias("pred_inactive"), F.col("tp").alias("pred_active")),
    )
    return cm.select(F.explode(rows).alias("r")).select("r.*")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = external_scored(spark, data_dir).where(F.col("prob_active").isNotNull())
    return binary_summary(s, "is_active", "prob_active", "pred_active")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = external_scored(spark, data_dir).where(F.col("pred_active").isNotNull())
    return class_report(confusion_counts(s, "is_active", "pred_active"))


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    s = external_scored(spark, data_dir).where(F.col("prob_active").isNotNull())
    return roc_pr_points(s, "is_active", "prob_active")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_summary(external_scored(spark, data_dir), "pic50", "pred_pic50")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    s = external_scored(spark, data_dir).where(F.col("pic50").isNotNull() & F.col("pred_pic50").isNotNull())
    lims = s.agg(
        F.struct(
            F.least(F.min("pic50"), F.min("pred_pic50")).alias("lo"),
            F.greatest(F.max("pic50"), F.max("pred_pic50")).alias("hi"),
        )
    ).scalar()
    return s.select("ext_id", "pic50", "pred_pic50", lims.getField("lo").alias("lim_low"), lims.getField("hi").alias("lim_high"))


# Reference SQL (DuckDB) for potency from value and unit.
POTENCY_FROM_UNITS_SQL = """
WITH p AS (
  SELECT ext_id, standard_value, standard_units,
         CASE WHEN standard_value IS NULL OR isnan(standard_value) OR standard_value <= 0 THEN NULL
              WHEN lower(standard_units) IN ('nm', 'nanomolar') THEN 9 - log10(standard_value)
              WHEN lower(standard_units) IN ('um', 'micromolar') THEN 6 - log10(standard_value) END AS pic50
  FROM external_activities)
SELECT *, coalesce(pic50 >= 6, false)::INT AS is_active FROM p
"""
