"""Predictions for compound files as users hand them in, and evaluation on those that carry labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import NUMBER_PATTERN
from leadsift.operators.metrics import count_metrics
from leadsift.operators.rank import value_ranks
from leadsift.operators.saved import load_model, score_compounds
from leadsift.plans.training import classifier, regressor, smiles_bits
from leadsift.session import output_path, stored
from leadsift.sources.compounds import read_compounds, without_structures
from leadsift.sources.tables import compound_files


def screen_files(files: DataFrame, molecules: DataFrame, *model_paths: str) -> DataFrame:
    """All compounds of ``files`` with their labels and the predictions of the models saved at ``model_paths``.

    Nothing is trained: FileNotFoundError when a model is absent. ``molecules`` has smiles and bits.
    """
    return score_compounds(read_compounds(files), molecules, *(load_model(files.sparkSession, path) for path in model_paths))


def scored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All compounds of all files with labels and the predictions of this run's saved models, written once."""

    def build() -> DataFrame:
        files = compound_files(spark, data_dir)
        without_structures(files).write.parquet(output_path(spark, data_dir, "files_without_structures"))
        return screen_files(files, smiles_bits(spark, data_dir), classifier(spark, data_dir).path, regressor(spark, data_dir).path)

    return stored(spark, data_dir, "scored_files", build)


def file_batch_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity class and pIC50 of every compound in the files handed in."""
    return scored_files(spark, data_dir).select("file_id", "position", "id", "smiles", "parsed_ok", "prob_active", "pred_class", "pred_pic50")


def known_label(label: str = "label") -> Column:
    """1 for active, 0 for inactive or intermediate, given as words or as codes 1, 0 and 2; else null."""
    code = F.when(F.col(label).rlike(NUMBER_PATTERN), F.col(label).try_cast("double"))
    return (
        F.when(F.col(label).isin("active", "Active") | (code == 1), 1)
        .when(F.col(label).isin("inactive", "Inactive", "intermediate", "Intermediate") | code.isin(0.0, 2.0), 0)
    )


def file_metrics(rows: DataFrame) -> DataFrame:
    """Row counts and metrics per file_id of rows with truth (1, 0 or null), prob_active and pred_class."""
    truth, pred = F.col("truth") == 1, F.col("pred_class") == "active"
    counts = rows.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), F.count("truth").alias("n_labelled"), F.count_if(truth).alias("n_active"),
        F.count_if(truth & pred).alias("tp"), F.count_if((F.col("truth") == 0) & pred).alias("fp"),
        F.count_if(truth & ~pred).alias("fn"), F.count_if((F.col("truth") == 0) & ~pred).alias("tn"),
    )
    labelled = rows.filter("truth is not null")
    ranked = labelled.filter(truth).join(value_ranks(labelled, "prob_active", partition_by=["file_id"]), ["file_id", "prob_active"])
    ranks = ranked.groupBy("file_id").agg(F.sum("rank_avg").alias("ranks"))
    p, n = F.col("n_active"), F.col("n_labelled") - F.col("n_active")
    found = counts.join(ranks, "file_id", "left").select(
        "file_id", "n_rows", "n_labelled", "n_active", *count_metrics(), F.try_divide(F.col("ranks") - p * (p + 1) / 2, p * n).alias("auc")
    )
    metrics = ("accuracy", "precision", "recall", "f1", "mcc", "auc")
    return found.withColumns({m: F.when(F.col("n_labelled") > 0, F.col(m)) for m in metrics})


def labelled_file_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier measured on each labelled file; also writes the labelled predictions."""
    rows = scored_files(spark, data_dir).filter("labelled").withColumn("truth", known_label())
    rows.write.parquet(output_path(spark, data_dir, "labelled_predictions"))
    return file_metrics(rows)
