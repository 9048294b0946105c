"""Potencies compared across targets, across sources, and with the rankings of docked ligands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import is_active, nan_to_null, pic50_from_nm, strip_outer
from leadsift.operators.rank import row_positions, value_ranks
from leadsift.operators.stats import quantiles_wide
from leadsift.plans.activity import TRAINING_TARGET, clean_activities, potency_rows
from leadsift.plans.docking import TENTHS, hit_table, weighted
from leadsift.plans.dossier import hit_dossier
from leadsift.plans.molecules import duplicate_structures, keyed_by_smiles
from leadsift.session import output_path, written
from leadsift.sources.tables import activities, external_activities


def representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """mol_key of every molecule with the smallest mol_key of its structure."""
    return duplicate_structures(spark, data_dir).select("mol_key", "representative")


def selectivity(potencies: DataFrame, main: str) -> DataFrame:
    """Per compound measured on target ``main`` and on others: how much more potent it is on ``main``.

    ``potencies`` has mol_key, target_id and pic50, in any number of rows. Each target counts with its
    largest pic50; of equally potent other targets the one with the smallest id is named.
    """
    best = potencies.groupBy("mol_key", "target_id").agg(F.max("pic50").alias("pic50"))
    other = F.col("target_id") != main
    # The smallest struct is the most potent other target.
    strongest = F.min(F.when(other, F.struct((-F.col("pic50")).alias("p"), "target_id")))
    found = best.groupBy("mol_key").agg(F.max(F.when(~other, F.col("pic50"))).alias("main_pic50"), F.count_if(other).alias("n_others"), strongest.alias("o"))
    found = found.filter("main_pic50 is not null and n_others > 0")
    off = -F.col("o.p")
    return found.select("mol_key", "main_pic50", "n_others", F.col("o.target_id").alias("off_target"), off.alias("off_pic50"), (F.col("main_pic50") - off).alias("selectivity"))


def selectivity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potency of each compound on the main target against its strongest other target."""
    exact = (F.col("standard_type") == "IC50") & (F.col("standard_units") == "nM")
    rows = clean_activities(activities(spark, data_dir), exact).filter("value > 0").select("smiles", "target_id", pic50_from_nm("value").alias("pic50"))
    keyed = keyed_by_smiles(rows, spark, data_dir).join(representatives(spark, data_dir), "mol_key")
    return selectivity(keyed.select(F.col("representative").alias("mol_key"), "target_id", "pic50"), TRAINING_TARGET)


def agreement(training: DataFrame, outside: DataFrame) -> DataFrame:
    """Per compound with rows (mol_key, pic50) on both sides: their numbers, medians and the difference."""
    sides = {}
    for name, rows in {"train": training, "external": outside}.items():
        counted = rows.groupBy("mol_key").agg(F.count("*").alias(f"n_{name}"))
        sides[name] = counted.join(quantiles_wide(rows, "pic50", {f"{name}_pic50": 0.5}, ["mol_key"]), "mol_key")
    both = sides["train"].join(sides["external"], "mol_key")
    return both.select("mol_key", "n_train", "n_external", "train_pic50", "external_pic50", (F.col("external_pic50") - F.col("train_pic50")).alias("difference"))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median potencies of the structures found in both sources; a summary over all of them is written too."""
    outside = external_activities(spark, data_dir).filter("standard_type = 'IC50'").select(strip_outer("canonical_smiles").alias("smiles"), nan_to_null("pchembl_value").alias("pic50"))
    same = representatives(spark, data_dir)

    def keyed(rows: DataFrame) -> DataFrame:
        found = keyed_by_smiles(rows.filter("pic50 is not null").select("smiles", "pic50"), spark, data_dir)
        return written(found.join(same, "mol_key").select(F.col("representative").alias("mol_key"), "pic50"), "keyed-potencies")

    out = output_path(spark, data_dir, "source_agreement")
    agreement(keyed(potency_rows(spark, data_dir)), keyed(outside)).write.parquet(f"{out}/structures")
    found = spark.read.parquet(f"{out}/structures")
    found.agg(F.count("*").alias("n"), F.avg("difference").alias("mean_difference"), F.corr("train_pic50", "external_pic50").alias("pearson_r")).write.json(f"{out}/summary")
    return found


def enrichment(ranked: DataFrame, name: str) -> DataFrame:
    """How well ``value`` (small is good, null is last) ranks active ligands: one row for ``ranked`` (ligand, active, value).

    auc is the share of pairs of an active and another ligand in the right order, ties one half.
    enrichment is the share of actives in the best tenth over their share among all.
    """
    # Nulls tie with each other behind all values.
    rows = ranked.select("ligand", "active", F.struct(F.col("value").isNull().alias("missing"), F.coalesce("value", F.lit(0.0)).alias("value")).alias("place"))
    ranks = value_ranks(rows, "place").select("place", "rank_avg")
    placed = row_positions(rows.join(ranks, "place"), [F.col("place").asc(), F.col("ligand").asc()], "before")
    n, a = F.count("*"), F.count_if("active")
    tenth = F.ceil(F.lit(rows.count()) / 10)
    sums = placed.agg(n.alias("n"), a.alias("a"), F.sum(F.when(F.col("active"), F.col("rank_avg"))).alias("ranks"), F.count_if(F.col("active") & (F.col("before") < tenth)).alias("top"))
    others = F.col("n") - F.col("a")
    behind = F.col("a") * others + F.col("a") * (F.col("a") + 1) / 2 - F.col("ranks")
    share: Column = F.try_divide(F.col("top") / F.greatest(tenth, F.lit(1)), F.try_divide("a", "n"))
    return sums.select(F.lit(name).alias("ranking"), F.col("n").alias("n_known"), F.col("a").alias("n_active"), F.try_divide(behind, F.col("a") * others).alias("auc"), share.alias("enrichment"))


def screening_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docking, both models and their consensus as rankings of the ligands with a measured potency."""
    known = hit_dossier(spark, data_dir).filter("known_pic50 is not null").select("ligand", (is_active("known_pic50") == 1).alias("active"))
    rankings = {"dock": F.col("dock_rank"), "cls": F.col("cls_rank"), "reg": F.col("reg_rank"), "consensus": weighted(list(TENTHS))}
    rows = written(known.join(hit_table(spark, data_dir), "ligand").select("ligand", "active", *[v.cast("double").alias(k) for k, v in rankings.items()]), "known-hits")
    return reduce(DataFrame.union, [enrichment(rows.select("ligand", "active", F.col(k).alias("value")), k) for k in rankings])
