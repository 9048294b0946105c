"""Reports on the training compounds: noisy assays, chemical series, growth over the years, and a guard on structure keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsift.functions.potency import label_by_potency
from leadsift.operators.graph import frameworks
from leadsift.operators.stats import quantiles_wide
from leadsift.plans.activity import potency_rows
from leadsift.plans.molecules import dedup_table, duplicate_structures, graphs, keyed_potency, structure_key_table
from leadsift.session import output_path, stored


def repeated_measurements(rows: DataFrame) -> DataFrame:
    """Spread of pic50 per structure_key and assay_id with two or more rows, and per assay over its structures.

    assay_sd pools the squared deviations from each structure's own mean. Equal repeats give exactly 0.
    """
    same = F.min("pic50") == F.max("pic50")
    spread = rows.groupBy("structure_key", "assay_id").agg(
        F.count("*").alias("n"),
        F.min("pic50").alias("min_pic50"),
        F.max("pic50").alias("max_pic50"),
        F.when(same, 0.0).otherwise(F.stddev_samp("pic50")).alias("sd_pic50"),
        F.count_distinct(label_by_potency("pic50")).alias("n_classes"),
    )
    spread = spread.filter("n > 1")
    squares = F.sum(F.col("sd_pic50") * F.col("sd_pic50") * (F.col("n") - 1))
    assays = spread.groupBy("assay_id").agg(F.sqrt(squares / F.sum(F.col("n") - 1)).alias("assay_sd"))
    return spread.join(assays, "assay_id")


def assay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated measurements of a structure differ within an assay."""
    first = duplicate_structures(spark, data_dir).select("mol_key", "representative")
    names = structure_key_table(spark, data_dir).join(first, "mol_key").filter("mol_key = representative").select("structure_key", "mol_key")
    return repeated_measurements(keyed_potency(spark, data_dir, "assay_id")).join(names, "structure_key").select(
        "mol_key", "assay_id", "n", "min_pic50", "max_pic50", "sd_pic50", "n_classes", "assay_sd"
    )


def yearly_sets(records: DataFrame, rows: DataFrame) -> DataFrame:
    """Per year of loaded_at: the deduplicated set as of its end, counted by class, and what changed.

    ``records`` are all records, ``rows`` those with a structure_key. A structure's class can only change in a year that brings rows of it, so each structure adds one
    row per such year; the set's sizes are running totals over the years.
    """
    best = rows.groupBy("structure_key", F.year("loaded_at").alias("year")).agg(F.max("pic50").alias("pic50"))
    so_far = Window.partitionBy("structure_key").orderBy("year")
    states = best.withColumn("class", label_by_potency(F.max("pic50").over(so_far))).withColumn("before", F.lag("class").over(so_far))
    new = F.col("before").isNull()
    classes = ("active", "inactive", "intermediate")
    changes = states.groupBy("year").agg(
        F.count_if(new).alias("n_new"),
        F.count_if(F.col("before") != F.col("class")).alias("n_reclassed"),
        *[(F.count_if(F.col("class") == c) - F.count_if(F.col("before") == c)).alias(c) for c in classes],
    )
    loaded = records.groupBy(F.year("loaded_at").alias("year")).agg(F.count("*").alias("n_records"))
    years = loaded.agg(F.min("year").alias("a"), F.max("year").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("year"))
    every = years.join(loaded, "year", "left").join(changes, "year", "left").fillna(0)
    running = Window.orderBy("year")  # one row per year
    return every.select(
        "year", "n_records", F.sum("n_new").over(running).alias("n_compounds"), "n_new", "n_reclassed",
        *[F.sum(c).over(running).alias(f"n_{c}") for c in classes],
    )


def training_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and label changes of the deduplicated training set by year of loading."""
    return yearly_sets(potency_rows(spark, data_dir, "loaded_at"), keyed_potency(spark, data_dir, "loaded_at"))


def scaffold_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated training compounds grouped by ring framework, with their classes and median potency."""
    parsed = graphs(spark, data_dir).filter("parsed_ok")
    keys = stored(spark, data_dir, "frameworks", lambda: frameworks(parsed))
    rows = dedup_table(spark, data_dir).join(keys, "mol_key")
    series = rows.groupBy("framework_key").agg(
        F.min("activity_id").alias("example"),
        F.first("framework_atoms").cast("int").alias("framework_atoms"),
        F.count("*").alias("n_compounds"),
        F.count_if(F.col("class") == "active").alias("n_active"),
        F.count_if(F.col("class") == "inactive").alias("n_inactive"),
    )
    medians = quantiles_wide(rows.filter("pic50 is not null"), "pic50", {"median_pic50": 0.5}, ["framework_key"])
    return series.join(medians, "framework_key", "left").drop("framework_key")


def formulas(molecule_graphs: DataFrame) -> DataFrame:
    """mol_key and formula: element symbols with their counts in order of symbol, hydrogens included."""
    atoms = molecule_graphs.select("mol_key", F.explode("atoms").alias("a"))
    heavy = atoms.select("mol_key", F.col("a.element").alias("symbol"), F.lit(1).alias("n"))
    hydrogens = atoms.select("mol_key", F.lit("H").alias("symbol"), F.col("a.h_count").alias("n"))
    counts = heavy.union(hydrogens).groupBy("mol_key", "symbol").agg(F.sum("n").alias("n")).filter("n > 0")
    parts = F.array_sort(F.collect_list(F.struct("symbol", "n")))
    return counts.groupBy("mol_key").agg(F.array_join(F.transform(parts, lambda p: F.concat(p.symbol, p.n.cast("string"))), " ").alias("formula"))


def structure_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per formula, and molecules whose key also belongs to another formula; those are written as a list."""
    named = formulas(graphs(spark, data_dir).filter("parsed_ok")).join(structure_key_table(spark, data_dir), "mol_key")
    shared = named.groupBy("structure_key").agg((F.min("formula") != F.max("formula")).alias("colliding"))
    rows = named.join(shared, "structure_key")
    rows.filter("colliding").select("mol_key", "structure_key", "formula").write.mode("errorifexists").parquet(output_path(spark, data_dir, "colliding_molecules"))
    return rows.groupBy("formula").agg(
        F.count("*").alias("n_molecules"), F.count_distinct("structure_key").alias("n_keys"), F.count_if("colliding").alias("n_colliding")
    )
