"""Compounds that differ in one substituent, and what the exchange does to potency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.operators.graph import cores
from leadsift.plans.molecules import dedup_table, graphs
from leadsift.session import stored, written


def potency_changes(compounds: DataFrame) -> DataFrame:
    """The most and the least potent analogue of each compound that has any.

    ``compounds`` has one row (activity_id, pic50, core_key, core_atoms) per compound and core; compounds
    with a core in common are analogues. Only the two best and two worst compounds of a core matter, as a
    compound is not its own analogue, so pairs are never listed. Ties go to the smallest activity_id.
    """
    high, low = F.struct("pic50", (-F.col("activity_id")).alias("id")), F.struct("pic50", F.col("activity_id").alias("id"))
    ends = compounds.groupBy("core_key").agg(F.max(high).alias("high"), F.min(low).alias("low"), F.count("*").alias("n")).filter("n > 1").drop("n")
    is_high, is_low = F.col("activity_id") == -F.col("high.id"), F.col("activity_id") == F.col("low.id")
    rows = compounds.join(ends, "core_key")
    next_ends = rows.groupBy("core_key").agg(F.max(F.when(~is_high, high)).alias("next_high"), F.min(F.when(~is_low, low)).alias("next_low"))
    best, worst = F.when(is_high, F.col("next_high")).otherwise(F.col("high")), F.when(is_low, F.col("next_low")).otherwise(F.col("low"))
    rows = rows.join(next_ends, "core_key").select("activity_id", "pic50", "core_atoms", best.alias("best"), worst.alias("worst"))
    found = rows.groupBy("activity_id", "pic50").agg(F.max(F.struct("best.pic50", "best.id", "core_atoms")).alias("best"), F.min("worst").alias("worst"))
    return found.select(
        "activity_id",
        (-F.col("best.id")).alias("best_id"),
        (F.col("best.pic50") - F.col("pic50")).alias("best_change"),
        F.col("worst.id").alias("worst_id"),
        (F.col("worst.pic50") - F.col("pic50")).alias("worst_change"),
        F.col("best.core_atoms").alias("core_atoms"),
    )


def matched_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exchange of one substituent gains each training compound most potency, and which loses most."""
    compounds = dedup_table(spark, data_dir).filter("pic50 is not null").select("mol_key", "activity_id", "pic50")
    used = graphs(spark, data_dir).filter("parsed_ok").join(compounds, "mol_key", "left_semi")
    found = stored(spark, data_dir, "cores", lambda: cores(used))
    return potency_changes(written(compounds.join(found, "mol_key").drop("mol_key"), "compound-cores"))
