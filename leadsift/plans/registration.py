"""Registration of delivered molecule records against the known compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import strip_outer, threshold_class
from leadsift.operators.graph import fingerprints, structure_keys, with_neighbours
from leadsift.operators.saved import load_model
from leadsift.plans.molecules import dedup_table, structure_key_table
from leadsift.plans.training import selected_bits_classifier
from leadsift.session import output_path, written
from leadsift.sources.records import record_graphs
from leadsift.sources.tables import mol_records


def register(records: DataFrame, known: DataFrame, out: str) -> DataFrame:
    """Status of every record: known, new or invalid, with the known molecule and the first equal record.

    ``known`` has mol_key and structure_key. Invalid records, and the atoms and bonds of each new
    structure's first record, are written below ``out``.
    """
    graphs = written(record_graphs(records), "record-graphs")
    keys = written(structure_keys(graphs.filter("atoms is not null"), "record_id"), "record-keys")
    firsts = keys.groupBy("structure_key").agg(F.min("record_id").alias("first_record"))
    molecules = known.groupBy("structure_key").agg(F.min("mol_key").alias("mol_key"))
    matched = keys.join(firsts.join(molecules, "structure_key", "left"), "structure_key").drop("structure_key")

    name = strip_outer(F.split("text", "\n")[0])
    rows = records.select("record_id", "record_no", name.alias("name")).join(graphs.select("record_id", F.size("atoms").alias("heavy_atoms")), "record_id").join(matched, "record_id", "left")
    status = F.when(F.col("first_record").isNull(), "invalid").when(F.col("mol_key").isNull(), "new").otherwise("known")
    registered = written(
        rows.select(
            "record_id",
            F.when(F.col("name") == "", F.concat(F.lit("Molecule_"), F.col("record_no") + 1)).otherwise(F.col("name")).alias("name"),
            status.alias("status"),
            "mol_key",
            "first_record",
            F.when(F.col("first_record").isNotNull(), F.col("heavy_atoms")).alias("heavy_atoms"),
        ),
        "registered",
    )

    records.join(registered.filter("status = 'invalid'"), "record_id", "left_semi").write.parquet(f"{out}/invalid_records")
    new = graphs.join(registered.filter("status = 'new' and record_id = first_record"), "record_id", "left_semi")
    for part in ("atoms", "bonds"):
        new.select("record_id", F.inline(part)).write.parquet(f"{out}/new_{part}")
    return registered


def record_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record matched by structure with the molecules table."""
    return register(mol_records(spark, data_dir), structure_key_table(spark, data_dir), output_path(spark, data_dir, "registration"))


def record_bits(records: DataFrame) -> DataFrame:
    """record_id and fingerprint bits of the records that can be read, by the rules for known molecules."""
    graphs = record_graphs(records).filter("atoms is not null").withColumnRenamed("record_id", "mol_key")
    # Written, as conditions on the bits would else repeat their whole computation.
    return written(fingerprints(with_neighbours(graphs)).select(F.col("mol_key").alias("record_id"), "bits"), "record-bits")


def screen_records(records: DataFrame, registered: DataFrame, model_path: str) -> DataFrame:
    """record_id, name, mol_key and predictions of all valid records by the model saved at ``model_path``.

    ``registered`` is the result of ``register`` for the records. Nothing is trained: FileNotFoundError
    when the model is absent.
    """
    model = load_model(records.sparkSession, model_path)
    valid = registered.filter("status != 'invalid'").select("record_id", "name", "mol_key")
    scored = model.scored(valid.join(record_bits(records), "record_id"))
    return scored.withColumn("pred_class", threshold_class("prob_active")).drop("bits")


def record_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted activity of every delivered record, with the measured potency of known structures.

    The model sees only fingerprint bits that vary enough among the training compounds.
    """
    path = selected_bits_classifier(spark, data_dir).path
    scored = screen_records(mol_records(spark, data_dir), record_registration(spark, data_dir), path)
    measured = dedup_table(spark, data_dir).select("structure_key", F.col("pic50").alias("known_pic50"))
    known = structure_key_table(spark, data_dir).join(measured, "structure_key").select("mol_key", "known_pic50")
    out = output_path(spark, data_dir, "record_predictions")
    # New structures have no molecule and stay out of the join.
    found = scored.filter("mol_key is not null").join(known, "mol_key", "left").unionByName(scored.filter("mol_key is null"), allowMissingColumns=True)
    found.select("record_id", "name", "prob_active", "pred_class", "confidence", "known_pic50").write.parquet(out)
    return spark.read.parquet(out)
