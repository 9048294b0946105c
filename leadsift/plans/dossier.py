"""One table to decide on docked ligands: rank, properties, contacts, known potency and closeness to the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import nan_to_null
from leadsift.functions.text import file_safe_stem
from leadsift.operators.rank import row_positions
from leadsift.operators.similarity import nearest_tanimoto
from leadsift.plans.docking import hit_order, hit_table
from leadsift.plans.external import CLASSIFIER_RUN
from leadsift.plans.molecules import dedup_table, molecule_descriptors, smiles_lookup
from leadsift.plans.receptor import CONTACT_TYPES, contact_counts
from leadsift.plans.training import with_bits
from leadsift.session import output_path, written
from leadsift.sources.tables import model_scores


def structures_by_stem(scores: DataFrame) -> DataFrame:
    """The structure text of each file-safe name, from its most active classifier row (ties: smallest score_id)."""
    rows = scores.filter(F.col("run_name") == CLASSIFIER_RUN)
    best = F.struct(nan_to_null("prob_active"), -F.col("score_id"))
    return rows.groupBy(file_safe_stem("id").alias("stem")).agg(F.max_by("smiles", best).alias("smiles"))


def hit_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """All docked ligands in the order of the hit list, with what is known about each (also written).

    The number of contacts is 0 where a pose has none and null without a pose. Properties, potency and
    similarity are null for ligands whose structure text no molecule has.
    """
    hits = row_positions(hit_table(spark, data_dir).select("ligand", "dock_rank", "consensus_score"), hit_order(), "before")
    name = F.regexp_extract("ligand", "([^/]*)$", 1)
    hits = hits.select("ligand", (F.col("before") + 1).alias("position"), "consensus_score", name.alias("stem"))
    hits = written(hits.join(structures_by_stem(model_scores(spark, data_dir)), "stem", "left").drop("stem"), "dossier-hits")

    molecules = smiles_lookup(spark, data_dir).join(hits.select("smiles"), "smiles", "left_semi")
    training = dedup_table(spark, data_dir).select("activity_id", "structure_key", "mol_key", "pic50")
    bits = written(with_bits(molecules, spark, data_dir), "dossier-bits")
    near = nearest_tanimoto(bits, "mol_key", with_bits(training, spark, data_dir), "activity_id").select("mol_key", "max_similarity")
    known = training.select("structure_key", F.col("pic50").alias("known_pic50"))
    facts = (
        molecules.join(molecule_descriptors(spark, data_dir).select("mol_key", "mw", "ro5_pass"), "mol_key")
        .join(known, "structure_key", "left")
        .join(near, "mol_key")
        .select("smiles", "mw", "ro5_pass", "known_pic50", "max_similarity")
    )
    names = dict(zip(CONTACT_TYPES, ("n_metal", "n_hbond", "n_hydrophobic"), strict=True))
    contacts = contact_counts(spark, data_dir).groupBy("ligand").agg(*[F.max(F.when(F.col("type") == t, F.col("n"))).alias(n) for t, n in names.items()])
    out = output_path(spark, data_dir, "hit_dossier")
    hits.join(facts, "smiles", "left").join(contacts, "ligand", "left").select(
        "ligand", "position", "consensus_score", "smiles", "mw", "ro5_pass", *names.values(), "known_pic50", "max_similarity"
    ).write.parquet(out)
    return spark.read.parquet(out)
