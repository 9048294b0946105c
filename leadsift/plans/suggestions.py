"""Known molecules for structure texts that cannot be read, by likeness of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.text import text_fingerprint
from leadsift.operators.similarity import nearest_tanimoto
from leadsift.plans.library import library_read
from leadsift.session import written
from leadsift.sources.compounds import read_compounds
from leadsift.sources.tables import compound_files, molecules

#: Texts are compared by their runs of so many characters, told apart by 60-bit hashes.
RUN = 4
WIDE = 1 << 60


def suggested(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The most alike known structure text for each of ``texts`` (smiles, n_rows).

    ``known`` has smiles and mol_key. Digits count as equal, since ring numbers are arbitrary. Adds
    mol_key (ties: the smallest), suggestion and similarity; a text that shares no run with any known
    one gets nulls and 0.
    """
    pieces = text_fingerprint(F.regexp_replace("smiles", "[0-9]", "0"), RUN, WIDE).alias("bits")
    asked = written(texts.select("*", F.monotonically_increasing_id().alias("text_id")), "unread-texts")
    found = nearest_tanimoto(asked.select("text_id", pieces), "text_id", known.select("mol_key", pieces), "mol_key")
    alike = found.filter("max_similarity > 0").withColumnRenamed("nn_mol_key", "mol_key")
    named = alike.join(known.select("mol_key", F.col("smiles").alias("suggestion")), "mol_key")
    return asked.join(named, "text_id", "left").select("smiles", "n_rows", "mol_key", "suggestion", F.coalesce("max_similarity", F.lit(0.0)).alias("similarity"))


def smiles_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A known molecule for every unreadable structure text of the libraries and the files handed in."""
    texts = library_read(spark, data_dir).select("smiles").union(read_compounds(compound_files(spark, data_dir)).select("smiles"))
    known = molecules(spark, data_dir).groupBy("smiles").agg(F.min("mol_key").alias("mol_key"))
    counted = texts.filter("smiles is not null").groupBy("smiles").agg(F.count("*").alias("n_rows"))
    return suggested(counted.join(known, "smiles", "left_anti"), known)
