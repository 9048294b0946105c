"""Ligand preparation: from a screening library to uniquely named molecule records for docking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.plans.library import library_read, unique_names
from leadsift.plans.molecules import graphs, smiles_lookup
from leadsift.session import output_path, written
from leadsift.sources.records import record_bodies
from leadsift.sources.sdf import RECORD_END


def distinct_structures(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """The first library row of each structure text, in order of file and line; of these the first ``limit``."""
    first = F.min(F.struct("file_name", "line_no", "id")).alias("first")
    kept = rows.groupBy("smiles").agg(first).select("first.*", "smiles")
    return kept if limit is None else kept.orderBy("file_name", "line_no").limit(limit)


def prepared_ligands(rows: DataFrame, lookup: DataFrame, molecule_graphs: DataFrame, out: str, limit: int | None = None) -> DataFrame:
    """One molecule record with a unique, file-safe name per distinct structure of ``rows``.

    ``lookup`` maps smiles to mol_key. Rows without a readable molecule, or whose molecule no record can
    hold, are written to ``out/left_out`` and take no name. The records are also written as .sdf files.
    """
    kept = written(distinct_structures(rows, limit), "distinct-structures")
    known = kept.join(lookup.select("smiles", "mol_key"), "smiles")
    bodies = record_bodies(molecule_graphs.filter("parsed_ok").join(known.select("mol_key"), "mol_key", "left_semi"))
    ready = written(known.join(bodies, "mol_key"), "ligand-records")
    kept.join(ready, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "id", "smiles").write.parquet(f"{out}/left_out")
    names = unique_names(ready.select("file_name", "line_no", "id")).select("file_name", "line_no", "name")
    record = F.concat_ws("\n", "name", "body")
    ready.join(names, ["file_name", "line_no"]).select("file_name", "line_no", "name", "mol_key", "n_atoms", record.alias("record")).write.parquet(f"{out}/ligands")
    ligands = rows.sparkSession.read.parquet(f"{out}/ligands")
    ligands.select("record").write.option("lineSep", RECORD_END).text(f"{out}/sdf")
    return ligands


def docking_ligands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole screening library prepared for docking."""
    return prepared_ligands(library_read(spark, data_dir), smiles_lookup(spark, data_dir), graphs(spark, data_dir), output_path(spark, data_dir, "docking_ligands"))
