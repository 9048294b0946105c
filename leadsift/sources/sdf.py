"""Molecule record files (MDL SDF, V2000) to molecule, atom and bond tables.

Records are split by Spark's text source on the record terminator, so a
file is read in parallel splits and a record is one row. The record's lines
are exploded with their positions and parsed with fixed-width column
arithmetic: the counts line gives the atom and bond block sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.operators.rank import prefix_sums
from leadsift.sources.lines import fixed_number

RECORD_END = "$$$$\n"
# V2000 charge field codes and the formal charge each stands for.
CHARGE_CODES = {0: 0, 1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}
# V2000 bond type codes and the bond order used in the bond table (4 = aromatic).
BOND_ORDERS = {1: 1.0, 2: 2.0, 3: 3.0, 4: 1.5}


@dataclass
class SdfTables:
    molecules: DataFrame
    atoms: DataFrame
    bonds: DataFrame


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: file, record_index (0-based within the file, in file order), text."""
    raw = spark.read.option("lineSep", RECORD_END).text(path)
    raw = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    ).where(F.trim(F.regexp_replace("value", r"\s+", "")) != "")
    pos = prefix_sums(raw, [F.col("_block").asc(), F.col("_seq").asc()], {"_one": F.lit(1)}, ["file"])
    return pos.select("file", F.col("_one_before").alias("record_index"), F.col("value").alias("text"))


def parse_records(records: DataFrame, first_n: int | None = None) -> SdfTables:
    """Molecule, atom and bond tables of parsed records (optionally only the first n per file).

    Molecules: file, record_index, name (the first line; 'Molecule_<index>' when empty),
    n_atoms, n_bonds. Atoms: file, record_index, atom_idx (0-based), element, x, y, z,
    formal_charge. Bonds: file, record_index, atom_a, atom_b (0-based), bond_order.
    """
    if first_n is not None:
        records = records.where(F.col("record_index") < first_n)
    lines = records.select("file", "record_index", F.posexplode(F.split(F.regexp_replace("text", "\r", ""), "\n")).alias("ln", "line"))
    header = lines.where(F.col("ln").isin(0, 3)).groupBy("file", "record_index").agg(
        F.max(F.when(F.col("ln") == 0, F.trim("line"))).alias("name"),
        F.max(F.when(F.col("ln") == 3, F.trim(F.substring("line", 1, 3)).try_cast("int"))).alias("n_atoms"),
        F.max(F.when(F.col("ln") == 3, F.trim(F.substring("line", 4, 3)).try_cast("int"))).alias("n_bonds"),
    )
    mols = header.select(
        "file",
        "record_index",
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.concat(F.lit("Molecule_"), F.col("record_index").cast("string")))
        .otherwise(F.col("name"))
        .alias("name"),
        F.coalesce("n_atoms", F.lit(0)).alias("n_atoms"),
        F.coalesce("n_bonds", F.lit(0)).alias("n_bonds"),
    )
    body = lines.join(mols.select("file", "record_index", "n_atoms", "n_bonds"), ["file", "record_index"])
    charge = F.create_map(*[x for k, v in CHARGE_CODES.items() for x in (F.lit(k), F.lit(v))])
    atom_rows = body.where((F.col("ln") >= 4) & (F.col("ln") < 4 + F.col("n_atoms")))
    atoms = atom_rows.select(
        "file",
        "record_index",
        (F.col("ln") - 4).cast("int").alias("atom_idx"),
        F.trim(F.substring("line", 32, 3)).alias("element"),
        fixed_number("line", 1, 10).alias("x"),
        fixed_number("line", 11, 10).alias("y"),
        fixed_number("line", 21, 10).alias("z"),
        F.coalesce(F.try_element_at(charge, F.trim(F.substring("line", 37, 3)).try_cast("int")), F.lit(0)).alias("formal_charge"),
    )
    orders = F.create_map(*[x for k, v in BOND_ORDERS.items() for x in (F.lit(k), F.lit(v))])
    bond_rows = body.where((F.col("ln") >= 4 + F.col("n_atoms")) & (F.col("ln") < 4 + F.col("n_atoms") + F.col("n_bonds")))
    bonds = bond_rows.select(
        "file",
        "record_index",
        (F.trim(F.substring("line", 1, 3)).try_cast("int") - 1).alias("atom_a"),
        (F.trim(F.substring("line", 4, 3)).try_cast("int") - 1).alias("atom_b"),
        F.try_element_at(orders, F.trim(F.substring("line", 7, 3)).try_cast("int")).alias("bond_order"),
    )
    return SdfTables(mols, atoms, bonds)


def read_sdf(spark: SparkSession, path: str, first_n: int | None = None) -> SdfTables:
    return parse_records(read_records(spark, path), first_n)
