"""Molecule tables: graphs, structure keys, fingerprints, descriptors and the deduplicated training set.

The graph arrays, structure keys and fingerprints are written once per run
(``session.stored``) and read back by every job that needs them, so the
graph rounds run once however many jobs use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsift.functions.potency import ACTIVE_PIC50, INACTIVE_PIC50, collapse_label, label_by_potency
from leadsift.operators.dedup import keep_best
from leadsift.operators.graph import fingerprints, molecule_graphs, structure_keys
from leadsift.operators.stats import box_table, mann_whitney
from leadsift.plans.activity import potency_rows
from leadsift.session import output_path, stored
from leadsift.sources.tables import mol_atoms, mol_bonds, molecules

# Atomic weights used for molecular weight, and the weight of one implicit hydrogen.
ATOMIC_WEIGHTS = {"C": 12.011, "N": 14.007, "O": 15.999, "S": 32.06, "F": 18.998, "Cl": 35.45, "Br": 79.904}
HYDROGEN_WEIGHT = 1.008


def graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(
        spark,
        data_dir,
        "molecule_graphs",
        lambda: molecule_graphs(molecules(spark, data_dir), mol_atoms(spark, data_dir), mol_bonds(spark, data_dir)),
    )


def structure_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """mol_key, structure_key for every molecule."""
    return stored(spark, data_dir, "structure_keys", lambda: structure_keys(graphs(spark, data_dir)))


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """mol_key, parsed_ok, bits for every molecule."""
    return stored(spark, data_dir, "fingerprints", lambda: fingerprints(graphs(spark, data_dir)))


def molecule_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """2048-bit circular fingerprints keyed by molecule (the written fingerprint table)."""
    return fingerprint_table(spark, data_dir)


def smiles_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """smiles -> mol_key, structure_key (one molecule per exact smiles text: the smallest key)."""
    m = molecules(spark, data_dir).groupBy("smiles").agg(F.min("mol_key").alias("mol_key"))
    return m.join(structure_key_table(spark, data_dir), "mol_key")


def keyed_by_smiles(rows: DataFrame, spark: SparkSession, data_dir: str, smiles_col: str = "smiles") -> DataFrame:
    """Rows with mol_key and structure_key of the molecule whose smiles equals ``smiles_col``; others dropped."""
    lookup = smiles_lookup(spark, data_dir).withColumnRenamed("smiles", "_lookup_smiles")
    return rows.join(lookup, rows[smiles_col] == lookup["_lookup_smiles"]).drop("_lookup_smiles")


def molecule_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """mw, heavy_atoms, n_acceptors (N+O), n_donors (H on N and O), ro5_pass per molecule."""
    weights = F.create_map(*[x for k, v in ATOMIC_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    g = graphs(spark, data_dir)
    unknown = F.exists("atoms", lambda a: F.try_element_at(weights, a.element).isNull())
    mw = F.aggregate(
        "atoms",
        F.lit(0.0),
        lambda acc, a: acc + F.try_element_at(weights, a.element) + a.h_count * F.lit(HYDROGEN_WEIGHT),
    )
    no = F.filter("atoms", lambda a: a.element.isin("N", "O"))
    d = g.select(
        "mol_key",
        F.when(unknown, F.lit(None).cast("double")).otherwise(mw).alias("mw"),
        F.size("atoms").cast("int").alias("heavy_atoms"),
        F.size(no).cast("int").alias("n_acceptors"),
        F.aggregate(no, F.lit(0), lambda acc, a: acc + a.h_count).cast("int").alias("n_donors"),
    )
    return d.withColumn(
        "ro5_pass", (F.col("mw") < 500) & (F.col("n_donors") < 5) & (F.col("n_acceptors") < 10)
    )


def duplicate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per molecule: the smallest mol_key of its structure and the structure's size."""
    keys = structure_key_table(spark, data_dir)
    groups = keys.groupBy("structure_key").agg(
        F.min("mol_key").alias("representative"), F.count(F.lit(1)).cast("long").alias("group_size")
    )
    return keys.join(groups, "structure_key").select("mol_key", "representative", "group_size")


def keyed_potency(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """potency rows with the structure of their smiles (rows without a molecule dropped), and ``more`` of the activity's columns."""
    return keyed_by_smiles(potency_rows(spark, data_dir, *more), spark, data_dir)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    best = F.struct(F.col("pic50"), -F.col("activity_id"))
    kept = keep_best(keyed_potency(spark, data_dir), ["structure_key"], best)
    return kept.select(
        "structure_key",
        "activity_id",
        "molecule_id",
        "smiles",
        "pic50",
        label_by_potency("pic50").alias("class"),
        "mol_key",
    )


def dedup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated training table (written once per run), with mol_key."""
    return stored(spark, data_dir, "structure_key_dedup", lambda: dedup_rows(spark, data_dir))


def structure_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most potent record per distinct structure, labelled by pIC50."""
    return dedup_table(spark, data_dir).drop("mol_key")


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the structure deduplication (also written as JSON and Parquet)."""
    potency = potency_rows(spark, data_dir)
    keyed = keyed_potency(spark, data_dir)
    dedup = dedup_table(spark, data_dir)
    input_rows = potency.agg(F.count(F.lit(1))).scalar()
    keyed_rows = keyed.agg(F.count(F.lit(1))).scalar()
    per_class = dedup.agg(
        F.count(F.lit(1)).alias("unique_molecules"),
        *[F.count_if(F.col("class") == c).alias(c) for c in ("active", "inactive", "intermediate", "unknown")],
    )
    row = per_class.select(
        input_rows.cast("long").alias("input_rows"),
        (input_rows - keyed_rows).cast("long").alias("invalid_keys"),
        F.col("unique_molecules").cast("long"),
        (keyed_rows - F.col("unique_molecules")).cast("long").alias("duplicates_removed"),
        *[F.col(c).cast("long") for c in ("active", "inactive", "intermediate", "unknown")],
        F.lit(ACTIVE_PIC50).alias("thr_active"),
        F.lit(INACTIVE_PIC50).alias("thr_inactive"),
    )
    out = output_path(spark, data_dir, "dedup_stats")
    row.write.mode("errorifexists").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    written.coalesce(1).write.mode("errorifexists").json(f"{out}/json")
    return written


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per class of the deduplicated training set."""
    d = dedup_table(spark, data_dir)
    total = d.agg(F.count(F.lit(1))).scalar()
    return d.groupBy("class").agg(F.count(F.lit(1)).cast("long").alias("n")).select(
        "class", "n", (F.col("n") / total).alias("share")
    )


def class_box_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_table(dedup_table(spark, data_dir), "pic50", "class")


def label_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """class2: intermediate counted as inactive; also writes the rows per class2."""
    rows = dedup_table(spark, data_dir).select("activity_id", "class", collapse_label("class").alias("class2"))
    rows.groupBy("class2").agg(F.count("*").alias("n")).write.parquet(output_path(spark, data_dir, "collapsed_counts"))
    return rows


def dedup_with_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_table(spark, data_dir).join(molecule_descriptors(spark, data_dir), "mol_key", "left")


def descriptor_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dedup_with_descriptors(spark, data_dir)
    return d.select("activity_id", "class", "pic50", "mw", "n_donors", "n_acceptors")


MW_DESCRIPTORS = ["pic50", "mw", "n_donors", "n_acceptors"]


def mann_whitney_descriptors(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney U of active against inactive for pIC50 and each descriptor."""
    d = dedup_with_descriptors(spark, data_dir)
    long = d.select(
        "class",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("descriptor"), F.col(c).cast("double").alias("v")) for c in MW_DESCRIPTORS])
        ).alias("e"),
    ).select("class", "e.descriptor", "e.v")
    tests = mann_whitney(long, "v", "class", "active", "inactive", ["descriptor"])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(MW_DESCRIPTORS)], "descriptor string, ord int")
    out = names.join(tests, "descriptor", "left")
    verdict = F.when(F.col("p") > alpha, F.lit("Same distribution (fail to reject H0)")).when(
        F.col("p").isNotNull(), F.lit("Different distribution (reject H0)")
    )
    return out.orderBy("ord").select("descriptor", "statistic", "p", F.lit(alpha).alias("alpha"), verdict.alias("interpretation"))


def descriptor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    d = molecule_descriptors(spark, data_dir).where(F.col("mw").isNotNull())
    return d.select(
        "mol_key",
        F.array(
            F.col("mw"), F.col("heavy_atoms").cast("double"), F.col("n_acceptors").cast("double"), F.col("n_donors").cast("double")
        ).alias("vec"),
    )


def first_rows_per_group(df: DataFrame, group: str, order: list, n: int, out: str) -> DataFrame:
    """The first ``n`` rows per group by ``order`` with their 1-based position in ``out``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


# Reference SQL (DuckDB) for the descriptor table.
DESCRIPTORS_SQL = """
WITH a AS (SELECT DISTINCT * FROM mol_atoms),
w AS (
  SELECT a.*, CASE element WHEN 'C' THEN 12.011 WHEN 'N' THEN 14.007 WHEN 'O' THEN 15.999 WHEN 'S' THEN 32.06
                           WHEN 'F' THEN 18.998 WHEN 'Cl' THEN 35.45 WHEN 'Br' THEN 79.904 END::DOUBLE AS aw
  FROM a),
d AS (
  SELECT mol_key,
         CASE WHEN count(*) FILTER (WHERE aw IS NULL) > 0 THEN NULL ELSE sum(aw + h_count * 1.008::DOUBLE) END AS mw,
         count(*)::INT AS heavy_atoms,
         count(*) FILTER (WHERE element IN ('N', 'O'))::INT AS n_acceptors,
         coalesce(sum(h_count) FILTER (WHERE element IN ('N', 'O')), 0)::INT AS n_donors
  FROM w GROUP BY mol_key)
SELECT m.mol_key, coalesce(d.mw, CASE WHEN d.mol_key IS NULL THEN 0.0 END) AS mw,
       coalesce(d.heavy_atoms, 0) AS heavy_atoms, coalesce(d.n_acceptors, 0) AS n_acceptors,
       coalesce(d.n_donors, 0) AS n_donors,
       coalesce(d.mw, CASE WHEN d.mol_key IS NULL THEN 0.0 END) < 500 AND coalesce(d.n_donors, 0) < 5
         AND coalesce(d.n_acceptors, 0) < 10 AS ro5_pass
FROM molecules m LEFT JOIN d ON d.mol_key = m.mol_key
"""
