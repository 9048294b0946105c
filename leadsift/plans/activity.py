"""Activity records: ingest and validation, labels, potency and per-target summaries.

The raw table is scanned with only the columns a job needs, and filters on
columns that pass through unchanged (target, type, unit, source) are applied
before validation so they reach the Parquet scan as pushed filters.
Repeated records (exact copies share their activity_id) are removed by one
aggregation keyed by activity_id after the narrow validation step.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import label_by_value, parse_number, pic50_from_nm, strip_outer
from leadsift.operators.stats import describe, histogram, quantiles_long
from leadsift.session import output_path
from leadsift.sources.tables import activities

TRAINING_TARGET = "TGT-000001"
TRAINING_TYPE = "IC50"
TRAINING_UNITS = "nM"

CLEAN_COLUMNS = [
    "activity_id", "molecule_id", "smiles", "value", "standard_type", "standard_relation",
    "standard_units", "assay_id", "target_id", "measured_at",
]

# Rejection reasons, in the order they are tested.
REASONS = ["missing_molecule_id", "missing_smiles", "bad_value", "non_positive_value"]


def validated(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed ``value``, stripped ``smiles`` and the first broken rule as ``reason``."""
    value = parse_number("standard_value")
    smiles = strip_outer("canonical_smiles")
    reason = (
        F.when(F.col("molecule_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("smiles").isNull() | (F.col("smiles") == ""), F.lit(REASONS[1]))
        .when(F.col("value").isNull(), F.lit(REASONS[2]))
        .when(F.col("value") <= 0, F.lit(REASONS[3]))
    )
    return raw.withColumn("value", value).withColumn("smiles", smiles).withColumn("reason", reason)


def clean_activities(raw: DataFrame, where: Column | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Valid activity rows, one per activity_id, with the clean columns and ``more`` of the raw ones."""
    if where is not None:
        raw = raw.where(where)
    v = validated(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, *(c for c in more if c not in CLEAN_COLUMNS))
    return v.dropDuplicates(["activity_id"])


def quarantined(raw: DataFrame) -> DataFrame:
    """Rejected rows, one per activity_id: activity_id, reason, standard_value, canonical_smiles."""
    v = validated(raw).where(F.col("reason").isNotNull())
    return v.select("activity_id", "reason", "standard_value", "canonical_smiles").dropDuplicates(["activity_id"])


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean activity table (also written, with its quarantine table and counts)."""
    return run_ingest(spark, data_dir, output_path(spark, data_dir, "activity_ingest")).clean


def activity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected activity records with the first rule each breaks; also writes their number per rule."""
    rejected = quarantined(activities(spark, data_dir))
    quarantine_counts(rejected).write.parquet(output_path(spark, data_dir, "quarantine_counts"))
    return rejected


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per rejection reason, every reason listed (0 when none)."""
    spark = quarantine.sparkSession
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return reasons.join(counts, "reason", "left").select("reason", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    counts: dict


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> IngestResult:
    """Read activities, write the clean and quarantine tables and a counts file under ``out_dir``."""
    raw = activities(spark, data_dir)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean_activities(raw).write.mode("errorifexists").parquet(clean_path)
    quarantined(raw).write.mode("errorifexists").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    counts = {
        "read_rows": raw.count(),
        "valid_rows": clean.count(),
        "invalid_rows": quarantine.count(),
    }
    spark.createDataFrame([counts]).coalesce(1).write.mode("errorifexists").json(f"{out_dir}/counts")
    return IngestResult(clean, quarantine, counts)


def training_filter() -> Column:
    return (
        (F.col("target_id") == TRAINING_TARGET)
        & (F.col("standard_type") == TRAINING_TYPE)
        & (F.col("standard_units") == TRAINING_UNITS)
    )


def labelled(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Training activities with class3 and two_class, and ``more`` of the activity's columns."""
    clean = clean_activities(activities(spark, data_dir), training_filter(), more)
    return clean.select(
        "activity_id",
        "molecule_id",
        "smiles",
        "value",
        label_by_value("value").alias("class3"),
        *more,
    ).withColumn("two_class", F.col("class3").isin("active", "inactive"))


def activity_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training activities labelled by concentration; writes the three- and two-class tables."""
    out = output_path(spark, data_dir, "activity_labelling")
    labelled(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/three_class")
    three = spark.read.parquet(f"{out}/three_class")
    three.where("two_class").write.mode("errorifexists").parquet(f"{out}/two_class")
    return three


def potency_rows(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Labelled training activities with pic50 = -log10(value * 1e-9), and ``more`` of the activity's columns."""
    return labelled(spark, data_dir, *more).where(F.col("value") > 0).select(
        "activity_id", "molecule_id", "smiles", "value", "class3", pic50_from_nm("value").alias("pic50"), *more
    )


def potency_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-target records whose value is missing, not a number or <= 0: one row with their count."""
    v = validated(activities(spark, data_dir).where(training_filter()))
    bad = v.where(F.col("value").isNull() | (F.col("value") <= 0))
    return bad.agg(F.count_distinct("activity_id").cast("long").alias("dropped_rows"))


def potency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """pIC50 of the labelled training activities; also writes the number of dropped records."""
    potency_dropped(spark, data_dir).write.parquet(output_path(spark, data_dir, "potency_dropped"))
    return potency_rows(spark, data_dir)


def potency_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(potency_rows(spark, data_dir), "pic50")


def potency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(potency_rows(spark, data_dir), "pic50", 30)


def bulk_activity_filter(spark: SparkSession, data_dir: str, target: str = TRAINING_TARGET) -> DataFrame:
    """Bulk-delivered rows of one target with a fixed column list (only the columns that exist)."""
    keep = [
        "activity_id", "molecule_id", "canonical_smiles", "standard_type", "standard_value",
        "standard_units", "assay_id",
    ]
    raw = activities(spark, data_dir)
    present = [c for c in keep if c in raw.columns]
    return raw.where((F.col("source") == "bulk_tsv") & (F.col("target_id") == target)).select(*present)


def nm_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_activities(activities(spark, data_dir), F.col("standard_units") == "nM")
    return clean.withColumn("pic50", pic50_from_nm("value"))


def target_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (target_id, standard_type) of valid nM records: counts, distinct compounds and assays, median pIC50, date range."""
    nm = nm_activities(spark, data_dir)
    keys = ["target_id", "standard_type"]
    agg = nm.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.count_distinct("molecule_id").cast("long").alias("n_molecules"),
        F.count_distinct("assay_id").cast("long").alias("n_assays"),
        F.min("measured_at").alias("first_measured"),
        F.max("measured_at").alias("last_measured"),
    )
    med = quantiles_long(nm, "pic50", [0.5], keys).select(*keys, F.col("q").alias("median_pic50"))
    return agg.join(med, keys, "left").select(
        *keys, "n_records", "n_molecules", "n_assays", "median_pic50", "first_measured", "last_measured"
    )


def approx_potency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate pIC50 deciles per target (rank error well inside 1 % of the target's rows)."""
    nm = nm_activities(spark, data_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = nm.groupBy("target_id").agg(
        F.percentile_approx("pic50", probs, accuracy).alias("qs")
    )
    pairs = F.transform(F.col("qs"), lambda v, i: F.struct(F.element_at(F.array(*[F.lit(p) for p in probs]), i + 1).alias("q"), v.alias("value")))
    return agg.select("target_id", F.explode(pairs).alias("e")).select("target_id", "e.q", "e.value")


def approx_distinct_compounds(
    spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Per target: exact record count and distinct compounds and assays.

    Large targets use HyperLogLog++ sketches (relative standard deviation
    ``rsd``), merged map-side, so the hot target never gathers its ids in one
    task. For targets with fewer than ``exact_below`` records a sketch's
    absolute error would be a large share of the count, so their distinct
    counts are exact: those rows are few by definition.
    """
    clean = clean_activities(activities(spark, data_dir)).select("target_id", "molecule_id", "assay_id")
    sketch = clean.groupBy("target_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.approx_count_distinct("molecule_id", rsd).cast("long").alias("approx_molecules"),
        F.approx_count_distinct("assay_id", rsd).cast("long").alias("approx_assays"),
    )
    small = sketch.where(F.col("n_records") < exact_below).select("target_id")
    exact = (
        clean.join(small, "target_id", "left_semi")
        .groupBy("target_id")
        .agg(
            F.count_distinct("molecule_id").cast("long").alias("exact_molecules"),
            F.count_distinct("assay_id").cast("long").alias("exact_assays"),
        )
    )
    out = sketch.join(exact, "target_id", "left")
    return out.select(
        "target_id",
        "n_records",
        F.coalesce("exact_molecules", "approx_molecules").alias("n_molecules"),
        F.coalesce("exact_assays", "approx_assays").alias("n_assays"),
    )


def write_json_row(df: DataFrame, path: str) -> None:
    """Write a one-row summary as a single JSON file folder."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def counts_json(counts: dict) -> str:
    return json.dumps(counts, sort_keys=True)


# Reference SQL (DuckDB) for the activity jobs, used by the tests to check the Spark plans.
_VALIDATED_ACTIVITIES = r"""
WITH raw AS (SELECT DISTINCT * FROM activities),
stripped AS (
  SELECT *,
         regexp_replace(standard_value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS sv,
         regexp_replace(canonical_smiles, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS smiles
  FROM raw),
validated AS (
  SELECT *,
         CASE WHEN regexp_full_match(sv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(sv AS DOUBLE) END AS value
  FROM stripped),
reasoned AS (
  SELECT *,
         CASE WHEN molecule_id IS NULL THEN 'missing_molecule_id'
              WHEN smiles IS NULL OR smiles = '' THEN 'missing_smiles'
              WHEN value IS NULL THEN 'bad_value'
              WHEN value <= 0 THEN 'non_positive_value' END AS reason
  FROM validated)
"""

CLEAN_ACTIVITIES_SQL = _VALIDATED_ACTIVITIES + """
SELECT activity_id, molecule_id, smiles, value, standard_type, standard_relation, standard_units,
       assay_id, target_id, measured_at
FROM reasoned WHERE reason IS NULL
"""

QUARANTINED_ACTIVITIES_SQL = _VALIDATED_ACTIVITIES + """
SELECT activity_id, reason, standard_value, canonical_smiles FROM reasoned WHERE reason IS NOT NULL
"""

_LABELLED = """
, labelled AS (
  SELECT activity_id, molecule_id, smiles, value,
         CASE WHEN value >= 10000 THEN 'inactive' WHEN value <= 1000 THEN 'active' ELSE 'intermediate' END AS class3
  FROM reasoned
  WHERE reason IS NULL AND target_id = 'TGT-000001' AND standard_type = 'IC50' AND standard_units = 'nM')
"""

LABELLED_ACTIVITIES_SQL = _VALIDATED_ACTIVITIES + _LABELLED + """
SELECT *, class3 IN ('active', 'inactive') AS two_class FROM labelled
"""

POTENCY_SQL = _VALIDATED_ACTIVITIES + _LABELLED + """
SELECT activity_id, molecule_id, smiles, value, class3, -log10(value * 1e-9) AS pic50 FROM labelled WHERE value > 0
"""

POTENCY_DESCRIBE_SQL = _VALIDATED_ACTIVITIES + _LABELLED + """
, p AS (SELECT -log10(value * 1e-9) AS v FROM labelled WHERE value > 0)
SELECT count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM p
"""

POTENCY_HISTOGRAM_SQL = _VALIDATED_ACTIVITIES + _LABELLED + """
, p AS (SELECT -log10(value * 1e-9) AS v FROM labelled WHERE value > 0),
s AS (SELECT min(v) AS mn, max(v) AS mx FROM p),
b AS (SELECT CASE WHEN s.mx = s.mn THEN 1
                  ELSE least(floor((p.v - s.mn) / ((s.mx - s.mn) / 30.0)) + 1, 30) END::INT AS bin
      FROM p, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT range::INT AS bin FROM range(1, 31))
SELECT g.bin,
       CASE WHEN s.mx = s.mn THEN CASE WHEN g.bin = 1 THEN s.mn END
            ELSE s.mn + (g.bin - 1) * ((s.mx - s.mn) / 30.0) END AS lower,
       CASE WHEN s.mx = s.mn THEN CASE WHEN g.bin = 1 THEN s.mn END
            WHEN g.bin = 30 THEN s.mx ELSE s.mn + g.bin * ((s.mx - s.mn) / 30.0) END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""

BULK_TARGET_ROWS_SQL = """
SELECT activity_id, molecule_id, canonical_smiles, standard_type, standard_value, standard_units, assay_id
FROM activities WHERE source = 'bulk_tsv' AND target_id = 'TGT-000001'
"""

TARGET_SUMMARY_SQL = _VALIDATED_ACTIVITIES + """
SELECT target_id, standard_type, count(*)::BIGINT AS n_records,
       count(DISTINCT molecule_id)::BIGINT AS n_molecules, count(DISTINCT assay_id)::BIGINT AS n_assays,
       quantile_cont(-log10(value * 1e-9), 0.5) AS median_pic50,
       min(measured_at) AS first_measured, max(measured_at) AS last_measured
FROM reasoned WHERE reason IS NULL AND standard_units = 'nM'
GROUP BY target_id, standard_type
"""
