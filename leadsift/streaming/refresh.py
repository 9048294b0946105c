"""Incremental activity refresh, running best table and incremental library screen.

Each job reads a folder of arriving Parquet files as a stream with a fixed
schema and runs with ``trigger(availableNow=True)``: every run processes
the files that arrived since the last run and stops. The checkpoint folder
records which files were taken, so a stopped or failed run resumes without
loss or repetition.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import label_by_potency, label_by_value, pic50_from_nm, threshold_class
from leadsift.operators.dedup import keep_best
from leadsift.operators.saved import ScreenModel
from leadsift.plans.activity import CLEAN_COLUMNS, training_filter, validated
from leadsift.plans.library import read_library
from leadsift.session import written
from leadsift.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB files, so memory does not grow with all ids ever seen."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def refresh_activities(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> dict:
    """Append newly arrived valid activity rows to ``out_dir/clean`` and rejected ones to ``out_dir/quarantine``.

    Both outputs are file sinks (exactly-once through their commit logs).
    An activity_id is emitted once ever: streaming deduplication keeps the
    ids already seen in a state store on disk, partitioned by id, so a copy
    that arrives in a later file is dropped. Returns the row counts of both tables.
    """
    raw = _stream(spark, source_dir, "activities", files_per_batch)
    v = validated(raw)
    clean = v.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).dropDuplicates(["activity_id"])
    bad = v.where(F.col("reason").isNotNull()).select("activity_id", "reason", "standard_value", "canonical_smiles").dropDuplicates(
        ["activity_id"]
    )
    with state_on_disk(spark):
        queries = [
            clean.writeStream.format("parquet").option("path", f"{out_dir}/clean")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/clean").outputMode("append")
            .trigger(availableNow=True).start(),
            bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").outputMode("append")
            .trigger(availableNow=True).start(),
        ]
    for q in queries:
        q.awaitTermination()
    return {
        "clean_rows": spark.read.parquet(f"{out_dir}/clean").count(),
        "quarantine_rows": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }


# ---------------------------------------------------------------- running best table

def _fs_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    path, fs = _fs_path(spark, f"{table_dir}/_committed")
    if not fs.exists(path):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(path) if st.getPath().getName().isdigit())


def _commit(spark: SparkSession, table_dir: str, version: int, folders: dict[int, str]) -> None:
    """Publish a version: creating its marker, which names the folder of each bucket, is the one step readers observe."""
    path, fs = _fs_path(spark, f"{table_dir}/_committed/{version}")
    out = fs.create(path, False)
    out.write(bytearray(json.dumps(folders).encode("utf-8")))
    out.close()


def current_buckets(spark: SparkSession, table_dir: str) -> dict[int, str] | None:
    """The folder of each bucket in the latest committed version, or None before the first commit."""
    versions = _committed_versions(spark, table_dir)
    if not versions:
        return None
    marker = spark.read.text(f"{table_dir}/_committed/{versions[-1]}", wholetext=True).first()[0]
    return {int(bucket): folder for bucket, folder in json.loads(marker).items()}


def _read_buckets(spark: SparkSession, table_dir: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{table_dir}/{folder}" for folder in folders]
    return spark.read.schema(BEST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], BEST_SCHEMA)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of the table, or None before the first commit."""
    buckets = current_buckets(spark, table_dir)
    return None if buckets is None else _read_buckets(spark, table_dir, buckets.values())


BEST_COLUMNS = ["structure_key", "activity_id", "molecule_id", "smiles", "pic50", "class"]
BEST_SCHEMA = "structure_key string, activity_id bigint, molecule_id string, smiles string, pic50 double, class string"
#: Parts of the table by structure; a batch rewrites only those that it brings rows for.
BUCKETS = 256


def best_of(rows: DataFrame) -> DataFrame:
    """Per structure the row with the largest pic50, ties to the smallest activity_id."""
    best = F.struct(F.col("pic50"), -F.col("activity_id"))
    return keep_best(rows.select(*BEST_COLUMNS), ["structure_key"], best)


def batch_potency(batch: DataFrame, lookup: DataFrame) -> DataFrame:
    """Training-target potency rows of one batch, keyed by structure (rows without a molecule dropped)."""
    v = validated(batch.where(training_filter())).where(F.col("reason").isNull())
    v = v.dropDuplicates(["activity_id"]).where(F.col("value") > 0)
    p = v.select("activity_id", "molecule_id", "smiles", label_by_value("value").alias("class3"), pic50_from_nm("value").alias("pic50"))
    keyed = p.join(lookup, p["smiles"] == lookup["_lookup_smiles"])
    return keyed.select(
        "structure_key", "activity_id", "molecule_id", "smiles", "pic50", label_by_potency("pic50").alias("class")
    )


def running_best(
    spark: SparkSession, source_dir: str, lookup: DataFrame, table_dir: str, files_per_batch: int | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Keep ``table_dir`` equal to the per-structure best of all activity rows received so far.

    ``lookup`` maps ``_lookup_smiles`` to ``structure_key``. The table is kept in buckets by structure;
    ``buckets`` must stay the same for a table. Each micro-batch merges its best rows with those buckets
    that it touches, writes them to a new folder and commits version <batch id>, which names the new
    folders and the old ones of all other buckets. A re-run of a committed batch id is skipped, and a
    re-run of an uncommitted one writes another fresh folder (the unpublished one is never read), so
    the table never holds a batch twice and readers see one whole version.
    """
    lookup = lookup.cache()
    bucket = F.pmod(F.xxhash64("structure_key"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_versions(spark, table_dir):
            return
        held = current_buckets(spark, table_dir) or {}
        new = written(best_of(batch_potency(batch, lookup)), "batch-best")
        # At most one row per bucket.
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        old = _read_buckets(spark, table_dir, [held[b] for b in touched if b in held])
        folder = f"v{batch_id}-{uuid.uuid4().hex[:12]}"
        merged = best_of(old.select(*BEST_COLUMNS).unionByName(new)).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{table_dir}/{folder}")
        _commit(spark, table_dir, batch_id, held | {b: f"{folder}/bucket={b}" for b in touched})

    q = (
        _stream(spark, source_dir, "activities", files_per_batch).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{table_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_current(spark, table_dir)


# ---------------------------------------------------------------- incremental library screen

def screen_new_lines(
    spark: SparkSession, source_dir: str, fingerprints: DataFrame, model: ScreenModel, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score library lines of newly arrived files with ``model`` and append the predictions.

    ``fingerprints`` maps ``_lookup_smiles`` to ``bits`` (static). The sink is a
    file sink, so each processed file's rows are written exactly once; lines
    that are delivered again are left out by their line_id.
    """
    lines = _stream(spark, source_dir, "library_lines", files_per_batch).dropDuplicates(["line_id"])
    lib = read_library(lines)
    j = lib.join(fingerprints, lib["smiles"] == fingerprints["_lookup_smiles"], "left")
    j = j.withColumn("parsed_ok", F.col("_lookup_smiles").isNotNull()).withColumn(
        "bits", F.coalesce("bits", F.array().cast("array<int>"))
    )
    out = model.scored(j).select("file_name", "line_no", "id", "smiles", "parsed_ok", "prob_active").withColumn("pred_class", threshold_class("prob_active"))
    with state_on_disk(spark):
        q = (
            out.writeStream.format("parquet").option("path", f"{out_dir}/predictions")
            .option("checkpointLocation", f"{out_dir}/_checkpoint").outputMode("append").trigger(availableNow=True).start()
        )
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/predictions")
