"""Spark session helpers and the shared output folder of a run."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_run_roots: dict[str, str] = {}
_run_names: dict[str, str] = {}
_written: dict[tuple[str, str], str] = {}
_calls = 0


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "leadsift") -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key not in _run_roots:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="leadsift-")
            sc.setCheckpointDir(os.path.join(root, "checkpoints"))
            _run_roots[key] = root
        return _run_roots[key]


def run_folder(spark: SparkSession) -> str:
    """A folder unique to this application run below the shared root."""
    key = spark.sparkContext.applicationId
    with _lock:
        name = _run_names.get(key)
        if name is None:
            name = f"run-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"
            _run_names[key] = name
    return f"{shared_root(spark)}/leadsift/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the checkpoint folder when unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def written(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet below the run folder and read it back.

    Used between rounds of iterative jobs: the plan runs once (a
    ``checkpoint()`` runs it twice unless cached), the result lives on
    shared storage, and the next round starts from a short lineage.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def data_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of inputs apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder of this run for output ``name`` derived from ``data_dir``.

    Every call gets its own folder (a job run twice in one session writes
    twice), so nothing is ever overwritten or removed.
    """
    global _calls
    with _lock:
        _calls += 1
        n = _calls
    return f"{run_folder(spark)}/{data_tag(data_dir)}/{name}-{n:05d}"


def stored(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per run as a Parquet table and read it back.

    Reading the written table cuts the lineage, so later jobs that use the
    same intermediate (structure keys, fingerprints, ...) neither recompute
    it nor depend on executors that held it.
    """
    key = (spark.sparkContext.applicationId + "|" + os.path.abspath(data_dir), name)
    with _lock:
        path = _written.get(key)
    if path is None:
        path = output_path(spark, data_dir, name)
        build().write.mode("errorifexists").parquet(path)
        with _lock:
            _written[key] = path
    return spark.read.parquet(path)


def remembered(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Path of a table or model already written in this run, if any."""
    key = (spark.sparkContext.applicationId + "|" + os.path.abspath(data_dir), name)
    with _lock:
        return _written.get(key)


def remember(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    key = (spark.sparkContext.applicationId + "|" + os.path.abspath(data_dir), name)
    with _lock:
        _written[key] = path
