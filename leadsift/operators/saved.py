"""Saved screening models: one folder with the fitted model, the fingerprint bits that it reads and a manifest.

A later session, or another machine, scores with the folder alone.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import threshold_class
from leadsift.operators.forest import Forest
from leadsift.operators.graph import FINGERPRINT_BITS
from leadsift.operators.learn import kept_features
from leadsift.session import written

#: Columns that a model of each kind adds to the rows it scores.
OUTPUTS = {"classifier": ("prob_active", "confidence"), "regressor": ("pred_pic50",)}
MANIFEST_VERSION = 2


@dataclass
class Manifest:
    """What a saved model is and what it reads.

    ``bits`` lists the fingerprint bits that it sees, in the order of its features. ``constant`` is its
    one answer where the training rows left nothing to learn, so that there is no fitted model.
    """

    kind: str
    bits: list[int] = field(default_factory=lambda: list(range(FINGERPRINT_BITS)))
    constant: float | None = None
    settings: dict = field(default_factory=dict)
    version: int = MANIFEST_VERSION


@dataclass
class ScreenModel:
    """A model loaded from, or just saved to, ``path``."""

    path: str
    manifest: Manifest
    model: Forest | None

    @property
    def outputs(self) -> tuple[str, ...]:
        return OUTPUTS[self.manifest.kind]

    def scored(self, rows: DataFrame, bits: str = "bits") -> DataFrame:
        """``rows`` with this model's predictions for their fingerprint bits."""
        if self.model is None:
            p = F.lit(self.manifest.constant)
            return rows.withColumns({"prob_active": p, "confidence": F.greatest(p, 1 - p)})
        answer = self.model.answers(kept_features(bits, self.manifest.bits))[0]
        if self.manifest.kind == "regressor":
            return rows.withColumn("pred_pic50", answer)
        return rows.withColumn("prob_active", answer).withColumn("confidence", F.greatest("prob_active", 1 - F.col("prob_active")))


_loaded: dict[str, ScreenModel] = {}


def save_model(spark: SparkSession, path: str, manifest: Manifest, model: Forest | None = None) -> ScreenModel:
    """Write the model to a new folder; the manifest comes last, so a folder that has one is whole."""
    if model is not None:
        model.nodes.write.parquet(f"{path}/model")
    spark.createDataFrame([(json.dumps(asdict(manifest)),)], "value string").coalesce(1).write.text(f"{path}/manifest")
    _loaded[path] = ScreenModel(path, manifest, model)
    return _loaded[path]


def load_model(spark: SparkSession, path: str) -> ScreenModel:
    """The model saved at ``path``, in this session or an earlier one; read once per process.

    Raises FileNotFoundError when there is none, or only part of one.
    """
    if path not in _loaded:
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/manifest/_SUCCESS")
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            raise FileNotFoundError(f"no saved model at {path}")
        manifest = Manifest(**json.loads(spark.read.text(f"{path}/manifest").first()[0]))
        if manifest.version != MANIFEST_VERSION:
            raise ValueError(f"the model at {path} has manifest version {manifest.version}; this library reads {MANIFEST_VERSION}")
        model = None if manifest.constant is not None else Forest(spark.read.parquet(f"{path}/model"), len(manifest.bits))
        _loaded[path] = ScreenModel(path, manifest, model)
    return _loaded[path]


def score_compounds(compounds: DataFrame, molecules: DataFrame, *models: ScreenModel) -> DataFrame:
    """``compounds`` with parsed_ok and the predictions of each model for their smiles.

    ``molecules`` has smiles (unique) and bits; parsed_ok tells whether it has exactly this smiles.
    Compounds that it lacks get the prediction for no bits. Each molecule that occurs is scored once,
    however many rows name it. A classifier adds prob_active, confidence and pred_class, a regressor
    pred_pic50.
    """
    used = molecules.join(compounds.select("smiles"), "smiles", "left_semi").select("smiles", "bits")
    none = compounds.sparkSession.range(1).select(F.lit(None).cast("string").alias("smiles"), F.array().cast("array<int>").alias("bits"))
    scores = used.union(none)
    for model in models:
        scores = model.scored(scores)
    values = [v for model in models for v in model.outputs]
    scores = written(scores.select("smiles", *values), "scored-molecules")
    otherwise = scores.filter("smiles is null").first()
    # Rows without a structure stay out of the join, where they would all meet in one task.
    named = compounds.filter("smiles is not null").join(scores.filter("smiles is not null").withColumn("parsed_ok", F.lit(True)), "smiles", "left")
    found = named.unionByName(compounds.filter("smiles is null"), allowMissingColumns=True)
    found = found.withColumns({v: F.coalesce(v, F.lit(otherwise[v])) for v in values} | {"parsed_ok": F.coalesce("parsed_ok", F.lit(False))})
    return found.withColumn("pred_class", threshold_class("prob_active")) if "prob_active" in values else found
