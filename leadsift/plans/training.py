"""Training-set splits, oversampling, model training, scoring and evaluation.

Splits are hash-based and exact (see ``operators.split``). Models are
forests or Spark ML estimators fitted on fingerprints; fitted models are saved in the
run folder and loaded by every job that scores with them, so a library
screen uses exactly the classifier that the training job reported on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.functions.potency import ic50_nm_from_pic50, threshold_class
from leadsift.operators.forest import Growth, grow_forest
from leadsift.operators.graph import FINGERPRINT_BITS
from leadsift.operators.learn import StumpEnsemble, boost_stumps, kept_features, positive_probability, with_sparse_features
from leadsift.operators.metrics import binary_summary, confusion_counts, count_metrics, ranking_metrics, regression_summary
from leadsift.operators.rank import prefix_sums
from leadsift.operators.saved import Manifest, ScreenModel, load_model, save_model, score_compounds
from leadsift.operators.similarity import knn_bits
from leadsift.operators.split import balanced_weights, exact_share_split, seeded_hash
from leadsift.plans.library import library_read
from leadsift.plans.molecules import dedup_table, fingerprint_table, label_collapse, molecule_descriptors, smiles_lookup
from leadsift.session import output_path, remember, remembered, stored, written

HOLDOUT_SEED = 1337
SPLIT_SEED = 42
MODEL_SEED = 42
TEST_SHARE = 0.2
CLASSIFIER_TREES = 500
REGRESSOR_TREES = 400
RANDOMISED_TREES = 120
BOOSTING_ROUNDS = 100
SELECTED_BITS_TREES = 120
FOREST_DEPTH = 12
# Oversampled rows have features between 0 and 1: a tree's cuts tell so many steps apart.
FOREST_STEPS = 7
GRID_TREES = (100, 300, 500)
GRID_DEPTHS = (5, 10, 20)
SMOTE_NEIGHBOURS = 5
#: Dense rows of features made at a time, and parts of them for each task that can run at the same time.
DENSE_AT_ONCE = 1024
DENSE_PARTS_PER_TASK = 4
KNN_NEIGHBOURS = 7


# ---------------------------------------------------------------- splits

def holdout_table(spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Active/inactive rows of the deduplicated set with is_test (exactly ceil(20 %) per class); written once per run."""

    def build() -> DataFrame:
        d = dedup_table(spark, data_dir).where(F.col("class").isin("active", "inactive"))
        return exact_share_split(d, "activity_id", seed, TEST_SHARE, ["class"])

    return stored(spark, data_dir, "holdout_split", build)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified train/test split; also writes the train and test tables."""
    h = holdout_table(spark, data_dir)
    out = output_path(spark, data_dir, "holdout_split_tables")
    h.where(~F.col("is_test")).write.mode("errorifexists").parquet(f"{out}/train")
    h.where(F.col("is_test")).write.mode("errorifexists").parquet(f"{out}/test")
    return h.select("activity_id", "class", "is_test")


def random_table(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    def build() -> DataFrame:
        d = dedup_table(spark, data_dir).where(F.col("pic50").isNotNull())
        return exact_share_split(d, "activity_id", seed, TEST_SHARE)

    return stored(spark, data_dir, "random_split", build)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_table(spark, data_dir).select("activity_id", "is_test")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_table(spark, data_dir).where(~F.col("is_test"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_weights(train_rows(spark, data_dir), "class")


# ---------------------------------------------------------------- features

def with_bits(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (with mol_key) and the fingerprint bits of their molecule."""
    return df.join(fingerprint_table(spark, data_dir).select("mol_key", "bits"), "mol_key", "left").withColumn(
        "bits", F.coalesce("bits", F.array().cast("array<int>"))
    )


def labelled_features(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    b = with_bits(df, spark, data_dir)
    return with_sparse_features(b.withColumn("label", (F.col("class") == "active").cast("double")))


def variance_threshold_select(spark: SparkSession, data_dir: str, threshold: float = 0.16) -> DataFrame:
    """Bits whose on-share variance p(1-p) over the train rows exceeds ``threshold``; kept list written."""
    train = with_bits(train_rows(spark, data_dir), spark, data_dir)
    n = train.agg(F.count(F.lit(1))).scalar()
    per_bit = train.select(F.explode("bits").alias("bit")).groupBy("bit").agg(F.count(F.lit(1)).alias("k"))
    p = F.col("k") / n
    kept = per_bit.select("bit", p.alias("p"), (p * (1 - p)).alias("variance")).where(F.col("variance") > threshold)
    # At most 2048 rows (one per bit): the positions come from a bounded table.
    pos = prefix_sums(kept, [F.col("bit").asc()], {"_one": F.lit(1)})
    out = pos.select(F.col("bit").cast("int"), "p", "variance", F.col("_one_before").cast("int").alias("new_index"))
    path = output_path(spark, data_dir, "variance_threshold_bits")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- oversampling

def smote_segments(train: DataFrame, seed: int = MODEL_SEED, k: int = SMOTE_NEIGHBOURS) -> DataFrame:
    """Train rows plus synthetic minority rows until both classes are equal, each as a point between two bit sets.

    ``train`` has activity_id, class, bits. A synthetic row takes a seed row s
    of the minority class (seeds taken in turn by seeded hash order), one of
    its k nearest other minority rows t (by seeded hash) and u in [0, 1] from
    a seeded hash; its features are s + u * (t - s), with s in bits and t in t_bits.
    """
    counts = {r["class"]: r["n"] for r in train.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(
        F.col("activity_id").cast("string").alias("row_id"), "class", F.lit(False).alias("synthetic"),
        "bits", F.col("bits").alias("t_bits"), F.lit(0.0).alias("u"),
    )
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], c))
    m, gap = counts[minority], counts[majority] - counts[minority]
    if gap == 0:
        return base
    mrows = train.where(F.col("class") == minority).select("activity_id", "bits")
    nn = knn_bits(mrows, "activity_id", mrows, "activity_id", k, exclude_self=True)
    nn_count = nn.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_nn"))
    pos = prefix_sums(mrows.withColumn("_h", seeded_hash("activity_id", seed)), [F.col("_h").asc(), F.col("activity_id").asc()], {"_one": F.lit(1)})
    pos = pos.select("activity_id", "bits", F.col("_one_before").alias("p"))
    # Synthetic row j uses seed position j mod m: seed p makes the j = p, p + m, ... below gap.
    n_of = F.when(F.col("p") < gap, F.floor((F.lit(gap) - 1 - F.col("p")) / m) + 1).otherwise(F.lit(0)).cast("int")
    syn = pos.select("activity_id", "bits", "p", F.explode(F.sequence(F.lit(0), n_of - 1)).alias("t")).where(n_of > 0)
    syn = syn.withColumn("j", F.col("p") + F.col("t") * m).join(nn_count, "activity_id", "left")
    pick = (F.pmod(F.xxhash64("j", F.lit(seed), F.lit(1)), F.greatest(F.col("n_nn"), F.lit(1))) + 1).cast("int")
    syn = syn.withColumn("rank", pick).withColumn(
        "u", F.pmod(F.xxhash64("j", F.lit(seed), F.lit(2)), F.lit(1_000_000)) / F.lit(999_999.0)
    )
    nbr = nn.select("activity_id", "rank", "neighbour").join(
        mrows.select(F.col("activity_id").alias("neighbour"), F.col("bits").alias("t_bits")), "neighbour"
    )
    syn = syn.join(nbr, ["activity_id", "rank"], "left")
    synth = syn.select(
        F.concat(F.lit("syn_"), F.col("j").cast("string")).alias("row_id"),
        F.lit(minority).alias("class"),
        F.lit(True).alias("synthetic"),
        "bits", F.coalesce("t_bits", "bits").alias("t_bits"), "u",
    )
    return base.unionByName(synth)


def smote_rows(train: DataFrame, seed: int = MODEL_SEED, k: int = SMOTE_NEIGHBOURS) -> DataFrame:
    """The rows of ``smote_segments`` with their features, one number per fingerprint bit."""

    def dense(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, DENSE_AT_ONCE):
                some = part.slice(at, DENSE_AT_ONCE)
                ends = []
                for name in ("bits", "t_bits"):
                    held = some[name]
                    row, bit = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy()), held.flatten().to_numpy()
                    own = np.zeros((len(held), FINGERPRINT_BITS))
                    own[row, bit] = 1.0
                    ends.append(own)
                features = ends[0] + some["u"].to_numpy()[:, None] * (ends[1] - ends[0])
                offsets = np.arange(some.num_rows + 1, dtype=np.int32) * FINGERPRINT_BITS
                yield pa.record_batch({name: some[name] for name in ("row_id", "class", "synthetic")} | {"features": pa.ListArray.from_arrays(offsets, features.ravel())})

    rows = smote_segments(train, seed, k)
    # Synthetic rows come from the few rows of one class; a dense row is far larger than what it is made of.
    spread = rows.repartition(DENSE_PARTS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(dense, "row_id string, class string, synthetic boolean, features array<double>")


def segment_members() -> Column:
    """The features of a row of ``smote_segments`` that are not 0, as a forest reads them: bit * FOREST_STEPS + step."""

    def at(bits: Column, value: Column) -> Column:
        step = F.ceil(value * FOREST_STEPS).cast("int") - 1
        return F.when(step >= 0, F.transform(bits, lambda b: b * FOREST_STEPS + step)).otherwise(F.array().cast("array<int>"))

    u = F.col("u")
    return F.concat(at(F.array_intersect("bits", "t_bits"), F.lit(1.0)), at(F.array_except("bits", "t_bits"), 1 - u), at(F.array_except("t_bits", "bits"), u))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    return smote_rows(with_bits(train_rows(spark, data_dir), spark, data_dir))


# ---------------------------------------------------------------- models

def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"models/{name}")


def split_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    h = labelled_features(holdout_table(spark, data_dir), spark, data_dir)
    return h.where(~F.col("is_test")), h.where(F.col("is_test"))


def forest_rows(rows: DataFrame, key: str, label: Column, members: Column, name: str) -> DataFrame:
    """Training rows of a forest written once, dealt evenly: every task reads its share of them."""
    rows = rows.select(F.xxhash64(key).alias("id"), label.cast("double").alias("label"), members.alias("members"))
    return written(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), name)


def class_growth(trees: int, depth: int, width: int = FINGERPRINT_BITS, **more) -> Growth:
    """Growth of trees that tell two classes apart: each node tries the square root of the features."""
    return Growth(trees, depth, math.ceil(math.sqrt(width)), width, seed=MODEL_SEED, **more)


def fitted_classifier(rows: DataFrame, path: str, trees: int, kept: Sequence[int] = range(FINGERPRINT_BITS), depth: int | None = None, **growth) -> ScreenModel:
    """A forest on ``rows`` (label 0 or 1, members for the bits ``kept``), saved at ``path``.

    Rows of a single class, or without bits, leave nothing to learn: the saved model then always answers
    with the share of active rows.
    """
    spark = rows.sparkSession
    depth = depth or FOREST_DEPTH
    settings = {"trees": trees, "depth": depth, "seed": MODEL_SEED}
    least, most, share = rows.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if least == most or not len(kept):
        return save_model(spark, path, Manifest("classifier", list(kept), constant=share or 0.0, settings=settings))
    return save_model(spark, path, Manifest("classifier", list(kept), settings=settings), grow_forest(rows, class_growth(trees, depth, len(kept), **growth)))


def saved_once(spark: SparkSession, data_dir: str, name: str, train: Callable[[str], ScreenModel]) -> ScreenModel:
    """The model that ``train`` saved at the path it was given, trained on first use in a run."""
    path = remembered(spark, data_dir, f"{name}_model")
    if path is None:
        path = train(_model_path(spark, data_dir, name)).path
        remember(spark, data_dir, f"{name}_model", path)
    return load_model(spark, path)


def classifier(spark: SparkSession, data_dir: str) -> ScreenModel:
    """The saved forest classifier, trained on the train split with oversampling on first use."""

    def train(path: str) -> ScreenModel:
        rows = smote_segments(with_bits(train_rows(spark, data_dir), spark, data_dir))
        return fitted_classifier(forest_rows(rows, "row_id", F.col("class") == "active", segment_members(), "oversampled-train"), path, CLASSIFIER_TREES, steps=FOREST_STEPS)

    return saved_once(spark, data_dir, "classifier", train)


def judged(predictions: DataFrame) -> DataFrame:
    """activity_id, label, prob_active and pred (1 from 0.5 on) of scored rows with a label."""
    return predictions.select("activity_id", F.col("label").cast("int").alias("label"), "prob_active", (F.col("prob_active") >= 0.5).cast("int").alias("pred"))


def classifier_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved classifier for the test rows, written once per run."""

    def build() -> DataFrame:
        test = with_bits(holdout_table(spark, data_dir).where("is_test"), spark, data_dir)
        return judged(classifier(spark, data_dir).scored(test.withColumn("label", F.col("class") == "active")))

    return stored(spark, data_dir, "classifier_test_predictions", build)


def classification_summary(preds: DataFrame, n_train) -> DataFrame:
    """n_train, n_test, pos_rate, auc, average_precision, balanced_accuracy, f1 from saved test predictions."""
    cm = confusion_counts(preds, "label", "pred")
    rk = ranking_metrics(preds, "label", "prob_active")
    tp, fp, fn, tn = [F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn")]
    n = tp + fp + fn + tn
    rec_pos = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    rec_neg = F.coalesce(F.try_divide(tn, tn + fp), F.lit(0.0))
    f1 = count_metrics()[3]
    return cm.join(rk, "_g").select(
        F.lit(n_train).cast("long").alias("n_train"),
        n.cast("long").alias("n_test"),
        F.coalesce(F.try_divide(tp + fn, n), F.lit(0.0)).alias("pos_rate"),
        "auc",
        "average_precision",
        ((rec_pos + rec_neg) / 2).alias("balanced_accuracy"),
        f1,
    )


def classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest classifier of 500 trees on oversampled train fingerprints; metrics of its saved test predictions."""
    preds = classifier_test_predictions(spark, data_dir)
    n_train = train_rows(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    summary = classification_summary(preds, n_train)
    summary.coalesce(1).write.mode("errorifexists").json(output_path(spark, data_dir, "classifier_metrics"))
    return summary


def feature_importances_top50(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n most important fingerprint bits of the saved classifier (ties: smaller bit)."""
    model = classifier(spark, data_dir)
    importance = model.model.importances if model.model else [0.0] * len(model.manifest.bits)
    rows = [(i, float(v)) for i, v in enumerate(importance)]
    df = spark.createDataFrame(rows, "bit int, importance double")
    top = df.orderBy(F.col("importance").desc(), F.col("bit").asc()).limit(n)
    return top.select(F.concat(F.lit("bit_"), F.col("bit").cast("string")).alias("feature"), "importance")


def _metrics_row(preds: DataFrame, n_train) -> DataFrame:
    """n_train, n_test, auc, average_precision, accuracy, f1, mcc of saved test predictions."""
    s = binary_summary(preds, "label", "prob_active", "pred")
    return s.select(
        F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "auc", "average_precision", "accuracy", "f1", "mcc"
    )


def test_predictions(spark: SparkSession, data_dir: str, name: str, estimator, weight: bool = False) -> DataFrame:
    """Predictions for the test rows by ``estimator`` fitted on the train rows; both are saved, once per run."""

    def build() -> DataFrame:
        train, test = split_features(spark, data_dir)
        if weight:
            train = train.join(F.broadcast(balanced_weights(train, "class").select("class", "weight")), "class")
        model = estimator.fit(train)
        model.write().save(_model_path(spark, data_dir, name))
        return judged(model.transform(test).withColumn("prob_active", positive_probability()))

    return stored(spark, data_dir, f"{name}_test_predictions", build)


def logistic_training(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression with balanced class weights (inverse strength C)."""
    n_train = train_rows(spark, data_dir).count()
    # Balanced weights sum to n: the penalty 1/(2C) * |w|^2 on the summed loss is regParam = 1/(C * n).
    lr = LogisticRegression(
        regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False, weightCol="weight",
        maxIter=200, labelCol="label",
    )
    return _metrics_row(test_predictions(spark, data_dir, "logistic", lr, weight=True), n_train)


def extra_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of 120 randomised trees of depth at most 8, each on all train rows (no bootstrap)."""

    def build() -> DataFrame:
        rows = with_bits(holdout_table(spark, data_dir), spark, data_dir).withColumn("label", F.col("class") == "active")
        train = forest_rows(rows.where("not is_test"), "activity_id", F.col("label"), kept_features(), "extra-trees-train")
        model = fitted_classifier(train, _model_path(spark, data_dir, "extra_trees"), RANDOMISED_TREES, depth=8, bootstrap=False)
        return judged(model.scored(rows.where("is_test")))

    return stored(spark, data_dir, "extra_trees_test_predictions", build)


def extra_trees_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics_row(extra_trees_predictions(spark, data_dir), train_rows(spark, data_dir).count())


def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of 100 boosted trees of depth 3 with step 0.1."""
    gbt = GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=3, stepSize=0.1, lossType="logistic", seed=MODEL_SEED, labelCol="label")
    return test_predictions(spark, data_dir, "gradient_boosting", gbt)


def gradient_boosting_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics_row(gradient_boosting_predictions(spark, data_dir), train_rows(spark, data_dir).count())


def boosted_stumps(spark: SparkSession, data_dir: str) -> StumpEnsemble:
    """SAMME boosting of up to 100 stumps on fingerprint bits of the train rows; saved once per run."""

    def build() -> DataFrame:
        train = with_bits(train_rows(spark, data_dir), spark, data_dir).withColumn("label", (F.col("class") == "active").cast("int"))
        return boost_stumps(train.select("label", "bits"), rounds=BOOSTING_ROUNDS).table(spark)

    rows = stored(spark, data_dir, "models/adaboost", build).orderBy("round").collect()
    return StumpEnsemble([(r["bit"], r["left_class"], r["right_class"]) for r in rows], [r["alpha"] for r in rows])


def adaboost_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        test = with_bits(holdout_table(spark, data_dir).where("is_test"), spark, data_dir)
        test = test.select("activity_id", (F.col("class") == "active").cast("int").alias("label"), "bits")
        return boosted_stumps(spark, data_dir).score(test).select("activity_id", "label", "prob_active", "pred")

    return stored(spark, data_dir, "adaboost_test_predictions", build)


def adaboost_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the boosted stumps on the test rows, with the number of rounds."""
    s = binary_summary(adaboost_predictions(spark, data_dir), "label", "prob_active", "pred")
    return s.select(
        F.lit(boosted_stumps(spark, data_dir).rounds).cast("int").alias("rounds"), F.lit(train_rows(spark, data_dir).count()).cast("long").alias("n_train"),
        F.col("n").alias("n_test"), "auc", "accuracy", "f1", "mcc",
    )


def knn_classifier(spark: SparkSession, data_dir: str, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """Majority vote of the k nearest train compounds (Euclidean on fingerprint vectors) per test compound."""
    h = with_bits(holdout_table(spark, data_dir), spark, data_dir)
    train, test = h.where(~F.col("is_test")), h.where(F.col("is_test"))
    nn = knn_bits(test.select("activity_id", "bits"), "activity_id", train.select("activity_id", "bits"), "activity_id", k)
    labels = train.select(F.col("activity_id").alias("neighbour"), (F.col("class") == "active").cast("int").alias("a"))
    votes = nn.join(labels, "neighbour").groupBy("activity_id").agg(F.sum("a").alias("n_active"), F.count(F.lit(1)).alias("m"))
    out = test.select("activity_id", "class").join(votes, "activity_id", "left")
    m = F.coalesce("m", F.lit(0))
    na = F.coalesce("n_active", F.lit(0))
    return out.select(
        "activity_id",
        "class",
        na.cast("int").alias("n_active"),
        F.coalesce(F.try_divide(na, m), F.lit(0.0)).alias("prob_active"),
        F.when(na * 2 > m, F.lit("active")).otherwise(F.lit("inactive")).alias("pred_class"),
    )


def model_grid_search(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """10-fold cross-validated accuracy of forests over trees x depth; the best setting is refitted and saved.

    Trees grow alike whatever their number and greatest depth. So the largest forest of a fold holds all the
    others: they are its first trees, cut off at their depth.
    """
    train = with_bits(train_rows(spark, data_dir), spark, data_dir)
    pos = prefix_sums(train.withColumn("_h", seeded_hash("activity_id", MODEL_SEED)), [F.col("_h").asc(), F.col("activity_id").asc()], {"_one": F.lit(1)})
    fold = F.pmod(F.col("_one_before"), F.lit(folds)).cast("int")
    data = written(pos.select("activity_id", (F.col("class") == "active").alias("label"), "bits", fold.alias("fold")), "grid-rows")
    grid = [(trees, depth) for trees in GRID_TREES for depth in GRID_DEPTHS]
    growth = class_growth(max(GRID_TREES), max(GRID_DEPTHS))
    shares = []
    for i in range(folds):
        forest = grow_forest(forest_rows(data.where(F.col("fold") != i), "activity_id", F.col("label"), kept_features(), "fold-train"), growth)
        tested = data.where(F.col("fold") == i).select("label", forest.answers(kept_features(), tuple(grid)).alias("answers"))
        right = [F.avg(((F.col("answers")[j] > 0.5) == F.col("label")).cast("double")) for j in range(len(grid))]
        shares.append(tested.agg(*right).first())
    means = [[share[j] for share in shares if share[j] is not None] for j in range(len(grid))]
    rows = [(*setting, sum(own) / max(len(own), 1)) for setting, own in zip(grid, means)]
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    refit = forest_rows(data, "activity_id", F.col("label"), kept_features(), "grid-train")
    fitted_classifier(refit, _model_path(spark, data_dir, "grid_search_best"), best[0], depth=best[1])
    df = spark.createDataFrame(rows, "num_trees int, max_depth int, mean_accuracy double")
    return df.withColumn("best", (F.col("num_trees") == best[0]) & (F.col("max_depth") == best[1]))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptors standardised over train rows, projected on the two leading principal components."""
    cols = ["mw", "heavy_atoms", "n_acceptors", "n_donors"]
    h = holdout_table(spark, data_dir).join(molecule_descriptors(spark, data_dir), "mol_key")
    h = h.select("activity_id", "is_test", *[F.col(c).cast("double") for c in cols]).dropna(subset=cols)
    train = h.where(~F.col("is_test"))
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = [((F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit((stats[f"s_{c}"] or 0.0) or 1.0)) for c in cols]
    hz = h.withColumn("z", array_to_vector(F.array(*z)))
    pca = PCA(k=2, inputCol="z", outputCol="pc").fit(hz.where(~F.col("is_test")))
    share = pca.explainedVariance.toArray().tolist()
    out = pca.transform(hz).withColumn("_pc", vector_to_array("pc"))
    return out.select(
        "activity_id",
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.col("_pc")[0].alias("pc1"),
        F.col("_pc")[1].alias("pc2"),
        F.lit(share[0]).alias("share1"),
        F.lit(share[1] if len(share) > 1 else 0.0).alias("share2"),
    )


def selected_bits_classifier(spark: SparkSession, data_dir: str) -> ScreenModel:
    """A saved forest that sees only the fingerprint bits which vary enough among the train rows."""

    def train(path: str) -> ScreenModel:
        # At most one row per fingerprint bit.
        kept = [r["bit"] for r in variance_threshold_select(spark, data_dir).orderBy("new_index").collect()]
        rows = with_bits(train_rows(spark, data_dir), spark, data_dir)
        return fitted_classifier(forest_rows(rows, "activity_id", F.col("class") == "active", kept_features(kept=kept), "selected-bits"), path, SELECTED_BITS_TREES, kept)

    return saved_once(spark, data_dir, "selected_bits_classifier", train)


# ---------------------------------------------------------------- regression

def regressor(spark: SparkSession, data_dir: str) -> ScreenModel:
    """The saved forest regressor, trained on first use; also writes its 50 most important bits."""

    def train(path: str) -> ScreenModel:
        rows = with_bits(random_table(spark, data_dir).where("not is_test"), spark, data_dir)
        growth = Growth(REGRESSOR_TREES, FOREST_DEPTH, math.ceil(FINGERPRINT_BITS / 3), FINGERPRINT_BITS, seed=MODEL_SEED)
        model = grow_forest(forest_rows(rows, "activity_id", F.col("pic50"), kept_features(), "regressor-train"), growth)
        top = spark.createDataFrame([(i, float(v)) for i, v in enumerate(model.importances)], "bit int, importance double")
        top.orderBy(F.col("importance").desc(), "bit").limit(50).select(
            F.concat(F.lit("bit_"), F.col("bit").cast("string")).alias("feature"), "importance"
        ).write.mode("errorifexists").parquet(output_path(spark, data_dir, "regressor_top50_features"))
        return save_model(spark, path, Manifest("regressor", settings={"trees": REGRESSOR_TREES, "depth": FOREST_DEPTH, "seed": MODEL_SEED}), model)

    return saved_once(spark, data_dir, "regressor", train)


def regressor_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured and predicted pIC50 of the regressor's test rows, written once per run."""

    def build() -> DataFrame:
        test = with_bits(random_table(spark, data_dir).where("is_test"), spark, data_dir)
        return regressor(spark, data_dir).scored(test).select("activity_id", "pic50", "pred_pic50")

    return stored(spark, data_dir, "regressor_test_predictions", build)


def regressor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = regressor_test_predictions(spark, data_dir)
    n_all = random_table(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    s = regression_summary(preds, "pic50", "pred_pic50")
    return s.select((n_all - F.col("n")).cast("long").alias("n_train"), F.col("n").alias("n_test"), "r2", "rmse", "mae")


def ridge_model(train: DataFrame, penalty: float = 1.0) -> LinearRegressionModel:
    """Least squares on features and pic50 plus ``penalty`` times the squared coefficients, solved exactly.

    Spark divides the squared error by twice the rows and scales the penalty by the target's deviation.
    """
    n, spread = train.agg(F.count("*"), F.stddev_pop("pic50")).first()
    return LinearRegression(
        labelCol="pic50", solver="normal", standardization=False, elasticNetParam=0.0, regParam=penalty / n * (spread or 1.0)
    ).fit(train)


def ridge_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge baseline for pIC50; saves the model, its test predictions and the metrics as JSON."""
    rows = with_sparse_features(with_bits(random_table(spark, data_dir), spark, data_dir)).select("activity_id", "is_test", "pic50", "features")
    rows = written(rows, "ridge-rows")
    model = ridge_model(rows.where("not is_test"))
    model.write().save(_model_path(spark, data_dir, "ridge"))
    predicted = model.transform(rows.where("is_test")).select("activity_id", "pic50", F.col("prediction").alias("pred_pic50"))
    predicted = stored(spark, data_dir, "ridge_test_predictions", lambda p=predicted: p)
    n_train = rows.where("not is_test").count()
    metrics = regression_summary(predicted, "pic50", "pred_pic50").select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "rmse", "mae", "r2")
    metrics.coalesce(1).write.json(output_path(spark, data_dir, "ridge_metrics"))
    return metrics


# ---------------------------------------------------------------- scoring

def smiles_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """smiles and fingerprint bits of the molecules, one row per smiles."""
    return with_bits(smiles_lookup(spark, data_dir), spark, data_dir).select("smiles", "bits")


def library_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All library compounds with the saved classifier's predictions, written once per run."""
    return stored(
        spark, data_dir, "library_classes",
        lambda: score_compounds(library_read(spark, data_dir), smiles_bits(spark, data_dir), classifier(spark, data_dir)),
    )


def library_screen_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of activity and class of every library compound."""
    return library_classes(spark, data_dir).select("file_name", "line_no", "id", "smiles", "parsed_ok", "prob_active", "pred_class")


def library_screen_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pIC50 and IC50 in nM of every library compound."""
    scores = stored(
        spark, data_dir, "library_potencies",
        lambda: score_compounds(library_read(spark, data_dir), smiles_bits(spark, data_dir), regressor(spark, data_dir)),
    )
    return scores.select("file_name", "line_no", "id", "smiles", "parsed_ok", "pred_pic50", ic50_nm_from_pic50("pred_pic50").alias("pred_ic50_nm"))


def named_batch_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and confidence per named library compound; unreadable rows written to a side table."""
    rows = library_classes(spark, data_dir).withColumnRenamed("id", "name")
    bad = rows.where(~F.col("parsed_ok")).select("file_name", "line_no", "name", F.col("smiles").alias("input"))
    bad.write.mode("errorifexists").parquet(output_path(spark, data_dir, "named_batch_unreadable"))
    return rows.where("parsed_ok").select("file_name", "line_no", "name", "pred_class", "confidence")


# ---------------------------------------------------------------- evaluation

def external_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved classifier and regressor on the cleaned external set: predictions and a metrics row (also JSON)."""
    from leadsift.plans.external import prepared_table

    ext = with_bits(prepared_table(spark, data_dir), spark, data_dir).select("ext_id", "is_active", "pic50", "bits")
    r = regressor(spark, data_dir).scored(classifier(spark, data_dir).scored(ext)).select(
        "ext_id", "is_active", "pic50", "prob_active", threshold_class("prob_active").alias("pred_class"), "pred_pic50"
    )
    path = output_path(spark, data_dir, "external_predictions")
    r.write.mode("errorifexists").parquet(path)
    preds = spark.read.parquet(path).withColumn("pred", (F.col("pred_class") == "active").cast("int"))
    b = binary_summary(preds, "is_active", "prob_active", "pred").withColumn("_g", F.lit(0))
    g = regression_summary(preds, "pic50", "pred_pic50").drop("n").withColumn("_g", F.lit(0))
    out = b.join(g, "_g", "left").select("n", "accuracy", "precision", "recall", "f1", "mcc", "auc", "r2", "rmse", "mae")
    out.coalesce(1).write.mode("errorifexists").json(output_path(spark, data_dir, "external_metrics"))
    return out


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test = holdout_table(spark, data_dir).where(F.col("is_test"))
    truth = label_collapse(spark, data_dir).select("activity_id", "class2")
    t = with_bits(test.join(truth, "activity_id"), spark, data_dir).withColumn("label", (F.col("class2") == "active").cast("int"))
    return judged(classifier(spark, data_dir).scored(t))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = holdout_predictions(spark, data_dir)
    path = output_path(spark, data_dir, "holdout_predictions")
    preds.write.mode("errorifexists").parquet(path)
    s = binary_summary(spark.read.parquet(path), "label", "prob_active", "pred")
    return s.select("n", "accuracy", "precision", "recall", "f1", "mcc", "auc")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier and regressor metrics of the internal test, holdout and external sets, one row each."""
    from leadsift.plans.external import external_scored

    internal = classifier_test_predictions(spark, data_dir)
    hold = holdout_predictions(spark, data_dir)
    ext = external_scored(spark, data_dir).where(F.col("prob_active").isNotNull())
    reg_internal = regressor_test_predictions(spark, data_dir)
    # The regressor has its own split: only rows outside its training part count.
    unseen = random_table(spark, data_dir).where("is_test").join(hold.select("activity_id"), "activity_id", "left_semi")
    hold_rows = with_bits(unseen, spark, data_dir)
    reg_hold = regressor(spark, data_dir).scored(hold_rows).select("pic50", "pred_pic50")
    reg_ext = external_scored(spark, data_dir)
    parts = []
    for name, cls, (reg, y, yhat), truth in [
        ("internal", internal, (reg_internal, "pic50", "pred_pic50"), "label"),
        ("holdout", hold, (reg_hold, "pic50", "pred_pic50"), "label"),
        ("external", ext.withColumnRenamed("pred_active", "pred"), (reg_ext, "pic50", "pred_pic50"), "is_active"),
    ]:
        b = binary_summary(cls, truth, "prob_active", "pred").withColumn("_g", F.lit(0))
        g = regression_summary(reg, y, yhat).drop("n").withColumn("_g", F.lit(0))
        parts.append(
            b.join(g, "_g", "left").select(
                F.lit(name).alias("dataset"), "auc", "accuracy", "precision", "recall", "f1", "mcc", "r2", "rmse", "mae"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
