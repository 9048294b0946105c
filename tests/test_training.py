"""Training jobs with few trees: their metrics recomputed from the saved predictions, and models used in a new process."""

from __future__ import annotations

import math
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadsift.operators.saved import load_model
from leadsift.plans import dossier, files, registration, training
from leadsift.plans.docking import hit_table, top_hits
from leadsift.plans.external import prepared_table
from leadsift.session import run_folder


@pytest.fixture(scope="module")
def few_trees():
    """Small forests, so that the tests take seconds."""
    sizes = {"CLASSIFIER_TREES": 6, "REGRESSOR_TREES": 5, "RANDOMISED_TREES": 5, "BOOSTING_ROUNDS": 3, "SELECTED_BITS_TREES": 5, "FOREST_DEPTH": 4}
    before = {n: getattr(training, n) for n in sizes}
    for n, v in sizes.items():
        setattr(training, n, v)
    yield
    for n, v in before.items():
        setattr(training, n, v)


def written_table(spark, name: str):
    """The newest table of this run whose path holds ``name``."""
    found = sorted(Path(run_folder(spark)).glob(f"*/{name}"), key=os.path.getmtime)
    return spark.read.parquet(str(found[-1]))


def by_hand(rows) -> dict[str, float]:
    """Metrics of rows with label, prob_active and pred, in plain Python."""
    cell = {(t, p): sum(r["label"] == t and r["pred"] == p for r in rows) for t in (0, 1) for p in (0, 1)}
    tp, fp, fn, tn = cell[1, 1], cell[0, 1], cell[1, 0], cell[0, 0]
    ratio = lambda a, b: a / b if b else 0.0
    pos, neg = ([r["prob_active"] for r in rows if r["label"] == t] for t in (1, 0))
    pairs = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    return {
        "n": len(rows),
        "accuracy": ratio(tp + tn, len(rows)),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
        "f1_mean": (ratio(2 * tp, 2 * tp + fp + fn) + ratio(2 * tn, 2 * tn + fp + fn)) / 2,
        "precision_mean": (ratio(tp, tp + fp) + ratio(tn, tn + fn)) / 2,
        "recall_mean": (ratio(tp, tp + fn) + ratio(tn, tn + fp)) / 2,
        "mcc": ratio(tp * tn - fp * fn, math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))),
        "auc": pairs / (len(pos) * len(neg)) if pos and neg else None,
    }


def same(a, b) -> bool:
    return a is b if a is None or b is None else math.isclose(a, b, abs_tol=1e-9)


def test_metrics_of_single_trainings(spark, sf0001, few_trees):
    jobs = {
        training.classifier_training: training.classifier_test_predictions,
        training.extra_trees_training: training.extra_trees_predictions,
        training.gradient_boosting_training: training.gradient_boosting_predictions,
        training.adaboost_training: training.adaboost_predictions,
    }
    n_train = training.train_rows(spark, sf0001).count()
    for job, predictions in jobs.items():
        row, want = job(spark, sf0001).first(), by_hand(predictions(spark, sf0001).collect())
        assert (row["n_train"], row["n_test"]) == (n_train, want["n"])
        assert all(same(row[c], want[c]) for c in ("auc", "f1"))


def test_regression_metrics(spark, sf0001, few_trees):
    row = training.regressor_training(spark, sf0001).first()
    pairs = [(r["pic50"], r["pred_pic50"]) for r in training.regressor_test_predictions(spark, sf0001).collect()]
    assert row["n_test"] == len(pairs)
    assert same(row["rmse"], math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs)))
    assert same(row["mae"], sum(abs(a - b) for a, b in pairs) / len(pairs))


def test_grid_search_grows_one_forest_per_fold(spark, sf0001, few_trees, monkeypatch):
    monkeypatch.setattr(training, "GRID_TREES", (2, 3))
    monkeypatch.setattr(training, "GRID_DEPTHS", (1, 4))
    grown, grow = [], training.grow_forest
    monkeypatch.setattr(training, "grow_forest", lambda rows, growth: grown.append(growth) or grow(rows, growth))
    rows = training.model_grid_search(spark, sf0001, folds=3).collect()
    assert {(r["num_trees"], r["max_depth"]) for r in rows} == {(2, 1), (2, 4), (3, 1), (3, 4)}
    assert [(g.trees, g.depth) for g in grown[:3]] == [(3, 4)] * 3 and len(grown) <= 4
    best = min(rows, key=lambda r: (-r["mean_accuracy"], r["num_trees"], r["max_depth"]))
    assert [r for r in rows if r["best"]] == [best] and all(0 <= r["mean_accuracy"] <= 1 for r in rows)


def test_external_evaluation(spark, sf0001, few_trees):
    row = training.external_evaluation(spark, sf0001).first()
    saved = [{"label": r["is_active"], "prob_active": r["prob_active"], "pred": int(r["pred_class"] == "active")} for r in written_table(spark, "external_predictions-*").collect()]
    assert len(saved) == prepared_table(spark, sf0001).count()
    want = by_hand(saved)
    assert all(same(row[c], want[c]) for c in ("accuracy", "f1", "mcc", "auc"))


def test_class_screen_trains_no_regressor(spark, sf0001, few_trees, monkeypatch):
    monkeypatch.setattr(training, "regressor", None)
    rows = training.library_screen_classify(spark, sf0001)
    assert rows.count() == training.library_read(spark, sf0001).count()
    assert rows.filter("prob_active is null").count() == 0


SCREEN = """
import sys
from leadsift.plans import training
from leadsift.plans.files import screen_files
from leadsift.session import local_session
from leadsift.sources.tables import compound_files
training.fitted_classifier = training.smote_rows = None  # nothing may be trained
spark = local_session(cores=2, shuffle_partitions=2)
data, *paths = sys.argv[1:]
files = compound_files(spark, data).filter("file_id <= 3")
for r in sorted(screen_files(files, spark.read.parquet(paths.pop()), *paths).collect(), key=lambda r: (r["file_id"], r["position"])):
    print("ROW", r["file_id"], r["position"], round(r["prob_active"], 9), round(r["pred_pic50"], 9))
"""


def test_saved_models_in_a_new_process(spark, sf0001, few_trees, tmp_path):
    bits = str(tmp_path / "bits")
    training.smiles_bits(spark, sf0001).write.parquet(bits)
    paths = [training.classifier(spark, sf0001).path, training.regressor(spark, sf0001).path]
    root = str(Path(training.__file__).parents[2])
    ran = subprocess.run([sys.executable, "-c", SCREEN, sf0001, *paths, bits], capture_output=True, text=True, cwd=root, timeout=300)
    rows = [line for line in ran.stdout.splitlines() if line.startswith("ROW")]
    here = files.file_batch_screen(spark, sf0001).filter("file_id <= 3").orderBy("file_id", "position").collect()
    assert rows == [f"ROW {r['file_id']} {r['position']} {round(r['prob_active'], 9)} {round(r['pred_pic50'], 9)}" for r in here], ran.stderr[-2000:]
    with pytest.raises(FileNotFoundError):
        files.screen_files(spark.createDataFrame([], "file_id bigint, file_name string, content string"), spark.read.parquet(bits), paths[0], str(tmp_path / "none"))


def test_record_screen(spark, sf0001, few_trees):
    rows = registration.record_screen(spark, sf0001).collect()
    registered = {r["record_id"]: r for r in registration.record_registration(spark, sf0001).collect()}
    assert {r["record_id"] for r in rows} == {i for i, r in registered.items() if r["status"] != "invalid"}
    by_structure = {}
    for r in rows:
        assert same(r["confidence"], max(r["prob_active"], 1 - r["prob_active"]))
        assert by_structure.setdefault(registered[r["record_id"]]["first_record"], r["prob_active"]) == r["prob_active"]
    model = load_model(spark, training.selected_bits_classifier(spark, sf0001).path)
    kept = {r["bit"] for r in training.variance_threshold_select(spark, sf0001).collect()}
    assert set(model.manifest.bits) == kept and (model.model is None or model.model.numFeatures == len(kept))


def test_known_records_have_their_molecules_bits(spark, sf0001):
    from leadsift.plans.molecules import fingerprint_table
    from leadsift.sources.tables import mol_records

    known = registration.record_registration(spark, sf0001).filter("status = 'known'").join(registration.record_bits(mol_records(spark, sf0001)), "record_id")
    other = fingerprint_table(spark, sf0001).selectExpr("mol_key", "bits as molecule_bits")
    both = known.join(other, "mol_key")
    assert both.count() and both.filter("bits != molecule_bits").count() == 0


def test_dossier(spark, sf0001):
    rows = {r["ligand"]: r for r in dossier.hit_dossier(spark, sf0001).collect()}
    hits = {r["ligand"]: r for r in hit_table(spark, sf0001).collect()}
    assert set(rows) == set(hits)
    assert sorted(r["position"] for r in rows.values()) == list(range(1, len(hits) + 1))
    assert all(rows[r["ligand"]]["position"] == r["position"] for r in top_hits(spark, sf0001).collect())
    assert all(r["max_similarity"] == 1 for r in rows.values() if r["known_pic50"] is not None and r["max_similarity"])
    assert all((r["mw"] is None) or r["smiles"] for r in rows.values())


def test_tied_hits_follow_exact_scores(spark):
    """0.6 * 1 + 0.2 * 6 + 0.2 * 3 and 0.6 * 3 + 0.2 * 1 + 0.2 * 2 tie, although rounded sums differ."""
    from leadsift.plans.docking import hit_order, rank_hits

    scores = [("b", -9.0), ("x", -8.0), ("a", -7.0), *((f"z{i}", -6.0 + i) for i in range(4))]
    found = {"b": (0.1, 7.0), "a": (0.9, 8.0), "x": (0.8, 9.0), "z0": (0.7, 1.0), "z1": (0.6, 2.0), "z2": (0.5, 3.0), "z3": (0.01, 4.0)}
    hits = rank_hits(
        spark.createDataFrame([(n, n, s) for n, s in scores], "ligand string, name string, affinity_kcal_per_mol double"),
        spark.createDataFrame([(n, *v) for n, v in found.items()], "stem string, prob_active double, pred_pic50 double"),
    ).orderBy(*hit_order()).collect()
    exact = sorted(hits, key=lambda r: (6 * r["dock_rank"] + 2 * r["cls_rank"] + 2 * r["reg_rank"], r["dock_rank"], r["ligand"]))
    assert [r["ligand"] for r in hits] == [r["ligand"] for r in exact]
    tied = [r["consensus_score"] for r in hits if r["ligand"] in "ab"]
    assert tied[0] == tied[1] == 2.4


def test_synthetic_rows_are_dealt_to_all_tasks(spark):
    """Few rows of the smaller class make many synthetic ones; no task gets most of them."""
    made_up = [(i, "inactive" if i < 4 else "active", [i % 50, 60 + i % 7]) for i in range(404)]
    rows = training.smote_rows(spark.createDataFrame(made_up, "activity_id bigint, class string, bits array<int>"))
    got = rows.where("synthetic").select(F.spark_partition_id().alias("part"), "features").collect()
    parts = Counter(r["part"] for r in got)
    assert len(got) == 396 and max(parts.values()) < len(got) / 4
    assert all(len(r["features"]) == 2048 and abs(sum(r["features"]) - 2) < 1e-9 for r in got)
