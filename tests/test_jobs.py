"""Jobs over the tables, recomputed in plain Python from the tables that they build on."""

from __future__ import annotations

import math
from collections import Counter
from statistics import correlation, linear_regression

import numpy as np
import pytest

from leadsift.operators.split import seeded_sample
from leadsift.plans import activity, docking, external, library, molecules, training
from leadsift.sources import tables


@pytest.fixture(scope="module")
def dedup(spark, sf0001):
    return molecules.dedup_table(spark, sf0001).collect()


@pytest.fixture(scope="module")
def hits(spark, sf0001):
    return docking.hit_ranking(spark, sf0001).collect()


def close(a, b, slack: float = 1e-9) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=slack, abs_tol=slack))


def test_dedup_keeps_the_most_potent_row_of_each_structure(spark, sf0001, dedup):
    best = {}
    for r in molecules.keyed_potency(spark, sf0001).collect():
        key = (-r["pic50"], r["activity_id"])
        best[r["structure_key"]] = min(best.get(r["structure_key"], key), key)
    assert {r["structure_key"]: (-r["pic50"], r["activity_id"]) for r in dedup} == best
    potency = activity.potency_rows(spark, sf0001).count()
    keyed = molecules.keyed_potency(spark, sf0001).count()
    stats = molecules.dedup_stats(spark, sf0001).first()
    classes = Counter(r["class"] for r in dedup)
    assert (stats["input_rows"], stats["invalid_keys"], stats["unique_molecules"], stats["duplicates_removed"]) == (potency, potency - keyed, len(best), keyed - len(best))
    assert all(stats[c] == classes[c] for c in ("active", "inactive", "intermediate", "unknown"))


def test_classes(spark, sf0001, dedup):
    want = Counter(r["class"] for r in dedup)
    got = {r["class"]: (r["n"], r["share"]) for r in molecules.class_counts(spark, sf0001).collect()}
    assert got == {c: (n, n / len(dedup)) for c, n in want.items()}
    rule = {r["activity_id"]: "active" if r["pic50"] >= 6 else "inactive" if r["pic50"] < 5 else "intermediate" for r in dedup}
    assert all(r["class"] == rule[r["activity_id"]] for r in dedup)
    two = {r["activity_id"]: r["class2"] for r in molecules.label_collapse(spark, sf0001).collect()}
    assert two == {i: "active" if c == "active" else "inactive" for i, c in rule.items()}


def test_scatter_series(spark, sf0001, dedup):
    known = {r["mol_key"]: r for r in molecules.molecule_descriptors(spark, sf0001).collect()}
    got = {r["activity_id"]: (r["mw"], r["n_donors"], r["n_acceptors"]) for r in molecules.descriptor_scatter(spark, sf0001).collect()}
    assert got == {r["activity_id"]: tuple(known[r["mol_key"]][c] for c in ("mw", "n_donors", "n_acceptors")) for r in dedup}


def test_dropped_potencies_are_counted(spark, sf0001):
    kept = {r["activity_id"] for r in activity.potency_rows(spark, sf0001).collect()}
    dropped = activity.potency_dropped(spark, sf0001).first()[0]
    target = tables.activities(spark, sf0001).where(activity.training_filter()).select("activity_id").distinct().count()
    assert dropped and len(kept) + dropped <= target


def test_splits(spark, sf0001, dedup):
    rows = training.holdout_split(spark, sf0001).collect()
    for name in ("active", "inactive"):
        own = [r["is_test"] for r in rows if r["class"] == name]
        assert len(own) == sum(r["class"] == name for r in dedup) and sum(own) == math.ceil(0.2 * len(own))
    rows = training.random_split(spark, sf0001).collect()
    assert len(rows) == len(dedup) and sum(r["is_test"] for r in rows) == math.ceil(0.2 * len(rows))
    assert rows == training.random_split(spark, sf0001).collect()
    weights = {r["class"]: r for r in training.class_weights(spark, sf0001).collect()}
    counts = Counter(r["class"] for r in training.train_rows(spark, sf0001).collect())
    assert all(close(weights[c]["weight"], sum(counts.values()) / (len(counts) * n)) for c, n in counts.items())
    sample = seeded_sample(spark.range(500), "id", 7, 40)
    assert sample.count() == 40 and sorted(sample.collect()) == sorted(seeded_sample(spark.range(500).repartition(5), "id", 7, 40).collect())


def test_selected_bits_vary_enough(spark, sf0001):
    train = [r["bits"] for r in training.with_bits(training.train_rows(spark, sf0001), spark, sf0001).collect()]
    share = {b: n / len(train) for b, n in Counter(b for bits in train for b in bits).items()}
    want = sorted(b for b, p in share.items() if p * (1 - p) > 0.16)
    rows = sorted(training.variance_threshold_select(spark, sf0001).collect(), key=lambda r: r["new_index"])
    assert [r["bit"] for r in rows] == want and [r["new_index"] for r in rows] == list(range(len(want)))


def test_oversampled_rows_lie_between_neighbours(spark, sf0001):
    rows = training.smote_oversample(spark, sf0001).collect()
    assert len(set(Counter(r["class"] for r in rows).values())) == 1
    made = [r for r in rows if r["synthetic"]]
    points = np.array([r["features"] for r in rows if not r["synthetic"] and made and r["class"] == made[0]["class"]])
    for r in made[:10]:
        x = np.array(r["features"])
        # On a segment between two 0/1 points all components are 0, 1, u or 1 - u.
        steps = {round(min(v, 1 - v), 9) for v in x if 0 < v < 1}
        assert len(steps) <= 1 and np.abs(points - x).sum(1).min() <= np.abs(points - np.round(x)).sum(1).max()


def test_neighbour_votes(spark, sf0001):
    held = training.with_bits(training.holdout_table(spark, sf0001), spark, sf0001).collect()
    train = [(r["activity_id"], set(r["bits"]), r["class"]) for r in held if not r["is_test"]]
    got = {r["activity_id"]: (r["n_active"], r["pred_class"]) for r in training.knn_classifier(spark, sf0001).collect()}
    assert set(got) == {r["activity_id"] for r in held if r["is_test"]}
    for r in [r for r in held if r["is_test"]][:30]:
        near = sorted((len(set(r["bits"]) ^ bits), i, c) for i, bits, c in train)[:7]
        n = sum(c == "active" for _, _, c in near)
        assert got[r["activity_id"]] == (n, "active" if 2 * n > len(near) else "inactive")


def test_components_of_descriptors(spark, sf0001):
    rows = training.pca_projection(spark, sf0001).collect()
    train = np.array([(r["pc1"], r["pc2"]) for r in rows if r["split"] == "train"])
    assert np.allclose(train.mean(0), 0, atol=1e-6) and abs(np.corrcoef(train.T)[0, 1]) < 1e-6
    assert rows[0]["share1"] >= rows[0]["share2"] >= 0 and rows[0]["share1"] + rows[0]["share2"] <= 1 + 1e-9
    assert close(train[:, 0].var() / (train[:, 1].var() or 1), rows[0]["share1"] / (rows[0]["share2"] or 1), 1e-6)


def test_external_preparation(spark, sf0001):
    training_keys = {r["structure_key"] for r in molecules.keyed_potency(spark, sf0001).collect()}
    lookup = {r["smiles"]: r["structure_key"] for r in molecules.smiles_lookup(spark, sf0001).collect()}
    first = {}
    for r in sorted(tables.external_activities(spark, sf0001).collect(), key=lambda r: r["ext_id"]):
        key = lookup.get((r["canonical_smiles"] or "").strip())
        if key:
            first.setdefault(key, r)
    got = {r["structure_key"]: r for r in external.external_prepare(spark, sf0001).collect()}
    assert {k: r["ext_id"] for k, r in got.items()} == {k: r["ext_id"] for k, r in first.items() if k not in training_keys}
    for key, r in got.items():
        p = first[key]["pchembl_value"]
        assert r["pic50"] == (None if p is None or math.isnan(p) else p) and r["is_active"] == int((r["pic50"] or 0) >= 6)
    sample = external.external_sample(spark, sf0001, n=5).collect()
    assert len(sample) <= 5 and all(r["standard_type"] in ("IC50", "Ki") for r in sample)


def test_external_scores(spark, sf0001):
    rows = external.external_scored(spark, sf0001).collect()
    assert all(r["pred_active"] == (None if r["prob_active"] is None else int(r["prob_active"] >= 0.5)) for r in rows)
    both = [(r["pic50"], r["pred_pic50"]) for r in rows if r["pic50"] is not None and r["pred_pic50"] is not None]
    series = external.actual_vs_predicted(spark, sf0001).collect()
    assert sorted((r["pic50"], r["pred_pic50"]) for r in series) == sorted(both)
    assert all((r["lim_low"], r["lim_high"]) == (min(map(min, both)), max(map(max, both))) for r in series)
    cells = Counter((r["is_active"], r["pred_active"]) for r in rows)
    table = {r["true_label"]: (r["pred_inactive"], r["pred_active"]) for r in external.confusion_matrix(spark, sf0001).collect()}
    assert table == {"inactive": (cells[0, 0], cells[0, 1]), "active": (cells[1, 0], cells[1, 1])}


def test_hit_ranks(hits):
    known = sorted(r["affinity_kcal_per_mol"] for r in hits if r["affinity_kcal_per_mol"] is not None)
    for r in hits:
        a = r["affinity_kcal_per_mol"]
        assert r["dock_rank"] == (len(known) + 1 if a is None else 1 + sum(x < a for x in known))
        parts = (r["dock_rank"], r["cls_rank"], r["reg_rank"])
        assert r["consensus_score"] == (None if None in parts else (6 * parts[0] + 2 * parts[1] + 2 * parts[2]) / 10)


def test_top_hits_and_their_poses(spark, sf0001, hits):
    order = sorted(hits, key=lambda r: (r["consensus_score"] is None, r["consensus_score"] or 0, r["dock_rank"], r["ligand"]))
    top = sorted(docking.top_hits(spark, sf0001, 20).collect(), key=lambda r: r["position"])
    assert [r["ligand"] for r in top] == [r["ligand"] for r in order[:20]]
    robust = {r["ligand"]: r for r in docking.robust_hits(spark, sf0001, 20).collect()}
    assert [robust[r["ligand"]]["pos_both"] for r in top] == [r["position"] for r in top]
    lines = Counter()
    for r in tables.pose_lines(spark, sf0001).filter("endswith(path, '_out.pdbqt')").collect():
        lines[r["path"].removesuffix("_out.pdbqt")] += 1
    got = Counter(r["ligand"] for r in docking.top_poses(spark, sf0001, 5).collect())
    assert got == Counter({r["ligand"]: lines[r["ligand"]] for r in order[:5] if lines[r["ligand"]]})


def test_docking_against_potency(spark, sf0001, hits):
    both = [(r["affinity_kcal_per_mol"], r["ligand"], r["pred_pic50"]) for r in hits if None not in (r["affinity_kcal_per_mol"], r["pred_pic50"])]
    x, _, y = zip(*sorted(both)[:30], strict=True)
    row = docking.dock_vs_potency(spark, sf0001, 30).first()
    line = linear_regression(x, y)
    assert row["n_used"] == len(x) and close(row["pearson_r"], correlation(x, y)) and close(row["spearman_rho"], correlation(x, y, method="ranked"))
    assert close(row["slope"], line.slope) and close(row["intercept"], line.intercept)


def test_named_batch(spark, sf0001, monkeypatch):
    for name, value in {"CLASSIFIER_TREES": 4, "FOREST_DEPTH": 3}.items():
        monkeypatch.setattr(training, name, value)
    named = training.named_batch_prediction(spark, sf0001).collect()
    screened = {(r["file_name"], r["line_no"]): r for r in training.library_screen_classify(spark, sf0001).collect()}
    assert len(screened) == library.library_read(spark, sf0001).count()
    assert len(named) == sum(r["parsed_ok"] for r in screened.values())
    for r in named:
        p = screened[r["file_name"], r["line_no"]]["prob_active"]
        assert close(r["confidence"], max(p, 1 - p)) and r["pred_class"] == ("active" if p >= 0.5 else "inactive")
    top = training.feature_importances_top50(spark, sf0001).collect()
    assert len(top) == 50 and [r["importance"] for r in top] == sorted((r["importance"] for r in top), reverse=True)
