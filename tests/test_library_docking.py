"""Library lines, unique names, docking files and the consensus hit list."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from leadsift.plans.docking import log_modes, pose_scores, rank_hits
from leadsift.plans.library import read_library, unique_names
from leadsift.sources.tables import SCHEMAS


def test_read_library_lines(spark):
    lines = [
        ("a.smi", 0, "CCO  ethanol extra words"),
        ("a.smi", 1, "   "),
        ("a.smi", 2, "  # a comment"),
        ("a.smi", 3, "c1ccccc1\tbenzene\r"),
        ("a.smi", 4, "CCN\r"),
    ]
    df = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(lines)], SCHEMAS["library_lines"])
    got = {r.line_no: (r.id, r.smiles) for r in read_library(df).collect()}
    assert got == {0: ("ethanol", "CCO"), 3: ("benzene", "c1ccccc1"), 4: ("mol4", "CCN")}


def _follows_naming_rule(ids, names):
    """Each name is the row's stem or its smallest suffix that no earlier row took."""
    taken = set()
    for stem, name in zip(ids, names, strict=True):
        suffix = name.removeprefix(stem)
        smaller = [stem, *(f"{stem}_{n}" for n in range(1, int(suffix[1:])))] if suffix else []
        if name in taken or not taken.issuperset(smaller):
            return False
        taken.add(name)
    return True


def test_unique_names_match_sequential_rule(spark):
    # Made-up ids: repeats, a raw id equal to another's suffixed form, accents and junk.
    ids = ["a", "a", "a_1", "a", "Bangalöl", "Bangalol", "b c", "b_c", "__", "x", "x_2", "x", "x", "a_1"]
    rows = spark.createDataFrame([("f.smi", i, v) for i, v in enumerate(ids)], "file_name string, line_no int, id string")
    got = {r.line_no: r.name for r in unique_names(rows).collect()}
    assert [got[i] for i in range(len(ids))] == ["a", "a_1", "a_1_1", "a_2", "Bangalol", "Bangalol_1", "b_c", "b_c_1", "mol", "x", "x_2", "x_1", "x_3", "a_1_2"]


POSE = [
    "MODEL 1",
    "REMARK VINA RESULT:    -8.5      0.000      0.000",
    "ENDMDL",
    "MODEL 2",
    "REMARK VINA RESULT:    -7.1      1.0      2.0",
    "ENDMDL",
]
LOG = ["header", "mode |   affinity", "-----+------------", "   1       -8.5          0          0", "   2  -7.1  1.0  2.0", "Writing output"]


def _pose_lines(spark):
    rows = []
    for n, t in enumerate(POSE):
        rows.append(("r/lig_out.pdbqt", n, t))
    for n, t in enumerate(LOG):
        rows.append(("r/lig.log", n, t))
    rows.append(("r/failed_out.pdbqt", 0, "MODEL 1"))
    return spark.createDataFrame([(i, p, n, t) for i, (p, n, t) in enumerate(rows)], SCHEMAS["pose_lines"])


def test_pose_scores_and_modes(spark):
    lines = _pose_lines(spark)
    s = {r.ligand: r.affinity_kcal_per_mol for r in pose_scores(lines).collect()}
    assert s == {"r/lig": -8.5, "r/failed": None}
    m = sorted((r.mode, r.affinity, r.rmsd_lb, r.rmsd_ub) for r in log_modes(lines).collect())
    assert m == [(1, -8.5, 0.0, 0.0), (2, -7.1, 1.0, 2.0)]


def test_consensus_ranks(spark):
    scores = spark.createDataFrame(
        [("l1", "n1", -9.0), ("l2", "n2", -8.0), ("l3", "n3", None), ("l4", "n4", -8.0)],
        "ligand string, name string, affinity_kcal_per_mol double",
    )
    preds = spark.createDataFrame([("n1", 0.9, 7.0), ("n2", 0.5, None), ("n4", 0.9, 6.0)], "stem string, prob_active double, pred_pic50 double")
    h = {r.ligand: r for r in rank_hits(scores, preds).collect()}
    assert (h["l1"].dock_rank, h["l2"].dock_rank, h["l4"].dock_rank, h["l3"].dock_rank) == (1, 2, 2, 4)
    assert (h["l1"].cls_rank, h["l4"].cls_rank, h["l2"].cls_rank) == (1, 1, 3)
    assert h["l3"].cls_rank is None and h["l2"].consensus_score is None
    assert math.isclose(h["l1"].consensus_score, 0.6 * 1 + 0.2 * 1 + 0.2 * 1)
    assert math.isclose(h["l4"].consensus_score, 0.6 * 2 + 0.2 * 1 + 0.2 * 2)


def test_unique_names_hot_stem_with_conflicts(spark):
    # Made-up ids: one id on most rows, literal ids equal to its suffixed forms at scattered
    # counters, chains (a_1_1), a leading-zero suffix and two files.
    rnd = random.Random(13)
    ids = []
    for i in range(3000):
        r = rnd.random()
        if r < 0.8:
            ids.append("hot")
        elif r < 0.86:
            ids.append(f"hot_{rnd.choice([1, 2, 3, 50, 51, 700, 2000, 5000])}")
        elif r < 0.9:
            ids.append(rnd.choice(["hot_1_1", "hot_2_1", "hot_007", "a", "a_1", "a_1_1"]))
        else:
            ids.append(f"id{rnd.randint(0, 300)}")
    rows = [("f1.smi" if i < 1700 else "f2.smi", i if i < 1700 else i - 1700, v) for i, v in enumerate(ids)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, id string")
    got = {(r.file_name, r.line_no): r.name for r in unique_names(df).collect()}
    assert _follows_naming_rule(ids, [got[(f, n)] for f, n, _ in rows])
