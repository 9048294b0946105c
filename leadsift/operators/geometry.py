"""Distance joins and rigid superposition over atom tables (x, y, z columns).

Fixed-radius contacts use a grid-cell equi-join: space is cut into cubes
of the cut-off size, one side is replicated into the 27 cubes around each
atom, and only atoms in the same cube meet; the exact distance filter runs
after the join. Rows compared are therefore only those that are close in
space, never all pairs of two structures.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def distance(a: str, b: str) -> Column:
    """Euclidean distance between the x, y, z columns prefixed ``a`` and ``b``."""
    return F.sqrt(
        F.pow(F.col(f"{a}x") - F.col(f"{b}x"), 2)
        + F.pow(F.col(f"{a}y") - F.col(f"{b}y"), 2)
        + F.pow(F.col(f"{a}z") - F.col(f"{b}z"), 2)
    )


def _cell(prefix: str, size: float) -> list[Column]:
    return [F.floor(F.col(f"{prefix}{c}") / F.lit(size)).cast("long").alias(f"_c{c}") for c in "xyz"]


# Largest side (rows) that the joins here broadcast; a larger side is shuffled by key instead.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows (counted), else unchanged.

    The count reads only the small side (receptor atoms, irons of the
    receptor structures), whose size follows the number of structures.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def within(
    left: DataFrame, right: DataFrame, cutoff: float, keys: list[str] | None = None, broadcast_left: bool = False
) -> DataFrame:
    """All (left, right) row pairs closer than or at ``cutoff``, with column ``distance``.

    ``left`` columns must be prefixed ``l_`` (with l_x, l_y, l_z) and ``right``
    columns ``r_``. ``keys`` are extra equality columns present in both sides
    (for example the receptor structure a pose belongs to).
    """
    keys = keys or []
    lc = left.select("*", *_cell("l_", cutoff))
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in _OFFSETS])
    rc = right.select("*", *_cell("r_", cutoff)).select("*", F.explode(offs).alias("_o"))
    rc = rc.select(
        *[c for c in right.columns],
        *[(F.col(f"_c{c}") + F.col(f"_o.{o}")).alias(f"_c{c}") for c, o in zip("xyz", "ijk")],
    )
    side = broadcast_if_small(lc) if broadcast_left else lc
    j = side.join(rc, [*keys, "_cx", "_cy", "_cz"])
    d = distance("l_", "r_")
    return j.withColumn("distance", d).where(F.col("distance") <= cutoff).drop("_cx", "_cy", "_cz")


def kabsch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Proper rotation and translation from one row of pair sums (per group).

    Input columns: n, mean_r{x,y,z}, mean_t{x,y,z}, s_{ab} = sum of r_a * t_b.
    Output: the same key columns plus r11..r33 and t1, t2, t3 with
    target ~= R @ reference + t.
    """
    rows = []
    for _, row in pdf.iterrows():
        n = row["n"]
        mr = np.array([row["mean_rx"], row["mean_ry"], row["mean_rz"]])
        mt = np.array([row["mean_tx"], row["mean_ty"], row["mean_tz"]])
        s = np.array([[row[f"s_{a}{b}"] for b in "xyz"] for a in "xyz"])
        h = s - n * np.outer(mr, mt)
        u, _, vt = np.linalg.svd(h)
        d = np.sign(np.linalg.det(vt.T @ u.T)) or 1.0
        r = vt.T @ np.diag([1.0, 1.0, d]) @ u.T
        t = mt - r @ mr
        out = {c: row[c] for c in pdf.columns if c.startswith("key_")}
        out.update({f"r{i + 1}{j + 1}": float(r[i, j]) for i in range(3) for j in range(3)})
        out.update({"t1": float(t[0]), "t2": float(t[1]), "t3": float(t[2])})
        rows.append(out)
    cols = [c for c in pdf.columns if c.startswith("key_")] + [f"r{i}{j}" for i in (1, 2, 3) for j in (1, 2, 3)] + ["t1", "t2", "t3"]
    return pd.DataFrame(rows, columns=cols)


def pair_sums(pairs: DataFrame, key: str) -> DataFrame:
    """Per ``key``: pair count, centroids and the 9 cross sums of reference (r*) and target (t*) coordinates."""
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.avg(f"r{c}").alias(f"mean_r{c}") for c in "xyz"] + [F.avg(f"t{c}").alias(f"mean_t{c}") for c in "xyz"]
    aggs += [F.sum(F.col(f"r{a}") * F.col(f"t{b}")).alias(f"s_{a}{b}") for a in "xyz" for b in "xyz"]
    return pairs.groupBy(F.col(key).alias("key_" + key)).agg(*aggs)


def superpose(pairs: DataFrame, key: str) -> DataFrame:
    """Best proper rotation R and translation t per ``key`` mapping reference points (rx, ry, rz)
    onto target points (tx, ty, tz). One small row per key goes through numpy's 3x3 SVD."""
    sums = pair_sums(pairs, key)
    schema = f"key_{key} string, " + ", ".join(f"r{i}{j} double" for i in (1, 2, 3) for j in (1, 2, 3)) + ", t1 double, t2 double, t3 double"
    fit = sums.groupBy("key_" + key).applyInPandas(kabsch, schema)
    return fit.withColumnRenamed("key_" + key, key)


def apply_transform(df: DataFrame, x: str = "x", y: str = "y", z: str = "z") -> list[Column]:
    """Rotated and shifted coordinates, given columns r11..r33 and t1, t2, t3 on the rows."""
    cx, cy, cz = F.col(x), F.col(y), F.col(z)
    return [
        (F.col("r11") * cx + F.col("r12") * cy + F.col("r13") * cz + F.col("t1")).alias("x"),
        (F.col("r21") * cx + F.col("r22") * cy + F.col("r23") * cz + F.col("t2")).alias("y"),
        (F.col("r31") * cx + F.col("r32") * cy + F.col("r33") * cz + F.col("t3")).alias("z"),
    ]
