"""Nearest-neighbour searches over fingerprint bit sets and descriptor vectors.

The exact set searches are those of ``operators.sets``. The approximate search bands MinHash signatures
so that only references landing in a common band bucket with the query are compared. Descriptor vectors
are searched exactly on an expanding grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsift.operators.sets import nearest_sets
from leadsift.session import written


def nearest_tanimoto(queries: DataFrame, q_key: str, refs: DataFrame, r_key: str, bits: str = "bits") -> DataFrame:
    """Per query: max Tanimoto similarity to any reference and the reference reaching it (ties: smallest key).

    Similarity |A and B| / |A or B|, 0 when both are empty. Without references it is 0 and the
    neighbour is NULL.
    """
    found = nearest_sets(queries, q_key, refs, r_key, 1, "tanimoto", bits)
    return queries.select(q_key).join(found, q_key, "left").select(
        q_key, F.coalesce("closeness", F.lit(0.0)).alias("max_similarity"), F.col("neighbour").alias("nn_" + r_key)
    )


def knn_bits(
    queries: DataFrame, q_key: str, refs: DataFrame, r_key: str, k: int, bits: str = "bits", exclude_self: bool = False
) -> DataFrame:
    """The k references nearest to each query by Euclidean distance of 0/1 vectors (ties: smaller key).

    With ``exclude_self`` the queries are among the references and their own key is skipped.
    Returns q_key, rank (1..k), ``neighbour`` (reference key) and distance.
    """
    found = nearest_sets(queries, q_key, refs, r_key, k, "agreement", bits, exclude_self)
    return found.select(q_key, "rank", "neighbour", F.sqrt(-F.col("closeness")).alias("distance"))


def band_keys(bits: Column, bands: int, rows: int, seed: int = 7) -> Column:
    """One bucket key per band: hash of the band number and its ``rows`` MinHash values, each the minimum of one seeded hash function over the set."""

    def least(i: Column) -> Column:
        return F.coalesce(F.array_min(F.transform(bits, lambda b: F.xxhash64(b, i, F.lit(seed)))), F.lit(0))

    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.transform(F.sequence(b * rows, b * rows + (rows - 1)), least)),
    )


def approx_nearest_tanimoto(
    queries: DataFrame, q_key: str, refs: DataFrame, r_key: str, bits: str = "bits", bands: int = 25, rows: int = 3
) -> DataFrame:
    """Per query: the best reference among those sharing a MinHash band bucket, with its true similarity.

    A pair of similarity s shares some bucket with probability 1 - (1 - s^rows)^bands
    (0.96 at s = 0.5 for 25 bands of 3). References with equal bit sets are merged
    first (smallest key kept), so a bucket never holds copies of one set.
    Queries without any candidate get similarity 0 and a NULL neighbour.
    """
    r = refs.where(F.size(bits) > 0).groupBy(bits).agg(F.min(r_key).alias("r_id"))
    r = r.select("r_id", F.col(bits).alias("r_bits"), F.explode(band_keys(F.col(bits), bands, rows)).alias("bucket"))
    q = queries.where(F.size(bits) > 0).select(
        F.col(q_key).alias("q_id"), F.col(bits).alias("q_bits"), F.explode(band_keys(F.col(bits), bands, rows)).alias("bucket")
    )
    # Pairs are scored where they meet, again in each bucket they share: only the best of a task are moved, never the pairs.
    inter = F.size(F.array_intersect("q_bits", "r_bits"))
    scored = q.join(r, "bucket").select("q_id", "r_id", (inter / (F.size("q_bits") + F.size("r_bits") - inter)).alias("s"))
    best = scored.groupBy("q_id", "s").agg(F.min("r_id").alias("rid")).groupBy("q_id").agg(F.max("s").alias("s"), F.max_by("rid", "s").alias("rid"))
    out = queries.select(F.col(q_key).alias("q_id")).join(best, "q_id", "left")
    return out.select(
        F.col("q_id").alias(q_key),
        F.coalesce("s", F.lit(0.0)).alias("max_similarity"),
        F.col("rid").alias("nn_" + r_key),
    )


def knn_dense(
    points: DataFrame, key: str, vec: str, k: int, start_cell: float = 1.0
) -> DataFrame:
    """The k nearest other points of every point by Euclidean distance of a fixed-length vector.

    Exact expanding-grid search: points are binned into cubes of side h;
    each point compares only with points in its own and the adjacent cubes,
    which contain every point within distance h. A point whose k-th
    neighbour found is within h is final; the others are retried with h
    doubled, until the cubes span all points. Ties go to the smaller key;
    points with a missing or infinite component take no part.
    """
    spark = points.sparkSession
    points = points.filter(F.forall(vec, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    first = points.select(vec).first()
    dim = len(first[0]) if first is not None else 0
    n_points = points.count()
    want = min(k, max(n_points - 1, 0))
    finished = []
    pending = points.select(F.col(key).alias("q_id"), F.col(vec).alias("q_v"))
    h = start_cell
    while want and pending.limit(1).count():

        def cells(v: Column, size: float = h) -> list[Column]:
            return [F.floor(F.element_at(v, i + 1) / F.lit(size)).cast("long").alias(f"_c{i}") for i in range(dim)]

        ref = points.select(F.col(key).alias("r_id"), F.col(vec).alias("r_v")).select("*", *cells(F.col("r_v")))
        offs = [[]]
        for _d in range(dim):
            offs = [o + [s] for o in offs for s in (-1, 0, 1)]
        off_arr = F.array(*[F.array(*[F.lit(s) for s in o]) for o in offs])
        q = pending.select("*", *cells(F.col("q_v"))).select("q_id", "q_v", *[f"_c{i}" for i in range(dim)], F.explode(off_arr).alias("_o"))
        q = q.select("q_id", "q_v", *[(F.col(f"_c{i}") + F.element_at("_o", i + 1)).alias(f"_c{i}") for i in range(dim)])
        j = q.join(ref, [f"_c{i}" for i in range(dim)]).where(F.col("q_id") != F.col("r_id"))
        d = F.sqrt(F.aggregate(F.zip_with("q_v", "r_v", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
        j = j.select("q_id", "r_id", d.alias("distance"))
        w = Window.partitionBy("q_id").orderBy(F.col("distance").asc(), F.col("r_id").asc())
        top = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= want)
        stats = top.groupBy("q_id").agg(F.count(F.lit(1)).alias("m"), F.max("distance").alias("dk"))
        done_ids = stats.where((F.col("m") == want) & (F.col("dk") <= h)).select("q_id")
        # Cut the lineage each round: the finished rows and the remaining queries are written.
        finished.append(written(top.join(done_ids, "q_id", "left_semi"), "grid-found"))
        pending = written(pending.join(done_ids, "q_id", "left_anti"), "grid-queries")
        h *= 2.0
    if not finished:
        return spark.createDataFrame([], f"{key} long, rank int, neighbour long, distance double")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(F.col("q_id").alias(key), F.col("rank").cast("int"), F.col("r_id").alias("neighbour"), "distance")
