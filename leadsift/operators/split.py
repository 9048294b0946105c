"""Repeatable splits and samples keyed by a seeded hash of the row key.

The hash depends only on the key and the seed, so a split does not change
with row order or partitioning. Exact test counts come from row positions
along (hash, key) per class, computed with ``prefix_sums`` so a large class
is spread over many tasks rather than one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsift.operators.rank import prefix_sums


def seeded_hash(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(k, F.lit(seed))


def exact_share_split(
    df: DataFrame, key: str, seed: int, test_share: float = 0.2, strata: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_share * n) rows per stratum, the smallest seeded hashes."""
    h = df.withColumn("_h", seeded_hash(key, seed))
    p = prefix_sums(h, [F.col("_h").asc(), F.col(key).asc()], {"_one": F.lit(1)}, strata)
    k = F.ceil(F.lit(test_share) * F.col("_one_total"))
    return p.withColumn("is_test", F.col("_one_before") < k).drop("_h", "_one_upto", "_one_before", "_one_total")


def seeded_sample(df: DataFrame, key: str, seed: int, n: int) -> DataFrame:
    """At most ``n`` rows: the smallest seeded hashes (all rows when there are fewer)."""
    h = df.withColumn("_h", seeded_hash(key, seed))
    p = prefix_sums(h, [F.col("_h").asc(), F.col(key).asc()], {"_one": F.lit(1)})
    return p.where(F.col("_one_before") < n).drop("_h", "_one_upto", "_one_before", "_one_total")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class present: n_class and weight = n / (k * n_class)."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n_class"))
    # One row per class: a handful of rows, so the whole-table window is tiny.
    whole = Window.partitionBy()
    return g.select(
        label,
        "n_class",
        (F.sum("n_class").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_class"))).alias("weight"),
    )
