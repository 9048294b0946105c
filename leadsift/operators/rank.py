"""Ranks and running totals over a global order without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
These operators instead range-partition by the order, take running sums
inside each range partition, and add the totals of all earlier partitions
from a small table with one row per partition (broadcast, its size bounded
by the partition count). Ranks are computed on the table of distinct values
with their counts, which Spark pre-aggregates map-side, so a value held by a
large share of the rows is one row there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsift.session import written

_PID = "_rank_pid"


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``sums`` along ``order`` (restarting per ``partition_by``).

    For every name ``x`` in ``sums`` three columns are added: ``x_upto``
    (total up to and including the row), ``x_before`` (strictly before the
    row) and ``x_total`` (total of the whole partition). ``order`` must be a
    total order (unique within each partition) for the results to be exact
    and repeatable; tables of distinct values are.
    """
    part = [F.col(c) for c in partition_by]
    base = df.select("*", *[c.alias(f"{n}_w") for n, c in sums.items()])
    # Range bounds come from a sample of the plan at hand, so the dealt rows are written once: totals
    # and rows from two runs of the plan could disagree on them.
    ranged = written(base.repartitionByRange(*[p.asc() for p in part], *order).withColumn(_PID, F.spark_partition_id()), "ranged")
    local = Window.partitionBy(_PID, *part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.select("*", *[F.sum(f"{n}_w").over(local).alias(f"{n}_run") for n in sums])
    totals = ranged.groupBy(_PID, *part).agg(*[F.sum(f"{n}_w").alias(f"{n}_t") for n in sums])
    earlier = Window.partitionBy(*part).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    offsets = totals.select(
        _PID,
        *part,
        *[F.coalesce(F.sum(f"{n}_t").over(earlier), F.lit(0)).alias(f"{n}_off") for n in sums],
        *[F.sum(f"{n}_t").over(whole).alias(f"{n}_total") for n in sums],
    )
    if not partition_by:
        # One row per range partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    out = ranged.join(offsets, [_PID, *partition_by])
    cols = [c for c in df.columns]
    extra = []
    for n in sums:
        upto = F.col(f"{n}_off") + F.col(f"{n}_run")
        extra += [upto.alias(f"{n}_upto"), (upto - F.col(f"{n}_w")).alias(f"{n}_before"), F.col(f"{n}_total")]
    return out.select(*cols, *extra)


def value_ranks(
    df: DataFrame, value: str, ascending: bool = True, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Distinct non-null values of ``value`` with their count and ranks.

    Columns: partition columns, ``value``, ``n`` (rows holding it),
    ``rank_min`` (1 + rows strictly better), ``rank_avg`` (mean of the
    tied positions) and ``n_total`` (non-null rows of the partition).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("n"))
    o = F.col(value).asc() if ascending else F.col(value).desc()
    p = prefix_sums(counts, [o], {"c": F.col("n")}, partition_by)
    return p.select(
        *partition_by,
        value,
        "n",
        (F.col("c_before") + 1).alias("rank_min"),
        (F.col("c_before") + (F.col("n") + 1) / 2.0).alias("rank_avg"),
        F.col("c_total").alias("n_total"),
    )


def add_rank(
    df: DataFrame,
    value: str,
    out: str,
    ascending: bool = True,
    nulls: str = "keep",
    method: str = "min",
) -> DataFrame:
    """Add a global rank of ``value`` as column ``out``.

    ``method`` 'min' gives tied rows the smallest position, 'average' the mean
    position. ``nulls`` 'keep' leaves NULL values unranked; 'bottom' gives
    them all rank (non-null rows + 1).
    """
    r = value_ranks(df, value, ascending)
    pick = "rank_min" if method == "min" else "rank_avg"
    ranks = r.select(F.col(value).alias("_rv"), F.col(pick).alias("_rk"))
    joined = df.join(ranks, df[value] == ranks["_rv"], "left")
    if nulls == "bottom":
        n_nonnull = df.agg(F.count(F.col(value))).scalar()
        rank = F.when(F.col(value).isNull(), n_nonnull + 1).otherwise(F.col("_rk"))
    else:
        rank = F.col("_rk")
    cast = "long" if method == "min" else "double"
    return joined.select(*[df[c] for c in df.columns], rank.cast(cast).alias(out))


def row_positions(df: DataFrame, order: Sequence[Column], out: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """0-based position of every row along a total ``order`` (restarting per ``partition_by``)."""
    p = prefix_sums(df, order, {"_one": F.lit(1)}, partition_by)
    return p.withColumn(out, F.col("_one_before")).drop("_one_upto", "_one_before", "_one_total")
