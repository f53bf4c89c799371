"""Exact order statistics without holding a group in one task.

Spark's exact ``percentile`` and ``mode`` aggregates keep every distinct
value of a group in one aggregation buffer, and a group's buffers are merged
in a single task.  For a few huge groups (one per statement command, say)
that is one task holding billions of values.

``values_at_ranks`` finds the value of given ranks by narrowing value ranges
instead (a distributed selection): each pass cuts the current range of every
target into ``buckets`` equal slices, counts the rows per slice with an
ordinary grouped count (map-side combined), and keeps the slice that holds the
target rank, until that slice holds a single value.  Each pass scans only the
rows inside the current ranges; the state is one small row per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classlake.session import cut_lineage


def _on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def values_at_ranks(data: DataFrame, group: Sequence[str], value: str, targets: DataFrame,
                    buckets: int = 4096) -> DataFrame:
    """The ``value`` at each 1-based ``rank`` of ``targets`` within its group.

    ``data`` holds ``group`` columns and a non-NULL numeric ``value``;
    ``targets`` holds ``group`` columns and ``rank`` (1 to the group's row
    count).  Returns ``group..., rank, v``.  Ties count as separate ranks, as
    in ORDER BY.
    """
    group = list(group)
    g = [f"__g{i}" for i in range(len(group))]
    # Every pass reads the same narrow rows, so they are stored once.
    d = cut_lineage(data.select(*[F.col(c).alias(n) for c, n in zip(group, g)],
                    F.col(value).cast("double").alias("v")))
    t = targets.select(*[F.col(c).alias(n) for c, n in zip(group, g)], F.col("rank").cast("long").alias("rank"))
    bounds = d.groupBy(*g).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("size"))
    state = t.join(bounds, _on(t, bounds, g)).select(
        *[t[c] for c in g], "rank", "lo", "hi", F.lit(0).cast("long").alias("below"), "size")
    found = []
    while True:
        done = state.filter(F.col("lo") == F.col("hi"))
        found.append(done.select(*g, "rank", F.col("lo").alias("v")))
        active = state.filter(F.col("lo") < F.col("hi"))
        if active.limit(1).count() == 0:
            break
        j = d.join(active, _on(d, active, g)).filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        slot = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * buckets),
                       F.lit(buckets - 1)).cast("int")
        key = [active[c] for c in g] + [active["rank"], active["below"]]
        counts = j.groupBy(*key, slot.alias("slot")).agg(
            F.count(F.lit(1)).alias("cnt"), F.min("v").alias("mn"), F.max("v").alias("mx"))
        w = Window.partitionBy(*g, "rank").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.col("below") + F.coalesce(F.sum("cnt").over(w), F.lit(0)))
        pick = counts.filter((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("cnt")))
        state = cut_lineage(pick.select(*g, "rank", F.col("mn").alias("lo"), F.col("mx").alias("hi"),
                                 F.col("before").alias("below"), F.col("cnt").alias("size")))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(*[F.col(n).alias(c) for n, c in zip(g, group)], "rank", "v")


def most_frequent(data: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The most frequent non-NULL ``value`` per group, ties to the smallest value.

    Counts per (group, value) combine map-side; the pick is a min over a
    struct, so no group is gathered in one buffer.
    """
    group = list(group)
    c = data.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__k"))
    best = c.groupBy(*group).agg(F.min(F.struct((-F.col("__k")).alias("nk"), F.col(value).alias("x"))).alias("b"))
    return best.select(*group, F.col("b.x").alias(value))
