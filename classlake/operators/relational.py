"""Relational patterns that SQL states in one clause and Spark spells out.

* ``latest_row``      - DISTINCT ON (key) ... ORDER BY: one row per key, picked
                        by an aggregate over a struct, so it combines map-side.
* ``top_with_ties``   - FETCH FIRST n ROWS WITH TIES.
* ``gt_all``          - x > ALL (subquery) with three-valued logic.
* ``asof_latest``     - for each left row, the latest right row at or before
                        its time on the same key (a lateral ``ORDER BY ... LIMIT 1``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_row(df: DataFrame, key: Sequence[str], order: Sequence[str],
               keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` tuple.

    Compares the tuple left to right, NULL lowest.  The pick is an ordinary
    aggregate (max of a struct), so partial results merge before the shuffle
    and a key with millions of rows costs one row per map task.
    """
    key = list(key)
    keep = [c for c in (keep or df.columns) if c not in key]
    payload = [c for c in keep if c not in order]
    picked = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*key).agg(picked.alias("__pick")).select(
        *key, *[F.col(f"__pick.{c}").alias(c) for c in keep])


def top_with_ties(df: DataFrame, n: int, by: str, descending: bool = True) -> DataFrame:
    """The first ``n`` rows by ``by`` plus every further row tied with the n-th.

    The n-th value comes from a bounded top-n sort (each task keeps n rows),
    then all rows at or beyond it are kept with a filter against that one
    value: no global sort of the table.
    """
    order = F.col(by).desc() if descending else F.col(by).asc()
    known = df.filter(F.col(by).isNotNull())
    head = known.select(by).orderBy(order).limit(n)
    count = head.agg(F.count(F.lit(1))).scalar()
    cut = head.agg(F.min(by) if descending else F.max(by)).scalar()
    beyond = F.col(by) >= cut if descending else F.col(by) <= cut
    return known.filter((count < F.lit(n)) | beyond)


def gt_all(x: Column, peer_count: Column, peer_max: Column, peer_nulls: Column) -> Column:
    """Three-valued ``x > ALL (peers)`` from summary statistics of the peers.

    True when there are no peers; false when ``x`` is known and some known
    peer is at least ``x``; NULL when ``x`` is NULL or some peer is NULL;
    true otherwise.
    """
    return (F.when(peer_count == 0, F.lit(True))
            .when(x.isNotNull() & peer_max.isNotNull() & (peer_max >= x), F.lit(False))
            .when(x.isNull() | (peer_nulls > 0), F.lit(None).cast("boolean"))
            .otherwise(F.lit(True)))


def asof_latest(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str,
                right_time: str, right_order: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Attach to each left row the latest right row on the same key at or before its time.

    Both sides are unioned and sorted once per key; a running ``last`` over
    the right rows carries the latest match forward.  At equal times right
    rows sort first, so a change made at the very moment counts as "at or
    before".  ``right_order`` breaks ties between right rows (greatest last).
    Left rows without a match get NULLs.
    """
    key = list(key)
    payload = F.struct(*[F.col(c) for c in right_cols])
    l_cols = left.columns
    l = left.select(*[F.col(c) for c in l_cols],
                    F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
                    *[F.lit(None).cast(right.schema[c].dataType).alias(f"__o{i}")
                      for i, c in enumerate(right_order)],
                    F.lit(None).cast(payload_type(right, right_cols)).alias("__payload"))
    r = right.select(*[F.col(c) if c in key else F.lit(None).cast(left.schema[c].dataType).alias(c)
                       for c in l_cols],
                     F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
                     *[F.col(c).alias(f"__o{i}") for i, c in enumerate(right_order)],
                     payload.alias("__payload"))
    w = Window.partitionBy(*key).orderBy(
        "__t", "__side", *[f"__o{i}" for i in range(len(right_order))]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = l.unionByName(r).withColumn("__m", F.last("__payload", ignorenulls=True).over(w))
    return both.filter(F.col("__side") == 1).select(
        *[F.col(c) for c in l_cols], *[F.col(f"__m.{c}").alias(c) for c in right_cols])


def payload_type(df: DataFrame, cols: Sequence[str]):
    from pyspark.sql.types import StructField, StructType
    return StructType([StructField(c, df.schema[c].dataType, True) for c in cols])
