"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  In
the course log one shared account owns a large share of all statements, so
that task would run far longer than the rest.  The helpers here split each
key's ordered rows into chunks (for example one calendar day) and combine
small per-chunk summaries instead:

* ``running_sums`` - running totals: a window inside each (key, chunk) plus
  a carry-in from the totals of earlier chunks of the same key.
* ``rolling_rows`` - a frame of the last ``n`` rows: rows are numbered with
  ``running_sums``, cut into blocks of ``n`` and each block sees a copy of the
  block before it, so a window never spans more than ``2n`` rows.
* ``trailing_time_counts`` - aggregates over a trailing time range: rows are
  cut into buckets as wide as the range and each bucket sees a copy of the
  bucket before it.

The chunk column must not decrease along the order (a day of the ordering
timestamp, say).  All of them return the input rows with new columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlake.functions.course import micros


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running_sums(df: DataFrame, key: Sequence[str], chunk: str, order: Sequence,
                 sums: Mapping[str, Column]) -> DataFrame:
    """Add running sums per ``key`` in ``order``, up to and including each row.

    ``sums`` maps each new column name to the per-row value it adds up.
    """
    key = list(key)
    inside = Window.partitionBy(*key, chunk).orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(v).over(inside).alias(f"__loc_{n}") for n, v in sums.items()])
    totals = df.groupBy(*key, chunk).agg(*[F.sum(v).alias(f"__tot_{n}") for n, v in sums.items()])
    before = Window.partitionBy(*key).orderBy(chunk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*key, chunk, *[
        F.coalesce(F.sum(f"__tot_{n}").over(before), F.lit(0)).alias(f"__carry_{n}")
        for n in sums])
    out = local.join(carry, [*key, chunk], "inner")
    return out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__carry_{n}") + F.col(f"__loc_{n}")).alias(n) for n in sums])


def row_numbers(df: DataFrame, key: Sequence[str], chunk: str, order: Sequence,
                name: str = "rn") -> DataFrame:
    """Number rows from 1 per key in order, without a window over the whole key."""
    return running_sums(df, key, chunk, order, {name: F.lit(1)}).withColumn(
        name, F.col(name).cast("long"))


def rolling_rows(df: DataFrame, key: Sequence[str], rn: str, n: int,
                 aggs: Mapping[str, Column]) -> DataFrame:
    """Aggregate over each row and the ``n - 1`` rows before it (by row number ``rn``).

    ``aggs`` maps new column names to aggregate expressions (``F.avg(...)``).
    """
    key = list(key)
    block = F.floor((F.col(rn) - 1) / F.lit(n))
    own = df.withColumn("__block", block).withColumn("__target", F.lit(True))
    ctx = df.withColumn("__block", block + 1).withColumn("__target", F.lit(False))
    w = Window.partitionBy(*key, "__block").orderBy(rn).rowsBetween(-(n - 1), Window.currentRow)
    both = own.unionByName(ctx)
    out = both.select("*", *[a.over(w).alias(name) for name, a in aggs.items()])
    return out.filter("__target").drop("__block", "__target")


def trailing_time_counts(df: DataFrame, key: Sequence[str], ts: str, width_us: int,
                         aggs: Mapping[str, Column]) -> DataFrame:
    """Aggregate, for each row, the rows of its key with time in [ts - width, ts].

    Rows at exactly the same time as the current one are included.  ``aggs``
    maps new column names to aggregate expressions.
    """
    key = list(key)
    t = micros(ts)
    bucket = F.floor(t / F.lit(width_us))
    base = df.withColumn("__t", t)
    own = base.withColumn("__bucket", bucket).withColumn("__target", F.lit(True))
    ctx = base.withColumn("__bucket", bucket + 1).withColumn("__target", F.lit(False))
    w = Window.partitionBy(*key, "__bucket").orderBy("__t").rangeBetween(-width_us, 0)
    out = own.unionByName(ctx).select("*", *[a.over(w).alias(n) for n, a in aggs.items()])
    return out.filter("__target").drop("__t", "__bucket", "__target")
