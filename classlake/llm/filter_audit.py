"""What text filters remove, alone and in any order, counted from sorted lists of the rows that fail them.

Every filter, and every label that a loss is measured by, has one ascending
list of row numbers for each part of the corpus.  Lists are kept in ranges of
at most ``RANGE`` rows, so the largest part is spread over many tasks.  One
merge over all lists of a range tells how many rows each combination of lists
shares; where only one list has rows, the merge gallops to the next row of
another.  All unions and differences, and so the effect of every order of the
filters, are sums of these sizes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import read, with_group
from classlake.session import cut_lineage

#: Most rows in a range; a power of two, so that a range never spans two partitions.
RANGE = 1 << 16
END = 1 << 63
WORD = r"[^\x20\x09-\x0D]+"


def gallop(ids: Sequence[int], start: int, bound: int) -> int:
    """First position after ``start`` whose id isn't below ``bound``; steps double until they pass it."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        start += step
        step *= 2
    return bisect_left(ids, bound, start + 1, min(start + step, len(ids)))


def overlaps(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids each combination of ascending lists shares; bit ``i`` of a combination stands for list ``i``."""
    sizes: Counter[int] = Counter()
    at = [0] * len(lists)
    heads = [ids[0] if ids else END for ids in lists]
    while (lowest := min(heads)) < END:
        holders = [i for i, head in enumerate(heads) if head == lowest]
        bound = lowest + 1
        if len(holders) == 1:
            heads[holders[0]] = END
            bound = min(heads)
        for i in holders:
            start, at[i] = at[i], gallop(lists[i], at[i], bound)
            heads[i] = lists[i][at[i]] if at[i] < len(lists[i]) else END
        sizes[sum(1 << i for i in holders)] += at[i] - start
    return sizes


def failed_rows(docs: DataFrame, filters: dict[str, Column | None], marks: dict[str, DataFrame],
                part: str, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows without their texts, and ``part, row, list`` for each list that holds a row."""
    tested = {name: fails for name, fails in filters.items() if fails is not None}
    rows = cut_lineage(docs.select(
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.col(f"`{key}`").alias("key"),
        F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)).alias("digest"),
        *[fails.alias(f"fails_{i}") for i, fails in enumerate(tested.values())]))
    failed = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.col(f"fails_{i}"), F.lit(name))
                                                                   for i, name in enumerate(tested)]))
    entries = rows.select("part", "row", F.explode(failed).alias("list"))
    for name in [name for name, fails in filters.items() if fails is None]:
        same = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("key").alias("first")).filter("n > 1")
        entries = entries.union(with_group(rows, same, ["digest"]).filter("key > first").select("part", "row", F.lit(name)))
    for name, marked in marks.items():
        marked = marked.select(F.col(f"`{key}`").alias("key")).distinct()
        entries = entries.union(rows.join(marked, "key", "left_semi").select("part", "row", F.lit(name)))
    return rows, entries


def shared_sizes(entries: DataFrame, names: list[str]) -> DataFrame:
    """``part, members, n``: how many rows of a part are in exactly the lists that the bits of ``members`` name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = overlaps([column[i].as_py() for column in batch.columns[1:]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * len(sizes), pa.string()), pa.array(sizes.keys(), pa.int64()),
                     pa.array(sizes.values(), pa.int64())], names=["part", "members", "n"])

    lists = entries.groupBy("part", F.shiftright("row", RANGE.bit_length() - 1).alias("range")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("row")))).alias(f"list_{i}")
        for i, name in enumerate(names)])
    return lists.drop("range").mapInArrow(run, "part string, members long, n long") \
        .groupBy("part", "members").agg(F.sum("n").alias("n"))


def audit(docs: DataFrame, filters: dict[str, Column | None], marks: dict[str, DataFrame],
          part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The effect of each filter at each step of every order of the filters, for each part of ``docs``.

    ``filters`` maps a filter's name to a condition that is true where a row
    fails it, or to None for the filter that rejects a text which a row with a
    smaller ``key`` has too.  ``marks`` maps the name of a result column to rows
    with the keys of documents whose loss is counted there.

    Every row counts, repeated ones too.  Rows with equal keys aren't copies of
    each other, and a null key is neither smaller nor larger than another.  A
    null part is the empty string, a null text the empty text, and a condition
    that is null isn't failed.  Columns of ``docs`` that aren't named here play
    no part.  Without rows there is no part and no result.
    """
    names = [*filters, *marks]
    bit = {name: 1 << i for i, name in enumerate(names)}
    everything = sum(bit[name] for name in filters)
    rows, entries = failed_rows(docs, filters, marks, part, key, text)
    # No combination is 0, so that number stands for all rows of a part.
    sizes = shared_sizes(entries, names).union(rows.groupBy("part").agg(F.lit(0).cast("long"), F.count("*")))

    orders = [("".join(order), step + 1, bit[name], sum(bit[other] for other in order[:step]))
              for order in permutations(filters) for step, name in enumerate(order)]
    steps = sorted({(here, before) for _, _, here, before in orders})
    step = F.explode(F.array(*[F.struct(F.lit(here).alias("here"), F.lit(before).alias("before")) for here, before in steps]))

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    new = "members & here != 0 and members & before = 0"
    effects = sizes.select("*", step.alias("step")).select("part", "members", "n", "step.*").groupBy("part", "here", "before").agg(
        (total("members = 0") - total("members & (here | before) != 0")).alias("kept"), total(new).alias("removed"),
        total("members & here != 0 and members & before != 0").alias("redundant"),
        total(f"members & {everything} = here").alias("unique_fails"),
        *[total(f"{new} and members & {bit[name]} != 0").alias(name) for name in marks])
    times = F.element_at(F.array(*[F.lit(factorial(i) * factorial(len(filters) - 1 - i)) for i in range(len(filters))]),
                         F.bit_count("before") + 1)
    share = effects.groupBy("part", "here").agg(F.sum(F.col("removed") * times).alias("shapley"))
    table = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, here int, before int")
    return effects.join(share, ["part", "here"]).join(F.broadcast(table), ["here", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley")


def text_filters(text: str = "text") -> dict[str, Column | None]:
    """A: under 200 words. B: under half of the words differ. C: over 3 % capitals. D: has symbols. E: repeats a text."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(whole), "D": whole.rlike(r"[#$%&*|]"), "E": None}


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each language, in all 120 orders, and how many good and toxic documents go."""
    labels = read(spark, data_dir, "labels")
    return audit(read(spark, data_dir, "documents"), text_filters(),
                 {"good_lost": labels.filter("quality = 1"), "toxic_lost": labels.filter("toxic = 1")})
