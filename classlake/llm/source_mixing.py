"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: the characters it should contribute to
the mix over the characters it has.  Each document then occurs a Poisson
number of times with that mean.  The draw inverts the distribution at a number
hashed from the document and a seed, so any task that computes it again, on
any cluster, gets the same copies.  The copies are dealt out by a hash and
sorted by it, which leaves them in one global random order.

A null source is a source of its own.  Documents without text count as one
character, so a source that holds nothing else still has a finite rate.
Repeated rows draw the same number; copies of a text under other ids draw
their own.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import free_name, read

#: Without target weights, a source's weight is its size to this power.
TEMPERATURE = 0.5
#: Sources whose rates are sent to every task; with more of them the rates are joined by a shuffle.
BROADCAST_SOURCES = 100_000
SEED = 20_240_601


def rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0,
          source: str = "source", text: str = "text") -> DataFrame:
    """``source, characters, rate``: how often each document of a source should occur on average.

    ``weights`` need not sum to one; a source missing from it is left out of
    the mix (rate 0).  The mix holds ``epochs`` times the characters of ``docs``.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.greatest(F.length(text), F.lit(1)).cast("double")).alias("characters"))
    if weights is None:
        weight = F.pow("characters", F.lit(TEMPERATURE))
    elif weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(F.when(F.col("source").isNotNull(), F.element_at(given, F.col("source"))), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("characters").alias("all_characters"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return sizes.crossJoin(F.broadcast(totals)).select(
        "source", "characters", (F.lit(epochs) * share * F.col("all_characters") / F.col("characters")).alias("rate"))


def poisson(rate: Column, uniform: Column) -> Column:
    """The Poisson variable with mean ``rate`` at ``uniform``: how many of 0, 1, 2, ... have a distribution function up to it.

    Only the running sum is kept, so the work follows the copies made.  Terms
    are built from their logarithms, so that large rates don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.lit(0.0).alias("sum"), F.lit(0).alias("times"))

    def add(state: Column, k: Column) -> Column:
        factorial = state["log_factorial"] + F.log(F.greatest(k, F.lit(1)).cast("double"))
        total = state["sum"] + F.exp(k * F.log(rate) - rate - factorial)
        return F.struct(factorial.alias("log_factorial"), total.alias("sum"),
                        (state["times"] + (total <= uniform).cast("int")).alias("times"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, add, lambda s: s["times"])).otherwise(0)


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = SEED,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The columns of ``docs`` plus ``copy`` (1, 2, ...), a row for each time a document occurs, shuffled.

    A column of ``docs`` that is called ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    rate, name = free_name(docs, "mix_rate"), free_name(docs, "mix_source")
    table = rates(docs, weights, epochs, source, text).select(F.col("source").alias(name), F.col("rate").alias(rate))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    identity = [F.col(key), F.xxhash64(F.col(text))]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) * F.lit(2.0 ** -53)
    place = free_name(docs, "mix_place")
    return (docs.join(table, F.col(source).eqNullSafe(F.col(name)))
            .withColumn("copy", poisson(F.col(rate), uniform)).filter("copy > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy"))))
            .withColumn(place, F.xxhash64(F.lit(seed + 1), *identity, F.col("copy")))
            .repartition(F.col(place)).sortWithinPartitions(place)
            .select(*[F.col(f"`{c}`") for c in docs.columns], "copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to temperature-smoothed source weights, in random order."""
    return mix(read(spark, data_dir, "documents"))
