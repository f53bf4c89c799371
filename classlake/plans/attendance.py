"""Attendance of learners, kept up to date batch by batch.

What is stored for a learner are the stretches of days attended in a row.
Two such states merge into the state of both, whatever days they hold and
however often a day occurs, so a batch costs its own rows and the stored
stretches, never the log before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.sources.store import write_version
from classlake.sources.tables import load


def merged(stretches: DataFrame) -> DataFrame:
    """``learner_id, first_day, last_day`` with overlapping and neighbouring stretches joined into one."""
    before = Window.partitionBy("learner_id").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_day") <= F.date_add(reached, 1), 0).otherwise(1)
    return stretches.distinct().withColumn("starts", starts).withColumn("number", F.sum("starts").over(before)) \
        .groupBy("learner_id", "number").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")) \
        .drop("number")


def take_in(spark: SparkSession, batch: DataFrame, state: DataFrame | None = None, name: str = "attendance") -> DataFrame:
    """The state after a batch of log rows, stored as the next version of table ``name``."""
    day = F.to_date("started_at")
    new = batch.select("learner_id", day.alias("first_day"), day.alias("last_day")).distinct()
    return write_version(spark, merged(new if state is None else state.union(new)), name, view=False)


def book(state: DataFrame) -> DataFrame:
    """Days attended, the longest stretch (the earliest of equal ones) and the last day of each learner."""
    days = F.date_diff("last_day", "first_day") + 1
    longest = F.min(F.struct((-days).alias("minus"), "first_day"))
    return state.groupBy("learner_id").agg(F.sum(days).cast("int").alias("active_days"), longest.alias("longest"),
                                           F.max("last_day").alias("last_day")) \
        .select("learner_id", "active_days", (-F.col("longest.minus")).alias("longest_run"),
                F.col("longest.first_day").alias("run_start"), "last_day")


def attendance_book(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Attendance of every learner in the log, taken in as several batches in order of arrival."""
    log = load(spark, data_dir, "statement_log").select("learner_id", "started_at", "logged_at")
    first, last = log.agg(F.min("logged_at"), F.max("logged_at")).first()
    if first is None:
        return book(take_in(spark, log))
    state, ends = None, [first + (last - first) * i / batches for i in range(1, batches)]
    for start, end in zip([None, *ends], [*ends, None]):
        arrived = log if start is None else log.filter(F.col("logged_at") >= F.lit(start).cast("timestamp_ntz"))
        state = take_in(spark, arrived if end is None else arrived.filter(F.col("logged_at") < F.lit(end).cast("timestamp_ntz")), state)
    return book(state)
