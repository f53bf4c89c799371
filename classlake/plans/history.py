"""One ordered history of everything each learner did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.operators.running import row_numbers
from classlake.sources.store import save_divided_table
from classlake.sources.tables import grade_changes, load, scripts, statements

#: Groups of learners that the stored history is divided into.
GROUPS = 32


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``learner_id, happened_at, kind, source_id, task_id`` for every dated event of the course tables."""
    learners, sessions = load(spark, data_dir, "learners"), load(spark, data_dir, "db_sessions")

    def kind(df: DataFrame, name: str, at: str, source: str, task: Column = F.lit(None)) -> DataFrame:
        return df.filter(F.col(at).isNotNull()).select("learner_id", F.col(at).alias("happened_at"), F.lit(name).alias("kind"),
                                                       F.col(source).alias("source_id"), task.cast("int").alias("task_id"))

    return reduce(DataFrame.union, [
        kind(learners, "enrolled", "enrolled_at", "learner_id"), kind(learners, "left", "left_at", "learner_id"),
        kind(sessions, "connected", "connected_at", "session_id"), kind(sessions, "disconnected", "disconnected_at", "session_id"),
        kind(statements(spark, data_dir, ["learner_id", "started_at"]), "statement", "started_at", "log_seq"),
        kind(scripts(spark, data_dir), "pushed", "pushed_at", "script_id", F.col("task_id")),
        kind(grade_changes(spark, data_dir), "grade_change", "changed_at", "change_id", F.col("task_id"))])


def learner_history(spark: SparkSession, data_dir: str, name: str = "learner_history") -> DataFrame:
    """Number each learner's events in order and store them by month and group of learners.

    Events are numbered within days, which carry over to the next, so the
    busiest account isn't one long window.  Filtering the stored table by
    ``month`` or by a ``learner_id`` reads only the files of that month or group.
    """
    dated = events(spark, data_dir).withColumn("day", F.to_date("happened_at"))
    numbered = row_numbers(dated, ["learner_id"], "day", ["happened_at", "kind", "source_id"], "event_no")
    stored = save_divided_table(spark, numbered.withColumn("month", F.date_format("happened_at", "yyyy-MM")).drop("day"),
                                name, "learner_id", GROUPS, "month")
    return stored.select("learner_id", "event_no", "happened_at", "kind", "source_id", "task_id")
