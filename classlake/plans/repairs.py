"""Which later statement put a failed one right."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import failed, micros
from classlake.plans.search import words
from classlake.sources.tables import load, statements


class Repairs:
    """A table function over one session's statements in order; gives a row for each failure that is repaired.

    Statements pass by one at a time, copies of one after another.  Kept are
    only the failures that still wait for a repair, those with the same words
    together.
    """

    def __init__(self) -> None:
        self.waiting: dict[frozenset, list] = {}
        self.previous: Row | None = None

    def eval(self, row: Row) -> Iterator[tuple]:
        if not row["words"] or row == self.previous or not (self.waiting or row["failed"]):
            return
        self.previous = row
        here = frozenset(row["words"].split(" "))
        for text in [text for text in self.waiting if 3 * len(text & here) >= len(text) + len(here)]:
            group = self.waiting[text]
            group[0] += 1
            if not row["failed"]:
                for log_seq, at, before in group[1]:
                    yield log_seq, row["log_seq"], group[0] - before, (row["at"] - at) / 1_000_000
                del self.waiting[text]
        if row["failed"]:
            group = self.waiting.setdefault(here, [0, []])
            group[1].append((row["log_seq"], row["at"], group[0]))


def error_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed statement the first later one of its session that is like it and works, the tries and the time.

    Statements are alike when they share at least half of their different words.

    A session's statements are sorted in one task.  Their words travel as one
    short text each and copies are only passed over once sorted, so that a task
    holds little else.
    """
    failures = statements(spark, data_dir, ["session_id", "learner_id", "sqlstate"]) \
        .filter(F.col("session_id").isNotNull() & failed()).select("log_seq", "learner_id", "sqlstate")
    worded = load(spark, data_dir, "statement_log").filter("session_id IS NOT NULL").select(
        "session_id", "log_seq", failed().alias("failed"), micros("started_at").alias("at"),
        F.array_join(F.array_distinct(words("statement")), " ").alias("words"))
    repair = F.udtf(Repairs, returnType="log_seq long, repaired_by long, tries long, seconds double")
    repaired = repair(worded.asTable().partitionBy("session_id").orderBy("at", "log_seq", "failed", "words"))
    return failures.join(repaired, "log_seq", "left")
