"""Streaming ingestion and rollups of the statement log and grade change feed.

Each job reads new files since its last run and stores what a batch adds in a
folder of that batch.  A batch that runs again after a failure replaces its
folder, so a stop and restart neither loses nor repeats work.  No job waits
for late rows or drops them: results are merged when they are read.

1. ``dedup_log_stream`` removes re-shipped copies.  Copies of a log_seq are
   identical, so a batch is compared only with stored statements that were
   logged on the same days.
2. ``failure_rate_stream`` and ``activity_sessions_stream`` read that table as
   a stream and store small sums per batch.
3. ``grade_changes_stream_merge`` folds the change feed into the latest
   change per key and rewrites the next grades state for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.functions.course import count_if, failed, op_norm
from classlake.session import checkpoint_dir, store_dir, stream_state_dir
from classlake.sources.store import is_folder, merge_into_partitions, path_exists
from classlake.sources.tables import column_names, declared_schema, load

LOG_COLUMNS = column_names("statement_log")


def _tag(source: str) -> str:
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def read_stream(spark: SparkSession, folder: str, table: str, files: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Read a table's Parquet files in ``folder`` as a stream with the table's declared schema.

    ``files`` is a file-name pattern selecting the table's files when the
    folder holds several tables (``statement_log.parquet``, say).
    """
    r = spark.readStream.schema(declared_schema(table))
    if files:
        r = r.option("pathGlobFilter", files)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table of the data folder read as a stream (new files are new input).

    The table is either a Parquet folder ``<table>.parquet`` or one or more
    Parquet files named ``<table>*.parquet`` directly in the data folder.
    """
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, folder):
        return read_stream(spark, folder, table, None, files_per_batch)
    return read_stream(spark, data_dir.rstrip("/"), table, f"{table}*.parquet", files_per_batch)


# Number of learner buckets that partition the streamed result tables.
LEARNER_BUCKETS = 64


def learner_bucket(col: str):
    """Partition bucket of a learner: a stable hash of its id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LEARNER_BUCKETS)).cast("int")


def _once(batch: DataFrame, write) -> None:
    """Run a foreachBatch writer on a persisted batch.

    The writer runs several actions on the batch; persisting it computes the
    micro-batch (and any state update function in it) once, not per action.
    """
    batch.persist()
    try:
        write(batch)
    finally:
        batch.unpersist()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_batches(spark: SparkSession, stream: DataFrame, name: str,
                  rows: Callable[[DataFrame, int], DataFrame], partition_by: str | None = None) -> str:
    """Store what ``rows`` makes of each new batch (given its number) in the batch's own folder of table ``name``.

    Returns the folder of the table.
    """
    out = f"{store_dir(spark)}/{name}"

    def write(batch: DataFrame, number: int) -> None:
        w = rows(batch, number).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{out}/batch={number}")

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", stream_state_dir(spark, name))
         .trigger(availableNow=True).start())
    return out


def dedup_log_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> str:
    """Stream the statement log of ``data_dir`` into an append-only table, one row per log_seq.

    Returns the folder of the output table.  Rerunning resumes from the saved
    progress and only processes new input files.
    """
    name = f"new_statements-{_tag(data_dir)}"
    out = f"{store_dir(spark)}/{name}"
    day = F.coalesce(F.date_format("logged_at", "yyyy-MM-dd"), F.lit("none"))

    def unseen(batch: DataFrame, number: int) -> DataFrame:
        new = batch.dropDuplicates(["log_seq"]).withColumn("logged_on", day)
        if number and path_exists(spark, out):
            days = [r[0] for r in batch.select(day).distinct().collect()]
            old = spark.read.schema("log_seq long, batch long, logged_on string").parquet(out) \
                .filter((F.col("batch") < number) & F.col("logged_on").isin(days)).select(F.col("log_seq").alias("seen"))
            new = new.join(old, F.col("log_seq").eqNullSafe(F.col("seen")), "left_anti")
        return new.hint("rebalance", "logged_on")

    return store_batches(spark, table_stream(spark, data_dir, "statement_log", files_per_batch), name, unseen, "logged_on")


def statement_log_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the statement log as a stream into a deduplicated table that survives restarts."""
    out = dedup_log_stream(spark, data_dir)
    return spark.read.schema(declared_schema("statement_log")).parquet(out).select(*LOG_COLUMNS)


def failure_rate_stream(spark: SparkSession, data_dir: str, late_after: str = "2 hours") -> DataFrame:
    """Ten-minute statement and failure counts from the log stream, late statements left out.

    A statement is late when it reached the log more than ``late_after``
    after it started.  Windows are aligned to the hour.
    """
    log = read_stream(spark, dedup_log_stream(spark, data_dir), "statement_log")

    def counts(batch: DataFrame, number: int) -> DataFrame:
        on_time = batch.filter(F.col("logged_at") <= F.col("started_at") + F.expr(f"INTERVAL {late_after}"))
        return on_time.groupBy(F.window("started_at", "10 minutes").alias("w")).agg(
            F.count(F.lit(1)).alias("statements"), count_if(failed()).alias("failed")) \
            .select(F.col("w.start").alias("window_start"), "statements", "failed")

    out = store_batches(spark, log, f"failure_counts-{_tag(f'{data_dir} {late_after}')}", counts)
    return spark.read.schema("window_start timestamp_ntz, statements long, failed long").parquet(out) \
        .groupBy("window_start").agg(F.sum("statements").alias("statements"), F.sum("failed").alias("failed"))


def activity_sessions_stream(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per learner (split at gaps over ``gap_minutes``) from the log stream.

    Statements of a learner in the same slot of ``gap_minutes`` always belong
    to one session, so each batch stores one row per learner and slot, however
    busy the learner is.  Slots are joined to sessions when the result is read;
    a late statement can thus still join two earlier sessions.
    """
    log = read_stream(spark, dedup_log_stream(spark, data_dir), "statement_log")

    def slots(batch: DataFrame, number: int) -> DataFrame:
        return batch.groupBy("learner_id", F.window("started_at", f"{gap_minutes} minutes").alias("w")).agg(
            F.min("started_at").alias("first"), F.max("started_at").alias("last"),
            F.count(F.lit(1)).alias("statements"), count_if(failed()).alias("failed")) \
            .select("learner_id", F.col("w.start").alias("slot"), "first", "last", "statements", "failed")

    out = store_batches(spark, log, f"activity_slots-{_tag(f'{data_dir} {gap_minutes}')}", slots)
    merged = spark.read.schema("learner_id long, slot timestamp_ntz, first timestamp_ntz, last timestamp_ntz, "
                               "statements long, failed long").parquet(out) \
        .groupBy("learner_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                           F.sum("statements").alias("statements"), F.sum("failed").alias("failed"))
    in_order = Window.partitionBy("learner_id").orderBy("slot")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    opens = F.col("first") > F.lag("last").over(in_order) + gap
    return merged.withColumn("opens", opens.cast("int")).withColumn("session", F.coalesce(F.sum("opens").over(in_order), F.lit(0))) \
        .groupBy("learner_id", "session").agg(
            F.min("first").alias("window_start"), (F.max("last") + gap).alias("window_end"),
            F.sum("statements").alias("statements"), F.sum("failed").alias("failed")).drop("session")


def grade_changes_stream_merge(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the grade change feed to grades as a stream; the end state equals the batch merge.

    Each batch folds its changes into the table of winning changes (latest
    changed_at per key, ties to the larger change_id; a redelivered change
    is the same row again) and writes the next grades state from it.
    """
    from classlake.plans.grading import apply_changes
    from classlake.operators.relational import latest_row

    tag = _tag(data_dir)
    winners_path = f"{store_dir(spark)}/grade_change_winners-{tag}"
    grades_path = f"{store_dir(spark)}/grades_streamed-{tag}"
    grades = load(spark, data_dir, "grades")
    cols = grades.columns

    def apply(batch: DataFrame, batch_id: int) -> None:
        _once(batch, lambda b: apply_batch(b))

    def apply_batch(batch: DataFrame) -> None:
        c = batch.select("learner_id", "task_id", "change_id", "changed_at", "score", "source",
                         op_norm("op").alias("op")).withColumn("bucket", learner_bucket("learner_id"))
        if c.isEmpty():
            return
        checkpoint_dir(spark)
        touched = c.select("bucket").distinct().checkpoint(eager=True)
        if path_exists(spark, winners_path):
            old = spark.read.parquet(winners_path).join(F.broadcast(touched), "bucket", "left_semi")
            c = old.select(*c.columns).unionByName(c)
        win = latest_row(c, ["learner_id", "task_id"], ["changed_at", "change_id"],
                         ["change_id", "changed_at", "score", "source", "op", "bucket"])
        # Winners and grades of a learner share a bucket: only touched buckets
        # are recomputed and rewritten.
        merge_into_partitions(spark, winners_path, win, "bucket", ["learner_id", "task_id"])
        win_now = spark.read.parquet(winners_path).join(F.broadcast(touched), "bucket", "left_semi")
        base = grades.withColumn("bucket", learner_bucket("learner_id")).join(F.broadcast(touched), "bucket", "left_semi")
        live = apply_changes(base.drop("bucket"), win_now.drop("bucket")).withColumn("live", F.lit(True))
        # Deleted keys stay as tombstone rows, so a bucket whose grades were
        # all deleted is still rewritten (an empty partition would not be).
        gone = win_now.filter(F.col("op") == "delete").select(
            *[F.col(c) if c in ("learner_id", "task_id") else F.lit(None).cast(grades.schema[c].dataType).alias(c)
              for c in cols], F.lit(False).alias("live"))
        nxt = live.unionByName(gone).withColumn("bucket", learner_bucket("learner_id"))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            return
        nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(grades_path)

    s = table_stream(spark, data_dir, "grade_changes", files_per_batch)
    q = (s.writeStream.foreachBatch(apply).option("checkpointLocation", stream_state_dir(spark, f"grades_streamed-{tag}"))
         .trigger(availableNow=True).start())
    _run(q)
    if not path_exists(spark, grades_path):
        return grades
    streamed = spark.read.parquet(grades_path).filter("live").select(*cols)
    # Buckets never touched by any change keep their rows as they are.
    done = spark.read.parquet(winners_path).select("bucket").distinct()
    untouched = grades.withColumn("bucket", learner_bucket("learner_id")).join(done, "bucket", "left_anti").select(*cols)
    return streamed.unionByName(untouched)
