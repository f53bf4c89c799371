"""Table loading, checks and changes: the jobs that keep the course tables healthy.

Jobs that change a table return its next state and store it as a new table
version (see ``classlake.sources.store``); jobs that check tables return one
row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import count_if, failed, norm_text
from classlake.operators.running import running_sums
from classlake.session import cut_lineage
from classlake.sources.roster import parse_roster
from classlake.sources.store import save_named_table, write_together, write_version
from classlake.sources.tables import COURSE_KEYS, COURSE_SCHEMAS, load, statements


def course_tables_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine course tables with their declared schemas, register them, report their health.

    Fails when a table is missing or its schema differs.  One row per table:
    stored rows, distinct non-NULL keys and exact repeated rows.
    """
    parts = []
    for name in COURSE_SCHEMAS:
        df = load(spark, data_dir, name, every_file=True)
        df.createOrReplaceTempView(name)
        keys = COURSE_KEYS[name]
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))
        distinct_rows = df.select(*keys, F.sha2(F.to_json(F.struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)).distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(counts.select(
            F.lit(name).alias("table_name"), "row_count", "distinct_keys",
            (F.col("row_count") - distinct_rows).alias("repeated_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def course_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and dangling references across the course tables, one row per check."""
    t = {n: load(spark, data_dir, n) for n in
         ["cohorts", "tasks", "learners", "db_sessions", "statement_log", "scripts", "grades"]}

    def dup_groups(df, cols):
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("k")).filter("k > 1") \
            .agg(F.count(F.lit(1)).alias("violations"))

    def orphans(df, col, ref, ref_col, distinct_on=None):
        d = df.filter(F.col(col).isNotNull())
        bad = d.join(ref.select(F.col(ref_col).alias(col)), col, "left_anti")
        if distinct_on:
            return bad.agg(F.count_distinct(distinct_on).alias("violations"))
        return bad.agg(F.count(F.lit(1)).alias("violations"))

    checks = [
        ("grades_key_unique", dup_groups(t["grades"], ["learner_id", "task_id"])),
        ("login_unique", dup_groups(t["learners"].select(norm_text("login").alias("l")), ["l"])),
        ("log_seq_unique", dup_groups(t["statement_log"], ["log_seq"])),
        ("session_learner_fk", orphans(t["db_sessions"], "learner_id", t["learners"], "learner_id")),
        ("log_session_fk", orphans(t["statement_log"], "session_id", t["db_sessions"], "session_id", "log_seq")),
        ("script_task_fk", orphans(t["scripts"], "task_id", t["tasks"], "task_id", "script_id")),
        ("cohort_parent_fk", orphans(t["cohorts"], "parent_id", t["cohorts"], "cohort_id")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out


def roster_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse roster uploads into typed rows; rejected lines go to a quarantine table with a reason."""
    accepted, rejected = parse_roster(load(spark, data_dir, "roster_lines"))
    write_version(spark, rejected, "roster_quarantine")
    return write_version(spark, accepted, "roster_staging")


def accepted_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_roster(load(spark, data_dir, "roster_lines"))[0]


def roster_logins_not_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster logins (trimmed, lower-cased) that belong to no learner, with their number of rows."""
    r = accepted_roster(spark, data_dir).select(norm_text("login").alias("login"))
    known = load(spark, data_dir, "learners").select(norm_text("login").alias("login"))
    return r.join(known, "login", "left_anti").groupBy("login").agg(F.count(F.lit(1)).alias("appearances"))


def enrolled_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next state of learners with new roster logins appended under new increasing ids.

    New ids continue above the current maximum in (upload_id, line_no) order.
    Ids are the rank of each row, computed as a per-upload row number plus the
    running count of earlier uploads (summed in upload-id ranges), so no
    window spans all new rows or all uploads.
    """
    learners = load(spark, data_dir, "learners")
    r = accepted_roster(spark, data_dir).withColumn("key", norm_text("login"))
    r = r.join(learners.select(norm_text("login").alias("key")), "key", "left_anti")
    first = r.groupBy("key").agg(F.min(F.struct("upload_id", "line_no")).alias("k"))
    r = r.join(first, "key").filter((F.col("upload_id") == F.col("k.upload_id")) & (F.col("line_no") == F.col("k.line_no")))
    from pyspark.sql import Window
    per_upload = r.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("__range", F.floor(F.col("upload_id") / F.lit(1 << 20)))
    offsets = running_sums(per_upload, [], "__range", ["upload_id"], {"upto": F.col("n")}) \
        .select("upload_id", (F.col("upto") - F.col("n")).alias("off"))
    top = learners.agg(F.max("learner_id")).scalar()
    within = Window.partitionBy("upload_id").orderBy("line_no")
    new = r.join(offsets, "upload_id").select(
        (F.coalesce(top, F.lit(0)) + F.col("off") + F.row_number().over(within)).cast("long").alias("learner_id"),
        "login", "full_name", "email", "cohort_id", F.lit(None).cast("long").alias("mentor_id"),
        F.lit(1).alias("perm_mask"), F.col("enrolled_on").cast("timestamp_ntz").alias("enrolled_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"), F.lit(None).cast("string").alias("profile"))
    return learners.unionByName(new)


def enroll_new_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new roster learners to learners and store the next table version."""
    return write_version(spark, enrolled_learners(spark, data_dir), "learners")


def ingested_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log_seq with day and ok flag; ``status`` is ``unknown_session`` for rows to set aside, else ``clean``."""
    s = statements(spark, data_dir).withColumn("day", F.to_date("started_at")).withColumn("ok", ~failed())
    sessions = load(spark, data_dir, "db_sessions").select("session_id", F.lit(True).alias("known")).distinct()
    lost = F.col("session_id").isNotNull() & F.col("known").isNull()
    return s.join(sessions, "session_id", "left").select(
        *s.columns, F.when(lost, "unknown_session").otherwise("clean").alias("status"))


def statement_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log: drop copies, flag success, set unknown sessions aside, write by day.

    One pass writes a new version of the table ``statement_log_clean``,
    partitioned by status and day, that replaces the one before it.  Rows of unknown
    sessions stay in their own partitions.  Large days are split over several tasks.
    """
    rows = ingested_statements(spark, data_dir)
    stored = write_version(spark, rows.hint("rebalance", "status", "day"), "statement_log_clean",
                           partition_by=["status", "day"], view=False)
    return stored.filter("status = 'clean'").withColumn("day", F.col("day").cast("date")).drop("status")


def purge_departed_learner_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete log rows a learner ran after leaving (DELETE ... USING); unknown comparisons keep rows."""
    log = load(spark, data_dir, "statement_log")
    left = load(spark, data_dir, "learners").filter(F.col("left_at").isNotNull()) \
        .select("learner_id", "left_at")
    j = log.join(left, "learner_id", "left")
    kept = j.filter(~F.coalesce(F.col("started_at") > F.col("left_at"), F.lit(False))).select(*log.columns)
    return write_version(spark, kept, "statement_log")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statements(spark, data_dir, ["learner_id", "started_at", "sqlstate"]).select("learner_id", "started_at", failed().alias("f"))
    per = s.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n"), count_if(F.col("f")).alias("nf"),
                                      F.max("started_at").alias("last"))
    l = load(spark, data_dir, "learners").select("learner_id", "cohort_id")
    j = per.join(l, "learner_id", "left")
    return j.groupBy("cohort_id").agg(
        F.sum("n").alias("statements"), F.count(F.lit(1)).alias("learners"),
        F.sum("nf").alias("failed"), F.max("last").alias("last_started_at"))


def refresh_cohort_activity(spark: SparkSession, data_dir: str, name: str = "cohort_activity") -> DataFrame:
    """Recompute the per-cohort activity summary and replace the stored table (a full refresh)."""
    return save_named_table(spark, cohort_activity(spark, data_dir), name)


#: Tables whose rows belong to a learner.
LEARNER_TABLES = ["db_sessions", "statement_log", "scripts", "grades", "grade_changes"]


def merge_learner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest of the accounts that share a login, and move the others' rows to it.

    The next versions of learners and of the five tables with learners' rows
    take effect together, so no row ever names an account that is gone.  One
    row per account: the account it became part of and the rows that moved.
    """
    learners = load(spark, data_dir, "learners")
    accounts = learners.select("learner_id", "enrolled_at", norm_text("login").alias("login"))
    first = accounts.groupBy("login").agg(F.min(F.struct("enrolled_at", "learner_id")).alias("first"))
    accounts = cut_lineage(accounts.join(first, "login").select("learner_id", F.col("first.learner_id").alias("kept_id")))
    merged = accounts.filter("learner_id != kept_id")

    def renamed(df: DataFrame, column: str) -> DataFrame:
        to = merged.select(F.col("learner_id").alias(column), "kept_id")
        return df.join(to, column, "left").withColumn(column, F.coalesce("kept_id", column)).select(*df.columns)

    stored = {name: load(spark, data_dir, name) for name in LEARNER_TABLES}
    kept = learners.join(merged.select("learner_id"), "learner_id", "left_anti").select(*learners.columns)
    write_together(spark, {"learners": renamed(kept, "mentor_id")} | {name: renamed(df, "learner_id") for name, df in stored.items()})

    moved = None
    for df in stored.values():
        n = df.join(merged.select("learner_id"), "learner_id", "left_semi").groupBy("learner_id").agg(F.count("*").alias("n"))
        moved = n if moved is None else moved.union(n)
    return accounts.join(moved.groupBy("learner_id").agg(F.sum("n").alias("moved_rows")), "learner_id", "left") \
        .select("learner_id", "kept_id", F.coalesce("moved_rows", F.lit(0)).alias("moved_rows"))
