"""Jobs over saved scripts and the tasks they answer."""

from __future__ import annotations

import logging
import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import body_key, count_if, micros, squash_body, statement_key, succeeded, trim_ws, without_comments
from classlake.operators.graph import connected_components
from classlake.operators.relational import latest_row
from classlake.operators.running import row_numbers
from classlake.plans.sessions import outcomes, statements_by_transaction
from classlake.session import cut_lineage
from classlake.sources.tables import load, register, scripts, statements


def script_body_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each body and SHA-256 of the body without case and white-space differences."""
    s = load(spark, data_dir, "scripts")
    return s.select("script_id", F.md5(F.col("body").cast("binary")).alias("body_md5"),
                    body_key("body").alias("norm_sha256")).distinct()


def script_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scripts reshaped: message dropped, body renamed, size and line count recomputed, path normalised."""
    s = load(spark, data_dir, "scripts")
    line_count = F.lit(1) + F.length("sql_text") - F.length(F.regexp_replace("sql_text", "\n", ""))
    path_norm = F.regexp_replace(F.lower(trim_ws("path")), r"^student-sql/", "")
    return s.drop("message").withColumnRenamed("body", "sql_text").select(
        "script_id", "learner_id", "task_id", "path", "committed_at", "pushed_at", "sql_text",
        F.octet_length("sql_text").cast("int").alias("byte_size"),
        line_count.cast("int").alias("line_count"), path_norm.alias("path_norm"))


# Words a script must contain in the keyword search (lower case, unstemmed).
SEARCH_WORDS = ["join", "group"]


def script_keyword_search(spark: SparkSession, data_dir: str, words=None) -> DataFrame:
    """Scripts containing every query word, ranked by how often the words occur."""
    words = [w.lower() for w in (words or SEARCH_WORDS)]
    s = scripts(spark, data_dir)
    toks = s.select("script_id", "learner_id",
                    F.regexp_extract_all(F.lower("body"), F.lit(r"[\p{L}\p{N}_]+"), 0).alias("w"))
    wanted = F.array(*[F.lit(w) for w in words])
    has_all = F.forall(wanted, lambda q: F.array_contains(F.col("w"), q))
    hits = F.size(F.filter("w", lambda t: F.array_contains(wanted, t)))
    return toks.filter(has_all).select("script_id", "learner_id", hits.cast("int").alias("hits"))


def latest_script_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest saved script of each learner for each task (DISTINCT ON)."""
    s = scripts(spark, data_dir).filter(F.col("task_id").isNotNull())
    return latest_row(s, ["learner_id", "task_id"], ["pushed_at", "committed_at", "script_id"],
                      ["script_id", "pushed_at", "byte_size", "committed_at"]).select(
        "learner_id", "task_id", "script_id", "pushed_at", "byte_size")


def task_order_per_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner, tasks in the order first worked on, and the distinct saved paths."""
    s = scripts(spark, data_dir)
    firsts = s.filter(F.col("task_id").isNotNull()).groupBy("learner_id", "task_id") \
        .agg(F.min("pushed_at").alias("first"))
    order = firsts.groupBy("learner_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "task_id"))).alias("o"))
    paths = s.groupBy("learner_id").agg(F.array_sort(F.collect_set(trim_ws("path"))).alias("p"))
    return paths.join(order, "learner_id", "left").select(
        "learner_id",
        F.coalesce(F.transform("o", lambda x: x["task_id"]), F.array().cast("array<int>")).alias("task_order"),
        F.array_join("p", " | ").alias("paths"))


def task_submission_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners and scripts per task, keeping tasks without scripts and unknown script task ids."""
    t = load(spark, data_dir, "tasks").select("task_id", "title")
    s = scripts(spark, data_dir).filter(F.col("task_id").isNotNull()).groupBy("task_id").agg(
        F.count_distinct("learner_id").alias("submitters"), F.count(F.lit(1)).alias("scripts"))
    return t.join(s, "task_id", "full_outer").select(
        "task_id", "title", F.coalesce("submitters", F.lit(0)).alias("submitters"),
        F.coalesce("scripts", F.lit(0)).alias("scripts"))


def tasks_never_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks with no saved script (NOT EXISTS; scripts without a task are ignored)."""
    t = load(spark, data_dir, "tasks").select("task_id", "title")
    s = load(spark, data_dir, "scripts").filter(F.col("task_id").isNotNull()).select("task_id")
    return t.join(s, "task_id", "left_anti")


def submission_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from task opening to a learner's first push, and days left before the deadline."""
    s = load(spark, data_dir, "scripts").filter(F.col("task_id").isNotNull()) \
        .groupBy("learner_id", "task_id").agg(F.min("pushed_at").alias("first_push"))
    t = load(spark, data_dir, "tasks").select("task_id", "opens_at", "due_at")
    j = s.join(F.broadcast(t), "task_id")
    hours = (micros("first_push") - micros("opens_at")) / F.lit(3_600_000_000.0)
    return j.select("learner_id", "task_id", "first_push", hours.alias("hours_after_open"),
                    F.datediff(F.to_date("due_at"), F.to_date("first_push")).cast("int").alias("days_before_due"))


def _copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "scripts").filter(F.col("task_id").isNotNull())
    return s.select("script_id", "learner_id", "task_id", "pushed_at", body_key("body").alias("body_key")).distinct()


def copied_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of learners who saved the same script for the same task, ignoring case and spacing."""
    s = _copy_groups(spark, data_dir)
    g = s.groupBy("task_id", "body_key").agg(
        F.array_sort(F.collect_set("learner_id")).alias("learners"),
        F.min(F.struct("pushed_at", "learner_id")).alias("first"),
        F.count(F.lit(1)).alias("scripts"))
    return g.filter(F.size("learners") >= 2).select(
        "task_id", "body_key", "learners", F.col("first.learner_id").alias("first_learner"), "scripts")


def copy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of learners linked by shared script copies, through any chain of copying.

    Each copy group links its learners to the group's smallest learner (a
    star, not all pairs), and connected components run over those links.
    """
    s = _copy_groups(spark, data_dir).select("task_id", "body_key", "learner_id").distinct()
    hub = s.groupBy("task_id", "body_key").agg(F.min("learner_id").alias("hub"),
                                              F.count(F.lit(1)).alias("k")).filter("k >= 2")
    edges = s.join(hub, ["task_id", "body_key"]).filter(F.col("learner_id") != F.col("hub")) \
        .select(F.col("learner_id").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("learner_id"), F.col("component").alias("cluster_id"), "cluster_size")


def late_submission_view(spark: SparkSession, data_dir: str, name: str = "late_submissions") -> DataFrame:
    """A named view of scripts pushed after their task's deadline, evaluated on each use."""
    register(spark, data_dir, ["scripts", "tasks"])
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT s.script_id, s.learner_id, s.task_id, s.pushed_at, t.due_at,
               CAST(floor(timestampdiff(MICROSECOND, t.due_at, s.pushed_at) / 60000000) AS BIGINT)
                 AS late_minutes
        FROM (SELECT DISTINCT script_id, learner_id, task_id, pushed_at FROM scripts) s
        JOIN tasks t ON s.task_id = t.task_id
        WHERE t.due_at IS NOT NULL AND s.pushed_at > t.due_at""")
    return spark.table(name)


def task_tags_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of each task with its 1-based position (UNNEST WITH ORDINALITY)."""
    t = load(spark, data_dir, "tasks").select("task_id", "topic_tags")
    return t.select("task_id", F.posexplode("topic_tags").alias("pos", "tag")).select(
        "task_id", (F.col("pos") + 1).cast("int").alias("ordinality"), "tag")


def task_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tasks sharing topic tags, ignoring tag case."""
    t = load(spark, data_dir, "tasks").select(
        "task_id", F.explode(F.array_distinct(F.transform("topic_tags", lambda x: F.lower(x)))).alias("tag"))
    a = t.select(F.col("task_id").alias("task_a"), "tag")
    b = t.select(F.col("task_id").alias("task_b"), "tag")
    pairs = a.join(b, "tag").filter(F.col("task_a") < F.col("task_b"))
    return pairs.groupBy("task_a", "task_b").agg(F.array_sort(F.collect_set("tag")).alias("shared")) \
        .select("task_a", "task_b", "shared", F.size("shared").cast("int").alias("n_shared"))


# Pieces of SQL text: quoted literals, comments, semicolons and everything between them.
SQL_PIECES = r"""'[^']*+'?|--[^\n]*+|;|[^;'\-]++|-"""

# Cuts a script at its bare semicolons, which become a character that SQL text cannot hold.
SPLIT_FUNCTION = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION split_statements(body STRING)
RETURNS TABLE(ordinal INT, statement STRING)
RETURN SELECT pos + 1, piece FROM (SELECT posexplode(filter(
    transform(
        split(array_join(transform(regexp_extract_all(body, r"{SQL_PIECES}", 0), p -> if(p = ';', chr(0), p)), ''), r"\x00"),
        s -> regexp_replace(s, r"^[\s\p{{Z}}]+|[\s\p{{Z}}]+$", '')),
    s -> regexp_replace(s, r"--[^\n]*+", '') RLIKE r"[^\s\p{{Z}}]")) AS (pos, piece))"""


def script_statements_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statement of each saved script, through a table function called with LATERAL.

    Bodies are cut at semicolons outside quoted literals and ``--`` comments;
    pieces holding only comments and white space are dropped.
    """
    spark.sql(SPLIT_FUNCTION)
    scripts(spark, data_dir).select("script_id", "body").createOrReplaceTempView("__scripts_once")
    return spark.sql("""
        SELECT s.script_id, p.ordinal, p.statement
        FROM __scripts_once s, LATERAL split_statements(s.body) p""")


def scripts_tried_before_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a script's statements its learner had run successfully before pushing it.

    The log is reduced to the earliest success of each learner and statement,
    so every statement of a script looks up one row, however often it was run.
    """
    pieces = script_statements_split(spark, data_dir).select("script_id", statement_key("statement").alias("key")).distinct()
    pushed = scripts(spark, data_dir).select("script_id", "learner_id", "pushed_at")
    ran = load(spark, data_dir, "statement_log").filter(succeeded()) \
        .groupBy("learner_id", statement_key("statement").alias("key")).agg(F.min("started_at").alias("first_run"))
    return pushed.join(pieces, "script_id", "left").join(ran, ["learner_id", "key"], "left") \
        .groupBy("script_id", "learner_id", "pushed_at") \
        .agg(F.count("key").alias("statements"), count_if(F.col("first_run") <= F.col("pushed_at")).alias("tried"))


def unsaved_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes to the course database that took effect but stand in none of their learner's scripts.

    The database starts anew from the saved scripts, so these would be lost.
    Changes in transactions that were rolled back or left open don't count.
    A learner's changes are numbered day by day, so a shared account isn't one
    long window.
    """
    in_transaction = cut_lineage(statements_by_transaction(spark, data_dir))
    undone = in_transaction.filter("inside AND NOT failed").join(
        outcomes(in_transaction).filter("outcome <> 'committed'").select("session_id", "number"), ["session_id", "number"], "left_semi")
    ran = statements(spark, data_dir, ["learner_id", "started_at", "command", "sqlstate", "statement"]) \
        .filter(~F.col("command").isin("SELECT", "BEGIN", "COMMIT", "ROLLBACK") & succeeded()) \
        .select("log_seq", "learner_id", "started_at", "statement")
    pieces = script_statements_split(spark, data_dir).select("script_id", statement_key("statement").alias("key"))
    saved = pieces.join(scripts(spark, data_dir).select("script_id", "learner_id"), "script_id").select("learner_id", "key").distinct()
    lost = ran.join(undone.select("log_seq"), "log_seq", "left_anti").withColumn("key", statement_key("statement")) \
        .join(saved, ["learner_id", "key"], "left_anti").withColumn("day", F.to_date("started_at"))
    return row_numbers(cut_lineage(lost.drop("key")), ["learner_id"], "day", ["started_at", "log_seq"], "position") \
        .select("log_seq", "learner_id", "position", "started_at", "statement")


#: The first word of a statement, after comments.
FIRST_WORD = r"^(?:[\s\p{Z}]|--[^\n]*+(?:\n|$))*+([A-Za-z]*)"
#: What a learner's query may not do: call Java code, run a program, write.  Literals are empty when this is looked for.
FORBIDDEN = re.compile(r"\b(?:try_)?reflect\s*\(|\bjava_method\s*\(|\busing\s*''|\binsert\s+(?:into|overwrite)\b", re.IGNORECASE)


def run_queries(spark: SparkSession, texts: dict[int, str]) -> tuple[int | None, DataFrame | None, dict[int, str]]:
    """Run queries in order; the number and result of the last one that works, and the error of each that doesn't."""
    last, result, errors = None, None, {}
    files = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    try:
        for number, text in sorted(texts.items()):
            if FORBIDDEN.search(re.sub(r"--[^\n]*|'[^']*'?", lambda found: "''" if found[0][0] == "'" else "", text)):
                errors[number] = "not only a query"
                continue
            try:
                last, result = number, cut_lineage(spark.sql(text))
            except PySparkException as error:
                errors[number] = error.getCondition() or str(error).splitlines()[0]
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", files)
    return last, result, errors


def saved_script_replay(spark: SparkSession, data_dir: str, script_id: int | None = None) -> DataFrame:
    """Run a saved script's queries over the course tables and return the rows of the last one that works, as text.

    By default that is the first script holding the course's smoke test
    (``select 1+1`` in any spelling).  Other statements than queries aren't
    run.  Errors are logged: many scripts name exercise tables that only their
    authors have.  Without a working query, or for an unknown script, there are
    no rows.
    """
    register(spark, data_dir)
    pieces = script_statements_split(spark, data_dir)
    if script_id is None:
        script_id = pieces.filter(squash_body(without_comments("statement")) == "select1+1").agg(F.min("script_id")).first()[0]
    queries = pieces.filter((F.col("script_id") == script_id)
                            & F.lower(F.regexp_extract("statement", FIRST_WORD, 1)).isin("select", "with"))
    last, result, errors = run_queries(spark, {r.ordinal: r.statement for r in queries.collect()})
    for number, error in errors.items():
        logging.getLogger(__name__).warning("script %s, statement %s: %s", script_id, number, error)
    if result is None:
        return spark.createDataFrame([], "script_id long, ordinal int, row_values array<string>")
    names = [f"c{i}" for i in range(len(result.columns))]
    values = [F.col(name).cast("string") for name in names]
    return result.toDF(*names).select(F.lit(script_id).cast("long").alias("script_id"), F.lit(last).alias("ordinal"),
                                      F.array(*values).alias("row_values"))


def copied_script_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each copy group, the order in which its learners pushed the shared body.

    Copy groups are those of ``copied_scripts``: one task, bodies equal after
    lower-casing and deleting white space, at least two learners.  One row per
    (group, learner): the learner's first push of that body, its position in
    the group by that time (ties to the smaller learner_id) and the hours
    since the group's first push.  Each group is numbered on its own, and
    groups hold a handful of learners.
    """
    from pyspark.sql import Window
    s = _copy_groups(spark, data_dir)
    firsts = s.groupBy("task_id", "body_key", "learner_id").agg(F.min("pushed_at").alias("first_push"))
    w = Window.partitionBy("task_id", "body_key")
    ordered = firsts.withColumn("learners", F.count(F.lit(1)).over(w)).filter(F.col("learners") >= 2)
    order = w.orderBy("first_push", "learner_id")
    return ordered.select(
        "task_id", "body_key", "learner_id", "first_push",
        F.row_number().over(order).cast("int").alias("position"),
        ((micros("first_push") - micros(F.min("first_push").over(w))) / F.lit(3_600_000_000.0)).alias("hours_after_first"))


COHORTS_ABOVE = """
WITH RECURSIVE up (cohort_id, reached, path) AS (
  SELECT cohort_id, cohort_id, array(cohort_id) FROM {starts}
  UNION ALL
  SELECT up.cohort_id, c.parent_id, array_append(path, c.parent_id) FROM up JOIN {cohorts} c ON c.cohort_id = up.reached
  WHERE c.parent_id IS NOT NULL AND NOT array_contains(path, c.parent_id))
SELECT cohort_id, reached FROM up
"""


def missed_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who had pushed nothing for a task of their cohort by its deadline, and their first push after it.

    Tasks of a cohort are also set for all cohorts below it, and tasks
    without a cohort for everyone.  Only learners enrolled at the deadline count.
    """
    learners = load(spark, data_dir, "learners").select("learner_id", "cohort_id", "enrolled_at", "left_at")
    tasks = load(spark, data_dir, "tasks").filter("due_at IS NOT NULL").select("task_id", F.col("cohort_id").alias("set_for"), "due_at")
    own = learners.select("cohort_id").distinct()
    above = spark.sql(COHORTS_ABOVE, starts=own.filter("cohort_id IS NOT NULL"), cohorts=load(spark, data_dir, "cohorts"))
    reached = above.unionByName(own.withColumn("reached", F.lit(None).cast("int")))
    due = reached.join(tasks, F.col("reached").eqNullSafe(F.col("set_for"))).select(F.col("cohort_id").alias("of"), "task_id", "due_at")
    pushes = load(spark, data_dir, "scripts").groupBy("learner_id", "task_id").agg(F.min("pushed_at").alias("first_push"))
    return learners.join(due, F.col("cohort_id").eqNullSafe(F.col("of"))) \
        .filter((F.col("enrolled_at") <= F.col("due_at")) & (F.col("left_at").isNull() | (F.col("left_at") > F.col("due_at")))) \
        .join(pushes, ["learner_id", "task_id"], "left") \
        .filter(F.col("first_push").isNull() | (F.col("first_push") > F.col("due_at"))) \
        .select("learner_id", "task_id", "due_at", F.col("first_push").alias("first_late_push"))
