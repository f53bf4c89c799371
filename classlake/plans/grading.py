"""Jobs over grades, tasks and the grade change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.functions.course import norm_text, op_norm, trim_ws
from classlake.operators.relational import asof_latest, gt_all, latest_row, top_with_ties
from classlake.session import cut_lineage
from classlake.sources.store import save_named_table, write_version
from classlake.sources.tables import grade_changes, load, scripts

GRADE_COLUMNS = ["grade_id", "learner_id", "task_id", "score", "status", "graded_at", "grader"]


def grade_status_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised status and explicit defaults for missing grade values."""
    g = load(spark, data_dir, "grades")
    status_norm = norm_text("status")
    grader = trim_ws("grader")
    return g.select(
        "grade_id", status_norm.alias("status_norm"),
        F.coalesce("score", F.lit(0).cast("decimal(5,2)")).alias("score_or_zero"),
        (F.col("score").isNotNull() & (status_norm != "pending")).alias("is_final"),
        F.when(F.col("grader").isNull() | (grader == ""), F.lit("unknown")).otherwise(grader)
        .alias("grader_or_unknown"),
        ((F.col("status") != status_norm) | F.col("score").isNull()).alias("changed"))


def score_percent_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer percentage (floored, exact) and missing points of each grade against the task maximum."""
    g = load(spark, data_dir, "grades").filter(F.col("score").isNotNull())
    t = load(spark, data_dir, "tasks").select("task_id", "max_score")
    j = g.join(F.broadcast(t), "task_id")
    # Exact integer arithmetic on hundredths: floor(100 * s / m) = floor(100*S / M).
    num = (F.col("score") * 100).cast("long") * 100
    den = F.nullif((F.col("max_score") * 100).cast("long"), F.lit(0))
    pct = ((num - F.pmod(num, den)) / den).cast("int")
    return j.select("grade_id", pct.alias("pct_floor"),
                    (F.col("max_score") - F.col("score")).cast("decimal(6,2)").alias("points_missing"),
                    (F.col("score") > F.col("max_score")).alias("over_max"))


def score_hypothetical_rank(spark: SparkSession, data_dir: str, v: str = "50.00") -> DataFrame:
    """Where score ``v`` would rank (descending) among each task's graded scores."""
    g = load(spark, data_dir, "grades").filter(F.col("score").isNotNull())
    val = F.lit(v).cast("decimal(5,2)")
    a = g.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("graded"),
        F.count(F.when(F.col("score") > val, 1)).alias("above"),
        F.count(F.when(F.col("score") >= val, 1)).alias("at_or_above"))
    return a.select("task_id", "graded", (F.col("above") + 1).alias("hypothetical_rank"),
                    (F.col("at_or_above") / F.col("graded")).alias("share_at_or_above"))


def score_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, the sum of scores in a grade's own score group and the next lower group.

    A GROUPS frame: equal scores form one group.  Groups are first aggregated
    (one row per task and score), the frame is a lag over those few rows, and
    the result joins back to the grades.
    """
    g = load(spark, data_dir, "grades").filter(F.col("score").isNotNull()) \
        .select("grade_id", "task_id", "score")
    groups = g.groupBy("task_id", "score").agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("task_id").orderBy("score")
    groups = groups.select(
        "task_id", "score",
        (F.col("s") + F.coalesce(F.lag("s").over(w), F.lit(0))).cast("decimal(15,2)").alias("group_sum"),
        (F.col("k") + F.coalesce(F.lag("k").over(w), F.lit(0))).alias("group_rows"))
    return g.join(groups, ["task_id", "score"]).select("grade_id", "task_id", "score", "group_sum", "group_rows")


def peer_average_excluding_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade beside the mean score of all other grades of its task (frame excluding the row)."""
    g = load(spark, data_dir, "grades").filter(F.col("score").isNotNull()).select("grade_id", "task_id", "score")
    per = g.groupBy("task_id").agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("k"))
    j = g.join(per, "task_id")
    others = F.col("k") - 1
    mean = F.when(others > 0, (F.col("s") - F.col("score")).cast("double") / others)
    return j.select("grade_id", "task_id", "score", mean.alias("peer_mean"),
                    (F.col("score").cast("double") - mean).alias("diff"))


def scores_above_all_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each grade beats every other learner's score on its task (``score > ALL``)."""
    g = load(spark, data_dir, "grades").select("grade_id", "learner_id", "task_id", "score")
    per_l = g.groupBy("task_id", "learner_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("score").isNull(), 1)).alias("nulls"),
        F.max("score").alias("mx"))
    per_t = per_l.groupBy("task_id").agg(F.sum("n").alias("tn"), F.sum("nulls").alias("tnulls"))
    # The best and second-best learner maxima per task give the peers' max for anyone.
    w = Window.partitionBy("task_id").orderBy(F.col("mx").desc_nulls_last(), F.col("learner_id"))
    top2 = per_l.filter(F.col("mx").isNotNull()).withColumn("r", F.row_number().over(w)).filter("r <= 2")
    tops = top2.groupBy("task_id").agg(
        F.max(F.when(F.col("r") == 1, F.col("learner_id"))).alias("l1"),
        F.max(F.when(F.col("r") == 1, F.col("mx"))).alias("m1"),
        F.max(F.when(F.col("r") == 2, F.col("mx"))).alias("m2"))
    j = g.join(per_l, ["task_id", "learner_id"]).join(per_t, "task_id").join(tops, "task_id", "left")
    peer_max = F.when(F.col("learner_id") == F.col("l1"), F.col("m2")).otherwise(F.col("m1"))
    beats = gt_all(F.col("score"), F.col("tn") - F.col("n"), peer_max, F.col("tnulls") - F.col("nulls"))
    return j.select("grade_id", "task_id", "score", beats.alias("beats_all"))


def top_scores_with_ties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten highest grades plus any grades tied with the tenth."""
    g = load(spark, data_dir, "grades").select("grade_id", "learner_id", "task_id", "score")
    return top_with_ties(g, n, "score", descending=True)


def top_learners_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners ranked within their cohort by total graded score (row number, rank, dense rank).

    Ranks come from counts instead of one window per cohort: per (cohort,
    total) the number of learners, accumulated over the distinct totals, gives
    rank and dense rank; learners sharing a total are numbered by id in id
    ranges (``running_sums``) for the row number.
    """
    from classlake.operators.running import running_sums
    g = load(spark, data_dir, "grades")
    tot = g.groupBy("learner_id").agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("decimal(12,2)").alias("total_score"))
    l = load(spark, data_dir, "learners").filter(F.col("cohort_id").isNotNull()).select("learner_id", "cohort_id")
    j = tot.join(l, "learner_id")
    levels = j.groupBy("cohort_id", "total_score").agg(F.count(F.lit(1)).alias("k"))
    higher = Window.partitionBy("cohort_id").orderBy(F.col("total_score").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("cohort_id", "total_score",
                           F.coalesce(F.sum("k").over(higher), F.lit(0)).alias("above"),
                           F.coalesce(F.count(F.lit(1)).over(higher), F.lit(0)).alias("levels_above"))
    same = running_sums(j.withColumn("__ids", F.floor(F.col("learner_id") / F.lit(65536))),
                        ["cohort_id", "total_score"], "__ids", ["learner_id"], {"__pos": F.lit(1)})
    out = same.join(levels, ["cohort_id", "total_score"])
    return out.select("cohort_id", "learner_id", "total_score",
                      (F.col("above") + F.col("__pos")).cast("int").alias("row_num"),
                      (F.col("above") + 1).cast("int").alias("rnk"),
                      (F.col("levels_above") + 1).cast("int").alias("dense"))


def cohort_task_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded learners for every (cohort, task) pair, including pairs with none.

    The grid is the product of two fixed lookup tables (cohorts and
    tasks, a few dozen rows each); the counts come from one grouped join.
    """
    cohorts = load(spark, data_dir, "cohorts").select("cohort_id")
    tasks = load(spark, data_dir, "tasks").select("task_id")
    g = load(spark, data_dir, "grades").filter(F.col("score").isNotNull()).select("learner_id", "task_id")
    l = load(spark, data_dir, "learners").filter(F.col("cohort_id").isNotNull()).select("learner_id", "cohort_id")
    counts = g.join(l, "learner_id").groupBy("cohort_id", "task_id") \
        .agg(F.count_distinct("learner_id").alias("graded_learners"))
    grid = F.broadcast(cohorts).crossJoin(F.broadcast(tasks))
    return grid.join(counts, ["cohort_id", "task_id"], "left").select(
        "cohort_id", "task_id", F.coalesce("graded_learners", F.lit(0)).alias("graded_learners"))


def counted_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade that counts per (learner, task).

    Counted rows have a score and a status other than 'pending' (trimmed,
    lower-cased); per pair the latest graded_at wins (NULL lowest), ties to
    the larger grade_id.
    """
    return _counted(load(spark, data_dir, "grades"))


def _counted(grades: DataFrame) -> DataFrame:
    g = grades.filter(F.col("score").isNotNull() & (norm_text("status") != "pending"))
    return latest_row(g, ["learner_id", "task_id"], ["graded_at", "grade_id"], ["grade_id", "score", "graded_at"])


def grade_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner in grades: counted tasks, total score and weighted percentage."""
    c = counted_grades(spark, data_dir)
    t = load(spark, data_dir, "tasks").select("task_id", "max_score", "weight")
    j = c.join(F.broadcast(t), "task_id", "left")
    frac = F.col("weight") * F.try_divide(F.col("score").cast("double"), F.col("max_score").cast("double"))
    per = j.groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("tasks_graded"),
        F.sum("score").alias("total"),
        F.sum(frac).alias("wsum"), F.sum(F.when(frac.isNotNull(), F.col("weight"))).alias("w"))
    everyone = load(spark, data_dir, "grades").select("learner_id").distinct()
    return everyone.join(per, "learner_id", "left").select(
        "learner_id",
        F.coalesce("tasks_graded", F.lit(0)).alias("tasks_graded"),
        F.coalesce("total", F.lit(0)).cast("decimal(10,2)").alias("total_score"),
        F.try_divide(F.lit(100.0) * F.col("wsum"), F.col("w")).alias("weighted_pct"))


def grade_board_persist(spark: SparkSession, data_dir: str, name: str = "grade_board") -> DataFrame:
    """Compute the grade board and store it as a named table (a rerun replaces it)."""
    return save_named_table(spark, grade_board(spark, data_dir), name)


def grade_at_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pushed script, the latest grade change for its learner and task at or before the push."""
    s = scripts(spark, data_dir).filter(F.col("task_id").isNotNull()) \
        .select("script_id", "learner_id", "task_id", "pushed_at")
    c = grade_changes(spark, data_dir).select(
        "learner_id", "task_id", "changed_at", "change_id", op_norm("op").alias("op_norm"), "score")
    out = asof_latest(s, c, ["learner_id", "task_id"], "pushed_at", "changed_at", ["change_id"],
                      ["change_id", "op_norm", "score"])
    return out.select("script_id", "learner_id", "task_id", "pushed_at", "change_id", "op_norm", "score")


def _winning_changes(changes: DataFrame) -> DataFrame:
    """Latest change per (learner, task): greatest changed_at, ties to the larger change_id."""
    c = changes.select("learner_id", "task_id", "change_id", "changed_at", "score", "source",
                       op_norm("op").alias("op"))
    return latest_row(c, ["learner_id", "task_id"], ["changed_at", "change_id"],
                      ["change_id", "changed_at", "score", "source", "op"])


def apply_changes(grades: DataFrame, winners: DataFrame) -> DataFrame:
    """Next state of grades after the winning change of each key.

    Deletes drop every row of the key; upserts overwrite score, status,
    graded_at and grader on every row of the key, or insert one row with
    grade_id = change_id when the key has none.  A full outer join on the key
    with presence flags expresses the MERGE in one shuffle.
    """
    g = grades.withColumn("__g", F.lit(True))
    w = winners.select("learner_id", "task_id", F.col("change_id").alias("c_id"),
                       F.col("changed_at").alias("c_at"), F.col("score").alias("c_score"),
                       F.col("source").alias("c_source"), F.col("op").alias("c_op"))
    j = g.join(w, ["learner_id", "task_id"], "full_outer")
    upsert = F.col("c_op") == "upsert"
    keep = (F.col("__g").isNotNull() & (F.col("c_op").isNull() | upsert)) | (F.col("__g").isNull() & upsert)
    j = j.filter(keep)
    return j.select(
        F.when(F.col("__g").isNull(), F.col("c_id")).otherwise(F.col("grade_id")).alias("grade_id"),
        "learner_id", "task_id",
        F.when(upsert, F.col("c_score")).otherwise(F.col("score")).alias("score"),
        F.when(upsert, F.lit("graded")).otherwise(F.col("status")).alias("status"),
        F.when(upsert, F.col("c_at")).otherwise(F.col("graded_at")).alias("graded_at"),
        F.when(upsert, F.col("c_source")).otherwise(F.col("grader")).alias("grader"))


def merged_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    grades = load(spark, data_dir, "grades")
    return apply_changes(grades, _winning_changes(grade_changes(spark, data_dir)))


def grade_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to grades (latest change per key wins) and store the next version."""
    return write_version(spark, merged_grades(spark, data_dir), "grades")


def grade_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert grades for keys that have none yet (INSERT ... ON CONFLICT DO NOTHING)."""
    grades = load(spark, data_dir, "grades")
    c = grade_changes(spark, data_dir).filter(op_norm("op") == "upsert")
    win = _winning_changes(c)
    new = win.join(grades.select("learner_id", "task_id"), ["learner_id", "task_id"], "left_anti").select(
        F.col("change_id").alias("grade_id"), "learner_id", "task_id", "score",
        F.lit("graded").alias("status"), F.col("changed_at").alias("graded_at"), F.col("source").alias("grader"))
    return write_version(spark, grades.unionByName(new), "grades")


def score_activity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, least-squares fit of score share on the number of scripts a learner pushed."""
    c = counted_grades(spark, data_dir)
    t = load(spark, data_dir, "tasks").select("task_id", "max_score")
    pushes = scripts(spark, data_dir).filter(F.col("task_id").isNotNull()) \
        .groupBy("learner_id", "task_id").agg(F.count(F.lit(1)).alias("x"))
    j = c.join(F.broadcast(t), "task_id").join(pushes, ["learner_id", "task_id"], "left").select(
        "task_id", F.coalesce("x", F.lit(0)).cast("double").alias("x"),
        F.try_divide(F.col("score").cast("double"), F.col("max_score").cast("double")).alias("y")).filter("y IS NOT NULL")
    a = j.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    a = a.filter(F.col("n") >= 3)
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return a.select("task_id", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def learner_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and task: pushes, first push, final grade and whether work started on time."""
    s = scripts(spark, data_dir).filter(F.col("task_id").isNotNull())
    pushes = s.groupBy("learner_id", "task_id").agg(F.count(F.lit(1)).alias("pushes"),
                                                   F.min("pushed_at").alias("first_push"))
    pairs = pushes.select("learner_id", "task_id").union(
        load(spark, data_dir, "grades").select("learner_id", "task_id")).distinct()
    learners = load(spark, data_dir, "learners").select("learner_id", "login")
    final = counted_grades(spark, data_dir).select("learner_id", "task_id", F.col("score").alias("final_score"))
    tasks = load(spark, data_dir, "tasks").select("task_id", "due_at")
    j = pairs.join(learners, "learner_id").join(pushes, ["learner_id", "task_id"], "left") \
        .join(final, ["learner_id", "task_id"], "left").join(F.broadcast(tasks), "task_id", "left")
    return j.select("learner_id", "login", "task_id",
                    F.coalesce("pushes", F.lit(0)).alias("pushes"), "first_push", "final_score",
                    (F.col("first_push") <= F.col("due_at")).alias("started_on_time"))


def grade_board_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade board with each learner's login and name as stored (NULL when unknown)."""
    board = grade_board(spark, data_dir)
    l = load(spark, data_dir, "learners").select("learner_id", "login", "full_name")
    return board.join(l, "learner_id", "left").select(
        "learner_id", "login", "full_name", "tasks_graded", "total_score", "weighted_pct")


def grade_board_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the named grade board to CSV files and return the rows read back from them."""
    from classlake.session import scratch_path
    from classlake.sources.exchange import read_csv, write_csv
    board = grade_board_with_names(spark, data_dir)
    target = path or f"{scratch_path(spark, 'grade_board_csv')}"
    write_csv(board, target)
    return read_csv(spark, target, board.schema)


# Embedded Derby database living inside the Spark JVM.  It is visible only to
# that one process, so it serves single-machine runs; on a cluster pass the
# JDBC URL of a shared database instead.
DERBY_URL = "jdbc:derby:memory:classlake;create=true"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def grades_jdbc_copy(spark: SparkSession, data_dir: str, url: str = DERBY_URL,
                     driver: str | None = DERBY_DRIVER, table: str = "GRADES_COPY",
                     partitions: int = 4) -> DataFrame:
    """Copy grades into a database table over JDBC and read it back in parallel grade_id ranges."""
    from classlake.sources.exchange import cast_like, jdbc_read_ranges, jdbc_write
    grades = load(spark, data_dir, "grades")
    jdbc_write(grades, url, table, driver)
    lo, hi = grades.agg(F.min("grade_id"), F.max("grade_id")).first()
    lo = 0 if lo is None else lo
    hi = lo if hi is None else hi
    back = jdbc_read_ranges(spark, url, table, "grade_id", lo, hi + 1, partitions, driver)
    return cast_like(back, grades.schema)


def grade_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each grade: its changes in order, with the score before and after each one.

    A delete leaves no score.  The score before the first change is the one
    that counted in grades, which holds the state before the feed.
    """
    key = ["learner_id", "task_id"]
    deleted = F.col("op_norm").eqNullSafe("delete")
    c = grade_changes(spark, data_dir).withColumn("op_norm", op_norm("op")) \
        .withColumn("score_after", F.when(~deleted, F.col("score"))).drop("score")
    in_order = Window.partitionBy(*key).orderBy("changed_at", "change_id")
    c = c.withColumn("change_no", F.row_number().over(in_order)).withColumn("previous", F.lag("score_after").over(in_order))
    at_first = counted_grades(spark, data_dir).select(*key, "score")
    return c.join(at_first, key, "left").select(
        "change_id", *key, "change_no", "op_norm", "changed_at", "source",
        F.when(F.col("change_no") == 1, F.col("score")).otherwise(F.col("previous")).alias("score_before"), "score_after")


def grade_book_publish(spark: SparkSession, data_dir: str, name: str = "grade_book") -> DataFrame:
    """Publish the grade that counts per learner and task, after all changes, as a named table.

    Grades of unknown learners or tasks, and scores outside 0 to the task's
    maximum, go to the table ``<name>_quarantine`` with the reason instead.  A
    rerun replaces both tables.
    """
    learners = load(spark, data_dir, "learners").select("learner_id", "login", F.lit(True).alias("enrolled"))
    tasks = load(spark, data_dir, "tasks").select("task_id", "title", "max_score", F.lit(True).alias("set"))
    reason = F.when(F.col("enrolled").isNull(), "unknown learner").when(F.col("set").isNull(), "unknown task") \
        .when((F.col("score") < 0) | (F.col("score") > F.col("max_score")), "score out of range")
    judged = cut_lineage(_counted(merged_grades(spark, data_dir)).join(learners, "learner_id", "left")
                         .join(tasks, "task_id", "left").withColumn("reason", reason))
    save_named_table(spark, judged.filter("reason IS NOT NULL").select(
        "learner_id", "task_id", "grade_id", "score", "graded_at", "reason"), f"{name}_quarantine")
    pct = F.try_divide(F.lit(100.0) * F.col("score").cast("double"), F.col("max_score").cast("double"))
    return save_named_table(spark, judged.filter("reason IS NULL").select(
        "learner_id", "task_id", "login", "title", "score", pct.alias("pct"), "graded_at"), name)


def grader_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grader's scores for a task beside those that all other graders gave for it.

    Scores are first counted per grader, so the lowest and highest score of
    the others come from the few graders before and after each in the task.
    """
    graded = load(spark, data_dir, "grades").select("task_id", norm_text("grader").alias("grader"), "score") \
        .filter("score IS NOT NULL AND grader != ''").groupBy("task_id", "grader", "score").agg(F.count("*").alias("n"))
    own = graded.groupBy("task_id", "grader").agg(
        F.sum("n").alias("grades"), F.sum(F.col("score") * F.col("n")).alias("total"),
        F.min("score").alias("least"), F.max("score").alias("most"))
    task = Window.partitionBy("task_id")
    before = task.orderBy("grader").rowsBetween(Window.unboundedPreceding, -1)
    after = task.orderBy("grader").rowsBetween(1, Window.unboundedFollowing)
    others = own.select(
        "task_id", "grader", "grades", (F.col("total").cast("double") / F.col("grades")).alias("mean_score"),
        F.try_divide((F.sum("total").over(task) - F.col("total")).cast("double"), F.sum("grades").over(task) - F.col("grades"))
        .alias("others_mean"),
        F.least(F.min("least").over(before), F.min("least").over(after)).alias("others_min"),
        F.greatest(F.max("most").over(before), F.max("most").over(after)).alias("others_max"))
    outside = (F.col("score") < F.col("others_min")) | (F.col("score") > F.col("others_max"))
    counted = graded.join(others.select("task_id", "grader", "others_min", "others_max"), ["task_id", "grader"]) \
        .groupBy("task_id", "grader").agg(F.sum(F.when(outside, F.col("n")).when(~outside, 0)).alias("outside"))
    return others.join(counted, ["task_id", "grader"])
