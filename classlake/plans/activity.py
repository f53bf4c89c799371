"""Reports over the server's statement log.

The log is the largest table and one shared account owns a large share of it.
Every report first removes re-shipped copies (one row per ``log_seq``, a
shuffle on a well-spread key) and then aggregates with map-side partial
aggregation, so a hot learner costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.functions.course import count_if, failed, iso_dow, micros, week_start, whole_word
from classlake.functions.course import statement_fingerprint as fingerprint_of
from classlake.operators.running import rolling_rows, running_sums, trailing_time_counts
from classlake.sources.store import save_named_table
from classlake.sources.tables import load, statements


def _day(col="started_at"):
    return F.to_date(F.col(col))


def failure_rate_by_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate and mean duration per command, for commands seen at least ten times."""
    s = statements(spark, data_dir, ["command", "sqlstate", "duration_ms"])
    agg = s.groupBy("command").agg(
        F.count(F.lit(1)).alias("statements"),
        count_if(failed()).alias("failed"),
        F.avg("duration_ms").alias("mean_ms"))
    return agg.filter(F.col("statements") >= 10).select(
        "command", "statements", "failed",
        (F.col("failed") / F.col("statements")).alias("fail_rate"), "mean_ms")


def distinct_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct learners, sessions, statement texts and statements per day."""
    s = statements(spark, data_dir, ["started_at", "learner_id", "session_id", "statement"]).withColumn("day", _day())
    return s.groupBy("day").agg(
        F.count_distinct("learner_id").alias("learners"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("statement").alias("texts"),
        F.count(F.lit(1)).alias("statements"))


def command_mix_per_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner, statements of each kind as one wide row (a manual pivot)."""
    s = statements(spark, data_dir, ["learner_id", "command", "sqlstate"])
    cmd = F.col("command")
    return s.groupBy("learner_id").agg(
        count_if(cmd == "SELECT").alias("n_select"),
        count_if(cmd == "INSERT").alias("n_insert"),
        count_if(cmd == "UPDATE").alias("n_update"),
        count_if(cmd == "DELETE").alias("n_delete"),
        count_if(cmd.startswith("CREATE")).alias("n_ddl"),
        count_if(cmd.isin("BEGIN", "COMMIT", "ROLLBACK")).alias("n_txn"),
        count_if(cmd.isNull()).alias("n_unparsed"),
        count_if(failed()).alias("n_failed"))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement counts by cohort and command, with cohort subtotals and a grand total.

    ``level`` is 0 for (cohort, command) rows, 1 for cohort subtotals and 2 for
    the grand total, so subtotal NULLs are told apart from NULL data values.
    The log is first reduced to one row per (learner, command), so the join to
    learners and the rollup see a few rows per learner, not every statement.
    """
    s = statements(spark, data_dir, ["learner_id", "command"]).groupBy("learner_id", "command").agg(F.count(F.lit(1)).alias("n"))
    learners = load(spark, data_dir, "learners").select("learner_id", "cohort_id")
    j = s.join(learners, "learner_id", "left")
    r = j.rollup("cohort_id", "command").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("statements"),
        F.count_distinct("learner_id").alias("learners"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return r.select(level.alias("level"), "cohort_id", "command", F.col("statements").cast("long"), "learners")


def duration_rows_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of durations and the least-squares line of duration on rows returned, per command."""
    s = statements(spark, data_dir, ["command", "duration_ms", "rows_out"]).filter(
        F.col("command").isNotNull() & F.col("duration_ms").isNotNull() & F.col("rows_out").isNotNull())
    x = F.col("rows_out").cast("double")
    y = F.col("duration_ms")
    a = s.groupBy("command").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(y).alias("sd_samp"),
        F.var_pop(y).alias("var_pop"),
        F.var_pop(x).alias("vx"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    corr = F.when((F.col("vx") > 0) & (F.col("var_pop") > 0),
                  F.col("cxy") / F.sqrt(F.col("vx") * F.col("var_pop")))
    return a.select("command", "n", "sd_samp", "var_pop", corr.alias("corr"), slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact continuous and discrete duration percentiles and the modal row count per command.

    p50 and p95 interpolate between the two nearest ranks (percentile_cont);
    p99_disc is the smallest value whose cumulative share reaches 0.99
    (percentile_disc, rank ceil(0.99 n)).  The ranks are found by a
    distributed selection (``operators.quantiles``), so no command's values
    are gathered in one task.
    """
    from classlake.operators.quantiles import values_at_ranks
    s = statements(spark, data_dir, ["command", "duration_ms", "rows_out"])
    d = s.filter(F.col("duration_ms").isNotNull()).select("command", "duration_ms")
    n = d.groupBy("command").agg(F.count(F.lit(1)).alias("n"))
    pos = {p: F.lit(1.0) + (F.col("n") - 1) * F.lit(p) for p in (0.5, 0.95)}
    wanted = {
        "p50_lo": F.floor(pos[0.5]), "p50_hi": F.ceil(pos[0.5]),
        "p95_lo": F.floor(pos[0.95]), "p95_hi": F.ceil(pos[0.95]),
        "p99": F.ceil(F.col("n") * F.lit(0.99))}
    targets = None
    for name, r in wanted.items():
        part = n.select("command", "n", F.lit(name).alias("what"), r.cast("long").alias("rank"))
        targets = part if targets is None else targets.unionByName(part)
    vals = values_at_ranks(d, ["command"], "duration_ms", targets.select("command", "rank").distinct()) \
        .withColumnRenamed("command", "vc").withColumnRenamed("rank", "vr")
    at = targets.join(vals, F.col("command").eqNullSafe(F.col("vc")) & (F.col("rank") == F.col("vr")))
    per = at.groupBy("command").agg(
        F.first("n").alias("n"), *[F.max(F.when(F.col("what") == w, F.col("v"))).alias(w) for w in wanted])
    frac = {p: pos[p] - F.floor(pos[p]) for p in (0.5, 0.95)}
    per = per.select(
        F.col("command").alias("pc"),
        (F.col("p50_lo") + frac[0.5] * (F.col("p50_hi") - F.col("p50_lo"))).alias("p50"),
        (F.col("p95_lo") + frac[0.95] * (F.col("p95_hi") - F.col("p95_lo"))).alias("p95"),
        F.col("p99").alias("p99_disc"))
    # Every command once, with its most frequent rows_out (ties to the
    # smallest), from one count per (command, rows_out).
    counts = s.groupBy("command", "rows_out").agg(F.count(F.lit(1)).alias("k"))
    modes = counts.groupBy("command").agg(F.min(F.when(
        F.col("rows_out").isNotNull(), F.struct((-F.col("k")).alias("nk"), F.col("rows_out").alias("x")))).alias("m"))
    out = modes.join(per, F.col("command").eqNullSafe(F.col("pc")), "left")
    return out.select("command", "p50", "p95", "p99_disc", F.col("m.x").cast("long").alias("mode_rows"))


def slow_statement_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and changes (SELECT, UPDATE, DELETE) that ran between one second and one minute."""
    s = load(spark, data_dir, "statement_log").filter(
        F.col("command").isin("SELECT", "UPDATE", "DELETE") & F.col("duration_ms").between(1000, 60000))
    return s.select("log_seq", "learner_id", "command", "duration_ms").dropDuplicates(["log_seq"])


def statements_touching_table(spark: SparkSession, data_dir: str, table: str = "bookings") -> DataFrame:
    """Statements that mention an exercise table as a whole word, in any letter case."""
    s = load(spark, data_dir, "statement_log").filter(whole_word("statement", table))
    return s.select("log_seq", "learner_id", "started_at").dropDuplicates(["log_seq"])


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and failures per duration band (fast, normal, slow, very slow, unknown)."""
    d = F.col("duration_ms")
    band = (F.when(d.isNull(), "unknown").when(d < 10, "fast").when(d < 1000, "normal")
            .when(d < 60000, "slow").otherwise("very slow"))
    s = statements(spark, data_dir, ["duration_ms", "sqlstate"]).withColumn("band", band)
    return s.groupBy("band").agg(F.count(F.lit(1)).alias("statements"), count_if(failed()).alias("failed"))


def params_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch size and timeout from the JSON parameters as integers, numbers or quoted digits alike."""
    from classlake.functions.course import accept_repeated_members, json_int, json_object
    accept_repeated_members(spark)
    s = load(spark, data_dir, "statement_log").filter(F.col("params").isNotNull()) \
        .select("log_seq", "params").dropDuplicates(["log_seq"])
    v, is_object = json_object("params")
    p = s.select("log_seq", v.alias("v"), is_object.alias("ok"))
    ok = F.col("ok")
    return p.select("log_seq",
                    F.when(ok, json_int(F.col("v"), "fetch")).alias("fetch"),
                    F.when(ok, json_int(F.col("v"), "timeout_ms")).alias("timeout_ms"),
                    F.when(ok, F.try_variant_get("v", "$.app", "string")).alias("app"))


# Keywords after which an exercise table name follows.
TABLE_KEYWORDS = ["from", "join", "into", "update", "table"]


def referenced_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables statements read or write, by number of statements and learners."""
    kw = "|".join(TABLE_KEYWORDS)
    pattern = (r"(?i)(?<![\p{L}\p{N}_])(?:" + kw + r")(?![\p{L}\p{N}_])\s+"
               r"(?=([\p{L}_][\p{L}\p{N}_]*))")
    s = statements(spark, data_dir, ["learner_id", "statement"]).select(
        "log_seq", "learner_id",
        F.array_distinct(F.transform(F.regexp_extract_all("statement", F.lit(pattern), 1),
                                     lambda x: F.lower(x))).alias("names"))
    e = s.select("log_seq", "learner_id", F.explode("names").alias("table_name"))
    return e.groupBy("table_name").agg(F.count(F.lit(1)).alias("statements"),
                                       F.count_distinct("learner_id").alias("learners"))


def weekly_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statement counts with printable ISO week labels and formatted means."""
    s = statements(spark, data_dir, ["started_at", "duration_ms"]).withColumn("week_start", week_start("started_at"))
    a = s.groupBy("week_start").agg(F.count(F.lit(1)).alias("statements"),
                                    F.avg("duration_ms").alias("avg_ms"))
    label = F.format_string("%d-W%02d", F.expr("extract(YEAROFWEEK FROM week_start)"),
                            F.weekofyear("week_start"))
    return a.select("week_start", label.alias("week_label"),
                    F.date_format("week_start", "dd.MM.yyyy").alias("start_text"),
                    "statements",
                    F.when(F.col("avg_ms").isNotNull(),
                           F.format_string("%.2f", F.col("avg_ms"))).alias("avg_ms_text"))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements, failures and learners by ISO weekday and hour of day."""
    s = statements(spark, data_dir, ["started_at", "learner_id", "sqlstate"]).select(iso_dow("started_at").alias("iso_dow"),
                                           F.hour("started_at").alias("hour"), "learner_id", "sqlstate")
    return s.groupBy("iso_dow", "hour").agg(F.count(F.lit(1)).alias("statements"),
                                            count_if(failed()).alias("failed"),
                                            F.count_distinct("learner_id").alias("learners"))


def errors_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement and failure counts per cohort, joining the log to learners and cohorts."""
    s = statements(spark, data_dir, ["learner_id", "sqlstate"]).select("learner_id", failed().alias("f"))
    # Pre-aggregate per learner before joining: the join then sees one row per
    # learner instead of every statement, whatever the skew of the log.
    per_learner = s.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n"), count_if(F.col("f")).alias("nf"))
    learners = load(spark, data_dir, "learners").select("learner_id", "cohort_id")
    cohorts = load(spark, data_dir, "cohorts").select("cohort_id", "name")
    j = per_learner.join(learners, "learner_id").join(cohorts, "cohort_id")
    a = j.groupBy("cohort_id").agg(F.first(F.trim(F.regexp_replace("name", r"^\s+|\s+$", ""))).alias("cohort_name"),
                                   F.sum("n").alias("statements"), F.sum("nf").alias("failed"))
    return a.select("cohort_id", "cohort_name", "statements", "failed",
                    (F.col("failed") / F.col("statements")).alias("fail_rate"))


def learners_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who ran at least one failing statement (a semi-join)."""
    bad = load(spark, data_dir, "statement_log").filter(failed()).select("learner_id").distinct()
    return load(spark, data_dir, "learners").join(bad, "learner_id", "left_semi").select("learner_id", "login")


def slowest_statements_per_learner(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three slowest statements of each enrolled learner.

    The rank filter lets Spark keep only the top rows per learner in each task
    before the shuffle, so a learner with a huge log still moves three rows.
    """
    s = statements(spark, data_dir, ["learner_id", "duration_ms"]).filter(F.col("duration_ms").isNotNull()) \
        .select("learner_id", "log_seq", "duration_ms")
    s = s.join(load(spark, data_dir, "learners").select("learner_id"), "learner_id", "left_semi")
    w = Window.partitionBy("learner_id").orderBy(F.col("duration_ms").desc(), F.col("log_seq").asc())
    r = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return r.select("learner_id", F.col("rank").cast("int"), "log_seq", "duration_ms")


def _per_learner_counts(spark, data_dir):
    return statements(spark, data_dir, ["learner_id"]).groupBy("learner_id").agg(F.count(F.lit(1)).alias("statements"))


def above_average_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who ran more statements than the average learner in the log."""
    per = _per_learner_counts(spark, data_dir)
    mean = per.agg(F.avg("statements")).scalar()
    return per.filter(F.col("statements") > mean).select(
        "learner_id", "statements", mean.alias("mean_statements"))


def learners_active_both_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners with statements in both October and November 2026 (set intersection)."""
    s = load(spark, data_dir, "statement_log").select("learner_id", "started_at")
    oct_ = s.filter((F.col("started_at") >= F.lit("2026-10-01").cast("timestamp_ntz"))
                    & (F.col("started_at") < F.lit("2026-11-01").cast("timestamp_ntz"))).select("learner_id")
    nov = s.filter((F.col("started_at") >= F.lit("2026-11-01").cast("timestamp_ntz"))
                   & (F.col("started_at") < F.lit("2026-12-01").cast("timestamp_ntz"))).select("learner_id")
    return oct_.intersect(nov)


def repeated_statement_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts each learner ran successfully more than once: all runs EXCEPT ALL failed runs."""
    s = statements(spark, data_dir, ["learner_id", "statement", "sqlstate"])
    a = s.groupBy("learner_id", "statement").agg(F.count(F.lit(1)).alias("runs"),
                                                  count_if(failed()).alias("failures"))
    return a.select("learner_id", "statement", (F.col("runs") - F.col("failures")).alias("extra_runs")) \
        .filter(F.col("extra_runs") > 1)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of durations on a log10 scale: 12 buckets over [-1, 5) plus under/overflow."""
    d = F.col("duration_ms")
    bucket = F.when(d > 0, F.width_bucket(F.log10(d), F.lit(-1.0), F.lit(5.0), F.lit(12))).cast("int")
    s = statements(spark, data_dir, ["duration_ms"]).select(bucket.alias("bucket"))
    return s.groupBy("bucket").agg(F.count(F.lit(1)).alias("statements"))


def statement_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements grouped by shape (literals replaced) to find the most common query forms."""
    s = statements(spark, data_dir, ["statement", "learner_id", "sqlstate"]).select(fingerprint_of("statement").alias("fingerprint"),
                                           "learner_id", failed().alias("f"))
    return s.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("statements"),
                                        F.count_distinct("learner_id").alias("learners"),
                                        count_if(F.col("f")).alias("failed"))


def frequent_statement_shapes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Statement fingerprints that make up at least ``share`` of all statements.

    Counts are exact: a grouped count combines map-side, and the number of
    distinct shapes is far below the number of statements, so the exact
    answer costs no more than a sketch would and meets any error bound.
    """
    s = statements(spark, data_dir, ["statement"]).select(fingerprint_of("statement").alias("fingerprint"))
    counts = s.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.filter(F.col("est_count") >= total * F.lit(share))


# SQLSTATE class codes and their names (first two characters of the code).
SQLSTATE_CLASSES = [
    ("00", "successful completion"),
    ("22", "data exception"),
    ("23", "integrity constraint violation"),
    ("25", "invalid transaction state"),
    ("42", "syntax error or access rule violation"),
    ("57", "operator intervention"),
]


def sqlstate_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per SQLSTATE class, named through an inline VALUES lookup."""
    lookup = spark.createDataFrame(SQLSTATE_CLASSES, "class_code string, class_name string")
    s = statements(spark, data_dir, ["sqlstate"]).select(
        F.coalesce(F.substring("sqlstate", 1, 2), F.lit("00")).alias("class_code"))
    counts = s.groupBy("class_code").agg(F.count(F.lit(1)).alias("statements"))
    return counts.join(F.broadcast(lookup), "class_code", "left").select("class_code", "class_name", "statements")


def sqlstate_category_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and learners per error category, through a SQL function registered by name."""
    from classlake.functions.course import register_sqlstate_category
    name = register_sqlstate_category(spark)
    statements(spark, data_dir, ["sqlstate", "learner_id"]).createOrReplaceTempView("__dedup_log")
    return spark.sql(f"""
        SELECT {name}(sqlstate) AS category, count(*) AS statements,
               count(DISTINCT learner_id) AS learners
        FROM __dedup_log GROUP BY 1""")


def daily_activity_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statements and learners for every day of the log's span, zero-filled."""
    s = statements(spark, data_dir, ["started_at", "learner_id"]).withColumn("day", _day())
    daily = s.groupBy("day").agg(F.count(F.lit(1)).alias("statements"),
                                 F.count_distinct("learner_id").alias("learners"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.join(daily, "day", "left").select(
        "day", F.coalesce("statements", F.lit(0)).alias("statements"),
        F.coalesce("learners", F.lit(0)).alias("learners"))


def statement_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20260901) -> DataFrame:
    """Repeatable seeded Bernoulli sample of the stored log rows, repeats included.

    A row's place in its file decides, so the sample is the same however the
    files are split among tasks.
    """
    log = load(spark, data_dir, "statement_log")
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 32))
    return log.filter(draw < fraction * (1 << 32))


def _by_day_order():
    return ["started_at", "log_seq"]


def failure_streak_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive failing statements per learner and when it started.

    Gaps and islands: failing rows that share the number of successes before
    them form one run.  That running count is computed in day chunks (see
    ``running_sums``), and runs are then ordinary grouped counts, so no task
    holds a whole learner's history.
    """
    s = statements(spark, data_dir, ["learner_id", "started_at", "sqlstate"]).select("learner_id", "log_seq", "started_at",
                                           failed().alias("f")).withColumn("day", _day())
    r = running_sums(s, ["learner_id"], "day", _by_day_order(),
                     {"ok_before": F.when(F.col("f"), 0).otherwise(1)})
    runs = r.filter("f").groupBy("learner_id", "ok_before").agg(
        F.count(F.lit(1)).alias("len"), F.min(F.struct("started_at", "log_seq")).alias("first"))
    best = runs.groupBy("learner_id").agg(
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("first.started_at").alias("start"))).alias("b"))
    learners = s.select("learner_id").distinct()
    return learners.join(best, "learner_id", "left").select(
        "learner_id",
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"))


def failures_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each statement, the learner's statements and failures in the hour up to it."""
    s = statements(spark, data_dir, ["learner_id", "started_at", "sqlstate"]).select("log_seq", "learner_id", "started_at", failed().alias("f"))
    out = trailing_time_counts(s, ["learner_id"], "started_at", 3_600_000_000, {
        "failures_1h": F.count(F.when(F.col("f"), F.lit(1))),
        "statements_1h": F.count(F.lit(1))})
    return out.select("log_seq", "learner_id", "started_at", "failures_1h", "statements_1h")


def running_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running failure count and the mean duration of the last ten statements, per learner."""
    s = statements(spark, data_dir, ["learner_id", "started_at", "duration_ms", "sqlstate"]).select("log_seq", "learner_id", "started_at", "duration_ms",
                                           failed().alias("f")).withColumn("day", _day())
    r = running_sums(s, ["learner_id"], "day", _by_day_order(), {
        "failures_so_far": F.when(F.col("f"), 1).otherwise(0).cast("long"),
        "rn": F.lit(1).cast("long")})
    m = rolling_rows(r, ["learner_id"], "rn", 10, {"moving_ms": F.avg("duration_ms")})
    return m.select("log_seq", "learner_id", F.col("failures_so_far").cast("long"), "moving_ms")


def _neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements in sessions with the one before and the command after; a session is a short run of statements."""
    s = statements(spark, data_dir, ["session_id", "learner_id", "started_at", "command"]).filter(F.col("session_id").isNotNull())
    w = Window.partitionBy("session_id").orderBy("started_at", "log_seq")
    return s.select(
        "log_seq", "session_id", "learner_id", F.lag("log_seq").over(w).alias("prev_log_seq"),
        ((micros("started_at") - micros(F.lag("started_at").over(w))) / F.lit(1_000_000.0)).alias("gap_seconds"),
        F.lead("command").over(w).alias("next_command"), F.lag("log_seq").over(w).isNull().alias("is_first"))


def gap_between_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous statement of the same session, and the next command."""
    return _neighbours(spark, data_dir).drop("learner_id")


def learner_activity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active learner's place in the distribution of statement counts.

    Ranks come from the histogram of counts (one row per distinct count), so
    no window spans all learners; learners with the same count are numbered
    by id in id ranges to cut deciles.
    """
    per = _per_learner_counts(spark, data_dir)
    hist = per.groupBy("statements").agg(F.count(F.lit(1)).alias("k"))
    wh = Window.orderBy("statements").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select("statements", "k", F.coalesce(F.sum("k").over(wh), F.lit(0)).alias("below"))
    n = per.agg(F.count(F.lit(1))).scalar()
    # Position among learners with the same count, by learner_id, counted in
    # id ranges so that a count shared by very many learners is not one task.
    same = running_sums(per.withColumn("__ids", F.floor(F.col("learner_id") / F.lit(65536))),
                        ["statements"], "__ids", ["learner_id"], {"__within": F.lit(1)})
    j = same.join(hist, "statements").withColumn("pos", F.col("below") + F.col("__within"))
    q = (n / F.lit(10)).cast("long")
    rem = n % F.lit(10)
    big = q + 1
    decile = F.when(F.col("pos") <= big * rem, F.floor((F.col("pos") - 1) / big) + 1) \
        .otherwise(rem + F.floor((F.col("pos") - big * rem - 1) / F.greatest(q, F.lit(1))) + 1)
    pct = F.when(n == 1, F.lit(0.0)).otherwise(F.col("below") / (n - F.lit(1)))
    return j.select("learner_id", "statements", pct.cast("double").alias("pct_rank"),
                    ((F.col("below") + F.col("k")) / n).cast("double").alias("cume"),
                    decile.cast("int").alias("decile"))


def cohort_weekly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity per cohort, its rank among cohorts that week and change from the week before.

    Statements are first counted per (learner, week); only those small rows
    meet the learners table.
    """
    s = statements(spark, data_dir, ["learner_id", "started_at", "sqlstate"]).select("learner_id", week_start("started_at").alias("week_start"),
                                           failed().alias("f"))
    per = s.groupBy("learner_id", "week_start").agg(F.count(F.lit(1)).alias("n"), count_if(F.col("f")).alias("nf"))
    learners = load(spark, data_dir, "learners").select("learner_id", "cohort_id") \
        .filter(F.col("cohort_id").isNotNull())
    j = per.join(learners, "learner_id")
    a = j.groupBy("cohort_id", "week_start").agg(
        F.sum("n").alias("statements"), F.count(F.lit(1)).alias("active"), F.sum("nf").alias("nf"))
    prev = a.select("cohort_id", F.date_add("week_start", 7).alias("week_start"),
                    F.col("statements").alias("prev_statements"))
    w = Window.partitionBy("week_start").orderBy(F.col("statements").desc())
    return a.join(prev, ["cohort_id", "week_start"], "left").select(
        "cohort_id", "week_start", F.col("statements").cast("long"), "active",
        (F.col("nf") / F.col("statements")).alias("fail_rate"),
        F.dense_rank().over(w).cast("int").alias("week_rank"),
        (F.col("statements") - F.col("prev_statements")).cast("long").alias("change"))


def approx_daily_learners(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct learners per day (HyperLogLog++, relative standard error ``rsd``)."""
    s = load(spark, data_dir, "statement_log").select(_day().alias("day"), "learner_id")
    a = s.groupBy("day").agg(F.approx_count_distinct("learner_id", rsd).alias("est"))
    return a.select("day", F.greatest(F.col("est"), F.lit(1)).cast("long").alias("approx_learners"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th duration percentiles per command (rank error 1/accuracy)."""
    s = statements(spark, data_dir, ["command", "duration_ms"]).select("command", "duration_ms")
    a = s.groupBy("command").agg(
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return a.select("command", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99"))


def learner_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short readable digest of each learner's failures, such as '42P01×12, 42601×3'.

    Counts per (learner, code) are a plain aggregate; the list of codes of one
    learner (a few distinct values) is sorted and joined, most frequent first.
    """
    s = statements(spark, data_dir, ["learner_id", "sqlstate"]).filter(failed()).select("learner_id", "sqlstate")
    per = s.groupBy("learner_id", "sqlstate").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("learner_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "sqlstate", "n"))).alias("codes"), F.sum("n").alias("total"))
    items = F.transform("codes", lambda x: F.concat(x["sqlstate"], F.lit("×"), x["n"].cast("string")))
    return g.select("learner_id", F.array_join(items, ", ").alias("digest"), F.col("total").cast("long"))


def slow_statement_page(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 100) -> DataFrame:
    """One page of the slowest-first statement listing (OFFSET / LIMIT), with positions from 1.

    Order: duration descending with NULLs last, then log_seq.  Spark keeps a
    bounded top-(offset + limit) per task, so the page costs no full sort.
    """
    s = statements(spark, data_dir, ["learner_id", "duration_ms"]).select("log_seq", "learner_id", "duration_ms")
    order = [F.col("duration_ms").desc_nulls_last(), F.col("log_seq").asc()]
    top = s.orderBy(*order).limit(page * page_size)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") > (page - 1) * page_size).select(
        "position", "log_seq", "learner_id", "duration_ms")


def learner_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many learners of each cohort and enrolment week are still active N weeks later.

    Learners are grouped by cohort (NULL included) and the ISO week of
    enrolled_at.  For every week offset at which at least one of them ran a
    statement, ``active`` counts those who did and ``share`` divides by the
    group's size.  Offsets are whole ISO weeks from the enrolment week (negative
    when a learner ran statements before enrolling).  Activity is reduced to one
    row per (learner, week) before it meets the learners table.
    """
    weeks = statements(spark, data_dir, ["learner_id", "started_at"]).select(
        "learner_id", week_start("started_at").alias("week")).distinct()
    l = load(spark, data_dir, "learners").select("learner_id", "cohort_id",
                                                  week_start("enrolled_at").alias("enrol_week"))
    size = l.groupBy("cohort_id", "enrol_week").agg(F.count(F.lit(1)).alias("enrolled")) \
        .select(F.col("cohort_id").alias("sc"), F.col("enrol_week").alias("sw"), "enrolled")
    act = weeks.join(l, "learner_id").select(
        "cohort_id", "enrol_week", "learner_id",
        (F.datediff("week", "enrol_week") / F.lit(7)).cast("int").alias("week_offset"))
    a = act.groupBy("cohort_id", "enrol_week", "week_offset").agg(F.count(F.lit(1)).alias("active"))
    j = a.join(size, F.col("cohort_id").eqNullSafe(F.col("sc")) & (F.col("enrol_week") == F.col("sw")))
    return j.select("cohort_id", "enrol_week", "week_offset", "enrolled", "active",
                    (F.col("active") / F.col("enrolled")).alias("share"))


def session_idle_time(spark: SparkSession, data_dir: str, idle_seconds: int = 600) -> DataFrame:
    """Per learner, time spent idle inside database sessions.

    Within each session, a gap between consecutive statements (by started_at,
    then log_seq) longer than ``idle_seconds`` counts as idle time.  One row per
    learner with statements in sessions: ``gaps`` is the number of such gaps
    and ``idle_hours`` their total length in hours.
    """
    idle = F.when(F.col("gap_seconds") > idle_seconds, F.col("gap_seconds"))
    return _neighbours(spark, data_dir).groupBy("learner_id").agg(
        F.count(idle).alias("gaps"), F.coalesce(F.sum(idle) / F.lit(3600.0), F.lit(0.0)).alias("idle_hours"))


def usage_cube(spark: SparkSession, data_dir: str, name: str = "usage_cube") -> DataFrame:
    """Statements and learners for every combination of week, cohort and client application, with all subtotals.

    Stored as a named table for dashboards.  Distinct learners are sketched
    once, in the finest cells; subtotals merge these sketches, so the log is
    read once and never multiplied by the number of subtotals.  ``level`` adds
    4, 2 and 1 for the dimensions that a row sums over.
    """
    s = statements(spark, data_dir, ["learner_id", "started_at", "session_id"]) \
        .groupBy("learner_id", "session_id", week_start("started_at").alias("week_start")).agg(F.count("*").alias("n"))
    apps = load(spark, data_dir, "db_sessions").select("session_id", F.col("client.app").alias("app"))
    cohorts = load(spark, data_dir, "learners").select("learner_id", "cohort_id")
    cells = s.join(cohorts, "learner_id", "left").join(apps, "session_id", "left").groupBy("week_start", "cohort_id", "app") \
        .agg(F.sum("n").alias("n"), F.hll_sketch_agg("learner_id", 14).alias("who"))
    cube = cells.cube("week_start", "cohort_id", "app").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("statements"),
        F.hll_sketch_estimate(F.hll_union_agg("who")).alias("learners"))
    return save_named_table(spark, cube.select("level", "week_start", "cohort_id", "app", "statements", "learners"), name)
