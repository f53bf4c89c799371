"""Jobs over database sessions and the statements run in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.functions.course import EPOCH_NTZ, count_if, failed, micros, seconds_between
from classlake.sources.store import write_version
from classlake.sources.tables import load, scripts, statements


def client_versions_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client (app, version) pairs and how many sessions used each; NULL is a value."""
    s = load(spark, data_dir, "db_sessions")
    return s.groupBy(F.col("client.app").alias("app"), F.col("client.version").alias("version")) \
        .agg(F.count(F.lit(1)).alias("sessions"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: statements, failures, time span, failures before the first success.

    Two plain aggregates instead of a window per session: the first success
    of each session, then the failures ordered before it.
    """
    s = statements(spark, data_dir, ["session_id", "started_at", "sqlstate"]).filter(F.col("session_id").isNotNull()) \
        .select("session_id", "log_seq", "started_at", failed().alias("f"))
    pos = F.struct("started_at", "log_seq")
    per = s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("statements"), count_if(F.col("f")).alias("failed"),
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"),
        F.min(F.when(~F.col("f"), pos)).alias("first_ok"))
    before = s.join(per.select("session_id", "first_ok").filter(F.col("first_ok").isNotNull()), "session_id") \
        .filter(F.col("f") & (pos < F.col("first_ok"))) \
        .groupBy("session_id").agg(F.count(F.lit(1)).alias("fails_before"))
    sessions = load(spark, data_dir, "db_sessions").select("session_id", "learner_id", "client")
    learners = load(spark, data_dir, "learners").select("learner_id", "login")
    out = sessions.join(per, "session_id", "left").join(before, "session_id", "left") \
        .join(learners, "learner_id", "left")
    return out.select(
        "session_id", "learner_id", "login", F.col("client.app").alias("app"),
        F.coalesce("statements", F.lit(0)).alias("statements"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        "first_at", "last_at", seconds_between("first_at", "last_at").alias("span_seconds"),
        F.when(F.col("first_ok").isNotNull(), F.coalesce("fails_before", F.lit(0))).alias("fails_before_success"))


#: Times are counted in microseconds since 1970; all of them lie below two to this power.
TIME_BITS = 52


def time_blocks(start: Column, end: Column) -> Column:
    """The fewest blocks of power-of-two length that make up the time from ``start`` up to ``end``, as (level, number)."""
    def at(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        first = F.call_function("div", start + width - 1, width)
        last = F.call_function("div", end, width)
        some = first < last
        return F.array_compact(F.array(
            F.when(some & (first % 2 == 1), F.struct(level.alias("level"), first.alias("number"))),
            F.when(some & (last % 2 == 1), F.struct(level.alias("level"), (last - 1).alias("number")))))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TIME_BITS)), at))


def statements_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each statement without a session id to the learner's session covering its time.

    A session covers [connected_at, disconnected_at), open-ended when never
    closed; among covering sessions the latest connected_at wins, ties to the
    larger session_id.

    Sessions are cut into blocks of time of power-of-two length, and each block
    of a learner keeps its latest session.  A statement looks up the one block
    of each length that it lies in.  So statements and sessions are never
    paired, however many sessions an account has open at once.

    Both sides of that join have many more rows than Spark's size estimate tells.
    The hint keeps it from gathering one of them to send it to every task.
    """
    loose = statements(spark, data_dir, ["learner_id", "started_at", "session_id"]) \
        .filter(F.col("session_id").isNull()).select("log_seq", "learner_id", "started_at")
    end = F.coalesce(micros("disconnected_at"), F.lit(1 << TIME_BITS))
    latest = load(spark, data_dir, "db_sessions") \
        .select("learner_id", F.struct("connected_at", "session_id").alias("session"),
                F.explode(time_blocks(micros("connected_at"), end)).alias("block")) \
        .groupBy("learner_id", "block").agg(F.max("session").alias("session")).hint("merge")
    block = F.transform(F.sequence(F.lit(0), F.lit(TIME_BITS)), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", micros("started_at"), level).alias("number")))
    best = loose.select("log_seq", "learner_id", F.explode(block).alias("block")).join(latest, ["learner_id", "block"]) \
        .groupBy("log_seq").agg(F.max("session").alias("session"))
    return loose.join(best, "log_seq", "left").select("log_seq", "learner_id", "started_at", "session.session_id")


def server_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions open at one moment of each day on which one started, and when that was first reached.

    A sweep over starts (one more open) and ends (one fewer), never over pairs
    of sessions.  Each minute is summed up as its net change and its highest
    point; minutes carry over to the next within a day, and days to the next
    day, so a busy day isn't one long window.
    """
    last = load(spark, data_dir, "statement_log").filter(F.col("session_id").isNotNull()) \
        .groupBy("session_id").agg(F.max("started_at").alias("last_started"))
    all_ = load(spark, data_dir, "db_sessions").select("session_id", "connected_at", "disconnected_at")
    never_closed = all_.filter("disconnected_at IS NULL").join(last, "session_id")
    spans = all_.select("connected_at", F.col("disconnected_at").alias("ended_at")) \
        .union(never_closed.select("connected_at", "last_started")).filter("ended_at > connected_at")
    days = all_.select(F.to_date("connected_at").alias("day")).distinct()
    changes = spans.select(F.col("connected_at").alias("at"), F.lit(1).alias("change")) \
        .union(spans.select("ended_at", F.lit(-1))) \
        .union(days.select(F.col("day").cast("timestamp_ntz"), F.lit(0))) \
        .groupBy("at").agg(F.sum("change").alias("change"))

    minute = F.date_trunc("minute", "at").cast("timestamp_ntz")
    changes = changes.withColumn("minute", minute)
    so_far = Window.partitionBy("minute").orderBy("at")
    minutes = changes.withColumn("open", F.sum("change").over(so_far)).groupBy("minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("open", (-micros("at")).alias("earlier"))).alias("high"))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    per_day = minutes.withColumn("day", F.to_date("minute")) \
        .withColumn("open", F.col("high.open") + F.coalesce(F.sum("change").over(before), F.lit(0))) \
        .groupBy("day").agg(F.sum("change").alias("change"), F.max(F.struct("open", "high.earlier")).alias("high"))
    # One row per calendar day is left.
    earlier = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.col("high.open") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    at = F.timestamp_add("MICROSECOND", -F.col("high.earlier"), F.expr(EPOCH_NTZ))
    return per_day.select("day", peak.alias("peak"), at.alias("peak_at")).join(days, "day", "left_semi")


def close_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next version of db_sessions: never-closed sessions end at their last logged statement."""
    last = load(spark, data_dir, "statement_log").filter(F.col("session_id").isNotNull()) \
        .groupBy("session_id").agg(F.max("started_at").alias("last_started"))
    sessions = load(spark, data_dir, "db_sessions")
    nxt = sessions.join(last, "session_id", "left").select(
        *[F.coalesce("disconnected_at", "last_started").alias(c) if c == "disconnected_at" else F.col(c)
          for c in sessions.columns])
    return write_version(spark, nxt, "db_sessions")


def statements_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of sessions that belong to a transaction, with its ``number`` in the session.

    A successful BEGIN opens a transaction unless one is open (``opens``); the
    next COMMIT or ROLLBACK ends it (``ends``); the rest lies ``inside``.
    """
    s = statements(spark, data_dir, ["session_id", "started_at", "command", "sqlstate"]).filter("session_id IS NOT NULL") \
        .withColumn("failed", failed())
    mark = F.when(F.col("command").isin("COMMIT", "ROLLBACK"), "end").when((F.col("command") == "BEGIN") & ~F.col("failed"), "begin")
    in_order = Window.partitionBy("session_id").orderBy("started_at", "log_seq")
    before = F.last("mark", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("mark", mark).withColumn("open", F.coalesce(before == "begin", F.lit(False)))
    opens = ~F.col("open") & F.col("mark").eqNullSafe("begin")
    return s.withColumn("number", F.count(F.when(opens, 1)).over(in_order)).filter(opens | F.col("open")).withColumns({
        "opens": opens, "ends": F.col("open") & F.col("mark").eqNullSafe("end"),
        "inside": F.col("open") & ~F.col("mark").eqNullSafe("end")})


def outcomes(s: DataFrame) -> DataFrame:
    """One row per transaction of ``statements_by_transaction``; one failed statement inside undoes all of it."""
    inside, ends = F.col("inside"), F.col("ends")
    per = s.groupBy("session_id", "number").agg(
        F.min(F.when(F.col("opens"), F.col("log_seq"))).alias("begin_seq"), F.max(F.when(ends, F.col("started_at"))).alias("ended_at"),
        count_if(inside).alias("statements"), count_if(inside & F.col("failed")).alias("failed"),
        count_if(ends).alias("ended"), count_if(ends & (F.col("command") == "COMMIT") & ~F.col("failed")).alias("committed"))
    outcome = F.when(F.col("ended") == 0, "open").when((F.col("committed") > 0) & (F.col("failed") == 0), "committed") \
        .otherwise("rolled back")
    return per.withColumn("outcome", outcome)


def transaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction of a session and whether it was committed, rolled back or left open."""
    return outcomes(statements_by_transaction(spark, data_dir)) \
        .select("session_id", "begin_seq", "ended_at", "statements", "failed", "outcome")


def task_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, the error classes in sessions begun within a day of a push for it, ranked by share.

    Pushes are reduced to the first and last per learner, task and 24-hour
    slot; these decide for any session of the same or a neighbouring slot, so
    pushes and sessions are never paired one by one.
    """
    day = F.expr("INTERVAL 24 HOURS")
    slot = lambda time: F.date_diff(F.to_date(time), F.lit("1970-01-01"))
    pushes = scripts(spark, data_dir).join(load(spark, data_dir, "tasks").select("task_id"), "task_id", "left_semi") \
        .groupBy("learner_id", "task_id", slot("pushed_at").alias("pushed")) \
        .agg(F.min("pushed_at").alias("first"), F.max("pushed_at").alias("last")) \
        .withColumn("slot", F.explode(F.array(F.col("pushed") - 1, F.col("pushed"), F.col("pushed") + 1)))
    sessions = load(spark, data_dir, "db_sessions").select("session_id", "learner_id", "connected_at", slot("connected_at").alias("slot"))
    around = sessions.join(pushes, ["learner_id", "slot"]).filter(
        (F.col("last") >= F.col("connected_at") - day) & (F.col("first") <= F.col("connected_at") + day)) \
        .select("task_id", "session_id", "learner_id").distinct()
    errors = statements(spark, data_dir, ["session_id", "sqlstate"]).filter(failed()) \
        .groupBy("session_id", F.substring("sqlstate", 1, 2).alias("error_class")).agg(F.count(F.lit(1)).alias("n"))
    per = around.join(errors, "session_id").groupBy("task_id", "error_class").agg(
        F.sum("n").alias("failures"), F.count_distinct("learner_id").alias("learners"))
    task = Window.partitionBy("task_id")
    return per.select("task_id", "error_class", "failures", "learners",
                      (F.col("failures") / F.sum("failures").over(task)).alias("share"),
                      F.rank().over(task.orderBy(F.desc("failures"))).alias("share_rank"))
