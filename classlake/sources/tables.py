"""Declared schemas of the course tables and how to load them.

Tables are stored as one Parquet dataset per table under a data folder
(``<data_dir>/<name>.parquet``).  Loading reads the file's own schema and
checks it against the declared one, so a renamed or retyped column fails at
load time instead of deep inside a job.  Column pruning and filter pushdown
still reach the Parquet scan because every job selects from these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the nine course tables, in stored order.
COURSE_SCHEMAS: dict[str, str] = {
    "cohorts": "cohort_id int, parent_id int, name string, starts_on date, ends_on date",
    "tasks": ("task_id int, cohort_id int, title string, topic_tags array<string>, "
              "max_score decimal(5,2), opens_at timestamp_ntz, due_at timestamp_ntz, "
              "weight double"),
    "learners": ("learner_id bigint, login string, full_name string, email string, "
                 "cohort_id int, mentor_id bigint, perm_mask int, enrolled_at timestamp_ntz, "
                 "left_at timestamp_ntz, profile string"),
    "db_sessions": ("session_id bigint, learner_id bigint, db_user string, "
                    "client struct<app:string,version:string,os:string>, client_addr string, "
                    "connected_at timestamp_ntz, disconnected_at timestamp_ntz"),
    "statement_log": ("log_seq bigint, session_id bigint, learner_id bigint, "
                      "started_at timestamp_ntz, logged_at timestamp_ntz, duration_ms double, "
                      "rows_out bigint, sqlstate string, command string, in_txn boolean, "
                      "statement string, params string"),
    "scripts": ("script_id bigint, learner_id bigint, task_id int, path string, "
                "committed_at timestamp_ntz, pushed_at timestamp_ntz, message string, "
                "body string, byte_size int"),
    "grades": ("grade_id bigint, learner_id bigint, task_id int, score decimal(5,2), "
               "status string, graded_at timestamp_ntz, grader string"),
    "grade_changes": ("change_id bigint, learner_id bigint, task_id int, op string, "
                      "score decimal(5,2), changed_at timestamp_ntz, source string"),
    "roster_lines": "upload_id bigint, line_no int, line string",
}

# Key columns of each course table: the first column, or the pair that
# identifies a roster line.
COURSE_KEYS: dict[str, list[str]] = {
    "cohorts": ["cohort_id"],
    "tasks": ["task_id"],
    "learners": ["learner_id"],
    "db_sessions": ["session_id"],
    "statement_log": ["log_seq"],
    "scripts": ["script_id"],
    "grades": ["grade_id"],
    "grade_changes": ["change_id"],
    "roster_lines": ["upload_id", "line_no"],
}

# Schemas of the order-processing sample tables shipped beside the course data.
SAMPLE_SCHEMAS: dict[str, str] = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
               "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"),
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    ddl = COURSE_SCHEMAS.get(name) or SAMPLE_SCHEMAS[name]
    return StructType.fromDDL(ddl)


def column_names(name: str) -> list[str]:
    """Declared column names of a table, read from its DDL without a session."""
    ddl = COURSE_SCHEMAS.get(name) or SAMPLE_SCHEMAS[name]
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def load(spark: SparkSession, data_dir: str, name: str, *, check: bool = True, every_file: bool = False) -> DataFrame:
    """Read one table with its declared schema, failing when it is missing or stored differently.

    The stored schema is that of one file, or with ``every_file`` that of all files together.
    """
    path, declared = table_path(data_dir, name), declared_schema(name)
    if not check:
        return spark.read.parquet(path)
    want, got = _shape(declared), _shape(spark.read.option("mergeSchema", every_file).parquet(path).schema)
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")
    return spark.read.schema(declared).parquet(path)


def register(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Load tables and register each as a temporary view under its own name."""
    frames = {}
    for name in names or COURSE_SCHEMAS:
        df = load(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def statements(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The statement log with re-shipped copies removed: one row per log_seq.

    Copies of a log_seq are identical rows, so removing repeated rows of
    ``log_seq`` plus the wanted ``columns`` (all columns when omitted) leaves
    exactly one row per statement.  Selecting the columns first keeps the
    shuffle narrow, and the repeat removal is a hash aggregation on those
    columns (partial on the map side), spread by log_seq and the statement's
    own values, so one learner owning much of the log does not make a hot
    partition; later per-learner aggregates combine map-side.
    """
    log = load(spark, data_dir, "statement_log")
    if columns is None:
        return log.distinct()
    keep = ["log_seq"] + [c for c in columns if c != "log_seq"]
    return log.select(*keep).distinct()


def scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved scripts with exact repeated rows removed (one row per script_id)."""
    return load(spark, data_dir, "scripts").dropDuplicates(["script_id"])


def grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade change feed with redeliveries removed (one row per change_id)."""
    return load(spark, data_dir, "grade_changes").dropDuplicates(["change_id"])
