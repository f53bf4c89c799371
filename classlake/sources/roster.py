"""Parsing uploaded roster CSV lines into typed rows.

Each stored row is one raw line of an uploaded CSV file.  Line 1 of an upload
is its header.  The declared record is five fields:
``login, full_name, email, cohort_id, enrolled_on``.  Lines that do not fit
are kept apart with the reason, so a bad upload never fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlake.functions.course import trim_ws

ROSTER_FIELDS = ["login", "full_name", "email", "cohort_id", "enrolled_on"]
ROSTER_RECORD = ", ".join(f"{f} string" for f in ROSTER_FIELDS)

# Accepted ways to write enrolled_on: a regular expression for the shape and
# the matching date pattern that also checks the calendar.
DATE_FORMATS = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
                (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", "dd.MM.yyyy")]


def _field_count(line):
    """Number of comma-separated fields, commas inside double quotes not counted."""
    bare = F.regexp_replace(line, r'"[^"]*+"?', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def _parse_date(text):
    out = F.lit(None).cast("date")
    for shape, pattern in reversed(DATE_FORMATS):
        out = F.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit(pattern)))).otherwise(out)
    return out


def parse_roster(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split roster lines into (accepted, rejected).

    accepted: ``upload_id, line_no, login, full_name, email, cohort_id, enrolled_on``
    rejected: ``upload_id, line_no, line, reason``
    """
    body = lines.filter(F.col("line_no") != 1)
    rec = F.from_csv("line", ROSTER_RECORD, {
        "sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"})
    p = body.select("upload_id", "line_no", "line", _field_count(F.col("line")).alias("n"), rec.alias("r"))
    f = {name: trim_ws(F.coalesce(F.col(f"r.{name}"), F.lit(""))) for name in ROSTER_FIELDS}
    cohort_ok = (f["cohort_id"] == "") | (f["cohort_id"].rlike(r"^[+-]?[0-9]+$")
                                         & f["cohort_id"].try_cast("int").isNotNull())
    day = _parse_date(f["enrolled_on"])
    reason = (F.when(trim_ws("line") == "", F.lit("empty line"))
              .when(F.col("n") != 5, F.lit("expected 5 fields"))
              .when(f["login"] == "", F.lit("missing login"))
              .when(~cohort_ok, F.lit("cohort_id is not an integer"))
              .when(day.isNull(), F.lit("enrolled_on is not a valid date")))
    checked = p.select("upload_id", "line_no", "line", reason.alias("reason"),
                       *[f[name].alias(name) for name in ROSTER_FIELDS], day.alias("day"))
    accepted = checked.filter(F.col("reason").isNull()).select(
        "upload_id", "line_no", "login", "full_name",
        F.when(F.col("email") != "", F.col("email")).alias("email"),
        F.when(F.col("cohort_id") != "", F.col("cohort_id").try_cast("int")).alias("cohort_id"),
        F.col("day").alias("enrolled_on"))
    rejected = checked.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")
    return accepted, rejected
