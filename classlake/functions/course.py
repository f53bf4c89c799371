"""Column expressions shared by the course jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that make up a word: Unicode letters, digits and underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_WORD_CHAR = r"[^\p{L}\p{N}_]"


def failed(sqlstate: Column | str = "sqlstate") -> Column:
    """True when a statement failed: its SQLSTATE is set and is not '00000'.

    Never NULL, so it can be summed or counted directly.
    """
    c = F.col(sqlstate) if isinstance(sqlstate, str) else sqlstate
    return c.isNotNull() & (c != F.lit("00000"))


def succeeded(sqlstate: Column | str = "sqlstate") -> Column:
    return ~failed(sqlstate)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def trim_ws(c: Column | str) -> Column:
    """Remove outer white space of any kind (tabs, line breaks, Unicode spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def norm_text(c: Column | str) -> Column:
    """Lower-cased and trimmed text, the form used to compare logins and statuses."""
    return F.lower(trim_ws(c))


def op_norm(c: Column | str = "op") -> Column:
    """Change-feed operation trimmed and lower-cased ('upsert' / 'delete')."""
    return norm_text(c)


def squash_body(c: Column | str = "body") -> Column:
    """Script body lower-cased with every white-space character deleted.

    Bodies that differ only in letter case, spacing or line endings map to
    the same text.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), r"\s+", "")


def body_key(c: Column | str = "body") -> Column:
    """Lower-case hex SHA-256 of the squashed body."""
    return F.sha2(squash_body(c), 256)


def statement_fingerprint(c: Column | str = "statement") -> Column:
    """The shape of a statement, with comments dropped and literals replaced.

    Steps, in order: drop ``--`` comments to the line end; replace each
    single-quoted literal (doubled quotes stay inside) with ``?``; replace each
    number not preceded by a letter, digit or underscore with ``?``;
    lower-case; collapse white-space runs to one space; trim; drop trailing
    semicolons and spaces.  ``SELECT 1 + 1;`` becomes ``select ? + ?``.
    """
    c = F.col(c) if isinstance(c, str) else c
    x = F.regexp_replace(c, r"--[^\n]*", "")
    # A literal shrinks to one quote, and quotes that touch are one literal.
    x = F.regexp_replace(x, r"'[^']*+'?", "'")
    x = F.regexp_replace(x, r"'+", "?")
    x = F.regexp_replace(x, r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?", "?")
    x = F.lower(x)
    x = F.regexp_replace(x, r"\s+", " ")
    x = F.regexp_replace(x, r"^ +| +$", "")
    x = F.regexp_replace(x, r"[; ]+$", "")
    return x


def without_comments(c: Column | str) -> Column:
    """SQL text without its ``--`` comments; those inside quoted literals stay."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"('[^']*+'?)|--[^\n]*+", "$1")


def statement_key(c: Column | str = "statement") -> Column:
    """SHA-256 of a statement without comments, white space, letter case and semicolons at its end."""
    squashed = F.regexp_replace(without_comments(c), r"[ \t\r\n]+", "")
    return F.unhex(F.sha2(F.regexp_replace(F.lower(squashed), ";+$", ""), 256))


def whole_word(c: Column | str, word: str) -> Column:
    """True when ``word`` occurs in the text as a whole word, in any letter case."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = r"(?i)(?<![\p{L}\p{N}_])" + word + r"(?![\p{L}\p{N}_])"
    return F.coalesce(c.rlike(pattern), F.lit(False))


def sqlstate_category_sql(arg: str) -> str:
    """SQL CASE expression naming the course error category of a SQLSTATE."""
    return (
        f"CASE WHEN {arg} IS NULL OR {arg} = '00000' THEN 'ok' "
        f"WHEN {arg} = '42601' THEN 'syntax' "
        f"WHEN {arg} IN ('42P01', '42703', '42883') THEN 'missing object' "
        f"WHEN {arg} LIKE '23%' THEN 'constraint' "
        f"WHEN {arg} LIKE '22%' THEN 'data' "
        f"ELSE 'other' END")


def register_sqlstate_category(spark: SparkSession, name: str = "sqlstate_category") -> str:
    """Register ``name(code)`` as a SQL function callable from any query.

    It is a SQL-bodied function, so Spark inlines its CASE expression into the
    plan instead of calling out to Python.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code STRING) RETURNS STRING "
        f"RETURN {sqlstate_category_sql('code')}")
    return name


def iso_dow(ts: Column | str) -> Column:
    """ISO day of week: 1 for Monday through 7 for Sunday."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.dayofweek(ts) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding ``ts``, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", ts))


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp.

    Computed as a plain difference of wall-clock times, so the session time
    zone (and its daylight-saving jumps) plays no part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, with microseconds as fractions."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def accept_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects name a member twice; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_value(text: Column | str) -> tuple[Column, Column]:
    """Parse JSON text as a variant; return (variant, is-JSON flag).

    The flag is false for NULL and for text that is not one JSON value.  The parser stops after the first value, so the text is put into
    an array with an end mark: anything after the value moves or breaks the mark.
    """
    text = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    whole = (F.try_variant_get(v, "$[1]", "string") == "~end~") & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.try_variant_get(v, "$[0]", "variant"), F.coalesce(whole, F.lit(False))


def json_object(text: Column | str) -> tuple[Column, Column]:
    """Parse JSON text as a variant; return (variant, is-a-JSON-object flag)."""
    v, whole = json_value(text)
    return v, whole & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_type(v: Column, name: str) -> Column:
    """Type of a top-level member, such as ``STRING``, ``BIGINT`` or ``BOOLEAN``; NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def json_text(v: Column, name: str) -> Column:
    """A top-level string member; NULL for any other type."""
    return F.when(json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def json_int(v: Column, name: str) -> Column:
    """A top-level member as int: a JSON integer, or a string of only an optional sign and digits."""
    text = F.try_variant_get(v, f"$.{name}", "string")
    return F.when(json_type(v, name).isin("BIGINT", "STRING") & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
