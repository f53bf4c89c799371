"""Text jobs checked against plain-Python versions of their rules over whole tables."""

from __future__ import annotations

import collections
import json
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from classlake.plans import activity, people, scripts
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


def distinct_log(folder):
    return table(folder, "statement_log").drop_duplicates("log_seq")


def is_word_char(ch):
    return ch == "_" or ch.isalnum()


def fingerprint(text):
    text = re.sub(r"--[^\n]*", "", text)
    out, i = [], 0
    while i < len(text):
        if text[i] == "'":
            j = i + 1
            while j < len(text):
                if text[j] == "'" and j + 1 < len(text) and text[j + 1] == "'":
                    j += 2
                elif text[j] == "'":
                    break
                else:
                    j += 1
            out.append("?")
            i = j + 1
        else:
            out.append(text[i])
            i += 1
    text = "".join(out)
    out, i = [], 0
    while i < len(text):
        if text[i].isascii() and text[i].isdigit() and (i == 0 or not is_word_char(text[i - 1])):
            j = i
            while j < len(text) and text[j].isascii() and text[j].isdigit():
                j += 1
            if j + 1 < len(text) and text[j] == "." and text[j + 1].isascii() and text[j + 1].isdigit():
                j += 1
                while j < len(text) and text[j].isascii() and text[j].isdigit():
                    j += 1
            out.append("?")
            i = j
        else:
            out.append(text[i])
            i += 1
    text = " ".join("".join(out).lower().split())
    return text.rstrip("; ")


def test_fingerprint_examples(spark):
    from pyspark.sql import functions as F
    from classlake.functions.course import statement_fingerprint
    # Made-up statements covering comments, doubled quotes and numbers next to names.
    cases = ["SELECT 1 + 1;", "select  *  from t1 where a = 'it''s' -- note\n and b > 2.50 ;;",
             "INSERT INTO x VALUES ('a;b', 42)", "select col2, 3x from t"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(statement_fingerprint("s")).collect()]
    assert got == [fingerprint(c) for c in cases]
    assert got[0] == "select ? + ?"


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_fingerprint(spark, folder):
    log = distinct_log(folder)
    log["fp"] = log["statement"].map(fingerprint)
    log["f"] = log["sqlstate"].notna() & (log["sqlstate"] != "00000")
    want = {fp: (len(g), g["learner_id"].nunique(), int(g["f"].sum())) for fp, g in log.groupby("fp")}
    got = {r["fingerprint"]: (r["statements"], r["learners"], r["failed"])
           for r in activity.statement_fingerprint(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_statement_shapes(spark, folder):
    log = distinct_log(folder)
    counts = collections.Counter(log["statement"].map(fingerprint))
    n = len(log)
    got = {r["fingerprint"]: r["est_count"] for r in activity.frequent_statement_shapes(spark, data_dir(folder)).collect()}
    for fp, c in counts.items():
        if c >= 0.01 * n:
            assert fp in got
        if c < 0.005 * n:
            assert fp not in got
    for fp, est in got.items():
        assert abs(est - counts[fp]) <= 0.001 * n


def referenced(text):
    names = set()
    low = text
    for m in re.finditer(r"(?i)from|join|into|update|table", low):
        a, b = m.start(), m.end()
        if a > 0 and is_word_char(low[a - 1]):
            continue
        if b < len(low) and is_word_char(low[b]):
            continue
        j = b
        while j < len(low) and low[j].isspace():
            j += 1
        if j == b or j >= len(low) or not (low[j].isalpha() or low[j] == "_"):
            continue
        k = j + 1
        while k < len(low) and is_word_char(low[k]):
            k += 1
        names.add(low[j:k].lower())
    return names


@pytest.mark.parametrize("folder", FOLDERS)
def test_referenced_table_names(spark, folder):
    log = distinct_log(folder)
    per = collections.defaultdict(lambda: [0, set()])
    for text, learner in zip(log["statement"], log["learner_id"]):
        for name in referenced(text):
            per[name][0] += 1
            per[name][1].add(learner)
    want = {k: (v[0], len(v[1])) for k, v in per.items()}
    got = {r["table_name"]: (r["statements"], r["learners"])
           for r in activity.referenced_table_names(spark, data_dir(folder)).collect()}
    assert got == want


def split_statements(text: str | None):
    """Cut SQL text at semicolons outside quotes and ``--`` comments.

    Yields ``(ordinal, statement)`` for each piece that still holds something
    besides comments and white space, trimmed and without its semicolon.
    """
    if text is None:
        return
    pieces, buf, code = [], [], []
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if ch == "'":
            j = i + 1
            while j < n:
                if text[j] == "'":
                    if j + 1 < n and text[j + 1] == "'":
                        j += 2
                        continue
                    break
                j += 1
            buf.append(text[i:j + 1])
            code.append(text[i:j + 1])
            i = j + 1
        elif ch == "-" and i + 1 < n and text[i + 1] == "-":
            j = text.find("\n", i)
            j = n if j < 0 else j
            buf.append(text[i:j])
            i = j
        elif ch == ";":
            pieces.append(("".join(buf), "".join(code)))
            buf, code = [], []
            i += 1
        else:
            buf.append(ch)
            code.append(ch)
            i += 1
    pieces.append(("".join(buf), "".join(code)))
    ordinal = 0
    for piece, bare in pieces:
        if bare.strip():
            ordinal += 1
            yield ordinal, piece.strip()


def test_split_statements_rules(spark):
    # Made-up script text exercising quotes, comments and empty pieces.
    text = ("-- header\nselect 1+1 ;\n\nselect 'a;b'';c' from t; -- done; x\n"
            " -- only a comment\n;  ;insert into x values (1)\n-- tail")
    assert list(split_statements(text)) == [
        (1, "-- header\nselect 1+1"), (2, "select 'a;b'';c' from t"),
        (3, "insert into x values (1)\n-- tail")]
    assert list(split_statements("")) == []
    assert list(split_statements("select ';' -- ;\n")) == [(1, "select ';' -- ;")]
    # The table function follows the same rules, whatever the length of a literal or the number of comments.
    spark.sql(scripts.SPLIT_FUNCTION)
    for body in [text, "", "select ';' -- ;\n", "select 'open; x", "a-b;--;\n'--';c", "x '" + ";" * 300_000 + "'; y", "-- c\n" * 50_000 + ";z"]:
        rows = spark.createDataFrame([(body,)], "body string")
        got = spark.sql("SELECT p.* FROM {rows} r, LATERAL split_statements(r.body) p", rows=rows).collect()
        assert sorted(map(tuple, got)) == list(split_statements(body))


@pytest.mark.parametrize("folder", FOLDERS)
def test_script_statements_split(spark, folder):
    s = table(folder, "scripts").drop_duplicates("script_id")
    want = sorted((sid, o, st) for sid, body in zip(s["script_id"], s["body"]) for o, st in split_statements(body))
    got = sorted(tuple(r) for r in scripts.script_statements_split(spark, data_dir(folder)).collect())
    assert got == want


def name_norm(v):
    if v is None:
        return None
    return " ".join(unicodedata.normalize("NFC", v).split())


@pytest.mark.parametrize("folder", FOLDERS)
def test_learner_name_normalise(spark, folder):
    l = table(folder, "learners")
    want = {}
    for lid, login, name in zip(l["learner_id"], l["login"], l["full_name"]):
        n = name_norm(name)
        want[lid] = (login.strip().lower(), n, None if n is None else "".join(w[:1].upper() for w in n.split(" ")),
                     None if n is None else len(n))
    got = {r["learner_id"]: (r["login_norm"], r["name_norm"], r["initials"], r["name_chars"])
           for r in people.learner_name_normalise(spark, data_dir(folder)).collect()}
    assert got == want


def parse_profile(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_learner_profile_fields(spark, folder):
    l = table(folder, "learners")
    want = {}
    for lid, prof in zip(l["learner_id"], l["profile"]):
        if prof is None:
            continue
        p = parse_profile(prof)
        if p is None:
            want[lid] = (False, None, None, None, None)
        else:
            langs = p.get("langs")
            want[lid] = (True, p.get("city"), p.get("tz"), p.get("remote"),
                         len(langs) if isinstance(langs, list) else None)
    got = {r["learner_id"]: (r["valid"], r["city"], r["tz"], r["remote"], r["n_langs"])
           for r in people.learner_profile_fields(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_languages_expand(spark, folder):
    l = table(folder, "learners")
    want = []
    for lid, prof in zip(l["learner_id"], l["profile"]):
        p = parse_profile(prof) if prof is not None else None
        if p and isinstance(p.get("langs"), list):
            want += [(lid, i + 1, x if isinstance(x, str) else json.dumps(x)) for i, x in enumerate(p["langs"])]
    got = [tuple(r) for r in people.profile_languages_expand(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(want)


def json_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2 ** 31 <= v < 2 ** 31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2 ** 31 <= n < 2 ** 31 else None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_params_typed_read(spark, folder):
    log = distinct_log(folder)
    want = {}
    for seq, params in zip(log["log_seq"], log["params"]):
        if params is None:
            continue
        p = parse_profile(params)
        if p is None:
            want[seq] = (None, None, None)
        else:
            app = p.get("app")
            want[seq] = (json_int(p.get("fetch")), json_int(p.get("timeout_ms")),
                         app if app is None or isinstance(app, str) else json.dumps(app))
    got = {r["log_seq"]: (r["fetch"], r["timeout_ms"], r["app"])
           for r in activity.params_typed_read(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_script_keyword_search(spark, folder):
    s = table(folder, "scripts").drop_duplicates("script_id")
    want = {}
    for sid, lid, body in zip(s["script_id"], s["learner_id"], s["body"]):
        words = re.findall(r"\w+", body.lower())
        if "join" in words and "group" in words:
            want[sid] = (lid, words.count("join") + words.count("group"))
    got = {r["script_id"]: (r["learner_id"], r["hits"]) for r in scripts.script_keyword_search(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_order_per_learner(spark, folder):
    s = table(folder, "scripts").drop_duplicates("script_id")
    want = {}
    for lid, g in s.groupby("learner_id"):
        t = g[g["task_id"].notna()].groupby("task_id")["pushed_at"].min().reset_index()
        t = t.sort_values(["pushed_at", "task_id"])
        paths = sorted({p.strip() for p in g["path"]})
        want[lid] = ([int(x) for x in t["task_id"]], " | ".join(paths))
    got = {r["learner_id"]: (list(r["task_order"]), r["paths"]) for r in scripts.task_order_per_learner(spark, data_dir(folder)).collect()}
    assert got == want


def test_profile_json_edges(spark, tmp_path):
    # Made-up profiles: wrong member types, truncated text, a top-level array.
    rows = [(1, '{"remote": "yes", "city": "X", "langs": "python"}'), (2, '{"langs": [1, {"a": 2}, "c++"], "remote": false}'),
            (3, '{"city": '), (4, "[1, 2]"), (5, None), (6, '{"tz": "Asia/Omsk", "langs": []}'), (7, '{"city": 5, "tz": "X"}'), (8, '{"city": "A"} xyz'),
            (9, '{"city": "A", "city": "B"}'), (10, '{"city": "A"}, {"city": "B"}')]
    learners = spark.createDataFrame(
        [(i, f"l{i}", None, None, None, None, 1, None, None, p) for i, p in rows],
        "learner_id bigint, login string, full_name string, email string, cohort_id int, mentor_id bigint, "
        "perm_mask int, enrolled_at timestamp_ntz, left_at timestamp_ntz, profile string")
    folder = str(tmp_path / "profiles")
    learners.write.parquet(folder + "/learners.parquet")
    got = {r["learner_id"]: tuple(r)[1:] for r in people.learner_profile_fields(spark, folder).collect()}
    assert got == {1: (True, "X", None, None, None), 2: (True, None, None, False, 3), 3: (False, None, None, None, None),
                   4: (False, None, None, None, None), 6: (True, None, "Asia/Omsk", None, 0),
                   7: (True, None, "X", None, None), 8: (False, None, None, None, None), 9: (True, "B", None, None, None),
                   10: (False, None, None, None, None)}
    langs = sorted(tuple(r) for r in people.profile_languages_expand(spark, folder).collect())
    assert langs == [(2, 1, "1"), (2, 2, '{"a":2}'), (2, 3, "c++")]


def test_json_integers(spark):
    """Only JSON integers and strings of digits count. Made-up members."""
    from classlake.functions.course import accept_repeated_members, json_int, json_object
    accept_repeated_members(spark)
    cases = {'{"n": 100}': 100, '{"n": "100"}': 100, '{"n": 100.0}': None, '{"n": 1e2}': None, '{"n": true}': None, '{"n": 1} x': None,
             '{"n": 1, "n": 2}': 2, '{"n": 99999999999}': None, '{"n": "1\\n"}': None, "[1]": None, "": None, '{"n": null}': None}
    v, ok = json_object("text")
    rows = spark.createDataFrame([(c,) for c in cases], "text string").select("text", F.when(ok, json_int(v, "n")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == cases
