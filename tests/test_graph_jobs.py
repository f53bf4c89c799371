"""Walks and clusters checked against direct Python walks over the whole tables."""

from __future__ import annotations

import pandas as pd
import pytest

from classlake.operators.graph import connected_components, follow_links, walk_up
from classlake.plans import people, scripts
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


def walk_cohorts(rows):
    parent = {c: p for c, p, _ in rows}
    name = {c: n for c, _, n in rows}
    out = {}
    for c, _, _ in rows:
        path, cur, loop = [c], c, False
        while True:
            p = parent[cur]
            if p is None or pd.isna(p) or p not in parent:
                break
            if p in path:
                loop = True
                break
            path.append(p)
            cur = p
        out[c] = (cur, len(path) - 1, " / ".join(name[x].strip() for x in reversed(path)), loop)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_hierarchy_paths(spark, folder):
    c = table(folder, "cohorts")
    rows = [(int(a), None if pd.isna(b) else int(b), n) for a, b, n in zip(c["cohort_id"], c["parent_id"], c["name"])]
    want = walk_cohorts(rows)
    got = {r["cohort_id"]: (r["root_id"], r["depth"], r["path"], r["in_loop"])
           for r in people.cohort_hierarchy_paths(spark, data_dir(folder)).collect()}
    assert got == want


def walk_mentors(pairs):
    mentor = dict(pairs)
    out = {}
    for start, m in pairs:
        if m is None:
            continue
        seen, cur, steps, loop = {start}, start, 0, False
        while True:
            nxt = mentor[cur]
            steps += 1
            if nxt in seen:
                cur, loop = nxt, True
                break
            cur = nxt
            seen.add(cur)
            if cur not in mentor or mentor[cur] is None:
                break
        out[start] = (cur, steps, loop)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_mentor_chain_roots(spark, folder):
    l = table(folder, "learners")
    pairs = [(int(a), None if pd.isna(b) else int(b)) for a, b in zip(l["learner_id"], l["mentor_id"])]
    want = walk_mentors(pairs)
    got = {r["learner_id"]: (r["top_mentor"], r["chain_length"], r["in_loop"])
           for r in people.mentor_chain_roots(spark, data_dir(folder)).collect()}
    assert got == want


def test_follow_links_long_chain_and_loops(spark):
    # A made-up link table: a 300-link chain, a loop with a tail, a self link and an unknown target.
    pairs = [(i, i + 1) for i in range(1, 300)] + [(300, None)]
    pairs += [(1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001), (1005, 1004)]
    pairs += [(2001, 2001), (3001, 9999)]
    df = spark.createDataFrame(pairs, "node long, next long")
    got = {r["node"]: (r["last"], r["steps"], r["in_loop"]) for r in follow_links(df).collect()}
    assert got == walk_mentors(pairs)
    assert got[1] == (300, 299, False)
    assert got[1005] == (1001, 5, True)
    assert got[2001] == (2001, 1, True)
    assert got[3001] == (9999, 1, False)


def test_walk_up_stops_before_repeat(spark):
    # Made-up hierarchy: a root, a two-node loop and a dangling parent.
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 5, "d"), (5, 4, "e"), (6, 99, "f")]
    df = spark.createDataFrame(rows, "id int, parent int, name string")
    got = {r["node"]: (r["root"], r["depth"], " / ".join(reversed(r["labels"])), r["in_loop"])
           for r in walk_up(df, "id", "parent", "name").collect()}
    assert got == walk_cohorts(rows)
    assert got[3] == (1, 2, "a / b / c", False)
    assert got[4] == (5, 1, "e / d", True)


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_chain(spark):
    # Made-up edges: a long path, a cycle and a separate pair.
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 502), (502, 500), (900, 901)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {k: v[0] for k, v in components(edges).items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_copy_clusters(spark, folder):
    import hashlib
    import re
    s = table(folder, "scripts").drop_duplicates("script_id")
    s = s[s["task_id"].notna()]
    key = s["body"].map(lambda b: hashlib.sha256(re.sub(r"\s", "", b.lower()).encode()).hexdigest())
    edges = []
    for _, g in s.assign(k=key).groupby(["task_id", "k"]):
        ls = sorted(set(g["learner_id"]))
        edges += [(ls[0], x) for x in ls[1:]]
    want = components(edges)
    got = {r["learner_id"]: (r["cluster_id"], r["cluster_size"]) for r in scripts.copy_clusters(spark, data_dir(folder)).collect()}
    assert got == want
