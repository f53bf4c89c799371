"""Operators with exact results, against brute-force versions on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from classlake.llm import contamination, personal_data, secret_layers, shingle_join, source_mixing, token_fertility, url_index

WORDS = [f"w{i}" for i in range(400)]


def copies_and_edits(seed: int) -> list[tuple[int, str | None]]:
    """Made-up documents: groups of exact and edited copies, shared passages, short and blank texts."""
    rng, rows = random.Random(seed), [None, "", " \n", "one", "one", "one two three", "ONE two  three"]
    passage = [rng.choice(WORDS) for _ in range(40)]
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.randint(5, 150))]
        if rng.random() < 0.5:
            base += passage
        rows.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append("\n".join(edited))
    return list(enumerate(rows))


def brute_components(rows: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    sets, label = {}, {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        label[key] = key
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {key: low if at == high else at for key, at in label.items()}
    return {(key, len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    rows = copies_and_edits(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.with_components(docs, "found", ["doc_id"])
    assert {(r.doc_id, r.found.n_shingles, r.found.component) for r in found.collect()} == brute_components(rows)


def test_sets_are_linked_through_members_of_a_large_group(spark):
    """Made-up copies of one text with words left out: many are linked with few others, and not with the most usual one."""
    rng = random.Random(11)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for key in range(160):
        gone = set(rng.sample(range(0, 120, 6), rng.choice([0, 1, 2, 3, 4, 5, 6, 7])))
        rows.append((key, " ".join(word for i, word in enumerate(base) if i not in gone)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, key) for key, row in enumerate(rows)], "old long, text string, `a.b` long") \
        .selectExpr("old as doc_id", "text", "`a.b`", "old as label", "old as described", "old as set_key", "old as own_key")
    carry = ["doc_id", "a.b", "label", "described", "set_key", "own_key"]
    found = shingle_join.with_components(docs, "found", carry).collect()
    assert {(r.doc_id, r.found.n_shingles, r.found.component) for r in found} == brute_components(rows)
    assert all(r.label == r.described == r.set_key == r.own_key == rows[r["a.b"]][0] for r in found)


def test_sets_around_a_large_group_do_not_all_meet(spark, monkeypatch):
    """Made-up copies of one text, many of them close to its most usual form but not to each other."""
    rng = random.Random(4)
    rows = []
    for key in range(240):
        words = [f"b{i}" for i in range(150)]
        for edit, place in enumerate(rng.sample(range(5, 145, 10), 1 if key % 2 else 3)):
            words[place] = f"new{key}x{edit}"
        rows.append((key, " ".join(words)))
    pairs, met = [], shingle_join.met

    def counted(*args):
        pairs.append(met(*args).count())
        return met(*args)

    monkeypatch.setattr(shingle_join, "met", counted)
    found = shingle_join.with_components(spark.createDataFrame(rows, "doc_id long, text string"), "found", ["doc_id"])
    assert {(r.doc_id, r.found.n_shingles, r.found.component) for r in found.collect()} == brute_components(rows)
    assert sum(pairs) < len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_bridges_find_what_connects_groups(spark, seed):
    """Groups around made-up texts, whose members are linked across or aren't."""
    rng = random.Random(seed)
    texts, sets, distance = [], {}, {}
    base = [f"b{i}" for i in range(100)]
    for _ in range(70):
        gone = set(rng.sample(range(0, 100, 5), rng.randint(0, 6)))
        texts.append(" ".join(word for i, word in enumerate(base) if i not in gone))
    docs = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "text string")
    for row in shingle_join.whole_sets(docs, "text").collect():
        sets[row.set_key] = set(row.found)
    for a in sets:
        for b in sets:
            distance[a, b] = 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    leaders, followed = [], []
    for key in sets:
        near = [(distance[key, leader], leader) for leader in leaders if distance[key, leader] <= 0.2]
        if near:
            followed.append((key, min(near)[1], min(near)[0]))
        else:
            leaders.append(key)
    of = {key: leader for key, leader, _ in followed} | {key: key for key in leaders}
    reach = {a: max([far for _, leader, far in followed if leader == a], default=0.0) for a in leaders}
    size = Counter(leader for _, leader, _ in followed)
    open_ = [(a, b, distance[a, b], reach[a], reach[b], size[a], size[b]) for a in leaders for b in leaders if a < b]
    found = shingle_join.bridges(
        spark.createDataFrame(open_, "a long, b long, apart double, reach_a double, reach_b double, n_a long, n_b long"),
        spark.createDataFrame(followed, "set_key long, leader long, distance double"), docs, "text").collect()
    assert all(distance[r.a, r.b] <= 0.2 for r in found)
    want = {frozenset((of[a], of[b])) for a, b in distance if of[a] != of[b] and distance[a, b] <= 0.2}
    assert want and {frozenset((of[r.a], of[r.b])) for r in found} == want


def test_one_document_of_each_group_stays(spark, tmp_path):
    rows = copies_and_edits(3)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = shingle_join.keep_one(spark.read.parquet(f"{tmp_path}/docs"))
    want = {key for key, size, label in brute_components(rows) if key == label or not size}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_contamination_equals_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(WORDS[:60]) for _ in range(n))) for i, n in enumerate([30, 13, 14, 4, 1, 40])]
    items += [(6, items[0][1]), (7, None), (8, "--")]
    docs = [(0, None), (1, "!"), (2, items[1][1].upper()), (3, items[3][1].replace(" ", "-"))]
    for key in range(4, 60):
        words = [rng.choice(WORDS) for _ in range(rng.randint(1, 300))]
        source = items[rng.randrange(6)][1].split()
        start = rng.randrange(len(source))
        docs.append((key, " ".join(words[:50] + source[start:start + rng.randint(1, 30)] + words[50:])))

    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[a-z0-9]+", (text or "").lower())

    want = set()
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            width = min(13, len(own))
            windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found.add(item)
        want.add((key, len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    got = contamination.with_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), "found").collect()
    assert {(r.doc_id, r.found.n_words, r.found.n_hit, tuple(sorted(r.found["items"])), r.found.contaminated)
            for r in got} == want


def test_repeated_phrases_and_lines():
    import pyarrow as pa
    from classlake.llm.rows import split_words
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randint(0, 60))) for _ in range(200)] + [None]
    want = []
    for text in texts:
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        want.append(len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}))
    assert token_fertility.repeated_words(split_words(pa.array(texts))) == want
    assert token_fertility.repeated_lines("a\n\n \na\nb\na ") == 1


def test_personal_data_equals_plain_patterns():
    """The fast search gives what the patterns give when they scan the whole text. All values are made up."""
    rng = random.Random(8)
    parts = ["a", "9", "25", ".", "@", "-", "+", " ", "(", ")", "é", "x" * 70, "4111 1111 1111 1111", "1.2.3.4", "b@c.d"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in personal_data.certain(text) if s.kind == "email"] == want
        want = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(part) <= 255 for part in m[0].split("."))]
        assert [s[1:] for s in personal_data.certain(text) if s.kind == "ip"] == want


def test_labelers_teach_the_classifier(spark):
    """Announced numbers are reported, part numbers of the same form aren't. All values are made up."""
    rows = [(i, f"call my phone ({200 + i}) 555-01{i:02d} today") for i in range(60)]
    rows += [(100 + i, f"see part no {200 + i}.555.11{i % 10}") for i in range(60)]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "found", ["doc_id"])
    spans = {r.doc_id: r.found.spans for r in found.collect()}
    assert all(spans[i].startswith("phone:14:") for i in range(60))
    assert not any(spans[100 + i] for i in range(60))


def test_national_numbers_in_every_layout(spark):
    """Pairs, long groups and no separators are reported, also beside other numbers; dates aren't. All values are made up."""
    forms = ["06 12 34 56 {:02d}", "030 123456{:02d}", "06123456{:02d}", "06.12.34.56.{:02d}", "(030) 123 45{:02d}"]
    rows = [(i, f"Tel: {forms[i % 5].format(i)} merci") for i in range(60)]
    rows += [(100 + i, f"order {12345600 + i} of 2021-03-{10 + i % 20} and 1{i % 10}.05.2021") for i in range(60)]
    rows += [(200, "2021 06 12 34 56 78"), (201, "10.0.0.1 06 12 34 56 78"), (202, "06 12 34 56 78 06 98 76 54 32")]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "found", ["doc_id"])
    spans = {r.doc_id: r.found.spans for r in found.collect()}
    assert all(f"phone:5:{len(rows[i][1]) - 6}" in spans[i].split(",") for i in range(60))
    assert not any(spans[100 + i] for i in range(60))
    assert [spans[i] for i in (200, 201, 202)] == ["phone:5:19", "ip:0:8,phone:9:23", "phone:0:14,phone:15:29"]


def test_secrets_in_nested_layers():
    """A made-up key is found through every stack of encodings, at the place of the outermost one."""
    key = "AKIA" + "ABCDEFGHIJ234567"
    text = f"id={key} "
    wrap = {"base64": lambda s: base64.b64encode(s.encode()).decode(),
            "gzip": lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
            "url": lambda s: "".join(f"%{b:02X}" for b in s.encode()), "quote": quote,
            "unicode": lambda s: "".join(f"\\u{ord(c):04x}" for c in s)}
    for outer in wrap:
        for inner in wrap:
            piece = wrap[outer](wrap[inner](text))
            found = secret_layers.hidden_secrets(f"see {piece} end")
            assert any(s.kind == "access" and s.start == 4 for s in found), (outer, inner)
    assert secret_layers.hidden_secrets("%2541 %25 \\u005c %%%") == []


def test_longest_url_rule_wins(spark):
    urls = {"http://a.com/x": "com/", "https://m.EXAMPLE.com/en/1?q": "example.com/en/", "http://example.com/fr/": "com/",
            "http://www.example.com/en/#a": "www.example.com/en/", "http://x.net/es/a": "net/es/", "http://x.net": None,
            "http://notexample.org/en/": None, "x.com/en/": None, "": None, "http://adult-x.org/a": None}
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*urls, None])], "page_id long, url string")
    got = url_index.with_verdicts(pages, url_index.RULES, url_index.suspicious_hosts(pages), "judged", ["page_id"])
    rows = [r.judged for r in got.orderBy("page_id").collect()]
    assert [r.rule for r in rows] == [*urls.values(), None]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow",
                                         "block", "allow"]


def test_digest_array_confirms_strings(tmp_path, monkeypatch):
    """Strings whose digests collide are still told apart."""
    monkeypatch.setattr(url_index.xxhash, "xxh64_intdigest", lambda s: len(s) % 3)
    (tmp_path / "list").write_bytes(url_index.DigestArray.packed(["a", "bb", "abcd", "é"]))
    array = url_index.DigestArray(str(tmp_path / "list"))
    assert array.holds(["a", "b", "bb", "abcd", "abce", "é", ""]).tolist() == [True, False, True, True, False, True, False]


def test_mix_meets_target_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 100, "big" if i % 10 else "small") for i in range(8000)],
                                 "doc_id long, text string, source string")
    shares = defaultdict(int)
    rows = source_mixing.mix(docs, {"big": 1.0, "small": 1.0}).collect()
    for row in rows:
        shares[row.source] += 1
    assert abs(shares["small"] / len(rows) - 0.5) < 0.03 and abs(len(rows) - 8000) < 400
    again = source_mixing.mix(docs.repartition(3), {"big": 1.0, "small": 1.0}).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert source_mixing.mix(docs, {}).count() == 0


def test_base64_glued_to_other_text():
    """Found after an equals sign, in a path and over several lines, packed or not. Key and texts are made up."""
    key = "AKIA" + "ABCDEFGHIJ234567"
    text = " ".join(f"line {i * i} of the settings" for i in range(40)) + f" id={key} end"
    for data in (text.encode(), gzip.compress(text.encode())):
        piece = base64.b64encode(data).decode()
        lines = base64.encodebytes(data).decode().strip()
        for before, inside, after in [("data=", piece, " end"), ("https://a.example/x?d=", piece, "&e=1"),
                                      ("https://a.example/v1/some/", piece, ""), ("see\n\n", lines, "\n\nthe end"),
                                      ("cert: ", lines.replace("\n", "\r\n  "), "\n"), ('"', lines.replace("\n", "\\n"), '"')]:
            found = secret_layers.hidden_secrets(before + inside + after)
            assert [("access", len(before), len(before + inside))] == found, (before, data[:2])
    short = base64.b64encode(f"id={key}".encode()).decode().rstrip("=")
    for before, after in [("/a/", "/view"), ("/ab/", "/view"), ("/abc/", "/view"), ("x1_", ""), ("Zm9vYmFyMTIzNDU2Nzg5\n", "")]:
        found = secret_layers.hidden_secrets(f"{before}{short}{after}")
        assert [s for s in found if s.start <= len(before) and s.end >= len(before + short)], before


def test_number_of_copies_equals_the_inverted_distribution(spark):
    cases = [(rate, (i + 0.5) / 20) for rate in (0.0, 0.01, 0.7, 3.0, 40.0, 20_000.0) for i in range(20)]
    rows = spark.createDataFrame(cases, "rate double, uniform double") \
        .select("rate", "uniform", source_mixing.poisson(F.col("rate"), F.col("uniform")).alias("times")).collect()
    for rate, uniform, times in rows:
        below, want = 0.0, 0
        while rate and (below := below + math.exp(want * math.log(rate) - rate - math.lgamma(want + 1))) <= uniform:
            want += 1
        assert times == want


def test_mix_keeps_columns_with_a_dot(spark):
    docs = spark.createDataFrame([(i, "some words", "web", i) for i in range(50)], "doc_id long, text string, source string, `a.b` long")
    mixed = source_mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "a.b", "copy"]
    assert all(row["a.b"] == row.doc_id for row in mixed.collect())
