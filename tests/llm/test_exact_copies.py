"""Exact copies against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from classlake.llm import exact_copies
from classlake.llm.exact_copies import CHUNK, MODULI, chunk_prints, combined, with_copies


def odd_rows() -> list[tuple]:
    """Made-up texts: copies that differ in white space, long ones that differ in one character, nulls and repeated rows."""
    rng = random.Random(1)
    long_ = " ".join(rng.choice(["river", "mühle", "\U0001F600", "x"]) for _ in range(60_000))
    texts = [None, "", " ", "\n\t", "a b", "a  b", " a b", "a b", "a\r\nb", long_, long_.replace(" ", "\n"), long_ + "y",
             "y" + long_[1:], long_[:CHUNK // 2], "x" * CHUNK, "x" * CHUNK + " ", "x" * (CHUNK + 1), "x" * 3 * CHUNK]
    rows = [(rng.choice([None, *range(500)]), rng.choice(texts), i) for i in range(120)] + [(1000 + i, t, i) for i, t in enumerate(texts)]
    return rows + rows[-4:]


@pytest.mark.parametrize("moduli", [MODULI, (2, 3)], ids=["real", "colliding"])
def test_groups_equal_plain_grouping(spark, moduli):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, `size` int").withColumnRenamed("size", "a.b")
    got = with_copies(docs, "found", ["doc_id", "a.b"], moduli=moduli).collect()
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text, _ in rows]
    members: dict[str, list] = {}
    for (doc, _, _), text in zip(rows, normal):
        members.setdefault(text, []).append(doc)
    expected = sorted((str(doc), extra, str(min((d for d in members[text] if d is not None), default=None)), len(members[text]),
                       hashlib.sha256(text.encode()).hexdigest()) for (doc, _, extra), text in zip(rows, normal))
    assert sorted((str(r.doc_id), r["a.b"], str(r.found.keep), r.found.n, r.found.digest.hex()) for r in got) == expected
    kept = [r for r in got if r.found.kept]
    assert sorted(r.found.digest for r in kept) == sorted(hashlib.sha256(text.encode()).digest() for text in members)
    assert all(r.doc_id == r.found.keep for r in kept)
    assert with_copies(docs.limit(0), "found", ["doc_id"]).collect() == []


def test_pieces_combine_into_the_whole():
    data = np.random.default_rng(2).integers(0, 256, 5_000, np.uint8).tobytes()
    measure = chunk_prints(MODULI)()
    for cut in (0, 1, 777, 5_000):
        prints = measure(pa.array([b"before", data, data[:cut], data[cut:]], pa.binary()).slice(1))
        for modulus, (whole, left, right) in zip(MODULI, prints):
            plain = sum(byte * pow(exact_copies.BASE, len(data) - 1 - i, modulus) for i, byte in enumerate(data)) % modulus
            assert whole == combined(int(left), int(right), len(data) - cut, modulus) == plain
