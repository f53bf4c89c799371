"""Every operator on rows with nulls, repeats, blank and long texts and clashing columns, and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from classlake.llm import (co_training, contamination, personal_data, piece_language, recurrent_lm, secret_layers, shingle_join,
                           source_mixing, token_fertility, url_index)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, copy string, row_ long"


def rows() -> list[tuple]:
    """Made-up documents with something odd in every column."""
    plain = "the cat and the dog went to the old mill by the river " * 3
    texts = [None, "", " \n\t", "word", plain, plain, "é" * 9, plain * 400, "7" * 50_000, "a\x00b   \U0001F600"]
    out = [(i if i != 4 else None, text, "en" if i % 3 else None, "s" if i % 2 else None, None, "kept", "x", i)
           for i, text in enumerate(texts)]
    return out + out[4:6]


OPERATORS = {
    "fertility": lambda d, s: token_fertility.with_fertility(d, "new", ["doc_id", "found"]),
    "components": lambda d, s: shingle_join.with_components(d, "new", ["doc_id", "found"]),
    "overlap": lambda d, s: contamination.with_overlap(d, d.selectExpr("doc_id item_id", "text"), "new"),
    "personal data": lambda d, s: personal_data.with_personal_data(d, "new", ["doc_id", "found"]),
    "secrets": lambda d, s: secret_layers.with_secrets(d, "new", ["doc_id", "found"]),
    "language": lambda d, s: piece_language.with_language(d, d, "new", ["doc_id", "found"]),
    "quality": lambda d, s: co_training.with_quality(d, d.selectExpr("doc_id", "int(doc_id % 2) quality"), "new",
                                                     ["doc_id", "found"]),
    "likelihood": lambda d, s: recurrent_lm.with_likelihood(d, d, ["doc_id", "found"]),
    "urls": lambda d, s: url_index.with_verdicts(d, {}, s.createDataFrame([], "entry string"), "new",
                                                 ["doc_id", "found"], url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = OPERATORS[name](docs, spark).collect()
    assert len(got) == len(rows()) and all(r.found == "kept" for r in got)
    assert OPERATORS[name](docs.limit(0), spark).collect() == []


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_keep_the_columns(spark, tmp_path, number):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, "never seen in any text")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    stage = corpus_pipeline.STAGES[number][1]
    got = stage(spark, docs, str(tmp_path))
    assert sorted(got.columns) == sorted(docs.columns)
    got.collect()
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_masking_replaces_spans_and_updates_the_length(spark):
    """Addresses are made up."""
    docs = spark.createDataFrame([(1, "mail a@b.example or 10.0.0.1 now", 0), (2, None, 0)],
                                 "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {1: ("mail [EMAIL] or [IP] now", 24), 2: (None, None)}
