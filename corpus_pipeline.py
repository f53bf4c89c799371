"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one starts.  Stages but the last return the columns of
``documents``; the last adds the number of each copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from classlake.llm import contamination, personal_data, shingle_join, source_mixing, token_fertility
from classlake.llm.rows import read
from classlake.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and tokeniser rules."""
    return token_fertility.keep_fitting(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hardly overlap with the benchmark."""
    return contamination.keep_clean(docs, read(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to balance their sources, in random order."""
    return source_mixing.mix(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; their results stay in the session's checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
