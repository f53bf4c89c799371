"""Phrase and any-word search in saved scripts, through a stored word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import WORD_CHAR
from classlake.sources.store import save_divided_table
from classlake.sources.tables import scripts

#: Groups of words that the stored index is divided into.
GROUPS = 32
SEARCHES = [("phrase", "is not null"), ("phrase", "left join"), ("any", "having rollback")]


def words(text: str) -> Column:
    """The words of a text in order, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_CHAR + "+"), 0), F.lower)


def store_index(spark: SparkSession, data_dir: str, name: str = "script_words") -> DataFrame:
    """Store ``word, script_id, places``: where each word stands in each script, divided by word."""
    places = scripts(spark, data_dir).select("script_id", F.posexplode(words("body")).alias("place", "word")) \
        .groupBy("word", "script_id").agg(F.sort_array(F.collect_list(F.col("place") + 1)).alias("places"))
    return save_divided_table(spark, places, name, "word", GROUPS)


def search(index: DataFrame, searches: Sequence[tuple[str, str]]) -> DataFrame:
    """Scripts hit by each search, the number of hits and the word at which the first one starts.

    Only the files of the searched words are read.  A phrase starts where all
    its words, each moved back by its position in the phrase, meet.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame(sorted(set(searches)), "mode string, search string").withColumn("words", words("search"))
    asked = asked.select("mode", "search", F.size("words").alias("n"), F.posexplode("words").alias("position", "word"))
    terms = [tuple(row) for row in asked.collect()]
    if not terms:
        return spark.createDataFrame([], "mode string, search string, script_id long, hits long, first_word int")
    terms = list({(mode, text, n, 0 if mode == "any" else at, word) for mode, text, n, at, word in terms})
    wanted = spark.createDataFrame(terms, "mode string, search string, n int, position int, word string")
    found = index.filter(F.col("word").isin(sorted({term[-1] for term in terms}))).join(F.broadcast(wanted), "word") \
        .withColumn("starts", F.transform("places", lambda place: place - F.col("position"))) \
        .groupBy("mode", "search", "n", "script_id").agg(F.collect_list("starts").alias("lists"))
    meet = F.when(F.size("lists") == F.col("n"), F.reduce("lists", F.get("lists", F.lit(0)), F.array_intersect))
    hits = F.when(F.col("mode") == "any", F.flatten("lists")).otherwise(meet)
    return found.withColumn("hits", hits).filter(F.size("hits") > 0).select(
        "mode", "search", "script_id", F.size("hits").cast("long").alias("hits"), F.array_min("hits").alias("first_word"))


def script_search_index(spark: SparkSession, data_dir: str, searches: Sequence[tuple[str, str]] = SEARCHES) -> DataFrame:
    """Store the word index of all scripts and answer searches, each a mode (``phrase`` or ``any``) and a text, from it."""
    return search(store_index(spark, data_dir), searches)
