"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds every word of it, so it is enough to look for the
window's rarest word: the prefix that an overlap of all words leaves.  Words
are ordered by how often they occur in all documents.  Where a document has
that word, the window could only start at one position.  Windows that would
reach over either end of the document drop out by length and position, and the
others are compared word for word.

Only built-in functions run on the main path.  Results hang on the text alone:
repeated rows get the same values, null and blank documents have no words,
benchmark items without words have no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import free_name, read
from classlake.session import cut_lineage

WINDOW = 13
#: A document is contaminated when at least one word in this many lies in a benchmark window.
ONE_WORD_IN = 20
#: Windows whose first words are sent to every task; more of them are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

# Every ASCII character but letters and digits.  Listed one by one, they are
# looked up in a table, which is faster than comparing ranges.
NOT_WORDS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORDS), "")


def fold(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def windows(benchmark: DataFrame, width: int = WINDOW, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item, window``: every run of ``width`` words of an item; one shorter run for a shorter item."""
    listed = benchmark.select(F.col(item).alias("item"), words(fold(F.col(text))).alias("words")) \
        .filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return listed.select("item", "words", F.explode(starts).alias("start")) \
        .select("item", F.slice("words", F.col("start"), F.lit(width)).alias("window")).distinct()


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if rows <= BROADCAST_WINDOWS else df


def necessary_words(cut: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``token, ahead, window, item``: each window's rarest word and how many words precede it.

    ``occurrences`` has a row for each word of the documents, in column ``token``.
    The search for a word ignores all case, which can only add places to compare.
    """
    listed = cut.select("item", "window", F.posexplode("window").alias("ahead", "word")) \
        .withColumn("token", F.lower("word"))
    known = cut_lineage(listed.select("token").distinct())
    counts = occurrences.join(sized(known, known.count()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "ahead")).alias("first")
    return listed.join(counts, "token", "left").groupBy("item", "window").agg(rarest) \
        .select("first.token", "first.ahead", F.array_join("window", " ").alias("window"),
                F.size("window").alias("length"), "item")


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the spans, given as (start, length) in order of start."""
    start = F.struct(F.lit(1).alias("next"), F.lit(0).alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(F.greatest(state["next"], end).alias("next"),
                        (state["n"] + F.greatest(end - F.greatest(span["start"], state["next"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, start, add, lambda state: state["n"])


def with_overlap(docs: DataFrame, benchmark: DataFrame, into: str, width: int = WINDOW,
                 one_word_in: int = ONE_WORD_IN, text: str = "text") -> DataFrame:
    """The columns of ``docs`` and a struct ``into``: words, words hit, items found, and the verdict."""
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    tokens = docs.select(key.alias("of"), words(F.col(text)).alias("words")) \
        .select("of", F.posexplode("words").alias("at", "word")).withColumn("token", F.lower("word"))
    prefixes = cut_lineage(necessary_words(windows(benchmark, width), tokens.select("token")))
    places = tokens.join(sized(prefixes, prefixes.count()), "token") \
        .filter(F.col("at") >= F.col("ahead")) \
        .groupBy("of").agg(F.collect_set(F.struct((F.col("at") - F.col("ahead") + 1).alias("start"),
                                                  "length", "window", "item")).alias("places"))
    of, found, listed = (free_name(docs, name) for name in ("overlap_key", "overlap_places", "overlap_words"))
    places = places.select(F.col("of").alias(of), F.col("places").alias(found))
    joined = docs.withColumn(of, key).join(places, of, "left").withColumn(listed, words(F.col(text)))
    n_words = F.size(listed)

    def holds(place: Column) -> Column:
        fits = place["start"] + place["length"] - 1 <= n_words
        return fits & (fold(F.array_join(F.slice(F.col(listed), place["start"], place["length"]), " "))
                       == place["window"])

    real = joined.withColumn(found, F.array_sort(F.filter(F.coalesce(F.col(found), F.array()), holds)))
    n_hit = covered(F.col(found))
    items = F.array_distinct(F.transform(F.col(found), lambda place: place["item"]))
    return real.select(*docs.columns, F.struct(
        n_words.cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"), items.alias("items"),
        ((n_hit > 0) & (n_hit * F.lit(one_word_in) >= n_words)).alias("contaminated")).alias(into))


def keep_clean(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their columns unchanged."""
    verdict = free_name(docs, "overlap")
    judged = with_overlap(docs, benchmark, verdict, **options)
    return judged.filter(~judged[verdict]["contaminated"]).drop(verdict)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, the items found and the verdict."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    items = F.array_sort(F.transform("overlap.items", lambda item: item.cast("string")))
    return with_overlap(docs, read(spark, data_dir, "benchmark"), "overlap").select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "overlap.contaminated")
