"""Documents with the same text, found by polynomial fingerprints and confirmed chunk by chunk.

Texts are equal when they are identical after replacing each run of ASCII
white space by one space.

The fingerprint of a text is a polynomial in its bytes, taken modulo two
primes.  Two neighbouring pieces combine into the fingerprint of both: shift
the first by the length of the second, and add.  So the chunks of a very long
text are hashed by different tasks.  Texts with equal fingerprints and lengths
are then compared themselves: the copies' chunks stream through an aggregate
that keeps the smallest and largest chunk at each place, and all copies are
equal exactly if these two are.  If they aren't, the texts' SHA-256 digests
tell them apart.

A group of copies may hold most documents.  Its chunks are compared within
each task first, and its members are never brought together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import read, with_group, with_measures
from classlake.session import cut_lineage

#: Bytes in a chunk.
CHUNK = 1 << 16
#: Two primes below 2^31, and the number whose powers weigh the bytes.
MODULI = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
#: Digests whose texts are looked up in every task; more are joined by a shuffle.
BROADCAST_DIGESTS = 1_000_000


def weights(modulus: int, length: int = CHUNK) -> np.ndarray:
    """Powers of ``BASE``, highest first and one last."""
    powers = np.ones(1, np.uint64)
    while len(powers) < length:
        powers = np.concatenate([powers * np.uint64(pow(BASE, len(powers), modulus)) % np.uint64(modulus), powers])
    return powers[-length:]


def combined(left: int, right: int, length: int, modulus: int) -> int:
    """The fingerprint of two neighbouring pieces; ``length`` is that of the right one."""
    return (left * pow(BASE, length, modulus) + right) % modulus


def chunk_prints(moduli: tuple[int, int]) -> Callable[[], Callable[[pa.Array], list]]:
    """Fingerprints of binary values of at most ``CHUNK`` bytes."""
    def make() -> Callable[[pa.Array], list]:
        tables = [weights(modulus) for modulus in moduli]

        def measure(chunks: pa.Array) -> list:
            _, ends, data = chunks.buffers()
            ends = np.frombuffer(ends, np.int32)[chunks.offset:chunks.offset + len(chunks) + 1]
            start, found = int(ends[0]), np.zeros((2, len(chunks)), np.int64)
            content = np.frombuffer(data or b"", np.uint8)[start:int(ends[-1])].astype(np.uint64)
            for i, (a, z) in enumerate(zip((ends[:-1] - start).tolist(), (ends[1:] - start).tolist())):
                for side, (modulus, table) in enumerate(zip(moduli, tables)):
                    found[side, i] = int(np.dot(content[a:z], table[CHUNK - (z - a):])) % modulus
            return list(found)
        return measure
    return make


def content(text: str) -> Column:
    """The bytes of a text with single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")


def cut(df: DataFrame) -> DataFrame:
    """One row for each chunk of ``content``, numbered by ``place``; the first chunk takes the odd bytes."""
    size = F.octet_length("content")
    return df.withColumn("place", F.explode(F.sequence(F.lit(0), F.ceil(size / CHUNK).cast("int") - 1))) \
        .withColumn("ahead", size - CHUNK * (F.ceil(size / CHUNK) - F.col("place")).cast("int")) \
        .withColumn("content", F.substring("content", F.greatest(F.col("ahead"), F.lit(0)) + 1,
                                           CHUNK + F.least(F.col("ahead"), F.lit(0)))).drop("ahead")


def fingerprinted(docs: DataFrame, carry: list[str], key: str, text: str, moduli: tuple[int, int]) -> DataFrame:
    """Every document without its text: ``carried, key, size, digest, print, row``."""
    fields = {"a": "long", "b": "long"}
    whole = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carry]).alias("carried"),
                        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    known = ["carried", "key", "size", "digest"]
    sized = [F.octet_length("content").alias("size"), F.unhex(F.sha2("content", 256)).alias("digest")]
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > CHUNK
    short = whole.filter(~is_long).select("carried", "key", content("text").alias("content")).select("*", *sized)
    short = with_measures(short, "prints", fields, chunk_prints(moduli), known, "content") \
        .select(*known, "prints.a", "prints.b")

    # Chunks of long texts are dealt to all tasks, and their fingerprints combined in order.
    pieces = cut(whole.filter(is_long).select("carried", "key", F.monotonically_increasing_id().alias("text_number"),
                                              content("text").alias("content")).select("*", *sized))
    pieces = with_measures(pieces.repartition("text_number", "place"), "prints", fields, chunk_prints(moduli),
                           [*known, "text_number", "place"], "content")

    def in_order(side: str, modulus: int) -> Column:
        shift = pow(BASE, CHUNK, modulus)
        return F.aggregate(F.array_sort(F.collect_list(F.struct("place", F.col(f"prints.{side}").alias("print")))),
                           F.lit(0).cast("long"), lambda left, right: (left * shift + right["print"]) % modulus).alias(side)

    long_ = pieces.groupBy("text_number").agg(*[F.any_value(c).alias(c) for c in known],
                                              in_order("a", moduli[0]), in_order("b", moduli[1])).drop("text_number")
    return cut_lineage(short.union(long_).select(
        *known, F.shiftleft("a", 31).bitwiseOR(F.col("b")).alias("print"), F.monotonically_increasing_id().alias("row")))


def collided(docs: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """``print, size`` of documents that aren't all equal although their fingerprints and lengths are."""
    same = rows.groupBy("print", "size").agg(F.count("*").alias("n")).filter("n > 1 and size > 0")
    digests = cut_lineage(with_group(rows.select("print", "size", "digest"), same, ["print", "size"])
                          .select("digest", "print", "size").distinct())
    if digests.count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    copies = docs.select(content(f"`{text}`").alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256))) \
        .join(digests, "digest").select("print", "size", "content")
    return cut_lineage(cut(copies).groupBy("print", "size", "place")
                       .agg(F.min("content").alias("least"), F.max("content").alias("most"))
                       .filter("least != most").select("print", "size").distinct())


def with_copies(docs: DataFrame, into: str, carry: list[str], key: str = "doc_id", text: str = "text",
                moduli: tuple[int, int] = MODULI) -> DataFrame:
    """Columns ``carry`` and a struct ``into`` that tells which document of each group of equal texts stays.

    Its fields are ``keep`` (the smallest ``key`` of the group), ``n`` (the
    group's size), ``kept`` (true for exactly one row of each group) and
    ``digest`` (SHA-256 of the text with single spaces).

    Null and empty texts are equal.  A null key is only kept where the group has
    no other.  Of rows with the same key and text one is kept.  Columns may have
    any names.  An empty table gives an empty result.
    """
    rows = fingerprinted(docs, carry, key, text, moduli).withColumn("variant", F.lit(b""))
    different = collided(docs, rows, text)
    if not different.isEmpty():
        told_apart = rows.join(different, ["print", "size"], "left_semi").withColumn("variant", F.col("digest"))
        rows = rows.join(different, ["print", "size"], "left_anti").unionByName(told_apart)
    group = ["print", "size", "variant"]
    groups = rows.groupBy(*group).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "row")).alias("first"))
    return with_group(rows, groups, group).select(
        *[F.col(f"carried.`{c}`") for c in carry],
        F.struct(F.col("first.key").alias("keep"), "n", (F.col("first.row") == F.col("row")).alias("kept"), "digest").alias(into))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the one that stays of all with the same text, their number, and the text's digest."""
    return with_copies(read(spark, data_dir, "documents"), "found", ["doc_id"]).select(
        "doc_id", F.col("found.keep").alias("keep_id"), F.col("found.n").alias("group_size"), "found.kept",
        F.lower(F.hex("found.digest")).alias("text_sha256"))
