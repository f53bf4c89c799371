"""Near duplicates by an exact set join that skips work through relations between sets.

A document is the set of its five-word shingles; two documents are linked when
the Jaccard similarity of their sets is at least 0.8.  The join finds every
link between different sets without comparing all of them:

1. Equal sets are one node from the start.
2. Min-hash bands suggest a leader for each set.  A set that is very close to
   its leader follows it, and the leader answers for it in the join.  So do
   sets that are a little farther away, but linked with one of its followers.
3. Each set lists its rarest shingles, enough of them that linked sets share
   one.  The lists of a shingle are ordered by set size and cut into blocks;
   blocks whose positions leave too few shingles to overlap are skipped whole.
4. Leaders that meet in a list are compared.  What that says about their
   followers comes from the triangle inequality of the Jaccard distance: it
   leaves few pairs of groups that could still be linked and aren't connected.
5. Between those, each set is written as its few differences from what is
   usual in the larger group.  Sets that are linked share some of these, so
   they are found by a join on differences, without comparing all members.

A large group of near copies therefore costs each of its members one
comparison, and one entry per shingle and batch in the lists.  How frequent
shingles are decides only their order.  Results are exact up to collisions of
63-bit hashes.

Texts with one to four words are a single shingle.  Null and blank texts have
an empty set and are linked with nothing.  Rows that share a document id are
judged by their own texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import free_name, read, slices, split_words, with_group, with_measures
from classlake.session import checkpoint_dir, cut_lineage

WORDS = 5
#: Smallest similarity of linked sets, in per cent.
PER_CENT = 80
#: Followers lie at most this far from their leader.
FOLLOW_WITHIN = 0.2
BANDS, ROWS = 8, 3
#: Shingles in this many documents or more are ordered by frequency, behind all others; at most ``ORDERED`` of them.
REPEATED, ORDERED = 8, 1 << 20
#: Largest distance of linked sets, with room for rounding.
NEAR = 1 - PER_CENT / 100 + 1e-9
#: Members of a group, on average, that tell what is usual in it.
DRAWN = 16
#: What a shared difference adds to the weight that two linked sets may have together.
SHARED = 2 * (100 + PER_CENT)
BLOCK = 64
#: Pairs that a task holds at a time.
PAIRS = 1 << 20
#: Sets to compare whose keys are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
BEHIND = np.uint64(1 << 63)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def sort_each(values: np.ndarray, sizes: np.ndarray) -> None:
    """Sorts each text's values in place."""
    end = 0
    for size in sizes.tolist():
        start, end = end, end + size
        values[start:end].sort()


def shingles(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets as 63-bit hashes, sorted within each text, and the text of each hash."""
    words = split_words(texts, lower=True)
    hashed = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    long_ = words.sizes[words.owner] >= width
    values, owner = hashed[words.codes[long_]], words.owner[long_]
    total = np.full(max(len(values) - width + 1, 0), width, np.uint64)
    for i in range(width):
        total = mixed(total ^ values[i:len(values) - width + 1 + i]) if len(total) else total
    sizes = np.where(words.sizes >= width, words.sizes - width + 1, words.sizes > 0)
    inside = owner[:len(total)] == owner[len(values) - len(total):]
    of = np.repeat(np.arange(len(sizes)), sizes)
    found = np.zeros(len(of), np.uint64)
    found[words.sizes[of] >= width] = total[inside]
    ends, place = np.cumsum(words.sizes), np.cumsum(sizes) - sizes
    for i in np.flatnonzero((words.sizes > 0) & (words.sizes < width)).tolist():
        few = np.array([words.sizes[i]], np.uint64)
        for code in words.codes[ends[i] - words.sizes[i]:ends[i]]:
            few = mixed(few ^ hashed[code])
        found[place[i]] = few[0]
    found >>= np.uint64(1)
    sort_each(found, sizes)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], of[new]


def per_text(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A list array with ``sizes[i]`` of the values for text ``i``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(values.view(np.int64)))


def set_keys(found: np.ndarray, of: np.ndarray, texts: int) -> np.ndarray:
    """One number for each text's set, equal for equal sets."""
    totals = np.zeros(texts + 1, np.uint64)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    if len(starts):
        totals[of[starts]] = np.add.reduceat(mixed(found), starts)
    return mixed(totals[:texts]).view(np.int64)


def list_parts(docs: DataFrame) -> int:
    """Into how many parts all shingles are dealt."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coded(found: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of all shingles that each one belongs to, and 32 bits that tell them apart there."""
    hashed = mixed(found)
    return (hashed >> np.uint64(32)).astype(np.int64) % parts, hashed.astype(np.uint32)


def frequent(docs: DataFrame, text: str, parts: int) -> np.ndarray:
    """Codes of the most frequent shingles, rarest first: part and 32 bits, in one number.

    All documents' shingles are counted.  Of those that occur in ``REPEATED`` or
    more, the ``ORDERED`` most frequent are returned.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part, code = coded(shingles(batch.column(0))[0], parts)
            code = code[np.argsort(part, kind="stable")]
            ends = np.cumsum(np.bincount(part, minlength=parts))
            rows = [code[start:end].tobytes() for start, end in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int64()), pa.array(rows, pa.binary())],
                                             names=["part", "codes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, codes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(part, []).append(codes)
        while held:
            part, rows = held.popitem()
            codes, n = np.unique(np.frombuffer(b"".join(rows), np.uint32), return_counts=True)
            many = n >= REPEATED
            yield pa.RecordBatch.from_arrays([pa.array((codes[many].astype(np.int64)) + (part << 32)), pa.array(n[many])],
                                             names=["code", "n"])

    counted = docs.select(text).mapInArrow(pack, "part long, codes binary").repartition(parts, "part") \
        .mapInArrow(count, "code long, n long")
    top = counted.orderBy(F.desc("n"), "code").limit(ORDERED).select("code").toArrow()
    return top.column(0).to_numpy()[::-1]


def described(docs: DataFrame, carry: list[str], text: str) -> DataFrame:
    """``carry``, and for each document its set's key and size, rarest shingles in order and bands.

    Only the first of equal sets in a task lists its shingles and bands.
    """
    parts = list_parts(docs)
    ranked = frequent(docs, text, parts)
    order = np.argsort(ranked)
    common = docs.sparkSession.sparkContext.broadcast((ranked[order], order))

    def make() -> Callable[[pa.Array], list]:
        known, rank = common.value
        seen: set[int] = set()
        seeds = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))

        def measure(texts: pa.Array) -> list:
            found, of = shingles(texts)
            sizes, keys = np.bincount(of, minlength=len(texts)), set_keys(found, of, len(texts))
            fresh = np.array([size > 0 and key not in seen and not seen.add(key)
                              for key, size in zip(keys.tolist(), sizes.tolist())], bool)
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            lowest = np.zeros((BANDS, len(texts)), np.uint64)
            for i, seed in enumerate(seeds if len(starts) else ()):
                low = np.minimum.reduceat((found ^ seed) * MIX, starts)
                lowest[i // ROWS, of[starts]] = mixed(lowest[i // ROWS, of[starts]] ^ low ^ np.uint64(i))
            if len(known):  # frequent shingles go by their rank, behind all others
                part, code = coded(found, parts)
                code = code + (part << 32)
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                found = np.where(known[at] == code, rank[at].astype(np.uint64) | BEHIND, found)
                sort_each(found, sizes)
            inside = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            length = np.where(fresh, sizes + (-PER_CENT * sizes // 100) + 1, 0)
            prefix = found[inside < length[of]]
            return [keys, sizes, per_text(prefix, length),
                    per_text(lowest.T[fresh].ravel(), np.where(fresh, BANDS, 0))]
        return measure

    fields = {"set_key": "long", "size": "long", "prefix": "array<long>", "bands": "array<long>"}
    return with_measures(docs, "described", fields, make, carry, text)


def sized(df: DataFrame) -> DataFrame:
    """``df`` stored, and marked for broadcast if it has few enough rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df


def whole_sets(docs: DataFrame, text: str) -> DataFrame:
    """``set_key, found``: the set of every document that has words; equal sets appear once per task."""
    def make() -> Callable[[pa.Array], list]:
        seen: set[int] = set()

        def measure(texts: pa.Array) -> list:
            found, of = shingles(texts)
            keys, sizes = set_keys(found, of, len(texts)), np.bincount(of, minlength=len(texts))
            fresh = np.array([key not in seen and not seen.add(key) for key in keys.tolist()], bool)
            return [np.where(fresh, keys, 0), per_text(found[fresh[of]], np.where(fresh, sizes, 0))]
        return measure

    return with_measures(docs, "whole", {"set_key": "long", "found": "array<long>"}, make, [], text) \
        .select("whole.*").filter(F.size("found") > 0)


def compared(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``a, b, linked, distance`` for pairs of set keys, from their whole sets.

    Sets travel to the place of ``a``, where usually many are compared with one.
    """
    whole = whole_sets(docs, text)
    pairs = sized(pairs)
    ones = whole.join(sized(pairs.select(F.col("a").alias("set_key")).distinct()), "set_key") \
        .groupBy(F.col("set_key").alias("a")).agg(F.any_value("found").alias("x"))
    others = whole.join(pairs, whole["set_key"] == pairs["b"]).select("a", "b", F.col("found").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return others.join(ones, "a").select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("total")) \
        .select("a", "b", ((100 + PER_CENT) * F.col("both") >= PER_CENT * F.col("total")).alias("linked"),
                (1 - F.col("both") / (F.col("total") - F.col("both"))).alias("distance")).distinct()


def listed(sets: DataFrame, parts: int) -> DataFrame:
    """The lists' entries, packed by the part of all shingles that they belong to.

    An entry is a shingle, the leader of a set that lists it, the range of
    sizes and the most shingles left.  A batch has one entry for each shingle
    and leader, so a group of near copies takes little room.  Within a part, 32
    bits tell shingles apart; where they don't, more sets are compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            lengths = np.diff(prefix.offsets.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), lengths)
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            size = batch.column("size").to_numpy()[owner]
            columns = merged(prefix.flatten().to_numpy(), batch.column("leader").to_numpy()[owner], size, size, size - place)
            part, code = coded(columns[0].view(np.uint64), parts)
            order = np.lexsort((columns[1], part))
            ends = np.cumsum(np.bincount(part, minlength=parts))
            columns = [code, columns[1], *(c.astype(np.uint32) for c in columns[2:])]
            packed = [[c[order][start:end].tobytes() for start, end in zip([0, *ends[:-1]], ends)] for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int64()), *(pa.array(p, pa.binary()) for p in packed)],
                                             names=["part", *ENTRY])

    return sets.select("leader", "size", "prefix").mapInArrow(
        run, "part long, " + ", ".join(f"{name} binary" for name in ENTRY))


#: Columns of an entry and how they are packed.
ENTRY = {"shingle": np.uint32, "leader": np.int64, "least": np.uint32, "most": np.uint32, "left": np.uint32}


def merged(shingle, leader, least, most, left) -> tuple[np.ndarray, ...]:
    """One entry for each shingle and leader."""
    order = np.lexsort((leader, shingle))
    shingle, leader = shingle[order], leader[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (leader[1:] != leader[:-1])
    starts = np.flatnonzero(new)
    if not len(starts):
        return shingle, leader, least, most, left
    return (shingle[starts], leader[starts], np.minimum.reduceat(least[order], starts),
            np.maximum.reduceat(most[order], starts), np.maximum.reduceat(left[order], starts))


def meetings(columns: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Pairs of leaders that meet in a list and whose sets may overlap enough, block by block."""
    shingle, leader, least, most, left = merged(*columns)
    shared = np.zeros(len(shingle), bool)
    shared[1:] = shingle[1:] == shingle[:-1]
    shared[:-1] |= shared[1:]
    shingle, leader, least, most, left = (c[shared] for c in (shingle, leader, least, most, left))
    if not len(shingle):
        return
    lists = np.cumsum(np.diff(shingle, prepend=shingle[0]) != 0) << 32
    order = np.argsort(lists + least, kind="stable")
    lists, leader, least, most, left = (c[order] for c in (lists, leader, least, most, left))
    here = np.arange(len(order))
    end = np.searchsorted(lists + least, lists + np.minimum(most * 100 // PER_CENT, (1 << 32) - 1), side="right")
    needed = PER_CENT / (100 + PER_CENT)
    block_left = np.maximum.reduceat(left, here[::BLOCK])
    first, last = (here + 1) // BLOCK, (end - 1) // BLOCK
    blocks = np.where(end > here + 1, last - first + 1, 0)
    step = np.cumsum(blocks) // (PAIRS // BLOCK)
    for part in np.split(here, np.flatnonzero(np.diff(step)) + 1):
        i = np.repeat(part, blocks[part])
        block = first[i] + np.arange(len(i)) - np.repeat(np.cumsum(blocks[part]) - blocks[part], blocks[part])
        open_ = np.minimum(left[i], block_left[block]) >= needed * 2 * least[i]
        i, block = i[open_], block[open_]
        start = np.maximum(i + 1, block * BLOCK)
        n = np.minimum(end[i], (block + 1) * BLOCK) - start
        j = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i = np.repeat(i, n)
        fits = np.minimum(left[i], left[j]) >= needed * (least[i] + least[j])
        i, j = leader[i[fits]], leader[j[fits]]
        yield np.unique(np.column_stack([np.minimum(i, j), np.maximum(i, j)]), axis=0)


def met(lists: DataFrame, parts: int) -> DataFrame:
    """``a, b``: different leaders that meet in the lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, *columns in zip(*(column.to_pylist() for column in batch.columns)):
                held.setdefault(part, []).append(columns)
        while held:
            _, rows = held.popitem()
            columns = [np.frombuffer(b"".join(column), kind).astype(np.int64)
                       for column, kind in zip(zip(*rows), ENTRY.values())]
            for pairs in meetings(columns):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return lists.repartition(parts, "part").mapInArrow(run, "a long, b long").distinct()


def followers(near: DataFrame) -> DataFrame:
    """``set_key, leader, distance`` of sets close to a leader that follows no other."""
    close = near.filter(F.col("distance") <= FOLLOW_WITHIN).groupBy(F.col("b").alias("set_key")) \
        .agg(F.min(F.struct("a", "distance")).alias("to"))
    return close.join(close.select(F.col("set_key").alias("other")), F.col("to.a") == F.col("other"), "left_anti") \
        .select("set_key", F.col("to.a").alias("leader"), F.col("to.distance").alias("distance"))


def led(column: str, followed: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the leader in place of each set in ``column``."""
    leaders = followed.select(F.col("set_key").alias(column), "leader")
    return pairs.join(leaders, column, "left").withColumn(column, F.coalesce("leader", column)).drop("leader")


def written(df: DataFrame) -> DataFrame:
    """``df`` from files in the checkpoint folder, so that Spark knows its real size.

    A checkpoint keeps the estimate of its plan.  Over rounds of joins that
    grows to a number with millions of digits, which takes longer than the joins.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/links-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``node, label``: one label for all nodes that links ``a, b`` connect.

    Every round moves each node to its smallest neighbour and keeps the links
    between different places.  Keys are hashes, so only a share of the nodes
    remains each time, whatever the graph looks like.
    """
    links, moves = written(links), []
    while links.limit(1).count():
        step = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")) \
            .agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label"))
        moves.append(written(step))
        for side in "ab":
            to = moves[-1].select(F.col("node").alias(side), "label")
            links = links.join(to, side).drop(side).withColumnRenamed("label", side)
        links = written(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    place = moves.pop()
    while moves:
        later = place.select(F.col("node").alias("label"), F.col("label").alias("last"))
        place = moves.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return cut_lineage(place)


def differences(roles: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``base, set_key, asked, apart, weight``: each set as its differences from what is usual in group ``base``.

    Usual are the shingles of most of about ``DRAWN`` members.  Any other set
    would do; this one keeps the differences few.  They come in one order for
    the whole group: first what a set has more, then what it lacks.  Two sets
    are linked if their weights add up to at most ``SHARED`` times the number
    of differences that they share.
    """
    sets = cut_lineage(whole_sets(docs, text).join(sized(roles.select("set_key").distinct()), "set_key")
                       .groupBy("set_key").agg(F.any_value("found").alias("found")))
    members = roles.filter("not asked")
    sizes = members.groupBy("base").agg(F.count(F.lit(1)).alias("n"))
    drawn = members.join(sized(sizes), "base").filter(F.pmod(F.xxhash64("set_key"), F.col("n")) < DRAWN)
    half = sized(drawn.groupBy("base").agg((F.count(F.lit(1)) / 2).alias("half")))
    usual = drawn.join(sets, "set_key").select("base", F.explode("found").alias("shingle")) \
        .groupBy("base", "shingle").agg(F.count(F.lit(1)).alias("times")).join(half, "base").filter("times > half") \
        .groupBy("base").agg(F.array_sort(F.collect_list("shingle")).alias("usual"))
    usual = sizes.join(usual, "base", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    apart = F.concat(F.array_except("found", "usual"), F.array_except("usual", "found"))
    return cut_lineage(with_group(roles.join(sets, "set_key"), usual, ["base"])
                       .select("base", "set_key", "asked", apart.alias("apart"), F.size("found").alias("size"))
                       .withColumn("weight", (100 + PER_CENT) * F.size("apart") - (100 - PER_CENT) * F.col("size")))


def bridges(open_: DataFrame, followed: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``a, b``: linked sets that connect groups whose leaders ``a, b`` aren't linked, if there are any.

    The members of the smaller group are asked for links with those of the
    larger one, its base.  All of them are close to what is usual there, so
    their differences from it tell how much they overlap.  A set is linked with
    the most usual member or it shares differences with each member that it is
    linked with; only sets that share one of the first few meet.
    """
    larger = F.col("n_a") >= F.col("n_b")
    turned = open_.select(F.when(larger, F.col("a")).otherwise(F.col("b")).alias("base"),
                          F.when(larger, F.col("b")).otherwise(F.col("a")).alias("other"),
                          (F.col("apart") - F.when(larger, F.col("reach_a")).otherwise(F.col("reach_b"))).alias("least"))
    own = followed.select(F.col("leader").alias("other"), "set_key", "distance") \
        .union(followed.select("leader", "leader", F.lit(0.0)).distinct())
    asked = turned.join(own, "other", "left").filter(F.col("least") <= NEAR + F.coalesce("distance", F.lit(0.0))) \
        .select("base", F.coalesce("set_key", "other").alias("set_key"), F.lit(True).alias("asked"))
    members = own.withColumnRenamed("other", "base").join(sized(turned.select("base").distinct()), "base") \
        .select("base", "set_key", F.lit(False).alias("asked"))
    found = differences(cut_lineage(asked.union(members).distinct()), docs, text)

    members, asked = found.filter("not asked"), found.filter("asked")
    best = sized(members.groupBy("base").agg(F.min(F.struct("weight", "set_key")).alias("best")))
    asked = asked.join(best, "base")
    sure = asked.filter("weight + best.weight <= 0").select(F.col("best.set_key").alias("a"), F.col("set_key").alias("b"))
    asked = asked.filter("weight + best.weight > 0").withColumn("against", F.col("best.weight"))
    members = members.join(sized(asked.groupBy("base").agg(F.min("weight").alias("against"))), "base")

    def first(sets: DataFrame, side: str) -> DataFrame:
        """The differences of which linked sets share one, and how many are left from each on."""
        fewest = F.ceil((F.col("weight") + F.col("against")) / SHARED)
        few = F.slice("apart", F.lit(1), F.greatest(F.size("apart") - fewest + 1, F.lit(0)).cast("int"))
        return sets.select("base", F.col("set_key").alias(side), F.col("weight").alias(f"weight_{side}"),
                           F.size("apart").alias("size"), F.posexplode(few).alias("place", "shingle")) \
            .withColumn(f"left_{side}", F.col("size") - F.col("place")).drop("size", "place")

    total = F.col("weight_a") + F.col("weight_b")
    pairs = first(members, "a").join(first(asked, "b"), ["base", "shingle"]) \
        .filter(F.least("left_a", "left_b") * SHARED >= total).select("base", "a", "b", total.alias("total")).distinct()
    for side in "ab":
        pairs = pairs.join(found.select("base", F.col("set_key").alias(side), F.col("apart").alias(f"apart_{side}")),
                           ["base", side])
    return sure.union(pairs.filter(F.size(F.array_intersect("apart_a", "apart_b")) * SHARED >= F.col("total")).select("a", "b"))


def later_followers(near: DataFrame, followed: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``set_key, leader, distance`` of sets that are linked with followers of a leader, but not close to it themselves.

    Around a large group there may be many of them, all sharing its shingles.
    If each answered for itself, each would be compared with all others.
    """
    leaders = sized(followed.groupBy(F.col("leader").alias("a")).agg(F.max("distance").alias("reach_a"),
                                                                     F.count(F.lit(1)).alias("n_a")))
    settled = followed.select(F.col("set_key").alias("b")).union(leaders.select("a"))
    beside = cut_lineage(near.join(leaders, "a").filter(F.col("distance") <= NEAR + F.col("reach_a"))
                         .join(settled, "b", "left_anti")
                         .select("a", "b", F.col("distance").alias("apart"), "reach_a", F.lit(0.0).alias("reach_b"), "n_a",
                                 F.lit(0).alias("n_b")))
    members = followed.select(F.col("set_key").alias("a"), "leader").union(leaders.select("a", "a"))
    found = bridges(beside, followed, docs, text).join(members, "a").select(F.col("leader").alias("a"), "b")
    return found.join(beside, ["a", "b"]).groupBy(F.col("b").alias("set_key")).agg(F.min(F.struct("apart", "a")).alias("to")) \
        .select("set_key", F.col("to.a").alias("leader"), F.col("to.apart").alias("distance"))


def groups(docs: DataFrame, sets: DataFrame, text: str) -> DataFrame:
    """``set_key, label``: for every set linked with another, its connected component."""
    sets = sets.select("described.*").filter(F.size("bands") > 0)
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).filter("a < z")
    near = cut_lineage(compared(banded.join(heads, "band").filter("a < set_key")
                                .select("a", F.col("set_key").alias("b")).distinct(), docs, text))
    followed = sized(followers(near))
    followed = sized(followed.union(later_followers(near, followed, docs, text)))
    parts = list_parts(docs)
    lists = listed(sets.join(followed, "set_key", "left").withColumn("leader", F.coalesce("leader", "set_key")), parts)
    across = cut_lineage(compared(met(lists, parts), docs, text))
    links = led("b", followed, led("a", followed, near.union(across).filter("linked").select("a", "b"))) \
        .filter("a != b").select("a", "b").distinct()
    label = connected(links)

    # Leaders that aren't linked themselves may have followers that are.
    reach = followed.groupBy(F.col("leader").alias("set_key")).agg(F.max("distance").alias("reach"),
                                                                   F.count(F.lit(1)).alias("n"))
    open_ = across.filter("not linked").select("a", "b", F.col("distance").alias("apart"))
    for side in "ab":
        own = reach.select(F.col("set_key").alias(side), F.col("reach").alias(f"reach_{side}"), F.col("n").alias(f"n_{side}"))
        open_ = open_.join(own, side, "left") \
            .join(label.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}")), side, "left")
    open_ = cut_lineage(open_.fillna(0, ["reach_a", "reach_b", "n_a", "n_b"]).filter(
        (F.col("apart") <= NEAR + F.col("reach_a") + F.col("reach_b"))
        & (F.coalesce("label_a", "a") != F.coalesce("label_b", "b"))))
    if open_.limit(1).count():
        more = bridges(open_, followed, docs, text)
        label = connected(links.union(led("b", followed, led("a", followed, more)).select("a", "b").filter("a != b")))
    of_leaders = label.select(F.col("node").alias("leader"), "label")
    return followed.join(of_leaders, "leader", "left").select("set_key", F.coalesce("label", "leader").alias("label")) \
        .union(of_leaders)


def with_components(docs: DataFrame, into: str, carry: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: set size and the smallest ``key`` of the document's component.

    A null key is only the smallest where a component has no other.  Carried
    columns may have any names.
    """
    names = [f"carried_{i}" for i in range(len(carry))]
    docs = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(carry, names)],
                       F.col(f"`{key}`").alias("own_key"), F.col(f"`{text}`").alias("text"))
    sets = cut_lineage(described(docs, [*names, "own_key"], "text"))
    rows = sets.withColumn("set_key", F.col("described.set_key"))
    linked = rows.filter("described.size > 0").join(groups(docs, sets, "text"), "set_key", "left") \
        .withColumn("label", F.coalesce("label", "set_key"))
    smallest = linked.groupBy("label").agg(F.min("own_key").alias("component"))
    size = F.col("described.size").alias("n_shingles")
    columns = [F.col(name).alias(c) for c, name in zip(carry, names)]
    return linked.join(smallest, "label").select(*columns, F.struct(size, F.col("component")).alias(into)).union(
        rows.filter("described.size = 0").select(*columns, F.struct(size, F.col("own_key").alias("component")).alias(into)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the size of its shingle set and its component of linked documents."""
    return with_components(read(spark, data_dir, "documents"), "found", ["doc_id"]).select(
        "doc_id", "found.n_shingles", F.col("found.component").alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``key`` of each component stays.

    Among rows with the same key the first stays, and null keys come last.
    Texts without words all stay.  Rows are told apart by where they are
    stored, so ``docs`` should be read from files, not from a shuffle.
    """
    row = free_name(docs, "stored_row")
    place = F.struct(F.col(key).isNull().alias("no_key"), F.coalesce(F.col(key), F.lit(0)).alias("key"),
                     F.col(row).alias("row"))
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    found = with_components(numbered.select(text, row, place.alias("place")), "found", [row], "place", text)
    copies = cut_lineage(found.filter(F.col("found.component.row") != F.col(row)).select(row))
    if copies.count() <= BROADCAST_KEYS:
        copies = F.broadcast(copies)
    return numbered.join(copies, row, "left_anti").drop(row)
