"""Judging URLs against long lists, kept as sorted arrays of digests.

A list entry is a host with a path, such as ``example.com/en/``.  It covers the
host and its subdomains, for paths that start with its own.  The entries'
64-bit hashes lie sorted in a file that every executor maps into memory, so a
list of many millions costs no heap.  For a URL, all entries that could cover
it are hashed and found by binary search, a batch of URLs at a time.  The full
string stored with a digest confirms the find, so a collision changes nothing.

Rules come first, and the longest one wins.  URLs without a rule are blocked if
their host is on the block list.  Null URLs and those without ``://`` have an
empty host and path, match nothing and are allowed.  Repeated rows are judged
alike, and with empty lists everything is allowed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import read, with_measures
from classlake.session import checkpoint_dir

ALLOW, BLOCK = "allow", "block"
#: Entries of one file.  Longer lists are spread over several files.
FILE_ENTRIES = 2_000_000
#: Words that put a host on the block list when they stand between its dots and hyphens.
BLOCKED_TERMS = ("adult", "casino", "pills", "poker", "porn", "viagra", "xxx")
#: The rules that apply before the block list.
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}

REST = re.compile(r"([^/?#]*)([^?#]*)", re.S)


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands between ``://`` and the query, with A-Z of the host in lower case."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = REST.match(rest).groups()
    return host.encode().lower().decode(), path


class Shape(NamedTuple):
    """How many labels the hosts of a list have, and how many slashes its paths."""

    labels: frozenset[int]
    slashes: frozenset[int]

    def possible(self, host: str, path: str) -> list[str]:
        """All entries of this shape that would cover the URL.

        An entry's path is compared up to a slash, or as a whole.
        """
        dots = [0, *(m.end() for m in re.finditer(r"\.", host))]
        cuts = [m.end() for m in re.finditer("/", path)]
        hosts = [host[dots[-n]:] for n in self.labels if n <= len(dots)]
        paths = [path[:cuts[n - 1]] for n in self.slashes if 0 < n <= len(cuts)]
        if len(cuts) in self.slashes and not path.endswith("/"):
            paths.append(path)
        return [h + p for h in hosts for p in paths]


class DigestArray:
    """A file with the sorted digests of strings, where each string ends, and the strings."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, "<u8", 1)[0])
        self.digests = np.memmap(path, "<u8", "r", 8, (n,)) if n else np.zeros(0, np.uint64)
        self.ends = np.memmap(path, "<u8", "r", 8 + 8 * n, (n,)) if n else np.zeros(0, np.uint64)
        size = int(self.ends[-1]) if n else 0
        self.strings = np.memmap(path, "u1", "r", 8 + 16 * n, (size,)) if size else np.zeros(0, np.uint8)

    @staticmethod
    def packed(strings: Iterable[str]) -> bytes:
        """The file's content for these strings."""
        rows = sorted((xxhash.xxh64_intdigest(s), s) for s in {s.encode() for s in strings})
        digests = np.array([digest for digest, _ in rows], "<u8")
        ends = np.cumsum([len(s) for _, s in rows], dtype="<u8")
        return np.array([len(rows)], "<u8").tobytes() + digests.tobytes() + ends.tobytes() + b"".join(s for _, s in rows)

    def holds(self, strings: list[str]) -> np.ndarray:
        """For each string, whether the array has it."""
        encoded = [s.encode() for s in strings]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))
        first = np.searchsorted(self.digests, wanted, "left")
        last = np.searchsorted(self.digests, wanted, "right")
        found = np.zeros(len(encoded), bool)
        for i in np.flatnonzero(last > first).tolist():
            found[i] = any(self.string(k) == encoded[i] for k in range(first[i], last[i]))
        return found

    def string(self, k: int) -> bytes:
        return self.strings[int(self.ends[k - 1]) if k else 0:int(self.ends[k])].tobytes()


class Listed(NamedTuple):
    """A list as stored: its files' names and its shape."""

    files: tuple[str, ...]
    shape: Shape

    def opened(self) -> Callable[[list[tuple[str, str]]], list[str | None]]:
        """The function that finds the longest entry covering each URL, given as host and path."""
        arrays = [DigestArray(SparkFiles.get(name)) for name in self.files]

        def longest(urls: list[tuple[str, str]]) -> list[str | None]:
            options = [self.shape.possible(*url) for url in urls]
            flat = [entry for entries in options for entry in entries]
            held = np.zeros(len(flat), bool)
            for array in arrays:
                held |= array.holds(flat)
            best: list[str | None] = [None] * len(urls)
            owner = np.repeat(np.arange(len(urls)), list(map(len, options)))
            for k in np.flatnonzero(held).tolist():
                i = owner[k]
                if best[i] is None or len(flat[k]) > len(best[i]):
                    best[i] = flat[k]
            return best

        return longest


def stored(entries: DataFrame) -> Listed:
    """Writes the strings of column ``entry`` as digest arrays and hands the files to all executors.

    The files stand in the session's checkpoint folder.  Each is built from a
    part of the list with a bounded number of entries on average.
    """
    spark = entries.sparkSession
    sc = spark.sparkContext
    entries = entries.select("entry").filter(F.col("entry").contains("/")).distinct()
    host, path = F.substring_index("entry", "/", 1), F.expr("substr(entry, instr(entry, '/'))")
    about = entries.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.size(F.split(host, r"\."))).alias("labels"),
                        F.collect_set(F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))).alias("slashes")
                        ).first()
    parts = -(-about.n // FILE_ENTRIES)
    names = []
    for part in range(parts):
        rows = entries.filter(F.pmod(F.xxhash64("entry"), F.lit(parts)) == part).toArrow()
        name = f"urls-{uuid.uuid4().hex}"
        target = sc._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/{name}")
        stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
        stream.write(bytearray(DigestArray.packed(rows["entry"].to_pylist())))
        stream.close()
        sc.addFile(target.toString())
        names.append(name)
    return Listed(tuple(names), Shape(frozenset(about.labels), frozenset(about.slashes)))


def suspicious_hosts(pages: DataFrame, terms: Iterable[str] = BLOCKED_TERMS, url: str = "url") -> DataFrame:
    """``entry`` for every host of ``pages`` with one of the terms in its name."""
    def measure(urls: pa.Array) -> list:
        return [[host_and_path(value)[0] for value in urls.to_pylist()]]

    hosts = with_measures(pages, "url_parts", {"host": "string"}, lambda: measure, [], url)
    pattern = rf"(^|[.-])({'|'.join(map(re.escape, terms))})([.-]|$)"
    return hosts.select("url_parts.host").filter(F.col("host").rlike(pattern)).distinct() \
        .select(F.concat("host", F.lit("/")).alias("entry"))


def with_verdicts(pages: DataFrame, rules: dict[str, str], blocked: DataFrame, into: str, carry: list[str],
                  url: str = "url") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: host, path, the rule that applied or null, and the verdict."""
    spark = pages.sparkSession
    ruled = stored(spark.createDataFrame([(entry,) for entry in rules], "entry string"))
    listed = stored(blocked)

    def make() -> Callable[[pa.Array], list]:
        rule_for, entry_for = ruled.opened(), listed.opened()

        def measure(urls: pa.Array) -> list:
            parts = [host_and_path(value) for value in urls.to_pylist()]
            applied = rule_for(parts)
            hosts = entry_for([(host, "/") for host, _ in parts])
            verdicts = [rules[rule] if rule else BLOCK if host else ALLOW for rule, host in zip(applied, hosts)]
            return [[host for host, _ in parts], [path for _, path in parts], applied, verdicts]
        return measure

    fields = {"host": "string", "path": "string", "rule": "string", "verdict": "string"}
    return with_measures(pages, into, fields, make, carry, url)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return with_verdicts(pages, RULES, suspicious_hosts(pages), "judged", ["page_id"]).select("page_id", "judged.*")
