"""Reading the corpus tables and running per-text Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classlake.session import cut_lineage

#: Bytes of text that a task works on at a time (one longer text stands alone).
SLICE_BYTES = 2_000_000

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()),
         "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A corpus table by name; the path may lie in any store Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def slices(batches: Iterator[pa.RecordBatch], text: int = -1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of bounded text size; ``text`` is the text column's position."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text % batch.num_columns)), 0).to_numpy()
        piece = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The words of several texts: each word's code, each text's number of words, and the word of each code."""

    codes: np.ndarray
    sizes: np.ndarray
    vocabulary: pa.Array

    @property
    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Maximal runs of characters other than ASCII white space; ``lower`` folds A-Z. Null has no words."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    real = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes] if len(codes) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    return Words(codes[real], np.bincount(owner[real], minlength=len(texts)), coded.dictionary)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def each(measure: Callable[[str | None], Sequence]) -> Callable[[pa.Array], list]:
    """Turns a function of one text into one of an array of texts, returning a list per value."""
    return lambda texts: list(zip(*map(measure, texts.to_pylist())))


def with_measures(df: DataFrame, into: str, fields: dict[str, str],
                  make: Callable[[], Callable[[pa.Array], Sequence]],
                  carry: Sequence[str], text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Columns ``carry`` plus a struct column ``into`` computed from each row's text.

    ``make`` runs once per task (it may load a model) and returns the function
    that turns an array of texts into one list for each of ``fields``, in order.
    Rows are independent: no shuffle, and a lost task is simply run again.
    """
    types = [ARROW[kind] for kind in fields.values()]
    struct = pa.struct(list(zip(fields, types)))
    # Numbered names on the way, because Arrow functions can't read a column with a dot in its name.
    source = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)], F.col(f"`{text}`").alias("text"))
    kinds = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(f"found struct<{kinds}>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in slices(batches, size=size):
            values = measure(batch.column(batch.num_columns - 1))
            found = pa.StructArray.from_arrays([pa.array(v, kind) for v, kind in zip(values, types)],
                                               fields=list(struct))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found],
                                             names=[*batch.schema.names[:-1], "found"])

    return source.mapInArrow(run, schema).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)],
                                                 F.col("found").alias(into))


#: At most this many groups can each hold as small a share (one part in as many) of all rows, or more.
LARGE_GROUPS = 10_000


def with_group(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Each row with the columns of its group in ``groups``, which has one row for each ``key`` and its size in ``n``.

    One group may hold most rows.  The few large groups are sent to every task,
    so that their rows stay where they are; the others are joined by a shuffle.
    """
    groups = cut_lineage(groups)
    least = max(2, (groups.agg(F.sum("n")).first()[0] or 0) / LARGE_GROUPS)
    large = F.broadcast(groups.filter(F.col("n") >= least))
    others = rows.join(large.select(*key), key, "left_anti").join(groups.filter(F.col("n") < least), key)
    return rows.join(large, key).unionByName(others)
