"""Storage of job outputs: versioned tables and named persistent tables.

Parquet tables cannot be updated in place, and Spark refuses to overwrite a
table it is reading.  A job that changes a table therefore writes the next
state as a new version folder ``<store>/<table>/v=<n>`` and points the
table's name at it; earlier versions stay readable.  Writes go through
Spark's commit protocol, so a lost executor retries its task and a failed job
leaves no half-written version behind a name.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.session import store_dir

_VERSION = re.compile(r"v=(\d+)$")
#: Folder of versions that several tables share, and the file that puts one in force.
TOGETHER, IN_FORCE = "_together", "_IN_FORCE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a stored table, ascending."""
    out = []
    for folder, needed in ((table, ["/_SUCCESS"]), (TOGETHER, [f"/{IN_FORCE}", f"/{table}"])):
        fs, root = _fs(spark, f"{store_dir(spark)}/{folder}")
        for st in fs.listStatus(root) if fs.exists(root) else []:
            m = _VERSION.search(st.getPath().getName())
            if m and all(fs.exists(st.getPath().suffix(name)) for name in needed):
                out.append(int(m.group(1)))
    return sorted(out)


def version_path(spark: SparkSession, table: str, version: int) -> str:
    """Folder of one version, be it the table's own or one written together with other tables."""
    shared = f"{store_dir(spark)}/{TOGETHER}/v={version}/{table}"
    return shared if path_exists(spark, shared) else f"{store_dir(spark)}/{table}/v={version}"


def write_together(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the next version of several tables so that all of them take effect at once, or none does.

    The versions lie in one folder, and creating a single file in it puts them
    all in force.  After a failure before that, every table still has its
    earlier version.
    """
    taken = [v + 1 for name in tables for v in list_versions(spark, name)]
    folder = f"{store_dir(spark)}/{TOGETHER}/v={max([int(time.time() * 1000), *taken])}"
    for name, df in tables.items():
        df.write.mode("error").parquet(f"{folder}/{name}")
    fs, path = _fs(spark, f"{folder}/{IN_FORCE}")
    fs.create(path, False).close()
    out = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    for name, df in out.items():
        df.createOrReplaceTempView(name)
    return out


def write_version(spark: SparkSession, df: DataFrame, table: str, *,
                  partition_by: list[str] | None = None, view: bool = True) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it read back.

    The version number is the commit time in milliseconds (and above every
    existing version), so versions order by time.
    """
    existing = list_versions(spark, table)
    version = max([int(time.time() * 1000)] + [v + 1 for v in existing])
    path = version_path(spark, table, version)
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = spark.read.parquet(path).select(*df.columns)
    if view:
        out.createOrReplaceTempView(table)
    return out


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of a stored table."""
    versions = list_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no stored version of {table}")
    return spark.read.parquet(version_path(spark, table, versions[-1]))


def _release(spark: SparkSession, name: str) -> None:
    """Free a catalog name, but only of an entry that this store made.

    An existing table is dropped only when it is an external table stored
    under this store's folder for ``name`` (dropping it removes the catalog
    entry, not files); any other table of that name is left alone and the
    call fails.
    """
    if spark.catalog.tableExists(name):
        info = {r[0].strip(): (r[1] or "").strip() for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        own = f"{store_dir(spark)}/{name}/"
        location = info.get("Location", "")
        if info.get("Type", "").upper() != "EXTERNAL" or own.split(":", 1)[-1].lstrip("/") not in location:
            raise ValueError(f"table {name} exists and was not created by this store; not replacing it")
        spark.sql(f"DROP TABLE {name}")


def _repoint(spark: SparkSession, name: str, path: str, schema) -> None:
    """Point the catalog name at ``path``."""
    _release(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def save_divided_table(spark: SparkSession, df: DataFrame, name: str, key: str, groups: int, by: str | None = None) -> DataFrame:
    """Store ``df`` as a named table in ``groups`` buckets of ``key`` and, if given, folders for each value of ``by``.

    A filter on ``by`` or on single keys reads only their files, and tables
    with as many groups of the same key are joined without a shuffle.  Each
    folder's share of a group is written by one task, into one file.
    """
    version = max([int(time.time() * 1000), *[v + 1 for v in list_versions(spark, name)]])
    group = F.pmod(F.hash(key), F.lit(groups))
    rows = df.repartition(*[F.col(by)] if by else [], group).write.format("parquet").bucketBy(groups, key).sortBy(key)
    new = f"{name}_{version}"
    (rows.partitionBy(by) if by else rows).option("path", f"{store_dir(spark)}/{name}/v={version}").saveAsTable(new)
    _release(spark, name)
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return spark.table(name)


def save_named_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a named table, replacing its whole contents.

    The rows land in a fresh version folder first; only then is the catalog
    entry pointed at it, so readers never see a half-written table.  The
    folder survives the session, so ``open_named_table`` in a later session
    (after a restart) reads the same rows.
    """
    out = write_version(spark, df, name, view=False)
    path = version_path(spark, name, list_versions(spark, name)[-1])
    _repoint(spark, name, path, out.schema)
    return spark.table(name)


def open_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Register a stored named table in this session (for example after a restart)."""
    versions = list_versions(spark, name)
    if not versions:
        raise FileNotFoundError(f"no stored version of {name}")
    path = version_path(spark, name, versions[-1])
    _repoint(spark, name, path, spark.read.parquet(path).schema)
    return spark.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def merge_into_partitions(spark: SparkSession, path: str, batch: DataFrame, part: str, key: list[str]) -> None:
    """Upsert ``batch`` into the partitioned Parquet table at ``path`` by ``key``.

    Only the partitions (values of ``part``) present in the batch are read and
    rewritten (dynamic partition overwrite); the rest of the table is left
    alone, so a micro-batch costs the size of what it touches, not of the
    table.  Stored rows with a key in the batch are replaced.  Rewriting the
    same batch again gives the same table, so a replayed batch is harmless.
    """
    from classlake.session import checkpoint_dir
    if batch.isEmpty():
        return
    if path_exists(spark, path):
        touched = batch.select(part).distinct()
        current = spark.read.parquet(path).join(F.broadcast(touched), part, "left_semi").select(*batch.columns)
        current = current.join(batch.select(*key), key, "left_anti")
        nxt = current.unionByName(batch)
    else:
        nxt = batch
    checkpoint_dir(spark)
    # Materialise first: the rows are computed from the files being replaced.
    nxt = nxt.checkpoint(eager=True)
    nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
