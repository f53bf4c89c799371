"""Session settings and shared storage locations.

The jobs never create their own SparkSession: they are handed one.  What they
need from it is a few runtime options and two shared folders:

* ``spark.checkpoint.dir`` - where iterative jobs cut lineage (graph walks,
  label propagation) and where streaming queries keep their progress.  On a
  cluster this must be a shared file system; the jobs read it from the
  session and fail clearly when it is missing.
* ``spark.classlake.store.dir`` - root of the tables the jobs write (new table
  versions, persisted boards, quarantine tables).  When the option is unset
  the session's warehouse directory is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.classlake.store.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options every job relies on.

    ANSI mode keeps overflow and bad casts loud, the session time zone is
    pinned so date functions agree across executors, and adaptive execution
    handles skewed join keys and coalesces small shuffle partitions.
    """
    conf = spark.conf
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``.  A local session that names none uses
    a folder under its warehouse directory; on a cluster that is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Iterative jobs call this once per round, so plans stay small and a lost
    executor recomputes only the current round.  An empty result has no
    partitions, so Spark would have nothing to checkpoint and keep the
    lineage; it is replaced by a fresh empty frame instead.
    """
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    if out.rdd.getNumPartitions() == 0:
        return df.sparkSession.createDataFrame([], df.schema)
    return out


def stream_state_dir(spark: SparkSession, name: str) -> str:
    """Folder for one streaming query's progress, beside the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/streams/{name}"


def store_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    path = spark.conf.get(STORE_CONF, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the store directory for one run of a job."""
    return f"{store_dir(spark)}/{name}/run-{uuid.uuid4().hex}"
