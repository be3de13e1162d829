"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(app: str = "stockwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to
    the data (about 128 MB of shuffle per partition); adaptive execution
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Part of every store folder name; raise it when stored tables change shape,
# so tables written by an earlier layout are never read back.
STORE_VERSION = 3


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    A local session that names none uses a folder under its SQL warehouse; on
    a cluster that folder may lie on one machine, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/stockwise-work"
    return configured.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, inside the shared folder; set if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(shared_dir(spark))
        current = sc.getCheckpointDir() or shared_dir(spark)
    return current.rstrip("/")


def store_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's stored tables derived from ``source``.

    It lies in the shared folder and depends on the input location and the
    store layout version, so reruns on the same input find earlier output
    and stored tables of one input are never read as those of another.
    """
    key = f"{source.rstrip('/')}|v{STORE_VERSION}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/stockwise/{job}/{digest}"


def materialise(df):
    """``df`` computed once into the session's checkpoint folder, its lineage cut.

    For a table that several later steps read: they scan the stored copy
    instead of recomputing it, and a lost executor recomputes nothing before
    the checkpoint.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
