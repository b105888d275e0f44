"""Session settings and the shared work folder.

Jobs that write (catalog versions, stream checkpoints, quarantine tables) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is shared storage, so any executor can read what
another wrote and lost executors can be replaced without losing work.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "vitrina",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the session zone is UTC because every stored timestamp is UTC.
    HTML parsing costs far more CPU per shuffled byte than anything else in
    these jobs, so coalesced partitions may be as small as 128 KB: small
    inputs still spread the parse over every core, while large inputs
    (partitions of many MB) are unaffected.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder when only that was set.
    With neither, a local session uses a folder in its SQL warehouse; on a
    cluster that could be one machine's disk, so there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vitrina_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "vitrina", name, uuid.uuid4().hex)


def bound_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> None:
    """Let this session hand texts and pages to Python in batches of 8 MB at most.

    Spark's own limit is 64 MB, of which every running task holds several
    copies, inside and outside the JVM.  A limit that the session set itself stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == "67108864b":
        spark.conf.set(name, f"{most_bytes}b")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """While the block runs, remove each query's shuffle files as soon as it ends.

    A job of many rounds would otherwise keep the files of every round until
    the driver happens to collect its garbage.  Only for queries whose results
    are checkpointed or collected, so that nothing reads those files again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
