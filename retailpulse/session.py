"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

TASK_ROWS = 1_000_000  # rows of a table that one task sorts, more or less
_resizing = RLock()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session with the settings the reports are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and switches joins to broadcast when a side turns out small;
    streaming state lives in RocksDB.
    On a cluster, set ``spark.sql.shuffle.partitions`` from the data size and
    ``spark.checkpoint.dir`` to a shared folder instead of using this helper.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("retailpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (every de-duplicated SalesLineID) on local disk rather than the heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream progress and written tables of the jobs live below it,
    so every executor can reach them. Only a local session without the
    setting gets a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let a write within the block shuffle ``rows`` rows in partitions of :data:`TASK_ROWS` or less.

    The session's own number of shuffle partitions holds if it is larger, and again afterwards.
    Blocks that change it wait for each other.
    """
    name, wanted = "spark.sql.shuffle.partitions", -(-rows // TASK_ROWS)
    if wanted <= int(spark.conf.get(name)):
        yield
        return
    with _resizing:
        before = spark.conf.get(name)
        spark.conf.set(name, str(max(wanted, int(before))))
        try:
            yield
        finally:
            spark.conf.set(name, before)
