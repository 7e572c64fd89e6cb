"""Publishing tables as immutable snapshots.

A table is a folder of snapshots, ``<root>/snapshot=<id>/``, each a complete
Parquet copy written by one build. Identifiers sort by creation time, and a
snapshot counts once Spark's committer has written its ``_SUCCESS`` marker,
so readers always see the newest complete build: a rebuild replaces the
table's contents without deleting or overwriting anything, and a reader
never sees a half-written table. Old snapshots stay until an operator
expires them.

A table that changes in parts (buckets, months) also has numbered version files,
``<root>/versions/<number>.json``. Each names the folders that hold every part's rows. A
change writes its rows to a snapshot and then publishes the next version. Only
one writer can create a version; another one that tried starts again from the
new version, so writers take turns and no rows are lost.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "snapshot="


def new_snapshot_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; returns the snapshot's path."""
    path = f"{root.rstrip('/')}/{PREFIX}{new_snapshot_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot under ``root``, or None if there is none."""
    jvm, path, fs = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(PREFIX)),
        reverse=True,
    )
    for name in names:
        candidate = f"{root.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/_SUCCESS")):
            return candidate
    return None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot of the table at ``root`` (None if never built)."""
    path = current_snapshot(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


BUCKET = "Bucket"


@dataclass(frozen=True)
class Version:
    """One state of a table made of parts: each part's folders, and the parts that each recorded delivery reached."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, list[str]] = field(default_factory=dict)


def current_version(spark: SparkSession, root: str) -> Version:
    """The newest version of the table at ``root``; version 0 has no rows."""
    jvm, path, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    numbered = [name for name in names if name.endswith(".json")]
    if not numbered:
        return Version()
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path, max(numbered)))
    try:
        return Version(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, version: Version) -> bool:
    """Make ``version`` the table's newest one; false if another writer has already created that number.

    The file is written under another name first, so that readers only see whole ones.
    """
    jvm, folder, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/versions")
    draft = jvm.org.apache.hadoop.fs.Path(folder, f"draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(asdict(version)).encode()))
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{version.number:010d}.json"), keep_existing)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        fs.delete(draft, False)
        return False


def part_folders(spark: SparkSession, snapshot: str) -> dict[str, str]:
    """The folder of each part (value of the partition column) that one snapshot holds."""
    _, path, fs = _hadoop_fs(spark, snapshot)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return {name.split("=", 1)[1]: f"{snapshot}/{name}" for name in names if "=" in name}


def current_bucket_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """For a bucketed table, the folder holding the current rows of each bucket."""
    return {int(bucket): folder for bucket, (folder,) in current_version(spark, root).folders.items()}


def read_parts(spark: SparkSession, root: str, folders: list[str], schema: T.StructType) -> DataFrame | None:
    """Rows of the given part folders of the table at ``root`` (None if there are none)."""
    if not folders:
        return None
    rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    return rows.select(*schema.fieldNames())


def read_current_bucketed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The current contents of a table made of parts."""
    folders = current_version(spark, root).folders
    return read_parts(spark, root, [path for part in sorted(folders) for path in folders[part]], schema)
