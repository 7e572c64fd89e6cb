"""Exact copies in a stream of documents, found through keyed state that never expires.

Documents arrive as files in a landing folder. A stream keeps one entry per
text in its state store (on local disk, backed up in the shared folder): the
text's digest, how often it was seen, and the id and place (file and row) of
its newest document. Every micro-batch appends the entries that it changed to an
index table, so the index is current after each batch, and a stopped stream
goes on where it was.

A digest only says that two texts are probably equal. So each document whose
digest was seen before is compared, byte by byte, with the text at the place
that the index names.

One text may make up a third of the corpus. Its documents are therefore
dealt to slices by their ids, and an entry stands for one text in one slice.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailpulse.session import fresh_dir

# Part of the index's layout: all runs over one index need the same number.
SLICES = 256
PARTITIONS = "spark.sql.shuffle.partitions"
ENTRY = "digest string, slice int, newest struct<doc_id:long,file:string,row:long>, documents long"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition's store reserves 4 MB of disk
}


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; a missing text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document with its normalised text, that text's digest, its slice and its place."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), folded(F.col("text")).alias("text"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    return rows.withColumns({"digest": digest(F.col("text")), "slice": F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")})


def start_index(spark: SparkSession, landing: str, index: str, progress: str, drops: str = "*.parquet",
                digest: Callable[[Column], Column] = sha256, available_now: bool = True,
                **source: str | int) -> StreamingQuery:
    """Index the documents that ``landing`` holds, and with ``available_now=False`` all that arrive later.

    ``drops`` is a pattern for the files, or folders of files, to read. ``source`` takes
    options of Spark's file source, such as ``maxBytesPerTrigger``. The state
    has no watermark: a copy is found however much later it arrives.
    """
    path = f"{landing.rstrip('/')}/{drops}"
    session = spark.newSession()
    for name, value in (STATE_STORE | {PARTITIONS: spark.conf.get(PARTITIONS)}).items():
        session.conf.set(name, value)
    reader = session.readStream.schema(spark.read.parquet(path).schema).option("basePath", landing)
    arriving = reader.options(**source).parquet(path)
    entries = located(arriving, digest).groupBy("digest", "slice").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("newest"), F.count(F.lit(1)).alias("documents"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(index)  # entries only grow, so a batch that runs twice does no harm

    writer = entries.writeStream.outputMode("update").option("checkpointLocation", progress).foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The index's entries, each with the newest document and the number of documents of its text in all slices."""
    same_text = Window.partitionBy("digest")  # at most one row per slice
    return (
        spark.read.schema(ENTRY).parquet(index).repartition("digest")
        .groupBy("digest", "slice").agg(F.max("newest").alias("newest"), F.max("documents").alias("documents"))
        .select("digest", "slice", F.max("newest").over(same_text).alias("kept"),
                F.sum("documents").over(same_text).alias("group_size"))
    )


def find_copies(spark: SparkSession, landing: str, drops: str = "*.parquet",
                digest: Callable[[Column], Column] = sha256, **source: str | int) -> DataFrame:
    """Which documents of ``landing`` are copies, and which one of each group stays.

    Texts are equal if they differ in nothing but the case of A to Z; a missing
    text equals an empty one. The largest ``doc_id`` of a group stays. Returns
    for each row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``. Rows that repeat an id and its text are all kept or all
    dropped. A row without an id stays only if no copy of it has one.
    The result fails when read, rather than merge them, if different texts share a digest.
    """
    index, progress = fresh_dir(spark, "copies"), fresh_dir(spark, "copies-progress")
    spark.createDataFrame([], ENTRY).write.parquet(index)
    start_index(spark, landing, index, progress, drops, digest, **source).awaitTermination()
    entries = read_index(spark, index)

    # Both uses of the texts read the same columns, so they share this exchange.
    docs = located(spark.read.parquet(f"{landing.rstrip('/')}/{drops}"), digest).repartition("digest", "slice")
    members = docs.join(entries, ["digest", "slice"])
    newest = F.struct("doc_id", "file", "row").eqNullSafe(F.col("kept"))
    content = members.select("digest", F.when((F.col("group_size") > 1) & newest, F.col("text")).alias("content"))
    content = content.where("content is not null")
    # The kept text goes once to each slice that holds copies of it.
    content = entries.where("group_size > 1").select("digest", "slice").join(content, "digest")
    differs = (F.col("group_size") > 1) & ~newest & ~F.col("text").eqNullSafe(F.col("content"))
    return members.join(content, ["digest", "slice"], "left").select(
        "doc_id",
        F.when(differs, F.raise_error(F.lit("different texts share a digest"))).otherwise(F.col("kept.doc_id")).alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("kept.doc_id")).alias("kept"),
        "digest",
    )


def newest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays, the number of copies and the text's checksum."""
    found = find_copies(spark, folder, "documents*.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
