"""Typed CSV reading: header binding by name, declared types, null tokens."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as null in every column: the empty field and the usual
# spreadsheet and pandas null markers.
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null", "NaN")


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row, from one path or several, into the declared ``schema``.

    Columns are bound by header name, so the file's column order does not
    matter, and a declared column missing from the header is an error. Text
    is read as strings (double quotes, inner quotes doubled), every cell equal
    to a null token becomes null, then each column is cast to its declared
    type; a cell that does not fit its type fails the read.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        # A file of the folder whose header differs from the first one's is an error, not a swap of columns.
        .option("enforceSchema", "false")
        # Keep empty fields as empty text so the token list alone decides nulls.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV {path if isinstance(path, str) else path[0]} lacks declared columns {missing}")
    return typed(raw, schema, null_tokens)


def typed(raw: DataFrame, schema: T.StructType, null_tokens: Iterable[str]) -> DataFrame:
    """Text cells as the schema's types; a null token becomes null, a cell that does not fit its type fails."""
    tokens = list(null_tokens)
    return raw.select(
        [
            F.when(F.col(f.name).isin(tokens), F.lit(None))
            .otherwise(F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def csv_folder_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read a folder of CSV files that each have their own column order into the declared ``schema``.

    Every file's columns are bound by its own header row. A first pass over the
    lines finds the headers, one per file, and the files whose quoted text spans lines.
    One task reads such a file as a whole; all others are read in splits,
    however large they are. A file that lacks a declared column is refused before any row is read.
    """
    lines = spark.read.text(path).where("trim(value) <> ''").select(
        "value", "_metadata.file_path", F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"))
    # A line that ends within quotes has an odd number of them, as quotes in a text are doubled.
    open_end = (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))) % 2 == 1
    files = lines.groupBy("file_path").agg(
        F.min_by("value", "at").alias("header"), F.array_contains(F.collect_set(open_end), True).alias("spans")).collect()
    alike = defaultdict(list)
    for file in sorted(files):
        alike[file.header, file.spans].append(unquote(file.file_path))
    read = [csv_scan(spark, paths, schema, null_tokens, multiLine=str(spans)) for (_, spans), paths in alike.items()]
    return reduce(DataFrame.unionByName, read) if read else spark.createDataFrame([], schema)
