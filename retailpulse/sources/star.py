"""Loading the nine-table star schema from one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.model import TABLE_NAMES, TABLE_SCHEMAS, StarSchema
from retailpulse.sources.csv import csv_folder_scan, csv_scan


class MissingTableError(FileNotFoundError):
    """A table of the star schema is absent from the data folder."""

    def __init__(self, table: str, path: str) -> None:
        super().__init__(f"missing table {table}: nothing at {path}")
        self.table = table
        self.path = path


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str | None = None
) -> DataFrame:
    """Read one table with its declared schema, binding columns by name.

    ``fmt`` is ``parquet`` (a file or folder ``<name>.parquet``) or ``csv``
    (``<name>.csv``); by default, CSV is read where there is no Parquet.
    Stored column order does not matter. The stored schema
    is read first: a declared column that is not stored is an error that names
    table and column, rather than a column of nulls.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt is None:
        try:
            return read_table(spark, data_dir, name, "parquet")
        except MissingTableError as missing:
            try:
                return read_table(spark, data_dir, name, "csv")
            except MissingTableError:
                raise missing from None
    path = table_path(data_dir, name, fmt)
    try:
        if fmt == "csv":
            return csv_scan(spark, path, schema)
        raw = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(name, path) from exc
        raise
    stored = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} at {path} lacks declared columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_star(spark: SparkSession, data_dir: str, fmt: str | None = None, eager: bool = False) -> StarSchema:
    """The star schema of ``data_dir``.

    By default each table is read when a report first uses it. With
    ``eager``, all nine are read and validated now, failing on the first
    missing table in load order.
    """
    if eager:
        return StarSchema(**{name: read_table(spark, data_dir, name, fmt) for name in TABLE_NAMES})
    return StarSchema(lambda name: read_table(spark, data_dir, name, fmt))


def import_star_csv(spark: SparkSession, deliveries: str, data_dir: str) -> StarSchema:
    """Write nine typed tables to ``data_dir`` from CSV deliveries, one folder ``<name>.csv`` of files for each.

    Each file's columns are bound by its own header. All nine deliveries are
    checked before the first table is written: a missing one, or one that lacks a declared
    column, is refused by name.
    """
    found = {}
    for name in TABLE_NAMES:
        path = table_path(deliveries, name, "csv")
        try:
            found[name] = csv_folder_scan(spark, path, TABLE_SCHEMAS[name])
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(name, path) from exc
            raise
        except ValueError as exc:
            raise ValueError(f"table {name}: {exc}") from exc
    for name, table in found.items():
        table.write.parquet(table_path(data_dir, name))
    return load_star(spark, data_dir)


def star_row_counts(star: StarSchema) -> DataFrame:
    """One row per table: TableName and RowCount, repeated rows included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("TableName"), "RowCount"
        )
        for name, df in star.tables().items()
    ]
    return reduce(DataFrame.unionByName, counts)
