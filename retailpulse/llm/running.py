"""Running totals over tables of any size, and the shared folder for written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.session import fresh_dir


def written(spark: SparkSession, df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran.
    """
    path = fresh_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, value: str, name: str, block: Column, order: list[str],
                  by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows, within each ``by`` group if given.

    Rows are ordered by ``block``, then by ``order``. Each block is summed by
    itself and only the blocks' totals are summed in a row, so neither the
    table nor a large group has to pass through one task. ``order`` must tell
    the rows of a block apart.
    """
    keys = [*(by or []), "_block"]
    blocked = df.withColumn("_block", block)
    earlier = Window.partitionBy(*(by or [])).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(*keys).agg(F.sum(value).alias("_total"))
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, keys)
        .withColumn(name, F.col("_inside") + F.col("_earlier"))
        .drop("_block", "_inside", "_earlier")
    )
