"""Spark-native analytics for retail and recurring-revenue businesses.

The package computes the measures of a commerce and subscription dashboard
(revenue and gross margin, what-if repricing, MRR and ARR, churn, cohort
retention, year-over-year growth, marketing efficiency, budget variance and
data-quality profiles) as DataFrame operators over a nine-table star schema.
Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, so Catalyst plans it and it runs the same way on a
laptop or a cluster.

Layout:

* :mod:`retailpulse.model` -- table schemas, :class:`StarSchema`, :class:`Filters`.
* :mod:`retailpulse.sources` -- reading the star schema from Parquet or CSV.
* :mod:`retailpulse.functions` -- shared column expressions (money, ratios, dates).
* :mod:`retailpulse.operators` -- the measures themselves.
* :mod:`retailpulse.plans` -- multi-report plans and table builds (marts, upserts).
* :mod:`retailpulse.streaming` -- Structured Streaming ingestion and live totals.
* :mod:`retailpulse.jobs` -- one ``(spark, data_dir)`` entry point per report.
"""

from retailpulse.model import TABLE_NAMES, TABLE_SCHEMAS, Filters, StarSchema

__all__ = ["TABLE_NAMES", "TABLE_SCHEMAS", "Filters", "StarSchema"]
