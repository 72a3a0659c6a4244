"""Binding of stored input tables: one Parquet dataset per table in a folder.

``source_dir`` holds ``<table>.parquet`` for every racing feed (rows as
delivered, with their ``file_date``) and for the employee tables. The frames
are lazy, so each job scans only the columns and rows it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.processed import CLEANERS

RACING_TABLES = ("circuits", "races", "constructors", "drivers", "results", "lap_times",
                 "pit_stops", "qualifying")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def delivered(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Delivered-shaped frames of the named tables, in the order given."""
    return [read_table(spark, source_dir, n) for n in names]


def processed_view(spark: SparkSession, source_dir: str, name: str, data_source: str = "",
                   at=None) -> DataFrame:
    """A racing table as processed rows, computed lazily from the delivered rows."""
    return CLEANERS[name](read_table(spark, source_dir, name), data_source, at)
