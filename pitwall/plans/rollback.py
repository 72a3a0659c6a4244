"""Processed tables of current rows from which a faulty delivery can be taken back.

Every table holds one row per key, from its latest delivery. Taking a delivery back removes its rows and brings back
the versions that they had replaced; these come from the raw feed, which is only read. Only keys that the delivery
touched are looked up there. Dates taken back are remembered, so a later load or rollback never restores a version
from them. Each step may be repeated: after a stop, the same call finishes the tables that are still open.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.layout import Layout
from pitwall.operators.current import dealt, latest_per_key
from pitwall.sources.versions import read_newest, write_newest

KEYS = {"circuits": ["circuit_id"], "races": ["race_id"], "constructors": ["constructor_id"], "drivers": ["driver_id"],
        "results": ["result_id"], "lap_times": ["race_id", "driver_id", "lap"], "pit_stops": ["race_id", "driver_id", "stop"],
        "qualifying": ["qualify_id"]}
DATES = StructType().add("file_date", "string")
#: How many tables are worked on at the same time.
PARALLEL = 4


def _each(feeds: dict[str, DataFrame], work: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    with ThreadPoolExecutor(PARALLEL) as pool:
        return dict(zip(feeds, pool.map(work, feeds, feeds.values())))


def taken_back(spark: SparkSession, layout: Layout) -> set[str]:
    """Dates of the deliveries that are taken back at present."""
    return {r.file_date for r in read_newest(spark, layout.state_path("taken_back"), DATES).collect()}


def _remember(spark: SparkSession, layout: Layout, dates: set[str]) -> None:
    if dates != taken_back(spark, layout):
        write_newest(spark, spark.createDataFrame([(d,) for d in sorted(dates)], DATES).coalesce(1), layout.state_path("taken_back"))


def current_table(spark: SparkSession, layout: Layout, name: str, schema: StructType) -> DataFrame:
    return read_newest(spark, layout.processed_path(name), schema)


def load_current_tables(spark: SparkSession, feeds: dict[str, DataFrame], layout: Layout) -> dict[str, DataFrame]:
    """Replace each table by the current rows of its feed (processed columns), without deliveries taken back."""
    gone = sorted(taken_back(spark, layout))
    return _each(feeds, lambda name, rows: write_newest(
        spark, latest_per_key(dealt(rows.where(~F.col("file_date").isin(gone)), *KEYS[name]), KEYS[name]), layout.processed_path(name)))


def load_delivery(spark: SparkSession, feeds: dict[str, DataFrame], layout: Layout, file_date: str) -> dict[str, DataFrame]:
    """Merge one delivery into the tables, also one that had been taken back. Rows with newer versions stay."""
    _remember(spark, layout, taken_back(spark, layout) - {file_date})

    def merge(name: str, rows: DataFrame) -> DataFrame:
        stored, new = current_table(spark, layout, name, rows.schema), rows.where(F.col("file_date") == file_date)
        return stored if new.isEmpty() else write_newest(
            spark, latest_per_key(stored.unionByName(new), KEYS[name]), layout.processed_path(name))

    return _each(feeds, merge)


def take_back_delivery(spark: SparkSession, feeds: dict[str, DataFrame], layout: Layout, file_date: str) -> DataFrame:
    """Make every table as if the delivery had never arrived; tables without rows of it are not written.

    Returns for each table how many keys are gone, how many are back on an earlier version, and the rows left.
    """
    gone = taken_back(spark, layout) | {file_date}
    _remember(spark, layout, gone)

    def take_back(name: str, rows: DataFrame) -> DataFrame:
        stored = current_table(spark, layout, name, rows.schema)
        faulty = stored.where(F.col("file_date") == file_date)
        left = stored
        if not faulty.isEmpty():
            touched = faulty.select(*(F.col(k).alias(f"touched_{k}") for k in KEYS[name]))
            same_key = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in KEYS[name]))
            earlier = rows.where((F.col("file_date") < file_date) & ~F.col("file_date").isin(sorted(gone))).join(touched, same_key, "left_semi")
            kept = stored.where(F.col("file_date") != file_date)
            left = write_newest(spark, kept.unionByName(latest_per_key(earlier, KEYS[name])), layout.processed_path(name))
        both = stored.select("file_date", F.lit(0).alias("after")).unionByName(left.select("file_date", F.lit(1).alias("after")))
        counts = both.agg(F.count_if(F.col("after") == 0).alias("before"), F.count_if(F.col("after") == 1).alias("row_count"),
                          F.count_if((F.col("after") == 0) & (F.col("file_date") == file_date)).alias("faulty"))
        return counts.select(F.lit(name).alias("table_name"), (F.col("before") - F.col("row_count")).alias("removed"),
                             (F.col("row_count") - F.col("before") + F.col("faulty")).alias("restored"), "row_count")

    return reduce(DataFrame.unionByName, _each(feeds, take_back).values())
