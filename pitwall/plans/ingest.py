"""Ingestion: delivered feed files into processed tables.

Every load is read (declared schema) -> reshape (snake case, types) -> lineage
(``data_source``, the row's ``file_date``, one ``ingestion_date`` per run) ->
replace the processed table. Results are stored partitioned by ``race_id``
and every partition is replaced, so races absent from a later load vanish.

``file_date`` selects one dated delivery (only that folder is scanned);
``until`` keeps deliveries up to a date. Without either, all are loaded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.layout import Layout
from pitwall.plans.processed import CLEANERS
from pitwall.sources.feeds import FEED_ORDER, FEEDS
from pitwall.sources.readers import read_feed
from pitwall.sources.sinks import create_database, write_processed

PARTITIONS = {"results": ["race_id"]}
STATUS_SCHEMA = "feed STRING, status STRING, row_count BIGINT"


def load_time() -> dt.datetime:
    """One load time for a run, taken once on the driver. It carries its time
    zone, so that it stays the same instant whatever zone the host is set to."""
    return dt.datetime.now(dt.timezone.utc)


def ingest_feed(spark: SparkSession, layout: Layout, feed: str, raw_root: str,
                data_source: str = "", file_date: str | None = None, until: str | None = None,
                at: dt.datetime | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Load one feed into processed table ``feed`` and return the stored table."""
    rows = read_feed(spark, raw_root, FEEDS[feed], file_date)
    if until is not None:
        rows = rows.filter(F.col("file_date") <= until)
    cleaned = CLEANERS[feed](rows, data_source, at if at is not None else load_time())
    parts = PARTITIONS.get(feed) if partition_by is None else partition_by
    return write_processed(spark, cleaned, layout, feed, parts or None)


def ingest_circuits(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "circuits", raw_root, data_source, file_date, at=at)


def ingest_races(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "races", raw_root, data_source, file_date, at=at)


def ingest_constructors(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "constructors", raw_root, data_source, file_date, at=at)


def ingest_drivers(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "drivers", raw_root, data_source, file_date, at=at)


def ingest_results(spark, layout, raw_root, data_source="", file_date=None, at=None,
                   partition_by=None):
    return ingest_feed(spark, layout, "results", raw_root, data_source, file_date, at=at,
                       partition_by=partition_by)


def ingest_lap_times(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "lap_times", raw_root, data_source, file_date, at=at)


def ingest_pit_stops(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "pit_stops", raw_root, data_source, file_date, at=at)


def ingest_qualifying(spark, layout, raw_root, data_source="", file_date=None, at=None):
    return ingest_feed(spark, layout, "qualifying", raw_root, data_source, file_date, at=at)


def ingest_all(spark: SparkSession, layout: Layout, raw_root: str, data_source: str = "",
               file_date: str | None = None, until: str | None = None,
               at: dt.datetime | None = None, parallel: int = 4) -> DataFrame:
    """Load all eight feeds with shared parameters; one status row per feed.

    The loads are independent Spark jobs, submitted from ``parallel`` driver
    threads so that small feeds do not wait for large ones. ``row_count`` is
    counted on the stored table by Spark; a failed load reports its error
    class and no count, and the other feeds still load.
    """
    at = at if at is not None else load_time()
    create_database(spark, layout.processed_db, layout.processed)

    def load(feed: str) -> DataFrame:
        try:
            stored = ingest_feed(spark, layout, feed, raw_root, data_source, file_date, until, at)
            return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed).alias("feed"), F.lit("Success").alias("status"), "row_count")
        except Exception as exc:  # report the failure in the status table
            return spark.createDataFrame([(feed, f"Failed: {type(exc).__name__}", None)],
                                         STATUS_SCHEMA)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(load, FEED_ORDER))
    return reduce(DataFrame.unionByName, parts)
