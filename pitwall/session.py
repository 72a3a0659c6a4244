"""Spark session set-up used by the command line and by tests.

Jobs never create their own session; they take the caller's. These helpers
only build a session with sensible defaults for batch analytics (adaptive
execution, UTC, no UI) and find the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_in_few_tasks(spark: SparkSession, tasks: int = 64) -> None:
    """Let the session list large tables in few tasks, instead of one task for each folder.

    A task costs more than listing hundreds of folders. A number that the caller has set is kept.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, "10000") == "10000":
        spark.conf.set(key, str(tasks))


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, ``fallback`` is installed, which is meant for
    tests and single-machine runs. Without either, lineage cannot be cut
    safely and a ``RuntimeError`` is raised.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
