"""Storage layout: where the raw, processed and presentation layers live.

A layout is three folders under one root (any Hadoop-compatible URI), a
database name per layer for catalog access, and the storage format of the
processed and presentation tables. A fourth folder, ``_state``, holds
bookkeeping that must survive restarts: applied-delivery logs and streaming
checkpoints.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

ROOT_CONF = "pitwall.storage.root"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


@dataclass(frozen=True)
class Layout:
    root: str
    table_format: str = "parquet"
    raw_db: str = "racing_raw"
    processed_db: str = "racing_processed"
    presentation_db: str = "racing_presentation"

    @property
    def raw(self) -> str:
        return _join(self.root, "raw")

    @property
    def processed(self) -> str:
        return _join(self.root, "processed")

    @property
    def presentation(self) -> str:
        return _join(self.root, "presentation")

    @property
    def state(self) -> str:
        return _join(self.root, "_state")

    def raw_path(self, name: str) -> str:
        return _join(self.raw, name)

    def processed_path(self, name: str) -> str:
        return _join(self.processed, name)

    def presentation_path(self, name: str) -> str:
        return _join(self.presentation, name)

    def state_path(self, name: str) -> str:
        return _join(self.state, name)


def storage_root(spark: SparkSession) -> str:
    """Shared storage root: ``pitwall.storage.root``, else the warehouse."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "pitwall")


def run_layout(spark: SparkSession, label: str, table_format: str = "parquet") -> Layout:
    """A new, empty layout for one run of a job, under the shared root.

    Its databases carry the run's id, so catalog tables of different runs in
    one session never resolve to each other.
    """
    run = uuid.uuid4().hex[:12]
    return Layout(_join(storage_root(spark), "runs", f"{label}-{run}"), table_format=table_format,
                  raw_db=f"racing_raw_{run}", processed_db=f"racing_processed_{run}",
                  presentation_db=f"racing_presentation_{run}")
