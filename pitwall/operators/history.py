"""Slowly changing dimensions: every version of a key with its validity.

A version is valid from its own date until the next later version's date of
the same key; the latest has no end and is current. The window is per key,
and each key's versions are few (one per delivery that changed it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(versions: DataFrame, keys: Sequence[str], valid_from: str = "valid_from",
                       valid_to: str = "valid_to", is_current: str = "is_current") -> DataFrame:
    """Add ``valid_to`` (next later ``valid_from``) and ``is_current``.

    ``versions`` must hold one row per ``(keys, valid_from)``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc())
    nxt = F.lead(valid_from).over(w)
    return versions.withColumn(valid_to, nxt).withColumn(is_current, F.col(valid_to).isNull())
