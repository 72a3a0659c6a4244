"""Reduce delivered rows to current rows: one per key, from the latest delivery.

``latest_per_key`` is an aggregate, not a window: ``max`` over a struct that
leads with the ordering column picks the newest version, and it is combined
map-side before the shuffle. A key that holds a large share of all rows is
therefore reduced inside each input task instead of being sorted in one
window partition. Ties on the ordering column are broken by the remaining
columns, so the choice is deterministic even for differing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "__version"
#: How many rows a task holds at a time after ``dealt``.
TASK_ROWS = 1_000_000
#: Up to so many tasks, Spark writes shuffled rows straight to disk. For more tasks it first sorts them in memory.
UNSORTED_TASKS = 200


def dealt(df: DataFrame, *keys: str | Column, rows: int | None = None, most: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one task, and more tasks the more rows there are, about ``rows`` in each (``TASK_ROWS`` by default).

    Left to itself, Spark sizes tasks by compressed bytes. Laps compress so well that a task then gets many millions
    of them, far more than it can sort in memory. ``df`` is counted first, so it should be a stored table.
    ``most`` limits the number of tasks, not the rows.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism + df.count() // (rows or TASK_ROWS)
    return df.repartition(min(tasks, most or tasks), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ("file_date",)) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values.

    ``order_by`` items are column names or expressions (each is aliased
    ``__o<i>`` inside the packed struct); exact copies collapse to one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = []
    for i, o in enumerate(order_by):
        order_cols.append((F.col(o) if isinstance(o, str) else o).alias(f"__o{i}"))
    packed = F.struct(*order_cols, *[F.col(c) for c in rest])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias(_PACKED))
    return reduced.select(*[F.col(c) for c in keys],
                          *[F.col(f"{_PACKED}.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (map-side combined)."""
    return df.distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both, by column position, duplicates kept."""
    return a.union(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of both, each distinct row once."""
    return a.union(b).distinct()
