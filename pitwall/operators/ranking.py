"""Grouped measures and ranks.

Ranks are always computed inside a partition (a season, a department), never
over one global window, which Spark would run in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def competition_rank(df: DataFrame, partition: Sequence[str], order_desc: Sequence[str | Column],
                     name: str = "rank") -> DataFrame:
    """``1 +`` rows of the partition that are strictly greater (ties share, gaps follow)."""
    w = Window.partitionBy(*partition).orderBy(*_desc(order_desc))
    return df.withColumn(name, F.rank().over(w))


def competition_rank_asc(df: DataFrame, partition: Sequence[str], order_asc: Sequence[str],
                         name: str = "rank") -> DataFrame:
    """``1 +`` rows of the partition that are strictly smaller."""
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_last() for c in order_asc])
    return df.withColumn(name, F.rank().over(w))


def dense_rank_desc(df: DataFrame, partition: Sequence[str], order_desc: Sequence[str],
                    name: str = "rank") -> DataFrame:
    """Dense rank from the highest value: 1, 1, 2 (no gaps); NULL values rank last.

    Only distinct values are sorted; the rows get their rank by a join, so a
    partition that holds a large share of all rows is never sorted in one task.
    """
    keys = [*partition, *order_desc]
    values = df.select(*keys).distinct()
    w = Window.partitionBy(*partition).orderBy(*_desc(order_desc))
    ranks = values.withColumn(name, F.dense_rank().over(w)).select(
        *[F.col(k).alias(f"__{i}") for i, k in enumerate(keys)], name)
    same = [F.col(k).eqNullSafe(F.col(f"__{i}")) for i, k in enumerate(keys)]
    return df.join(ranks, same).select(*df.columns, name)


def nth_distinct_value_rows(df: DataFrame, group: Sequence[str], value: str, n: int = 2,
                            name: str = "rank") -> DataFrame:
    """Every row holding its group's ``n``-th highest distinct non-NULL value.

    The rank filter is pushed into the window (``WindowGroupLimit``), so each
    task keeps at most the rows of the top ``n`` values per group.
    """
    ranked = dense_rank_desc(df.filter(F.col(value).isNotNull()), group, [value], name)
    return ranked.filter(F.col(name) == n)


def agg_sum(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum by keys; an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"total_{col}"))


def agg_conditional_count(df: DataFrame, keys: Sequence[str], predicate: Column,
                          name: str = "wins") -> DataFrame:
    """Rows per group where ``predicate`` holds; a NULL predicate counts 0."""
    return df.groupBy(*keys).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def agg_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def agg_max(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(col).alias(name or f"max_{col}"))


def agg_global_max(df: DataFrame, col: str, name: str = "mark") -> DataFrame:
    """One row: the maximum of a whole column; NULL on empty input."""
    return df.agg(F.max(col).alias(name))


def agg_count_sum_avg(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, sum and mean of ``col`` per group, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_races"),
                                 F.sum(col).alias("total_points"),
                                 F.avg(col).alias("avg_points"))


def agg_having(df: DataFrame, count_col: str, min_count: int) -> DataFrame:
    """Keep groups with at least ``min_count`` rows (SQL ``HAVING``)."""
    return df.filter(F.col(count_col) >= min_count)
