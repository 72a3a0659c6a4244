"""Dominance rankings over the rescored top-ten finishes.

One function covers drivers and teams, all time or an era: per group,
``total_races`` counts top-ten finishes (each car's finish counts once for a
team), ``total_points`` sums the rescored points and ``avg_points`` is their
mean, between 1 and 10. Groups need a minimum number of finishes. The era is
filtered before grouping, and the filter reaches the scan of the stored
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import agg_count_sum_avg, agg_having
from pitwall.plans.marts import CALCULATED_RACE_RESULTS_SQL

# Eras of the standard reports: drivers 2011-2020 and 2001-2010; teams
# 2011-2020 and 2001-2011 (the team era overlaps the next by one year).
DRIVER_ERAS = {"2011_2020": (2011, 2020), "2001_2010": (2001, 2010)}
TEAM_ERAS = {"2011_2020": (2011, 2020), "2001_2011": (2001, 2011)}
MIN_DRIVER_FINISHES = 50
MIN_TEAM_FINISHES = 100


def dominance(calculated: DataFrame, group: str, min_races: int,
              years: tuple[int, int] | None = None) -> DataFrame:
    rows = calculated
    if years is not None:
        rows = rows.filter(F.col("race_year").between(years[0], years[1]))
    stats = agg_count_sum_avg(rows, [group], "calculated_points").select(
        group, "total_races", F.col("total_points").cast("bigint").alias("total_points"),
        "avg_points")
    return agg_having(stats, "total_races", min_races).orderBy(F.col("avg_points").desc())


def dominance_sql(group: str, min_races: int, years: tuple[int, int] | None = None) -> str:
    """DuckDB statement for ``dominance`` over the delivered tables."""
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL})
SELECT {group}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc {where}
GROUP BY {group} HAVING count(*) >= {min_races}
ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS_ALL_TIME_SQL = dominance_sql("driver_name", MIN_DRIVER_FINISHES)
DOMINANT_DRIVERS_2011_2020_SQL = dominance_sql("driver_name", MIN_DRIVER_FINISHES, (2011, 2020))
DOMINANT_DRIVERS_2001_2010_SQL = dominance_sql("driver_name", MIN_DRIVER_FINISHES, (2001, 2010))
DOMINANT_TEAMS_ALL_TIME_SQL = dominance_sql("team_name", MIN_TEAM_FINISHES)
DOMINANT_TEAMS_2011_2020_SQL = dominance_sql("team_name", MIN_TEAM_FINISHES, (2011, 2020))
DOMINANT_TEAMS_2001_2011_SQL = dominance_sql("team_name", MIN_TEAM_FINISHES, (2001, 2011))
