"""Presentation marts built from processed tables.

``race_results`` is the wide star join: one row per current result whose race,
circuit, driver and team exist. ``calculated_race_results`` keeps top-ten
finishes of all eras and rescores them on one scale (10 for a win down to 1
for tenth), the basis of the dominance rankings.

Inputs are processed-shaped frames (see ``pitwall.plans.processed``). Each is
first reduced to current rows per id, projected to the columns the mart needs
so that the reduction carries no unused columns. Joins are plain inner
equi-joins; Spark broadcasts a dimension only when its measured size is under
the broadcast threshold and otherwise sort-merge joins, and adaptive
execution splits a skewed fact key (one driver may hold most results).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.current import latest_per_key


def current(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Current rows of a processed table, projected to ``key``, ``cols``."""
    keep = [key, *[c for c in cols if c != key], "file_date"]
    return latest_per_key(df.select(*keep), [key], ("file_date",)).drop("file_date")


def distinct_races(races: DataFrame, *cols: str) -> DataFrame:
    """One row per race: rows equal in ``race_id`` are copies. Unlike the choice of a latest version,
    this lets a filter on the year reach the scan."""
    return races.select("race_id", *cols).distinct()


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    return left.join(right, on, "inner")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "inner")
    return out


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, at=None) -> DataFrame:
    """The wide race-results mart (one row per current, fully known result)."""
    res = current(results, "result_id", ["race_id", "driver_id", "constructor_id", "position",
                                         "grid", "fastest_lap", "points"])
    rac = distinct_races(races, "race_year", "name", "race_timestamp", "circuit_id")
    cir = current(circuits, "circuit_id", ["location"])
    drv = current(drivers, "driver_id", ["full_name", "nationality"])
    con = current(constructors, "constructor_id", ["name"])
    race_circuit = join_inner(rac.withColumnRenamed("name", "race_name"),
                              cir.withColumnRenamed("location", "circuit_location"), "circuit_id")
    star = join_star(res, [
        (race_circuit, "race_id"),
        (drv.withColumnsRenamed({"full_name": "driver_name", "nationality": "driver_nationality"}),
         "driver_id"),
        (con.withColumnRenamed("name", "team_name"), "constructor_id"),
    ])
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return star.select(
        "race_name", "race_year", F.col("race_timestamp").alias("race_date"), "circuit_location",
        "driver_name", "position", "driver_nationality", "team_name", "grid", "fastest_lap",
        "points", stamp.alias("created_date"))


def calculated_race_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                            races: DataFrame, top_n: int = 10) -> DataFrame:
    """Top-``top_n`` finishes rescored ``top_n + 1 - position``; circuits play no part."""
    res = current(results, "result_id", ["race_id", "driver_id", "constructor_id", "position",
                                         "points"]).filter(F.col("position") <= top_n)
    drv = current(drivers, "driver_id", ["full_name"])
    con = current(constructors, "constructor_id", ["name"])
    rac = distinct_races(races, "race_year")
    star = join_star(res, [(drv, "driver_id"), (con, "constructor_id"), (rac, "race_id")])
    return star.select(
        "race_year", F.col("name").alias("team_name"), F.col("full_name").alias("driver_name"),
        "position", "points", (F.lit(top_n + 1) - F.col("position")).alias("calculated_points"))


CUBE_DIMENSIONS = ("race_year", "circuit_location", "driver_nationality", "team_name")


def dashboard_cube(race_results: DataFrame) -> DataFrame:
    """Results, drivers, wins and points of the mart for every combination of season, circuit, nationality and team.

    ``grouped_by`` names the dimensions of a row's grouping; it is empty for the grand total. Drivers are summed up by
    name before they are counted, so the mart's rows are never copied once for each grouping.
    """
    own = race_results.groupBy(*CUBE_DIMENSIONS, "driver_name").agg(
        F.count("*").alias("results"), F.count_if(F.col("position") == 1).alias("wins"), F.sum(F.col("points").cast("double")).alias("points"))
    sets = [[*dims, "driver_name"] for size in range(len(CUBE_DIMENSIONS) + 1) for dims in combinations(CUBE_DIMENSIONS, size)]
    names = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS))
    per_driver = own.groupingSets([[F.col(c) for c in s] for s in sets], *CUBE_DIMENSIONS, "driver_name").agg(
        names.alias("grouped_by"), F.sum("results").alias("results"), F.sum("wins").alias("wins"), F.sum("points").alias("points"))
    return per_driver.groupBy("grouped_by", *CUBE_DIMENSIONS).agg(
        F.sum("results").alias("results"), F.count("driver_name").alias("drivers"), F.sum("wins").alias("wins"), F.sum("points").alias("points"))


# DuckDB statements for the same marts, over the delivered tables.

CURRENT_FEEDS_SQL = """
cur_results AS (SELECT * FROM (SELECT DISTINCT * FROM results)
                QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
cur_races AS (SELECT * FROM (SELECT DISTINCT * FROM races)
              QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
cur_circuits AS (SELECT * FROM (SELECT DISTINCT * FROM circuits)
                 QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1),
cur_drivers AS (SELECT * FROM (SELECT DISTINCT * FROM drivers)
                QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1),
cur_constructors AS (SELECT * FROM (SELECT DISTINCT * FROM constructors)
                     QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1)
"""

RACE_TIMESTAMP_SQL = ("CASE WHEN regexp_full_match(ra.time, '\\d{2}:\\d{2}:\\d{2}') "
                      "THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, "
                      "'%Y-%m-%d %H:%M:%S') END")

MART_CTE_SQL = f"""
{CURRENT_FEEDS_SQL},
mart AS (
  SELECT ra.name AS race_name, ra.year AS race_year, {RACE_TIMESTAMP_SQL} AS race_date,
         ci.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         r.position, d.nationality AS driver_nationality, c.name AS team_name, r.grid,
         r.fastestLap AS fastest_lap, CAST(r.points AS DOUBLE) AS points
  FROM cur_results r
  JOIN cur_races ra ON r.raceId = ra.raceId
  JOIN cur_circuits ci ON ra.circuitId = ci.circuitId
  JOIN cur_drivers d ON r.driverId = d.driverId
  JOIN cur_constructors c ON r.constructorId = c.constructorId)
"""

RACE_RESULTS_SQL = "WITH " + MART_CTE_SQL + "SELECT * FROM mart"

CALCULATED_RACE_RESULTS_SQL = f"""
WITH {CURRENT_FEEDS_SQL}
SELECT ra.year AS race_year, c.name AS team_name,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, CAST(r.points AS DOUBLE) AS points, 11 - r.position AS calculated_points
FROM cur_results r
JOIN cur_drivers d ON r.driverId = d.driverId
JOIN cur_constructors c ON r.constructorId = c.constructorId
JOIN cur_races ra ON r.raceId = ra.raceId
WHERE r.position <= 10
"""
