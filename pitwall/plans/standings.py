"""Season standings and rankings over the race-results mart.

All ranks are competition ranks (ties share, the next rank is skipped) inside
one season: the window is partitioned by ``race_year``, so every season is
ranked in parallel and a single-year filter gives the same ranks as the full
run. A filter on the year is pushed below the window and the aggregate down
to the mart scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.scalar import full_name, modern_points
from pitwall.operators.ranking import competition_rank
from pitwall.plans.marts import CURRENT_FEEDS_SQL, MART_CTE_SQL
from pitwall.plans.processed import current_races, current_results


def _one_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.filter(F.col("race_year") == year)


def season_points_rank(race_results: DataFrame, year: int | None = None) -> DataFrame:
    """Points per (season, driver name) across teams, ranked by points alone."""
    totals = race_results.groupBy("race_year", "driver_name").agg(
        F.sum("points").alias("total_points"))
    return _one_year(competition_rank(totals, ["race_year"], ["total_points"]), year)


def _wins() -> F.Column:
    return F.count_if(F.coalesce(F.col("position") == 1, F.lit(False))).alias("wins")


def driver_standings(race_results: DataFrame, year: int | None = None) -> DataFrame:
    """Points and wins per (season, driver, nationality, team), ranked by points then wins."""
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality",
                                  "team_name").agg(F.sum("points").alias("total_points"), _wins())
    return _one_year(competition_rank(totals, ["race_year"], ["total_points", "wins"]), year)


def constructor_standings(race_results: DataFrame, year: int | None = None) -> DataFrame:
    """Points and wins per (season, team name), ranked by points then wins."""
    totals = race_results.groupBy("race_year", "team_name").agg(
        F.sum("points").alias("total_points"), _wins())
    return _one_year(competition_rank(totals, ["race_year"], ["total_points", "wins"]), year)


def season_champions(driver_table: DataFrame, team_table: DataFrame) -> DataFrame:
    """Rank-1 rows of both standings; shared first places give several rows."""
    drivers = driver_table.filter(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        F.col("driver_nationality").alias("nationality"), "team_name", "total_points", "wins")
    teams = team_table.filter(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team_name").alias("name"),
        F.lit(None).cast("string").alias("nationality"), "team_name", "total_points", "wins")
    return drivers.unionByName(teams)


def most_held_race(race_results: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row: the race name held in most of ``years`` (ties: smallest name)."""
    counts = (race_results.filter(F.col("race_year").isin(list(years)))
              .groupBy("race_name").agg(F.countDistinct("race_year").alias("n")))
    return counts.agg(F.min_by("race_name", F.struct(-F.col("n"), F.col("race_name")))
                      .alias("race_name")).filter(F.col("race_name").isNotNull())


def race_in_years_by_points(race_results: DataFrame, race_name: str | DataFrame | None = None,
                            years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Mart rows of one named race in ``years``, by points descending.

    ``race_name`` is a name, a one-row frame holding it, or None for the race
    held in most of those years.
    """
    rows = race_results.filter(F.col("race_year").isin(list(years))).drop("created_date")
    if race_name is None:
        race_name = most_held_race(race_results, years)
    if isinstance(race_name, DataFrame):
        rows = rows.join(F.broadcast(race_name.select("race_name")), "race_name", "left_semi")
    else:
        rows = rows.filter(F.col("race_name") == race_name)
    return rows.orderBy(F.col("points").desc())


def driver_points_by_name_struct(results: DataFrame, races: DataFrame,
                                 drivers: DataFrame) -> DataFrame:
    """Points per season grouped by the name record itself (NULL parts compare equal)."""
    res = current_results(results.select("resultId", "raceId", "driverId", "points", "file_date"))
    rac = current_races(races.select("raceId", "year", "file_date")).drop("file_date")
    drv = (drivers.select("driverId", "name", "file_date").transform(
        lambda d: d.groupBy("driverId").agg(F.max(F.struct("file_date", "name")).alias("v")))
        .select("driverId", F.col("v.name").alias("driver_name")))
    joined = res.join(rac, "raceId").join(drv, "driverId")
    return joined.groupBy(F.col("year").alias("race_year"), "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"))


def _results_with_year(results: DataFrame, races: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Current results (``cols`` kept) with the race's year and round; unknown races dropped."""
    res = current_results(results.select("resultId", "raceId", *cols, "file_date"))
    rac = current_races(races.select("raceId", "year", "round", "file_date")).drop("file_date")
    return res.drop("file_date").join(rac, "raceId").withColumnRenamed("year", "race_year")


def rescored_points_current_scale(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings of every era recomputed with the modern points scale."""
    rows = _results_with_year(results, races, ["driverId", "position", "points"])
    totals = rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum(modern_points("position")).cast("bigint").alias("rescored_points"),
        F.sum(F.col("points").cast("double")).alias("original_points"))
    return competition_rank(totals, ["race_year"], ["rescored_points"])


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative points and rank of every driver after every round of a season.

    A driver appears from its first round on, also after rounds it missed. The
    grid of (round, driver) rows comes from exploding each season's calendar
    (distinct rounds with results) for each driver, so no pairs are joined.
    """
    rows = _results_with_year(results, races, ["driverId", "points"])
    per_round = rows.groupBy("race_year", "round", F.col("driverId").alias("driver_id")).agg(
        F.sum(F.col("points").cast("double")).alias("round_points"))
    calendar = per_round.groupBy("race_year").agg(
        F.array_sort(F.collect_set("round")).alias("rounds"))
    first = per_round.groupBy("race_year", "driver_id").agg(F.min("round").alias("first_round"))
    grid = (first.join(calendar, "race_year")
            .select("race_year", "driver_id", F.explode(F.filter(
                "rounds", lambda r: r >= F.col("first_round"))).alias("round")))
    filled = grid.join(per_round, ["race_year", "round", "driver_id"], "left")
    running = Window.partitionBy("race_year", "driver_id").orderBy("round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = filled.withColumn(
        "cumulative_points", F.sum(F.coalesce("round_points", F.lit(0.0))).over(running))
    ranked = competition_rank(cumulative, ["race_year", "round"], ["cumulative_points"])
    return ranked.select("race_year", "round", "driver_id", "cumulative_points", "rank")


# DuckDB statements over the delivered tables.

_STANDINGS_BASE = "WITH " + MART_CTE_SQL

SEASON_POINTS_RANK_SQL = _STANDINGS_BASE + """
SELECT race_year, driver_name, total_points,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INT) AS rank
FROM (SELECT race_year, driver_name, sum(points) AS total_points FROM mart GROUP BY ALL)
"""

DRIVER_STANDINGS_SQL = _STANDINGS_BASE + """
SELECT race_year, driver_name, driver_nationality, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT) AS rank
FROM (SELECT race_year, driver_name, driver_nationality, team_name, sum(points) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM mart GROUP BY ALL)
"""

CONSTRUCTOR_STANDINGS_SQL = _STANDINGS_BASE + """
SELECT race_year, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT) AS rank
FROM (SELECT race_year, team_name, sum(points) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM mart GROUP BY ALL)
"""

SEASON_CHAMPIONS_SQL = _STANDINGS_BASE + """,
ds AS (SELECT race_year, driver_name, driver_nationality, team_name, total_points, wins,
              rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rk
       FROM (SELECT race_year, driver_name, driver_nationality, team_name,
                    sum(points) AS total_points,
                    CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
             FROM mart GROUP BY ALL)),
cs AS (SELECT race_year, team_name, total_points, wins,
              rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rk
       FROM (SELECT race_year, team_name, sum(points) AS total_points,
                    CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
             FROM mart GROUP BY ALL))
SELECT race_year, 'driver' AS kind, driver_name AS name, driver_nationality AS nationality,
       team_name, total_points, wins FROM ds WHERE rk = 1
UNION ALL
SELECT race_year, 'team', team_name, CAST(NULL AS VARCHAR), team_name, total_points, wins
FROM cs WHERE rk = 1
"""

RACE_IN_YEARS_BY_POINTS_SQL = _STANDINGS_BASE + """,
chosen AS (SELECT race_name FROM (
             SELECT race_name, count(DISTINCT race_year) AS n FROM mart
             WHERE race_year IN (2019, 2020) GROUP BY race_name)
           ORDER BY n DESC, race_name LIMIT 1)
SELECT race_name, race_year, race_date, circuit_location, driver_name, position,
       driver_nationality, team_name, grid, fastest_lap, points
FROM mart WHERE race_year IN (2019, 2020) AND race_name IN (SELECT race_name FROM chosen)
ORDER BY points DESC
"""

DRIVER_POINTS_BY_NAME_STRUCT_SQL = f"""
WITH {CURRENT_FEEDS_SQL}
SELECT ra.year AS race_year, d.name AS driver_name, sum(CAST(r.points AS DOUBLE)) AS total_points
FROM cur_results r JOIN cur_races ra ON r.raceId = ra.raceId
JOIN cur_drivers d ON r.driverId = d.driverId
GROUP BY ALL
"""

RESCORED_POINTS_CURRENT_SCALE_SQL = f"""
WITH {CURRENT_FEEDS_SQL},
t AS (SELECT ra.year AS race_year, r.driverId AS driver_id,
             CAST(sum(CASE r.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                  WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
                  WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS rescored_points,
             sum(CAST(r.points AS DOUBLE)) AS original_points
      FROM cur_results r JOIN cur_races ra ON r.raceId = ra.raceId GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY rescored_points DESC) AS INT) AS rank
FROM t
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH {CURRENT_FEEDS_SQL},
pr AS (SELECT ra.year AS race_year, ra.round, r.driverId AS driver_id,
              sum(CAST(r.points AS DOUBLE)) AS pts
       FROM cur_results r JOIN cur_races ra ON r.raceId = ra.raceId GROUP BY ALL),
rounds AS (SELECT DISTINCT race_year, round FROM pr),
firsts AS (SELECT race_year, driver_id, min(round) AS f FROM pr GROUP BY ALL),
grid AS (SELECT f.race_year, ro.round, f.driver_id FROM firsts f
         JOIN rounds ro ON ro.race_year = f.race_year AND ro.round >= f.f),
cum AS (SELECT g.race_year, g.round, g.driver_id,
               sum(coalesce(pr.pts, 0)) OVER (PARTITION BY g.race_year, g.driver_id ORDER BY g.round
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
        FROM grid g LEFT JOIN pr USING (race_year, round, driver_id))
SELECT race_year, round, driver_id, cumulative_points,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY cumulative_points DESC) AS INT) AS rank
FROM cum
"""
