"""Analyses over current results: reliability, margins, careers, line-ups.

Inputs are delivered-shaped frames (column names as delivered). Results are
first reduced to current rows (latest delivery per ``resultId``) and races to
one row per ``raceId``; both reductions are map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scalar import fn_to_timestamp, full_name, outcome
from pitwall.plans.marts import CURRENT_FEEDS_SQL
from pitwall.plans.processed import current_circuits, current_drivers, current_races, current_results


def _results(results: DataFrame, *cols: str) -> DataFrame:
    keep = ["resultId", *[c for c in cols if c != "resultId"], "file_date"]
    return current_results(results.select(*keep)).drop("file_date")


def _races(races: DataFrame, *cols: str) -> DataFrame:
    return current_races(races.select("raceId", *cols, "file_date")).drop("file_date")


def _with_year(results: DataFrame, races: DataFrame, *cols: str) -> DataFrame:
    res = _results(results, "raceId", *cols)
    return res.join(_races(races, "year"), "raceId").withColumnRenamed("year", "race_year")


def _is(c: str, v) -> Column:
    return F.coalesce(F.col(c) == v, F.lit(False))


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_year(results, races, "constructorId", "position")
    agg = rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position").isNull()).alias("unclassified"))
    return agg.withColumn("dnf_rate", F.col("unclassified") / F.col("starts"))


def race_winning_margin(results: DataFrame) -> DataFrame:
    """Runner-up minus winner time for races with exactly one of each, both timed."""
    rows = _results(results, "raceId", "driverId", "position", "milliseconds")
    per_race = rows.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count_if(_is("position", 1)).alias("n1"), F.count_if(_is("position", 2)).alias("n2"),
        F.max(F.when(_is("position", 1), F.col("driverId"))).alias("winner_id"),
        F.max(F.when(_is("position", 2), F.col("driverId"))).alias("runner_up_id"),
        F.max(F.when(_is("position", 1), F.col("milliseconds"))).alias("ms1"),
        F.max(F.when(_is("position", 2), F.col("milliseconds"))).alias("ms2"))
    return (per_race.filter((F.col("n1") == 1) & (F.col("n2") == 1) & F.col("ms1").isNotNull()
                            & F.col("ms2").isNotNull())
            .select("race_id", "winner_id", "runner_up_id",
                    (F.col("ms2").cast("bigint") - F.col("ms1")).alias("margin_ms")))


def nationality_wins_by_decade(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = _with_year(results, races, "driverId", "position").filter(F.col("position") == 1)
    drv = current_drivers(drivers.select("driverId", "nationality", "file_date")).drop("file_date")
    rows = wins.join(drv, "driverId")
    return rows.groupBy((F.col("race_year") - F.col("race_year") % 10).alias("decade"),
                        "nationality").agg(F.count(F.lit(1)).alias("wins"),
                                           F.countDistinct("driverId").alias("winners"))


def grid_vs_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_year(results, races, "driverId", "grid", "position").filter(
        F.col("position").isNotNull() & (F.col("grid") > 0))
    gain = F.col("grid") - F.col("position")
    return rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("classified"), F.avg(gain).alias("avg_gain"),
        F.max(gain).alias("best_gain"))


def finish_status_breakdown(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_year(results, races, "positionText")
    return rows.groupBy("race_year", outcome("positionText").alias("outcome")).agg(
        F.count(F.lit(1)).alias("cars"))


def completed_years(born: Column, on: Column) -> Column:
    """Whole years completed from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = _results(results, "raceId", "driverId", "position").filter(F.col("position") == 1)
    rac = _races(races, "date")
    first = (wins.join(rac, "raceId").groupBy("driverId")
             .agg(F.min(F.struct(F.col("date").isNull().alias("undated"), "date", "raceId"))
                  .alias("w"))
             .select("driverId", F.col("w.raceId").alias("race_id"),
                     F.col("w.date").alias("race_date")))
    drv = current_drivers(drivers.select("driverId", "dob", "file_date")).drop("file_date")
    dob = F.when(F.col("dob").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("dob", "yyyy-MM-dd"))
    rows = first.join(drv, "driverId").withColumn("dob", dob)
    return rows.select(F.col("driverId").alias("driver_id"), "race_id", "race_date", "dob",
                       F.datediff("race_date", "dob").alias("age_days"),
                       completed_years(F.col("dob"), F.col("race_date")).alias("age_years"))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    rows = _with_year(results, races, "driverId", "position", "points")
    career = rows.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
        F.count(F.lit(1)).alias("starts"), F.count_if(_is("position", 1)).alias("wins"),
        F.count_if(F.coalesce(F.col("position").between(1, 3), F.lit(False))).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"))
    names = (current_drivers(drivers.select("driverId", "name", "file_date"))
             .select(F.col("driverId").alias("driver_id"), full_name("name").alias("full_name")))
    return career.join(names, "driver_id", "left").select(
        "driver_id", "full_name", "first_year", "last_year", "starts", "wins", "podiums", "points")


def constructor_driver_lineups(results: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct drivers per team and season (a season's entry list is small)."""
    rows = _with_year(results, races, "constructorId", "driverId")
    return rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.array_sort(F.collect_set("driverId")).alias("drivers"), F.count(F.lit(1)).alias("starts"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Finishing order of teammates, per pair and season.

    Teammates are results sharing race and team; the self-join is on both,
    so each race joins only a team's own entries (two or three cars).
    """
    rows = (_with_year(results, races, "constructorId", "driverId", "positionOrder")
            .groupBy("race_year", "raceId", "constructorId", "driverId")
            .agg(F.min("positionOrder").alias("order")))
    a = rows.select("race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"),
                    F.col("order").alias("order_a"))
    b = rows.select("raceId", "constructorId", F.col("driverId").alias("driver_b"),
                    F.col("order").alias("order_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                         "driver_a", "driver_b").agg(
        F.countDistinct("raceId").alias("races"),
        F.count_if(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
        F.count_if(F.col("order_b") < F.col("order_a")).alias("b_ahead"))


def qualifying_vs_grid(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    res = _results(results, "raceId", "driverId", "grid")
    q = qualifying.select("raceId", "driverId", F.col("position").alias("qualifying_position"))
    rows = res.join(q, ["raceId", "driverId"])
    return rows.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "qualifying_position", "grid",
                       (F.col("grid") - F.col("qualifying_position")).alias("grid_delta"))


def distinct_count_sketch(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Distinct count of an integer id per group from mergeable bitmaps.

    Ids are split into buckets of 32,768 positions; each task builds one
    bitmap (4 KiB) per group and bucket, bitmaps are OR-merged after the
    shuffle and their bits counted. Memory per group is bounded by the number
    of occupied buckets, and the count is exact.
    """
    bucketed = df.select(*group, F.bitmap_bucket_number(value).alias("_bucket"),
                         F.bitmap_bit_position(value).alias("_bit"))
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(
        F.bitmap_count(F.bitmap_construct_agg("_bit")).alias("_n"))
    return per_bucket.groupBy(*group).agg(F.sum("_n").cast("bigint").alias(name))


def approx_distinct_drivers_per_year(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = results.select("raceId", "driverId").join(_races(races, "year"), "raceId")
    return distinct_count_sketch(rows.withColumnRenamed("year", "race_year"), ["race_year"],
                                 "driverId", "drivers_approx")


def circuits_by_country(races: DataFrame, circuits: DataFrame) -> DataFrame:
    rac = _races(races, "year", "circuitId")
    cir = current_circuits(circuits.select("circuitId", "country", "file_date")).drop("file_date")
    rows = rac.join(cir, "circuitId")
    return rows.groupBy("country", F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))


def season_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    rac = _races(races, "year", "round", "circuitId", "name", "date", "time")
    cir = current_circuits(circuits.select("circuitId", "name", "file_date")).select(
        "circuitId", F.col("name").alias("circuit_name"))
    rows = rac.join(cir, "circuitId", "left")
    return rows.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
                       F.col("name").alias("race_name"), "circuit_name",
                       fn_to_timestamp("date", "time").alias("race_timestamp")
                       ).orderBy("race_year", "round", "race_id")


# DuckDB statements over the delivered tables.

_W = f"WITH {CURRENT_FEEDS_SQL}"
_RY = "cur_results r JOIN cur_races ra ON r.raceId = ra.raceId"

CONSTRUCTOR_RELIABILITY_SQL = f"""{_W}
SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS starts,
       count(*) FILTER (WHERE r.position IS NULL) AS unclassified,
       (count(*) FILTER (WHERE r.position IS NULL)) / count(*) AS dnf_rate
FROM {_RY} GROUP BY ALL
"""

RACE_WINNING_MARGIN_SQL = f"""{_W}
SELECT race_id, winner_id, runner_up_id, ms2 - ms1 AS margin_ms FROM (
  SELECT raceId AS race_id, count(*) FILTER (WHERE position = 1) AS n1,
         count(*) FILTER (WHERE position = 2) AS n2,
         max(driverId) FILTER (WHERE position = 1) AS winner_id,
         max(driverId) FILTER (WHERE position = 2) AS runner_up_id,
         CAST(max(milliseconds) FILTER (WHERE position = 1) AS BIGINT) AS ms1,
         CAST(max(milliseconds) FILTER (WHERE position = 2) AS BIGINT) AS ms2
  FROM cur_results GROUP BY raceId)
WHERE n1 = 1 AND n2 = 1 AND ms1 IS NOT NULL AND ms2 IS NOT NULL
"""

NATIONALITY_WINS_BY_DECADE_SQL = f"""{_W}
SELECT CAST(ra.year - ra.year % 10 AS INT) AS decade, d.nationality, count(*) AS wins,
       count(DISTINCT r.driverId) AS winners
FROM {_RY} JOIN cur_drivers d ON r.driverId = d.driverId
WHERE r.position = 1 GROUP BY ALL
"""

GRID_VS_FINISH_SQL = f"""{_W}
SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS classified,
       avg(r.grid - r.position) AS avg_gain, max(r.grid - r.position) AS best_gain
FROM {_RY} WHERE r.position IS NOT NULL AND r.grid > 0 GROUP BY ALL
"""

FINISH_STATUS_BREAKDOWN_SQL = f"""{_W}
SELECT ra.year AS race_year,
       CASE WHEN regexp_full_match(r.positionText, '\\d+') THEN 'classified'
            WHEN r.positionText = 'R' THEN 'retired' WHEN r.positionText = 'D' THEN 'disqualified'
            WHEN r.positionText = 'W' THEN 'withdrawn' WHEN r.positionText = 'N' THEN 'not_classified'
            WHEN r.positionText = 'E' THEN 'excluded' WHEN r.positionText = 'F' THEN 'failed_to_qualify'
            ELSE 'other' END AS outcome, count(*) AS cars
FROM {_RY} GROUP BY ALL
"""

DRIVER_AGE_AT_FIRST_WIN_SQL = f"""{_W},
w AS (SELECT r.driverId, ra.raceId, ra.date FROM {_RY} WHERE r.position = 1
      QUALIFY row_number() OVER (PARTITION BY r.driverId ORDER BY ra.date ASC NULLS LAST,
                                 ra.raceId) = 1),
x AS (SELECT w.driverId AS driver_id, w.raceId AS race_id, w.date AS race_date,
             CASE WHEN regexp_full_match(d.dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(d.dob AS DATE) END AS dob
      FROM w JOIN cur_drivers d ON w.driverId = d.driverId)
SELECT driver_id, race_id, race_date, dob, CAST(race_date - dob AS INT) AS age_days,
       CAST(year(race_date) - year(dob) - CASE WHEN month(race_date) < month(dob) OR
            (month(race_date) = month(dob) AND day(race_date) < day(dob)) THEN 1 ELSE 0 END AS INT)
       AS age_years
FROM x
"""

DRIVER_CAREER_SUMMARY_SQL = f"""{_W},
c AS (SELECT r.driverId AS driver_id, min(ra.year) AS first_year, max(ra.year) AS last_year,
             count(*) AS starts, count(*) FILTER (WHERE r.position = 1) AS wins,
             count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
             sum(CAST(r.points AS DOUBLE)) AS points
      FROM {_RY} GROUP BY ALL)
SELECT c.driver_id, d.name.forename || ' ' || d.name.surname AS full_name, first_year, last_year,
       starts, wins, podiums, points
FROM c LEFT JOIN cur_drivers d ON c.driver_id = d.driverId
"""

CONSTRUCTOR_DRIVER_LINEUPS_SQL = f"""{_W}
SELECT ra.year AS race_year, r.constructorId AS constructor_id,
       list_sort(list(DISTINCT r.driverId)) AS drivers, count(*) AS starts
FROM {_RY} GROUP BY ALL
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""{_W},
e AS (SELECT ra.year AS race_year, r.raceId, r.constructorId, r.driverId,
             min(r.positionOrder) AS o FROM {_RY} GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a,
       b.driverId AS driver_b, count(DISTINCT a.raceId) AS races,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                 AND a.driverId < b.driverId
GROUP BY ALL
"""

QUALIFYING_VS_GRID_SQL = f"""{_W}
SELECT r.raceId AS race_id, r.driverId AS driver_id, q.position AS qualifying_position, r.grid,
       r.grid - q.position AS grid_delta
FROM cur_results r JOIN qualifying q ON r.raceId = q.raceId AND r.driverId = q.driverId
"""

APPROX_DISTINCT_DRIVERS_PER_YEAR_SQL = f"""{_W}
SELECT ra.year AS race_year, count(DISTINCT r.driverId) AS drivers_approx
FROM results r JOIN cur_races ra ON r.raceId = ra.raceId GROUP BY ALL
"""

CIRCUITS_BY_COUNTRY_SQL = f"""{_W}
SELECT c.country, c.circuitId AS circuit_id, count(*) AS races, min(ra.year) AS first_year,
       max(ra.year) AS last_year
FROM cur_races ra JOIN cur_circuits c ON ra.circuitId = c.circuitId GROUP BY ALL
"""

SEASON_CALENDAR_SQL = f"""{_W}
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.round, ra.name AS race_name,
       c.name AS circuit_name,
       CASE WHEN regexp_full_match(ra.time, '\\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time,
                              '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM cur_races ra LEFT JOIN cur_circuits c ON ra.circuitId = c.circuitId
ORDER BY race_year, round, race_id
"""



def driver_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's share of the team's season points (NULL when the team scored none)."""
    rows = _with_year(results, races, "constructorId", "driverId", "points")
    per_driver = rows.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                              F.col("driverId").alias("driver_id")).agg(
        F.sum(F.col("points").cast("double")).alias("points"))
    team = per_driver.groupBy("race_year", "constructor_id").agg(
        F.sum("points").alias("team_points"))
    return per_driver.join(team, ["race_year", "constructor_id"]).withColumn(
        "share", F.when(F.col("team_points") > 0, F.col("points") / F.col("team_points")))


DRIVER_POINTS_SHARE_SQL = f"""{_W},
d AS (SELECT ra.year AS race_year, r.constructorId AS constructor_id, r.driverId AS driver_id,
             sum(CAST(r.points AS DOUBLE)) AS points FROM {_RY} GROUP BY ALL)
SELECT race_year, constructor_id, driver_id, points,
       sum(points) OVER (PARTITION BY race_year, constructor_id) AS team_points,
       CASE WHEN sum(points) OVER (PARTITION BY race_year, constructor_id) > 0
            THEN points / sum(points) OVER (PARTITION BY race_year, constructor_id) END AS share
FROM d
"""
