"""Lap-time analytics: records, pace, consistency, position changes, stints.

Lap rows are first reduced to one per (raceId, driverId, lap), keeping the
row of the latest delivery. Per-race and per-car work is grouped by race and
driver, which bounds every group by one race's laps; a driver who takes part
in nearly every race (one holds about a tenth of all laps) therefore never
lands in one task. Record lookups are aggregates joined back on the value,
not windows over whole races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.scalar import duration_seconds
from pitwall.operators.current import dealt
from pitwall.operators.ranking import competition_rank_asc
from pitwall.plans.processed import current_races, current_results, distinct_laps, distinct_stops

APPROX_ACCURACY = 10000


def _laps(lap_times: DataFrame, *cols: str) -> DataFrame:
    keep = ["raceId", "driverId", "lap", *[c for c in cols if c not in ("raceId", "driverId", "lap")],
            "file_date"]
    return distinct_laps(lap_times.select(*keep)).drop("file_date")


def _by_car(lap_times: DataFrame) -> DataFrame:
    """Laps dealt by race and driver, so that removing copies and the work per car share one shuffle."""
    return dealt(lap_times, "raceId", "driverId")


def _timed(lap_times: DataFrame, *cols: str) -> DataFrame:
    return _laps(lap_times, "milliseconds", *cols).filter(F.col("milliseconds").isNotNull())


def _race_dim(races: DataFrame, *cols: str) -> DataFrame:
    return current_races(races.select("raceId", *cols, "file_date")).drop("file_date")


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    laps = _timed(lap_times, "time")
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    rows = laps.join(best, ["raceId", "milliseconds"])
    return rows.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "lap", "milliseconds", "time")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    laps = _timed(lap_times).join(_race_dim(races, "circuitId", "year"), "raceId")
    best = laps.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    rows = laps.join(best, ["circuitId", "milliseconds"])
    return rows.select(F.col("circuitId").alias("circuit_id"), F.col("raceId").alias("race_id"),
                       F.col("year").alias("race_year"), F.col("driverId").alias("driver_id"),
                       "lap", "milliseconds")


def driver_season_pace(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    laps = _laps(lap_times, "milliseconds").join(_race_dim(races, "year"), "raceId")
    return laps.groupBy(F.col("year").alias("race_year"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("avg_lap_ms"),
        F.min("milliseconds").alias("best_lap_ms"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    led = _laps(lap_times.filter(F.col("position") == 1))
    return led.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps_led"))


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive laps of each car."""
    laps = _laps(_by_car(lap_times), "position")
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    steps = laps.select("raceId", "driverId",
                        F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position"))
                        .alias("delta"))
    return steps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.coalesce(F.sum(F.greatest("delta", F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-F.col("delta"), F.lit(0))), F.lit(0)).cast("bigint")
        .alias("places_lost"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the car's median lap in that race."""
    laps = _timed(lap_times)
    medians = laps.groupBy("raceId", "driverId").agg(
        F.median("milliseconds").alias("median_ms"))
    rows = laps.join(medians, ["raceId", "driverId"]).filter(
        F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
    return rows.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                       "milliseconds", "median_ms",
                       (F.col("milliseconds") / F.col("median_ms")).alias("ratio"))


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    laps = _timed(_by_car(lap_times)).filter(F.col("lap") != 1)
    stats = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"))
    return stats.filter(F.col("laps") >= 2).withColumn("cv", F.col("stddev_ms") / F.col("mean_ms"))


def approx_lap_time_percentiles(lap_times: DataFrame, races: DataFrame,
                                accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median and 90th-percentile lap per circuit from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and task (rank
    error at most ``1 / accuracy`` of the group's count) and merges them after
    the shuffle, so a circuit holding many laps costs no more memory.
    """
    laps = _timed(lap_times).join(_race_dim(races, "circuitId"), "raceId")
    return laps.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).alias("p90_ms"))


def stint_lengths(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Stints of each car between pit stops, from lap 1 to its last lap.

    Each car's pit laps (a handful per race) are gathered into a sorted array
    and the stint bounds come from it with array functions.
    """
    last = lap_times.groupBy("raceId", "driverId").agg(F.max("lap").alias("last_lap"))
    pits = pit_stops.select("raceId", "driverId", F.col("lap").alias("pit_lap")).distinct()
    below = (pits.join(last, ["raceId", "driverId"])
             .filter(F.col("pit_lap") < F.col("last_lap"))
             .groupBy("raceId", "driverId").agg(F.array_sort(F.collect_list("pit_lap")).alias("pits")))
    cars = last.join(below, ["raceId", "driverId"], "left").withColumn(
        "pits", F.coalesce("pits", F.array().cast("array<int>")))
    starts = F.concat(F.array(F.lit(1)), F.transform("pits", lambda p: p + 1))
    ends = F.concat("pits", F.array("last_lap"))
    stints = cars.select("raceId", "driverId", F.posexplode(F.arrays_zip(
        starts.alias("start_lap"), ends.alias("end_lap"))).alias("i", "s"))
    return stints.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         (F.col("i") + 1).cast("int").alias("stint"),
                         F.col("s.start_lap").cast("int").alias("start_lap"),
                         F.col("s.end_lap").cast("int").alias("end_lap"),
                         (F.col("s.end_lap") - F.col("s.start_lap") + 1).cast("int").alias("laps"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    stops = distinct_stops(pit_stops).withColumn("seconds", duration_seconds("duration"))
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"), F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("longest_seconds"), F.max("lap").alias("last_stop_lap"))


def team_pit_stop_ranking(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Teams ranked per season by median stop time (smallest first)."""
    stops = (distinct_stops(pit_stops).select("raceId", "driverId", duration_seconds("duration")
                                              .alias("seconds"))
             .filter(F.col("seconds").isNotNull()))
    teams = (current_results(results.select("resultId", "raceId", "driverId", "constructorId",
                                            "file_date"))
             .select("raceId", "driverId", "constructorId").distinct())
    rows = stops.join(teams, ["raceId", "driverId"]).join(_race_dim(races, "year"), "raceId")
    agg = rows.groupBy(F.col("year").alias("race_year"),
                       F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("stops"), F.median("seconds").alias("median_seconds"))
    return competition_rank_asc(agg, ["race_year"], ["median_seconds"])


# DuckDB statements over the delivered tables.

_LAPS = """laps AS (SELECT * FROM (SELECT DISTINCT * FROM lap_times)
        QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
cur_races AS (SELECT * FROM (SELECT DISTINCT * FROM races)
              QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)"""

_STOPS = """stops AS (SELECT * FROM (SELECT DISTINCT * FROM pit_stops)
         QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)"""

SECONDS_SQL = ("CASE WHEN regexp_full_match(duration, '(\\d+):(\\d{2}(\\.\\d+)?)') THEN "
               "CAST(regexp_extract(duration, '^(\\d+):', 1) AS DOUBLE) * 60 + "
               "CAST(regexp_extract(duration, ':(.*)$', 1) AS DOUBLE) "
               "WHEN regexp_full_match(duration, '\\d+(\\.\\d+)?') THEN TRY_CAST(duration AS DOUBLE) END")

FASTEST_LAP_PER_RACE_SQL = f"""WITH {_LAPS}
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM laps
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
"""

CIRCUIT_LAP_RECORDS_SQL = f"""WITH {_LAPS}
SELECT ra.circuitId AS circuit_id, l.raceId AS race_id, ra.year AS race_year,
       l.driverId AS driver_id, l.lap, l.milliseconds
FROM laps l JOIN cur_races ra ON l.raceId = ra.raceId WHERE l.milliseconds IS NOT NULL
QUALIFY l.milliseconds = min(l.milliseconds) OVER (PARTITION BY ra.circuitId)
"""

DRIVER_SEASON_PACE_SQL = f"""WITH {_LAPS}
SELECT ra.year AS race_year, l.driverId AS driver_id, count(*) AS laps,
       avg(l.milliseconds) AS avg_lap_ms, min(l.milliseconds) AS best_lap_ms
FROM laps l JOIN cur_races ra ON l.raceId = ra.raceId GROUP BY ALL
"""

LAPS_LED_SQL = f"""WITH {_LAPS}
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led FROM laps
WHERE position = 1 GROUP BY ALL
"""

POSITION_CHANGES_SQL = f"""WITH {_LAPS},
s AS (SELECT l.raceId, l.driverId, p.position - l.position AS d
      FROM laps l LEFT JOIN laps p ON p.raceId = l.raceId AND p.driverId = l.driverId
                                   AND p.lap = l.lap - 1)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps,
       CAST(coalesce(sum(greatest(d, 0)), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(-d, 0)), 0) AS BIGINT) AS places_lost
FROM s GROUP BY ALL
"""

LAP_TIME_OUTLIERS_SQL = f"""WITH {_LAPS},
t AS (SELECT raceId, driverId, lap, milliseconds,
             median(milliseconds) OVER (PARTITION BY raceId, driverId) AS median_ms
      FROM laps WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, CAST(median_ms AS DOUBLE) AS median_ms,
       milliseconds / median_ms AS ratio
FROM t WHERE milliseconds > 1.5 * median_ms
"""

LAP_TIME_CONSISTENCY_SQL = f"""WITH {_LAPS}
SELECT race_id, driver_id, laps, mean_ms, stddev_ms, stddev_ms / mean_ms AS cv FROM (
  SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps,
         avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
  FROM laps WHERE milliseconds IS NOT NULL AND lap <> 1 GROUP BY ALL)
WHERE laps >= 2
"""

STINT_LENGTHS_SQL = """
WITH last AS (SELECT raceId, driverId, max(lap) AS last_lap FROM lap_times GROUP BY ALL),
pits AS (SELECT DISTINCT p.raceId, p.driverId, p.lap FROM pit_stops p
         JOIN last l ON p.raceId = l.raceId AND p.driverId = l.driverId WHERE p.lap < l.last_lap),
b AS (SELECT l.raceId, l.driverId, l.last_lap, p.lap AS pit_lap FROM last l
      LEFT JOIN pits p ON p.raceId = l.raceId AND p.driverId = l.driverId),
ends AS (SELECT raceId, driverId, pit_lap AS end_lap FROM b WHERE pit_lap IS NOT NULL
         UNION ALL SELECT raceId, driverId, last_lap FROM last),
st AS (SELECT raceId, driverId, end_lap,
              coalesce(lag(end_lap) OVER (PARTITION BY raceId, driverId ORDER BY end_lap) + 1, 1)
              AS start_lap,
              row_number() OVER (PARTITION BY raceId, driverId ORDER BY end_lap) AS stint
       FROM ends)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint,
       CAST(start_lap AS INT) AS start_lap, CAST(end_lap AS INT) AS end_lap,
       CAST(end_lap - start_lap + 1 AS INT) AS laps
FROM st
"""

PIT_STOP_SUMMARY_SQL = f"""WITH {_STOPS}
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       sum({SECONDS_SQL}) AS total_seconds, max({SECONDS_SQL}) AS longest_seconds,
       max(lap) AS last_stop_lap
FROM stops GROUP BY ALL
"""

TEAM_PIT_STOP_RANKING_SQL = f"""WITH {_STOPS},
cur_results AS (SELECT * FROM (SELECT DISTINCT * FROM results)
                QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
cur_races AS (SELECT * FROM (SELECT DISTINCT * FROM races)
              QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
teams AS (SELECT DISTINCT raceId, driverId, constructorId FROM cur_results),
s AS (SELECT s.raceId, s.driverId, {SECONDS_SQL.replace('duration', 's.duration')} AS seconds
      FROM stops s),
agg AS (SELECT ra.year AS race_year, t.constructorId AS constructor_id, count(*) AS stops,
               median(s.seconds) AS median_seconds
        FROM s JOIN teams t ON s.raceId = t.raceId AND s.driverId = t.driverId
        JOIN cur_races ra ON s.raceId = ra.raceId
        WHERE s.seconds IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY median_seconds) AS INT) AS rank FROM agg
"""


def pit_stop_position_delta(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Running position on the lap before and the lap after each stop.

    ``places_gained`` is before minus after (negative when places were lost);
    NULL when either lap is missing.
    """
    stops = distinct_stops(pit_stops).select("raceId", "driverId", "stop", "lap")
    laps = _laps(lap_times, "position").select("raceId", "driverId", "lap", "position")
    before = laps.select("raceId", "driverId", (F.col("lap") + 1).alias("lap"),
                         F.col("position").alias("position_before"))
    after = laps.select("raceId", "driverId", (F.col("lap") - 1).alias("lap"),
                        F.col("position").alias("position_after"))
    rows = (stops.join(before, ["raceId", "driverId", "lap"], "left")
            .join(after, ["raceId", "driverId", "lap"], "left"))
    return rows.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "stop", "lap", "position_before", "position_after",
                       (F.col("position_before") - F.col("position_after")).alias("places_gained"))


PIT_STOP_POSITION_DELTA_SQL = f"""WITH {_LAPS}, {_STOPS}
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap,
       b.position AS position_before, a.position AS position_after,
       b.position - a.position AS places_gained
FROM stops s
LEFT JOIN laps b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
LEFT JOIN laps a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1
"""
