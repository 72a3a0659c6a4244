"""What happens inside a race: gaps lap by lap, overtakes on track, and pace within stints.

All windows and joins stay inside one car's race or one lap of one race, so no group grows with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.current import dealt
from pitwall.plans.laps import stint_lengths
from pitwall.plans.processed import distinct_laps

CAR = ("raceId", "driverId")


def _lap_rows(lap_times: DataFrame, value: str) -> DataFrame:
    return distinct_laps(lap_times.select(*CAR, "lap", value)).dropDuplicates([*CAR, "lap"])


def race_gap_trace(lap_times: DataFrame) -> DataFrame:
    """Elapsed time of each car after each lap, and its gaps to the leader and to the next car ahead.

    From a lap that is missing or has no time on, a car has no elapsed time and takes no part in the gaps.
    """
    so_far = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("long"))
    elapsed = F.when(F.count(own).over(so_far) == F.col("lap"), F.sum(own).over(so_far))
    same_lap = Window.partitionBy("raceId", "lap")
    ahead = same_lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    return (_lap_rows(dealt(lap_times, *CAR), "milliseconds").withColumn("elapsed_ms", elapsed)
            .withColumn("gap_to_leader_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(same_lap))
            .withColumn("gap_ahead_ms", F.col("elapsed_ms") - F.when(F.col("elapsed_ms").isNotNull(), F.max("elapsed_ms").over(ahead)))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "elapsed_ms",
                    "gap_to_leader_ms", "gap_ahead_ms"))


def on_track_overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How often one car passed another between two laps on which neither of them stopped.

    Only laps before and after which a car ran without a stop are compared, within one lap of one race, and only
    pairs that swapped their order leave the join. Races without any known stop are left out.
    """
    stops = pit_stops.select(*CAR, "lap").distinct().withColumn("stopped", F.lit(True))
    before = Window.partitionBy(*CAR).orderBy("lap")
    steps = (_lap_rows(dealt(lap_times, *CAR), "position").join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
             .join(stops, [*CAR, "lap"], "left")
             .select(*CAR, "lap", F.col("position").alias("now"), F.lag("position").over(before).alias("was"),
                     F.lag("lap").over(before).alias("lap_before"), F.coalesce("stopped", F.lag("stopped").over(before)).alias("stopped"))
             .where("stopped is null and lap_before = lap - 1"))
    a, b = steps.alias("a"), steps.alias("b")
    swapped = (F.col("a.raceId") == F.col("b.raceId")) & (F.col("a.lap") == F.col("b.lap")) & (
        F.col("a.was") > F.col("b.was")) & (F.col("a.now") < F.col("b.now"))
    return a.join(b, swapped).groupBy(
        F.col("a.raceId").alias("race_id"), F.col("a.driverId").alias("passer_id"),
        F.col("b.driverId").alias("passed_id")).agg(F.count("*").alias("overtakes"))


def stint_pace_trend(lap_times: DataFrame, pit_stops: DataFrame, min_laps: int = 3) -> DataFrame:
    """Milliseconds that a car loses per lap within a stint: the median slope over all pairs of its laps.

    The first and last lap of a stint, laps without a time, and races without any known stop are left out. A stint's
    laps are gathered into one array, so the pairs never become rows.
    """
    known = lap_times.join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
    stints = stint_lengths(pit_stops, known)
    timed = _lap_rows(known, "milliseconds").where("milliseconds is not null").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.struct("lap", F.col("milliseconds").cast("double").alias("ms")).alias("x"))
    laps = timed.groupBy("race_id", "driver_id").agg(F.array_sort(F.collect_list("x")).alias("timed_laps"))
    inner = F.filter("timed_laps", lambda x: (x.lap > F.col("start_lap")) & (x.lap < F.col("end_lap")))
    used = (stints.join(laps, ["race_id", "driver_id"]).select("race_id", "driver_id", "stint", inner.alias("x"))
            .where(F.size("x") >= min_laps))
    slopes = F.array_sort(F.flatten(F.transform("x", lambda a, i: F.transform(
        F.slice("x", i + 2, F.size("x")), lambda b: (b.ms - a.ms) / (b.lap - a.lap)))))
    middle = lambda shift: F.element_at("slopes", F.floor((F.size("slopes") + shift) / 2).cast("int"))
    return (used.select("race_id", "driver_id", "stint", F.size("x").cast("long").alias("laps_used"), slopes.alias("slopes"))
            .select("race_id", "driver_id", "stint", "laps_used", ((middle(1) + middle(2)) / 2).alias("ms_per_lap")))


def undercut_attempts(lap_times: DataFrame, pit_stops: DataFrame, max_laps: int = 5) -> DataFrame:
    """Stops made just behind a rival who follows within ``max_laps`` laps, and whether the car then came out in front.

    ``succeeded`` is missing if either car has no lap after the rival's stop. A car that stops again before its rival
    has made no attempt.
    """
    laps = _lap_rows(lap_times, "position").select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position")
    stops = pit_stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(F.collect_set("lap").alias("stops"))
    behind = (stops.select("race_id", "driver_id", F.col("stops").alias("own_stops"), F.explode("stops").alias("stop_lap"))
              .withColumn("lap", F.col("stop_lap") - 1).join(laps, ["race_id", "driver_id", "lap"])
              .withColumn("position", F.col("position") - 1))
    rivals = laps.withColumnRenamed("driver_id", "rival_id").join(stops.withColumnRenamed("driver_id", "rival_id"), ["race_id", "rival_id"])
    answer = F.array_min(F.filter("stops", lambda x: x > F.col("stop_lap")))
    again = F.exists("own_stops", lambda x: (x > F.col("stop_lap")) & (x <= F.col("rival_lap")))
    tried = (behind.join(rivals, ["race_id", "lap", "position"]).where(~F.array_contains("stops", F.col("stop_lap")))
             .withColumn("rival_lap", answer).where((F.col("rival_lap") <= F.col("stop_lap") + max_laps) & ~again)
             .select("race_id", "driver_id", "stop_lap", "rival_id", "rival_lap", (F.col("rival_lap") + 1).alias("lap")))
    after = laps.withColumnRenamed("position", "own_place")
    rival_after = laps.select("race_id", F.col("driver_id").alias("rival_id"), "lap", F.col("position").alias("rival_place"))
    return (tried.join(after, ["race_id", "driver_id", "lap"], "left").join(rival_after, ["race_id", "rival_id", "lap"], "left")
            .select("race_id", "driver_id", F.col("stop_lap").alias("lap"), "rival_id", "rival_lap", (F.col("own_place") < F.col("rival_place")).alias("succeeded")))
