"""What decides seasons and careers: title deciders, streaks, and what later deliveries changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import current_drivers, current_races, current_results
from pitwall.plans.standings import championship_progression
from pitwall.plans.strength import beaten_shares

GROUP = ("race_year", "driver_name", "driver_nationality", "team_name")
_LAST = "9999-12-01"


def title_decided_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """The first round of each season after which one driver leads by more than can still be won.

    In each later race a rival can win at most what its best driver won. Seasons that end level give no row.
    """
    table = championship_progression(results, races)
    lead = table.groupBy("race_year", "round").agg(
        F.count_if(F.col("rank") == 1).alias("leaders"), F.max(F.when(F.col("rank") == 1, F.col("driver_id"))).alias("driver_id"),
        F.max("cumulative_points").alias("most"),
        F.greatest(F.max(F.when(F.col("rank") > 1, F.col("cumulative_points"))), F.lit(0.0)).alias("rival"))
    current = current_results(results.select("resultId", "raceId", "driverId", "points", "file_date"))
    rounds = current_races(races.select("raceId", "year", "round", "file_date")).select("raceId", F.col("year").alias("race_year"), "round").distinct()
    won = (current.groupBy("raceId", "driverId").agg(F.sum(F.col("points").cast("double")).alias("points"))
           .groupBy("raceId").agg(F.max("points").alias("points")).join(rounds, "raceId")
           .groupBy("race_year", "round").agg(F.sum("points").alias("won")))
    later = Window.partitionBy("race_year").orderBy("round").rowsBetween(1, Window.unboundedFollowing)
    decided = (lead.join(won, ["race_year", "round"])
               .select("*", F.coalesce(F.sum("won").over(later), F.lit(0.0)).alias("left"), F.count("round").over(later).alias("rounds_left"))
               .where("leaders = 1 and most > rival + left"))
    first = F.min_by(F.struct("round", "driver_id", (F.col("most") - F.col("rival")).alias("lead"), "rounds_left"), "round")
    return decided.groupBy("race_year").agg(first.alias("x")).select(
        "race_year", F.col("x.round").alias("decided_round"), "x.driver_id", "x.lead", "x.rounds_left")


def driver_longest_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's longest runs of consecutive wins, podiums and points finishes, over the whole career.

    A run is what lies between two misses, so it is known by the number of misses before it. Those are counted within
    a month and added up over months: a career is never sorted in one piece.
    """
    kinds = {"win": F.col("position") == 1, "podium": F.col("position").between(1, 3), "points": F.col("points") > 0}
    dates = current_races(races.select("raceId", "date", "file_date")).select("raceId", "date").distinct()
    flags = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.coalesce(hit, F.lit(False)).alias("hit")) for k, hit in kinds.items())))
    rows = (current_results(results.select("resultId", "raceId", "driverId", "position", "points", "file_date")).join(dates, "raceId")
            .select("driverId", F.coalesce(F.trunc("date", "month"), F.lit(_LAST).cast("date")).alias("month"),
                    F.struct(F.col("date").isNull().alias("undated"), "date", "raceId", "resultId").alias("at"), flags.alias("x"))
            .select("driverId", "month", "at", "x.kind", (~F.col("x.hit")).cast("long").alias("miss")))
    month = ["driverId", "kind", "month"]
    earlier = Window.partitionBy("driverId", "kind").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*month).agg(F.sum("miss").alias("misses")).select(*month, F.coalesce(F.sum("misses").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*month).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (rows.withColumn("own", F.sum("miss").over(within)).where("miss = 0").join(totals, month)
            .groupBy("driverId", "kind", (F.col("own") + F.col("before")).alias("run"))
            .agg(F.count("*").alias("length"), F.min("at").alias("first"), F.max("at").alias("last")))
    best = F.min_by(F.struct("length", "first", "last"), F.struct(-F.col("length"), F.col("run")))
    return runs.groupBy("driverId", "kind").agg(best.alias("x")).select(
        F.col("driverId").alias("driver_id"), "kind", "x.length", F.col("x.first.raceId").alias("first_race_id"),
        F.col("x.last.raceId").alias("last_race_id"))


def driver_aging_curve(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """How drivers' scores change at each age, compared with their own season before, and the level this adds up to.

    A season's score is the mean share of other classified cars that a driver beat. Drivers without a valid birth date
    are left out. Comparing drivers only with themselves keeps out that weak drivers leave early.
    """
    seasons = beaten_shares(results, races).groupBy("driverId", "year").agg(F.avg("y").alias("score"))
    before = seasons.select("driverId", (F.col("year") + 1).alias("year"), F.col("score").alias("score_before"))
    dob = F.when(F.col("dob").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("dob").try_cast("date"))
    born = current_drivers(drivers.select("driverId", "dob", "file_date")).select("driverId", F.year(dob).alias("born")).where("born is not null")
    ages = (seasons.join(before, ["driverId", "year"]).join(born, "driverId")
            .groupBy((F.col("year") - F.col("born")).alias("age"))
            .agg(F.count("*").alias("drivers"), F.avg(F.col("score") - F.col("score_before")).alias("mean_change")))
    # One row per age: a few dozen in all.
    return ages.withColumn("level", F.sum("mean_change").over(Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of the driver standings that only one of two sets has, or that differ in points, wins or rank.

    Missing names are equal to missing names.
    """
    values = {"total_points": "points", "wins": "wins", "rank": "rank"}
    sides = [df.select(F.struct(*GROUP).alias(f"group_{side}"), *(F.col(c).alias(f"{n}_{side}") for c, n in values.items()))
             for df, side in ((before, "before"), (after, "after"))]
    keys = reduce(Column.__and__, (_same(F.col(f"group_before.{c}"), F.col(f"group_after.{c}")) for c in GROUP))
    differs = reduce(Column.__or__, (~_same(F.col(f"{n}_before"), F.col(f"{n}_after")) for n in values.values()))
    change = F.when(F.col("group_before").isNull(), "added").when(F.col("group_after").isNull(), "removed").otherwise("changed")
    group = F.coalesce("group_after", "group_before")
    return sides[0].join(sides[1], keys, "full").where(differs).select(
        *(group[c].alias(c) for c in GROUP), change.alias("change"), *(f"{n}_{side}" for n in values.values() for side in ("before", "after")))
