"""Forecasts podiums from what is known before a race starts.

A logistic regression learns from past seasons. Its features are the starting place, the qualifying place, and how
often the driver and the team finished on the podium before, which only earlier races count for.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import current_races, current_results

#: Podium share of a driver or team without earlier races, and how many races it weighs.
USUAL_SHARE = 0.15
USUAL_RACES = 8
#: How much of an older year's record still counts a year later.
FADING = 0.5
#: Starting place of cars from the pit lane or without one.
BACK = 22
FEATURES = ("grid_log", "front_row", "second_row", "pit_lane", "qualified_log", "not_qualified", "driver_form", "team_form")


def entries(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per current result of a known race, with its qualifying place and whether it ended on the podium."""
    dated = current_races(races.select("raceId", "year", "date", "file_date")).select("raceId", "year", "date").distinct()
    places = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("qualified"))
    return (current_results(results.select("resultId", "raceId", "driverId", "constructorId", "grid", "position", "file_date"))
            .join(dated, "raceId").join(places, ["raceId", "driverId"], "left")
            .withColumn("podium", F.coalesce(F.col("position").between(1, 3), F.lit(False))))


def _record(rows: DataFrame, who: str) -> DataFrame:
    """``who, date, won, ran``: podiums and results before each of its race days, older years counting less.

    Days are summed first. Within a year they add up in order; years then add up, a few dozen rows for each driver,
    so a long career is never sorted whole.
    """
    days = (rows.where(F.col("date").isNotNull()).groupBy(who, F.year("date").alias("y"), "date")
            .agg(F.count_if("podium").cast("double").alias("won"), F.count("*").cast("double").alias("ran")))
    years = days.groupBy(who, "y").agg(F.sum("won").alias("won"), F.sum("ran").alias("ran"))
    earlier = F.collect_list(F.struct("y", "won", "ran")).over(Window.partitionBy(who).orderBy("y").rowsBetween(Window.unboundedPreceding, -1))
    faded = lambda c: F.aggregate("earlier", F.lit(0.0), lambda total, x: total + x[c] * F.pow(F.lit(FADING), F.col("y") - x["y"]))
    before = years.select(who, "y", earlier.alias("earlier")).select(who, "y", faded("won").alias("old_won"), faded("ran").alias("old_ran"))
    day = Window.partitionBy(who, "y").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(day), F.lit(0.0))
    return (days.select(who, "y", "date", so_far("won").alias("won"), so_far("ran").alias("ran")).join(before, [who, "y"])
            .select(who, "date", (F.col("won") + F.col("old_won")).alias("won"), (F.col("ran") + F.col("old_ran")).alias("ran")))


def _form(won: Column, ran: Column) -> Column:
    """Log-odds of a podium from a record, drawn towards the usual share while the record is short."""
    share = (F.coalesce(won, F.lit(0.0)) + USUAL_SHARE * USUAL_RACES) / (F.coalesce(ran, F.lit(0.0)) + USUAL_RACES)
    return F.log(share / (1.02 - share))


def with_features(rows: DataFrame) -> DataFrame:
    """Adds ``features`` to entries. Rows without a date count for no record and have none."""
    for who, name in (("driverId", "driver_form"), ("constructorId", "team_form")):
        record = _record(rows, who)
        rows = rows.join(record, [who, "date"], "left").withColumn(name, _form(F.col("won"), F.col("ran"))).drop("won", "ran")
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(BACK)
    rows = rows.withColumns({
        "grid_log": F.log(grid.cast("double")), "front_row": (grid <= 2).cast("double"), "second_row": grid.between(3, 4).cast("double"),
        "pit_lane": (grid == BACK).cast("double"), "qualified_log": F.log(F.greatest(F.coalesce("qualified", grid), F.lit(1)).cast("double")),
        "not_qualified": F.col("qualified").isNull().cast("double")})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def podium_forecast(results: DataFrame, races: DataFrame, qualifying: DataFrame, first_year: int = 2021) -> DataFrame:
    """The chance of a podium for every result from ``first_year`` on, learned from the seasons before.

    The model and its features see nothing of these seasons; the chances of a race see only races with an earlier date.
    Without past podiums every chance is the usual share.
    """
    rows = entries(results, races, qualifying)
    past = with_features(rows.where(F.col("year") < first_year)).select("features", F.col("podium").cast("double").alias("label"))
    podiums, others = past.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    coming = with_features(rows).where(F.col("year") >= first_year)
    if podiums and others:
        model = LogisticRegression(maxIter=60, regParam=1e-4).fit(past)
        chance = vector_to_array("probability")[1]
        coming = model.transform(coming)
    else:
        chance = F.lit(USUAL_SHARE)
    return coming.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                         F.col("driverId").alias("driver_id"), "podium", chance.alias("podium_chance"))
