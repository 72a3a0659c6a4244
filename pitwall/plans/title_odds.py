"""Chances of the drivers' title partway through a season, by simulating the rounds that are still open.

Every open round repeats one of the season's rounds so far, each with the same chance. What counts is only how often
each round is repeated, so a simulated season is one draw of these counts and one matrix product for all drivers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.processed import current_races, current_results

#: Simulated seasons: with 40,000 the standard error of a chance is at most 0.0025.
BLOCKS, BLOCK_SEASONS = 20, 2000
#: Totals this close are level; sums of the same points may differ in their last digits.
LEVEL = 1e-6


def _simulate(season: pd.DataFrame) -> pd.DataFrame:
    """Titles that each driver takes in one block of simulated seasons. The same block always gives the same numbers."""
    year, block, still_open = (int(season[c].iloc[0]) for c in ("year", "block", "still_open"))
    scored = season.pivot(index="driverId", columns="round", values="points").fillna(0.0).sort_index()
    rounds = scored.shape[1]
    repeats = np.random.default_rng([year, block]).multinomial(still_open, np.full(rounds, 1 / rounds), size=BLOCK_SEASONS)
    totals = (repeats + 1) @ scored.to_numpy().T
    top = totals >= totals.max(axis=1, keepdims=True) - LEVEL
    return pd.DataFrame({"year": year, "driverId": scored.index, "points": scored.sum(axis=1).to_numpy(),
                         "titles": (top / top.sum(axis=1, keepdims=True)).sum(axis=0)})


def season_title_odds(results: DataFrame, races: DataFrame, share: float = 0.5) -> DataFrame:
    """Each driver's points and title chance after ``share`` of the season's rounds, rounded down.

    Drivers level at the top share the title. Drivers without a result so far are left out, and so are seasons in which
    no round has been run. Results are summed per driver and round before any season comes together in one task.
    """
    held = (current_results(results.select("resultId", "raceId", "driverId", "points", "file_date"))
            .join(current_races(races.select("raceId", "year", "round")), "raceId")
            .groupBy("year", "round", "driverId").agg(F.sum(F.col("points").cast("double")).alias("points")))
    rounds = held.groupBy("year").agg(F.array_sort(F.collect_set("round")).alias("rounds"))
    run = F.floor(F.lit(share) * F.size("rounds")).cast("int")
    so_far = (held.join(rounds, "year").where(F.array_position("rounds", F.col("round")) <= run)
              .select("year", "round", "driverId", "points", (F.size("rounds") - run).alias("still_open")))
    blocks = so_far.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    titles = blocks.groupBy("year", "block").applyInPandas(_simulate, "year INT, driverId BIGINT, points DOUBLE, titles DOUBLE")
    return titles.groupBy(F.col("year").alias("race_year"), F.col("driverId").alias("driver_id")).agg(
        F.max("points").alias("points"), (F.sum("titles") / (BLOCKS * BLOCK_SEASONS)).alias("title_chance"))
