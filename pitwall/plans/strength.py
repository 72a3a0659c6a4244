"""Separates what drivers and their cars contribute to results: a large sparse least-squares problem.

Every result is explained by an effect of its driver and one of its team's season, and large effects cost a little.
Team seasons are eliminated, which leaves one equation for each driver; conjugate gradients solve them. A step is two
aggregates over (driver, team season) pairs, and the vectors are tables too, so nothing has to fit into one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import current_races, current_results

TEAM = ("constructorId", "year")


def beaten_shares(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driverId, constructorId, year, y``: the share of the other classified cars of its race that each result beat,
    less one half. Equal positions count half; races with one classified car are left out."""
    years = current_races(races.select("raceId", "year", "file_date")).select("raceId", "year").distinct()
    rows = current_results(results.select("resultId", "raceId", "driverId", "constructorId", "position", "file_date")).where("position is not null")
    race = Window.partitionBy("raceId")
    worse = F.count("*").over(race.orderBy("position").rangeBetween(1, Window.unboundedFollowing))
    level = F.count("*").over(Window.partitionBy("raceId", "position")) - 1
    cars = F.count("*").over(race)
    return (rows.withColumn("y", F.when(cars > 1, (worse + level / 2) / (cars - 1) - 0.5)).where("y is not null")
            .join(years, "raceId").select("driverId", *TEAM, "y"))


def driver_and_car_strength(results: DataFrame, races: DataFrame, tolerance: float = 1e-9, max_steps: int = 500) -> DataFrame:
    """``kind, id, race_year, results, strength`` for every driver and every team season.

    The penalty makes all eigenvalues of the equations at least 1, so the error of the effects is at most the length
    of the residual, which ``tolerance`` bounds. Raises ``RuntimeError`` if ``max_steps`` do not get there.
    """
    pairs = (beaten_shares(results, races).groupBy("driverId", *TEAM).agg(F.count("*").alias("n"), F.sum("y").alias("y")).checkpoint())
    teams = pairs.groupBy(*TEAM).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    # With the teams' equations solved for their effects, each pair passes a share of its team's rest on to its driver.
    links = pairs.join(teams.select(*TEAM, (F.col("n") + 1).alias("size"), F.col("y").alias("team_y")), list(TEAM)).select(
        "driverId", *TEAM, "n", "y", (F.col("n") / F.col("size")).alias("share"), "team_y").repartition("driverId").persist()

    def team_sums(vector: DataFrame, column: str) -> DataFrame:
        return links.join(vector.select("driverId", column), "driverId").groupBy(*TEAM).agg(F.sum(F.col("n") * F.col(column)).alias("sum"))

    def applied(state: DataFrame) -> DataFrame:
        """Adds ``q``, the equations applied to ``p``."""
        back = links.join(team_sums(state, "p"), list(TEAM)).groupBy("driverId").agg(F.sum(F.col("share") * F.col("sum")).alias("back"))
        return state.join(back, "driverId").withColumn("q", F.col("size") * F.col("p") - F.col("back")).drop("back")

    state = links.groupBy("driverId").agg((F.sum("n") + 1).alias("size"), F.sum(F.col("y") - F.col("share") * F.col("team_y")).alias("r"))
    state = state.withColumns({"x": F.lit(0.0), "p": F.col("r") / F.col("size")})
    for _ in range(max_steps):
        state = applied(state).checkpoint()
        total = state.agg(
            F.sum(F.col("r") * F.col("r")).alias("rest"), F.sum(F.col("p") * F.col("q")).alias("pq"), F.sum(F.col("r") * F.col("r") / F.col("size")).alias("rr"),
            F.sum(F.col("r") * F.col("q") / F.col("size")).alias("rq"), F.sum(F.col("q") * F.col("q") / F.col("size")).alias("qq")).first()
        if total.rest is None or total.rest <= tolerance**2:
            break
        step = total.rr / total.pq
        turn = max(total.rr - 2 * step * total.rq + step * step * total.qq, 0.0) / total.rr
        state = state.select("driverId", "size", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p")
        state = state.withColumn("p", F.col("r") / F.col("size") + turn * F.col("p"))
    else:
        raise RuntimeError(f"The effects did not settle within {max_steps} steps")
    drivers = state.select(F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.lit(None).cast("int").alias("race_year"),
                           (F.col("size") - 1).alias("results"), (0.5 + F.col("x")).alias("strength"))
    cars = teams.join(team_sums(state, "x"), list(TEAM)).select(
        F.lit("team").alias("kind"), F.col("constructorId").alias("id"), F.col("year").alias("race_year"), F.col("n").alias("results"),
        (0.5 + (F.col("y") - F.col("sum")) / (F.col("n") + 1)).alias("strength"))
    found = drivers.unionByName(cars).checkpoint()
    links.unpersist()
    return found
