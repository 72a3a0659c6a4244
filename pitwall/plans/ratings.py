"""Driver ratings from finishing order: PageRank over who finished ahead of whom.

In every race, each classified driver gives an edge to every driver placed
better, and weights add over races. The walk is never materialised as pairs:
the score a driver receives in one race is the sum of ``score / out_weight``
over the drivers placed worse in that race, a running sum over the race's
rows ordered by position (a range frame starting one position below). The
per-iteration work is therefore one window per race and one aggregate per
driver; no group ever holds more than one race.

The classified rows and each iteration's scores (one row per driver) are
checkpointed to the session's checkpoint folder: that cuts the plan, which
would otherwise grow with every iteration, and a lost executor recomputes
at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import current_results


def classified_rows(results: DataFrame) -> DataFrame:
    rows = current_results(results.select("resultId", "raceId", "driverId", "position",
                                           "file_date"))
    return rows.filter(F.col("position").isNotNull()).select("raceId", "driverId", "position")


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` computing it once: persisted first, so the checkpoint
    write reads the cached rows instead of recomputing them."""
    cached = df.persist()
    stored = cached.checkpoint()
    cached.unpersist()
    return stored


def beat_graph_pagerank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                        max_iterations: int = 1000) -> DataFrame:
    rows = _materialise(classified_rows(results))
    better = F.rank().over(Window.partitionBy("raceId").orderBy("position")) - 1
    out_weight = _materialise(rows.withColumn("better", better).groupBy("driverId")
                              .agg(F.sum("better").cast("double").alias("w")))
    stats = out_weight.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col("w") == 0).alias("dangling")).first()
    nodes = stats["n"]
    if nodes == 0:
        return out_weight.select(F.col("driverId").alias("driver_id"),
                                 F.lit(0.0).alias("score"))
    base = (1.0 - damping) / nodes
    state = out_weight.select("driverId", "w", F.lit(1.0 / nodes).alias("score"))
    dangling = stats["dangling"] / nodes
    rows = rows.repartition("raceId").persist()  # every iteration reads the races where they lie
    worse = Window.partitionBy("raceId").orderBy("position").rangeBetween(
        1, Window.unboundedFollowing)
    for _ in range(max_iterations):
        share = state.select("driverId", F.when(F.col("w") > 0, F.col("score") / F.col("w"))
                             .otherwise(0.0).alias("c"))
        received = (rows.join(share, "driverId")
                    .withColumn("r", F.coalesce(F.sum("c").over(worse), F.lit(0.0)))
                    .groupBy("driverId").agg(F.sum("r").alias("r")))
        new = state.join(received, "driverId", "left").select(
            "driverId", "w", (F.lit(base) + F.lit(damping) * (
                F.coalesce("r", F.lit(0.0)) + F.lit(dangling / nodes))).alias("score"),
            F.col("score").alias("previous")).checkpoint()
        check = new.agg(F.max(F.abs(F.col("score") - F.col("previous"))).alias("change"),
                        F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("score"))), F.lit(0.0))
                        .alias("dangling")).first()
        state, dangling = new.drop("previous"), check["dangling"]
        if check["change"] is None or check["change"] <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iterations} iterations")
    rows.unpersist()
    return state.select(F.col("driverId").alias("driver_id"), "score")
