"""One nested document per race, as a website shows it: the race, its classification, best laps and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.scalar import full_name
from pitwall.operators.current import latest_per_key

SCHEMA = ("race_id BIGINT, race_name STRING, circuit_name STRING, entries ARRAY<STRUCT<result_id: BIGINT, driver_id: BIGINT, "
          "driver_name: STRING, team_name: STRING, position_text: STRING, points: DOUBLE, best_lap_ms: INT, stop_laps: ARRAY<INT>>>, race_year INT")
COLUMNS = ("race_id", "race_year", "race_name", "circuit_name", "entries")


def _current(feed: DataFrame, key: str, *columns: str) -> DataFrame:
    return latest_per_key(feed.select(key, *columns, "file_date"), [key]).drop("file_date")


def race_documents(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """A row for every race, also without results. Lists are only gathered within one race."""
    car = ["raceId", "driverId"]
    best = lap_times.groupBy(*car).agg(F.min("milliseconds").cast("int").alias("best_lap_ms"))
    stops = (pit_stops.select(*car, "stop", "lap").distinct().groupBy(*car)
             .agg(F.array_sort(F.collect_list(F.struct("stop", "lap")))["lap"].cast("array<int>").alias("stop_laps")))
    entry = F.struct(
        F.col("resultId").alias("result_id"), F.col("driverId").alias("driver_id"), "driver_name", "team_name", F.col("positionText").alias("position_text"),
        F.col("points").cast("double").alias("points"), "best_lap_ms", F.coalesce("stop_laps", F.array().cast("array<int>")).alias("stop_laps"))
    fields = (_current(results, "resultId", "raceId", "driverId", "constructorId", "positionOrder", "positionText", "points")
              .join(_current(drivers, "driverId", "name").select("driverId", full_name("name").alias("driver_name")), "driverId", "left")
              .join(_current(constructors, "constructorId", "name").withColumnRenamed("name", "team_name"), "constructorId", "left")
              .join(best, car, "left").join(stops, car, "left")
              .groupBy("raceId").agg(F.array_sort(F.collect_list(F.struct("positionOrder", "resultId", entry.alias("entry"))))["entry"].alias("entries")))
    named = races.select("raceId", "year", "name", "circuitId").distinct().join(
        _current(circuits, "circuitId", "name").withColumnRenamed("name", "circuit_name"), "circuitId", "left")
    return named.join(fields, "raceId", "left").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"), "circuit_name",
        F.coalesce("entries", F.array().cast(fields.schema["entries"].dataType)).alias("entries"))


def publish_race_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Replace the documents under ``path``, one JSON document per line and a folder per season, and read them back.

    Small seasons are written as one file; Spark splits a season that is too large for one task.
    """
    documents.hint("rebalance", "race_year").write.mode("overwrite").partitionBy("race_year").json(path)
    return spark.read.schema(SCHEMA).json(path).select(*COLUMNS)
