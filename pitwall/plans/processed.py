"""From delivered rows to processed rows: snake-case names, types, lineage.

``clean_<feed>`` functions are lazy projections of a delivered feed (as read
by ``pitwall.sources.readers.read_feed`` or any frame with the delivered
column names). They keep every input row. ``current_<feed>`` functions
reduce processed rows to one row per id from its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scalar import fn_to_timestamp, full_name, iso_date, plain_seconds
from pitwall.operators.current import latest_per_key


def add_lineage(df: DataFrame, data_source: str = "", file_date: str | None = None) -> DataFrame:
    """Add run parameters as constant string columns.

    Without ``file_date`` the row keeps its own ``file_date`` if it has one.
    """
    cols = {"data_source": F.lit(data_source).cast("string")}
    if file_date is not None or "file_date" not in df.columns:
        cols["file_date"] = F.lit(file_date).cast("string")
    return df.withColumns(cols)


def add_ingestion_date(df: DataFrame, name: str = "ingestion_date", at=None) -> DataFrame:
    """Stamp each row with the load time; one value for the whole run."""
    return df.withColumn(name, load_stamp(at))


def load_stamp(at=None) -> Column:
    """The load time ``at``, by default the time at which the query starts."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def _lineage(data_source: str, at) -> list[Column]:
    return [F.lit(data_source).cast("string").alias("data_source"), F.col("file_date"),
            load_stamp(at).alias("ingestion_date")]


def clean_circuits(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country", F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
        *_lineage(data_source, at))


def clean_races(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        fn_to_timestamp("date", "time").alias("race_timestamp"),
        *_lineage(data_source, at))


def clean_constructors(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"), "name", "nationality",
        *_lineage(data_source, at))


def clean_drivers(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        "number", "code", "name", full_name("name").alias("full_name"),
        iso_date("dob").alias("dob"), "nationality", *_lineage(data_source, at))


RESULT_COLUMNS = [
    ("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
    ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"),
    ("position", "position"), ("positionText", "position_text"),
    ("positionOrder", "position_order"), ("points", "points"), ("laps", "laps"),
    ("time", "time"), ("milliseconds", "milliseconds"), ("fastestLap", "fastest_lap"),
    ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"),
    ("fastestLapSpeed", "fastest_lap_speed"),
]


def result_columns() -> list[Column]:
    out = []
    for src, dst in RESULT_COLUMNS:
        c = F.col(src)
        if dst in ("points", "fastest_lap_speed"):
            c = c.cast("double")
        out.append(c.alias(dst))
    return out


def clean_results(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    """Results with snake-case names; ``statusId`` dropped; points as DOUBLE."""
    return df.select(*result_columns(), *_lineage(data_source, at))


def clean_lap_times(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "position", "time", "milliseconds", *_lineage(data_source, at))


def clean_pit_stops(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    """Pit stops; ``duration_text`` raw, ``duration`` only for plain seconds."""
    return df.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
        "time", F.col("duration").alias("duration_text"),
        plain_seconds("duration").alias("duration"), "milliseconds",
        *_lineage(data_source, at))


def clean_qualifying(df: DataFrame, data_source: str = "", at=None) -> DataFrame:
    return df.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3", *_lineage(data_source, at))


CLEANERS = {
    "circuits": clean_circuits, "races": clean_races, "constructors": clean_constructors,
    "drivers": clean_drivers, "results": clean_results, "lap_times": clean_lap_times,
    "pit_stops": clean_pit_stops, "qualifying": clean_qualifying,
}


# Current rows of delivered feeds, by the delivered id (column names as delivered).

def current_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per delivered id from its latest ``file_date``; copies once."""
    return latest_per_key(df, keys, ("file_date",))


def current_results(results: DataFrame) -> DataFrame:
    return current_by(results, "resultId")


def current_races(races: DataFrame) -> DataFrame:
    """One row per race: delivered rows equal in ``raceId`` are copies, so a
    hash-based ``distinct`` suffices (no ordering of versions is needed)."""
    return races.distinct()


def current_drivers(drivers: DataFrame) -> DataFrame:
    return current_by(drivers, "driverId")


def current_constructors(constructors: DataFrame) -> DataFrame:
    return current_by(constructors, "constructorId")


def current_circuits(circuits: DataFrame) -> DataFrame:
    return current_by(circuits, "circuitId")


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """One lap row per (raceId, driverId, lap).

    Delivered lap rows equal in that key are copies, so ``distinct`` (a hash
    aggregate, combined map-side) is enough.
    """
    return lap_times.distinct()


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    """One stop row per (raceId, driverId, stop); rows equal in that key are copies."""
    return pit_stops.distinct()
