"""Specifications of the eight delivered racing feeds.

Each feed is described once: its delivered file format, its columns with the
declared types, its key, and the parent tables its ids refer to. Readers,
external tables, ingestion jobs and the quality report all work from these
specs, so a feed's schema is stated in exactly one place.

Delivered layout under a raw root: ``<raw>/<feed>/file_date=<yyyy-MM-dd>/``
holds one delivery. CSV feeds with a header (circuits, races), JSON Lines
(constructors, drivers, results), headerless CSV files (lap_times) and
multi-line JSON documents (pit_stops, qualifying).
"""

from __future__ import annotations

from dataclasses import dataclass, field

DATE_COLUMN = "file_date"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    fmt: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    header: bool = False
    multiline: bool = False
    parents: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self, with_date: bool = True) -> str:
        cols = [f"`{c}` {t}" for c, t in self.columns]
        if with_date:
            cols.append(f"`{DATE_COLUMN}` STRING")
        return ", ".join(cols)

    def text_ddl(self) -> str:
        """The same columns read as text (nested records keep their shape)."""
        cols = []
        for c, t in self.columns:
            cols.append(f"`{c}` {t if t.upper().startswith('STRUCT') else 'STRING'}")
        cols.append(f"`{DATE_COLUMN}` STRING")
        return ", ".join(cols)


NAME_STRUCT = "STRUCT<forename: STRING, surname: STRING>"

CIRCUITS = FeedSpec(
    name="circuits", fmt="csv", header=True,
    columns=(("circuitId", "BIGINT"), ("circuitRef", "STRING"), ("name", "STRING"),
             ("location", "STRING"), ("country", "STRING"), ("lat", "DOUBLE"),
             ("lng", "DOUBLE"), ("alt", "INT"), ("url", "STRING")),
    key=("circuitId",))

RACES = FeedSpec(
    name="races", fmt="csv", header=True,
    columns=(("raceId", "BIGINT"), ("year", "INT"), ("round", "INT"), ("circuitId", "BIGINT"),
             ("name", "STRING"), ("date", "DATE"), ("time", "STRING"), ("url", "STRING")),
    key=("raceId",), parents=(("circuitId", "circuits"),))

CONSTRUCTORS = FeedSpec(
    name="constructors", fmt="json",
    columns=(("constructorId", "BIGINT"), ("constructorRef", "STRING"), ("name", "STRING"),
             ("nationality", "STRING"), ("url", "STRING")),
    key=("constructorId",))

DRIVERS = FeedSpec(
    name="drivers", fmt="json",
    columns=(("code", "STRING"), ("dob", "STRING"), ("driverId", "BIGINT"),
             ("driverRef", "STRING"), ("name", NAME_STRUCT), ("nationality", "STRING"),
             ("number", "INT"), ("url", "STRING")),
    key=("driverId",))

RESULTS = FeedSpec(
    name="results", fmt="json",
    columns=(("resultId", "BIGINT"), ("raceId", "BIGINT"), ("driverId", "BIGINT"),
             ("constructorId", "BIGINT"), ("number", "INT"), ("grid", "INT"),
             ("position", "INT"), ("positionText", "STRING"), ("positionOrder", "INT"),
             ("points", "FLOAT"), ("laps", "INT"), ("time", "STRING"),
             ("milliseconds", "INT"), ("fastestLap", "INT"), ("rank", "INT"),
             ("fastestLapTime", "STRING"), ("fastestLapSpeed", "FLOAT"), ("statusId", "INT")),
    key=("resultId",),
    parents=(("raceId", "races"), ("driverId", "drivers"), ("constructorId", "constructors")))

LAP_TIMES = FeedSpec(
    name="lap_times", fmt="csv",
    columns=(("raceId", "BIGINT"), ("driverId", "BIGINT"), ("lap", "INT"), ("position", "INT"),
             ("time", "STRING"), ("milliseconds", "INT")),
    key=("raceId", "driverId", "lap"),
    parents=(("raceId", "races"), ("driverId", "drivers")))

PIT_STOPS = FeedSpec(
    name="pit_stops", fmt="json", multiline=True,
    columns=(("raceId", "BIGINT"), ("driverId", "BIGINT"), ("stop", "INT"), ("lap", "INT"),
             ("time", "STRING"), ("duration", "STRING"), ("milliseconds", "INT")),
    key=("raceId", "driverId", "stop"),
    parents=(("raceId", "races"), ("driverId", "drivers")))

QUALIFYING = FeedSpec(
    name="qualifying", fmt="json", multiline=True,
    columns=(("qualifyId", "BIGINT"), ("raceId", "BIGINT"), ("driverId", "BIGINT"),
             ("constructorId", "BIGINT"), ("number", "INT"), ("position", "INT"),
             ("q1", "STRING"), ("q2", "STRING"), ("q3", "STRING")),
    key=("qualifyId",),
    parents=(("raceId", "races"), ("driverId", "drivers"), ("constructorId", "constructors")))

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, LAP_TIMES, PIT_STOPS, QUALIFYING)}

FEED_ORDER = ("circuits", "races", "constructors", "drivers", "results", "lap_times",
              "pit_stops", "qualifying")
