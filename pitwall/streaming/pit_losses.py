"""Time lost by pit stops, matched from two feeds whose deliveries may arrive weeks apart.

A stop's cost shows in three laps: the one before it, its own and the next. Every batch of arriving stops and laps is
kept, and the races it touches are matched again with all that has arrived for them, however late and in whatever
order. Each stop is written once, as soon as its last lap is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.layout import Layout
from pitwall.sources.feeds import FEEDS
from pitwall.streaming.deliveries import _own_batch, _run, read_or_empty, stream_feed

TABLE = "pit_stop_losses"
SCHEMA = "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time_lost_ms BIGINT"
_ARRIVED = "raceId BIGINT, driverId BIGINT, lap INT, is_stop BOOLEAN, stop INT, milliseconds INT, batch_id BIGINT"
_CAR = ("raceId", "driverId")


def time_lost(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """What each stop cost: its lap and the next one, less twice the lap before.

    Stops without all three lap times give no row; a car that stops twice on a lap has two rows. Copies count once.
    Every stop looks up its three laps, so the laps are dealt out only once.
    """
    nearby = F.posexplode(F.array(F.col("lap") - 1, F.col("lap"), F.col("lap") + 1)).alias("place", "near_lap")
    wanted = pit_stops.select(*_CAR, "stop", "lap").distinct().select("*", nearby)
    timed = lap_times.where("milliseconds is not null").select(*_CAR, F.col("lap").alias("near_lap"), F.col("milliseconds").cast("long").alias("ms"))
    before, own, after = (F.max(F.when(F.col("place") == place, F.col("ms"))) for place in range(3))
    return (wanted.join(timed, [*_CAR, "near_lap"]).groupBy(*_CAR, "stop", "lap").agg((own + after - 2 * before).alias("time_lost_ms"))
            .where("time_lost_ms is not null").dropDuplicates([*_CAR, "stop"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", "time_lost_ms"))


def time_lost_stream(spark: SparkSession, landing_root: str, layout: Layout, available_now: bool = True) -> StreamingQuery:
    """Writes the cost of each stop as soon as all its laps have arrived. A new start goes on where the last one stopped.

    Stops that are written already are left out, so a batch that is run again after a failure only adds what is missing.
    """
    arrived_path, out_path = layout.state_path("time_lost_arrived"), layout.presentation_path(TABLE)

    def match(batch: DataFrame, batch_id: int) -> None:
        _own_batch(batch, arrived_path, batch_id)
        arrived = read_or_empty(batch.sparkSession, arrived_path, _ARRIVED).where(F.col("batch_id") <= batch_id)
        new = arrived.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("raceId"), F.max("raceId")).first()
        rows = arrived.where(F.col("raceId").between(first, last)).join(new.select("raceId").distinct(), "raceId", "left_semi")
        found, written = time_lost(rows.where("is_stop"), rows.where("not is_stop")), read_or_empty(batch.sparkSession, out_path, SCHEMA)
        same = [found[c].eqNullSafe(written[c]) for c in ("race_id", "driver_id", "stop")]
        found.join(written, same, "left_anti").write.mode("append").parquet(out_path)

    stops = stream_feed(spark, landing_root, FEEDS["pit_stops"]).select(
        *_CAR, "lap", F.lit(True).alias("is_stop"), "stop", F.lit(None).cast("int").alias("milliseconds"))
    laps = stream_feed(spark, landing_root, FEEDS["lap_times"]).select(
        *_CAR, "lap", F.lit(False).alias("is_stop"), F.lit(None).cast("int").alias("stop"), "milliseconds")
    return _run(stops.unionByName(laps).writeStream.foreachBatch(match), layout.state_path("time_lost_batches_ckpt"), available_now)
