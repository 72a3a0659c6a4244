"""Tasks that sort rows in memory get a bounded number of them, however well the rows compress."""

import pytest
from pyspark.sql import functions as F

from pitwall.layout import Layout
from pitwall.operators import current
from pitwall.plans import laps, race_traces, rollback


@pytest.fixture
def lap_times(spark, tmp_path):
    spark.range(4000).selectExpr(
        "id div 200 raceId", "id div 20 % 10 driverId", "cast(id % 20 + 1 as int) lap", "cast(id div 20 % 10 + 1 as int) position",
        "'1:30.000' time", "90000 milliseconds", "'2021-03-21' file_date").write.parquet(str(tmp_path / "laps"))
    return spark.read.parquet(str(tmp_path / "laps"))


def test_more_rows_get_more_tasks(spark, lap_times, monkeypatch):
    monkeypatch.setattr(current, "TASK_ROWS", 100)
    tasks = current.dealt(lap_times, "raceId", "driverId").groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.sum("count"), F.max("count") < 400).first() == (4000, True)


def test_the_number_of_tasks_can_be_limited(lap_times, monkeypatch):
    monkeypatch.setattr(current, "TASK_ROWS", 10)
    assert current.dealt(lap_times, "raceId", most=7).rdd.getNumPartitions() == 7


@pytest.mark.parametrize("job", [laps.position_changes, laps.lap_time_consistency])
def test_work_per_car_keeps_the_tasks(lap_times, monkeypatch, job):
    monkeypatch.setattr(current, "TASK_ROWS", 100)
    assert job(lap_times).rdd.getNumPartitions() >= 40


@pytest.mark.parametrize("job", [race_traces.on_track_overtakes, race_traces.race_gap_trace])
def test_race_traces_deal_laps_by_their_number(lap_times, job):
    stops = lap_times.where("lap = 7").withColumn("stop", F.lit(1))
    traced = job(lap_times, stops) if job is race_traces.on_track_overtakes else job(lap_times)
    assert "REPARTITION_BY_NUM" in traced._jdf.queryExecution().toString()


def test_current_tables_are_loaded_in_bounded_tasks(spark, tmp_path, lap_times, monkeypatch):
    monkeypatch.setattr(current, "TASK_ROWS", 100)
    laps_held = lap_times.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
    stored = rollback.load_current_tables(spark, {"lap_times": laps_held}, Layout(str(tmp_path)))["lap_times"]
    assert stored.count() == 4000 and len(stored.inputFiles()) >= 40
