"""Loading delivered files written by the test: formats, dirty values, dated folders."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.layout import Layout
from pitwall.plans import ingest
from pitwall.sources.sinks import write_processed
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import read_feed


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def raw_root(tmp_path):
    raw = tmp_path / "raw"
    # made up for the test: two dated deliveries per feed, with dirty values
    write(raw / "races/file_date=2021-03-21/part-0.csv",
          "raceId,year,round,circuitId,name,date,time,url\n"
          "1,2020,1,1,\"Grand Prix, One\",2020-07-05,13:10:00,u\n"
          "2,2020,2,9,Two,2020-07-12,\\N,u\n"
          "3,2020,3,1,Three,2020-07-19,14:00,u\n")
    write(raw / "races/file_date=2021-03-28/part-0.csv",
          "raceId,year,round,circuitId,name,date,time,url\n4,2021,1,1,Four,2021-03-28,15:00:00,u\n")
    results = [
        {"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1,
         "positionText": "1", "positionOrder": 1, "points": 25, "laps": 50, "statusId": 1},
        {"resultId": "2", "raceId": "1", "driverId": 2, "constructorId": 1, "position": "\\N",
         "positionText": "R", "positionOrder": 2, "points": 4.5, "laps": 10, "statusId": 3},
    ]
    write(raw / "results/file_date=2021-03-21/part-0.json",
          "\n".join(json.dumps(r) for r in results) + "\n")
    write(raw / "results/file_date=2021-03-28/part-0.json",
          json.dumps({"resultId": 3, "raceId": 4, "driverId": 1, "constructorId": 1,
                      "positionText": "D", "positionOrder": 1, "points": 0, "laps": 5,
                      "statusId": 2}) + "\n")
    stops = [{"raceId": 1, "driverId": 1, "stop": 1, "lap": 10, "time": "13:30:00",
              "duration": "23.456", "milliseconds": 23456},
             {"raceId": 1, "driverId": 2, "stop": 1, "lap": 12, "time": "13:31:00",
              "duration": "1:02.500", "milliseconds": 62500}]
    write(raw / "pit_stops/file_date=2021-03-21/part-0.json", json.dumps(stops, indent=2))
    write(raw / "drivers/file_date=2021-03-21/part-0.json",
          json.dumps({"code": "\\N", "dob": "1987-02-04", "driverId": 1, "driverRef": "a",
                      "name": {"forename": "Ana ", "surname": "Ruiz"}, "number": 7}) + "\n"
          + json.dumps({"code": "BOB", "dob": "04/02/1987", "driverId": 2, "driverRef": "b",
                        "name": {"forename": "Bo"}}) + "\n")
    write(raw / "lap_times/file_date=2021-03-21/part-0.csv", "1,1,1,1,1:39.384,99384\n1,2,1,2,1:40.000,\n")
    return str(raw)


def test_reads_dirty_json_and_csv(spark, tmp_path):
    raw = raw_root(tmp_path)
    res = {r.resultId: r for r in read_feed(spark, raw, FEEDS["results"]).collect()}
    assert res[2].raceId == 1 and res[2].position is None and res[2].points == 4.5
    assert res[3].file_date == "2021-03-28"
    races = {r.raceId: r for r in read_feed(spark, raw, FEEDS["races"]).collect()}
    assert races[1].name == "Grand Prix, One" and races[2].time == "\\N"
    only = read_feed(spark, raw, FEEDS["races"], file_date="2021-03-28").collect()
    assert [r.raceId for r in only] == [4]
    assert read_feed(spark, raw, FEEDS["races"], file_date="1999-01-01").count() == 0


def test_ingest_feeds_with_lineage(spark, tmp_path):
    raw = raw_root(tmp_path)
    layout = Layout(str(tmp_path / "lake"))
    at = dt.datetime(2021, 3, 28, 10, 0)
    races = {r.race_id: r for r in ingest.ingest_races(spark, layout, raw, "api", at=at).collect()}
    assert races[1].race_timestamp == dt.datetime(2020, 7, 5, 13, 10)
    assert races[2].race_timestamp is None and races[3].race_timestamp is None
    assert {r.data_source for r in races.values()} == {"api"}
    assert {r.ingestion_date for r in races.values()} == {at}
    stops = {r.driver_id: r for r in ingest.ingest_pit_stops(spark, layout, raw, at=at).collect()}
    assert stops[1].duration == 23.456 and stops[2].duration is None
    assert stops[2].duration_text == "1:02.500"
    drivers = {r.driver_id: r for r in ingest.ingest_drivers(spark, layout, raw, at=at).collect()}
    assert drivers[1].full_name == "Ana  Ruiz" and drivers[1].dob == dt.date(1987, 2, 4)
    assert drivers[2].full_name is None and drivers[2].dob is None and drivers[1].code == "\\N"
    laps = ingest.ingest_lap_times(spark, layout, raw, at=at).collect()
    assert sorted(r.milliseconds or 0 for r in laps) == [0, 99384]


def test_ingest_all_reports_every_feed(spark, tmp_path):
    raw = raw_root(tmp_path)
    for feed in ("circuits", "constructors", "qualifying"):
        (tmp_path / "raw" / feed).mkdir(parents=True, exist_ok=True)
    layout = Layout(str(tmp_path / "lake"))
    status = {r.feed: r for r in ingest.ingest_all(spark, layout, raw).collect()}
    assert len(status) == 8
    assert status["results"].status == "Success" and status["results"].row_count == 3
    assert status["races"].row_count == 4


def test_partitioned_tables_have_one_file_for_each_partition(spark, tmp_path):
    rows = spark.range(60).selectExpr("id % 20 AS race_id", "id AS result_id")
    stored = write_processed(spark, rows, Layout(str(tmp_path / "lake"), processed_db="many_partitions"), "results", ["race_id"])
    assert stored.columns == ["result_id", "race_id"] and sorted(stored.collect()) == [(i, i % 20) for i in range(60)]
    folders = list((tmp_path / "lake" / "processed" / "results").glob("race_id=*"))
    assert len(folders) == 20 and all(len(list(f.iterdir())) == 1 for f in folders)


def test_tasks_write_small_partitions_themselves(spark, tmp_path):
    """Hadoop would start a process for each folder on a local disk."""
    layout = Layout(str(tmp_path / "lake"), processed_db="small_partitions")
    for count in (60, 40):  # the second load leaves no partition of the first behind
        rows = spark.range(count).selectExpr("nullif(id div 2, 0) AS race_id", "id AS result_id", "timestamp'2021-03-21 10:00:00' AS loaded")
        stored = write_processed(spark, rows, layout, "results", ["race_id"])
        assert stored.select("race_id", "result_id", "loaded").exceptAll(rows).isEmpty() and stored.count() == count
    files = list((tmp_path / "lake/processed/results").glob("race_id=*/*"))
    assert len(files) == 20 and all(pq.read_metadata(f).created_by.startswith("parquet-cpp") for f in files)
    assert (tmp_path / "lake/processed/results/_SUCCESS").exists()


def test_a_failed_load_leaves_no_partial_table(spark, tmp_path):
    layout = Layout(str(tmp_path / "lake"), processed_db="failed_loads")
    rows = spark.range(20).selectExpr("id AS race_id", "id AS result_id")
    write_processed(spark, rows, layout, "results", ["race_id"])
    broken = rows.withColumn("result_id",
                             F.when(F.col("race_id") < 19, F.col("result_id")).otherwise(F.raise_error(F.lit("broken row")).cast("long")))
    with pytest.raises(PySparkException):
        write_processed(spark, broken, layout, "results", ["race_id"])
    assert not spark.catalog.tableExists("failed_loads.results")
    assert not (tmp_path / "lake/processed/results/_SUCCESS").exists()
