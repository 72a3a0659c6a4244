"""Streaming jobs on deliveries the test lands itself; restarts resume from the checkpoint.

All deliveries below are made up for the tests.
"""

import json

from pitwall.layout import Layout
from pitwall.streaming import pit_losses


def land(root, feed, date, text, name="part-0"):
    folder = root / feed / f"file_date={date}"
    folder.mkdir(parents=True, exist_ok=True)
    ext = "csv" if feed == "lap_times" else "json"
    (folder / f"{name}.{ext}").write_text(text, encoding="utf-8")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def result(number, race, points, position=1):
    return json.dumps({"resultId": number, "raceId": race, "driverId": number % 10, "position": position, "points": points}) + "\n"


def test_time_lost_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    laps = ["1,1,9,1,1:30.000,90000\n", "1,1,10,1,1:35.000,95000\n", "1,1,11,1,1:50.000,110000\n", "1,1,12,1,1:31.000,\n"]
    stops = [{"raceId": 1, "driverId": 1, "stop": s, "lap": lap, "duration": "23.1"} for s, lap in ((1, 10), (2, 10), (3, 11))]
    deliveries = [("lap_times", laps[0] + laps[0]), ("pit_stops", json.dumps(stops[:1])), ("lap_times", laps[2]),
                  ("pit_stops", json.dumps(stops)), ("lap_times", laps[1] + laps[3] + laps[0])]
    for name, order in (("one", deliveries), ("other", deliveries[::-1])):
        landing, layout = tmp_path / name / "landing", Layout(str(tmp_path / name / "lake"))
        land(landing, "pit_stops", "2021-03-01", "[]")
        land(landing, "lap_times", "2021-03-01", "")
        for day, (feed, text) in enumerate(order, 10):
            land(landing, feed, f"2021-03-{day}", text)
            run(pit_losses.time_lost_stream(spark, str(landing), layout))
        found = spark.read.schema(pit_losses.SCHEMA).parquet(layout.presentation_path(pit_losses.TABLE)).collect()
        assert sorted(map(tuple, found)) == [(1, 1, 1, 10, 25000), (1, 1, 2, 10, 25000)]


def test_a_batch_of_stops_run_again_writes_no_stop_twice(spark, tmp_path):
    landing, layout = tmp_path / "landing", Layout(str(tmp_path / "lake"))
    land(landing, "lap_times", "2021-03-21", "1,1,9,1,1:30.000,90000\n1,1,10,1,1:35.000,95000\n1,1,11,1,1:50.000,110000\n")
    land(landing, "pit_stops", "2021-03-21", json.dumps([{"raceId": 1, "driverId": 1, "stop": 1, "lap": 10, "duration": "23.1"}]))
    run(pit_losses.time_lost_stream(spark, str(landing), layout))
    checkpoint = tmp_path / "lake" / "_state" / "time_lost_batches_ckpt"
    for file in (checkpoint / "commits").iterdir():
        file.unlink()
    run(pit_losses.time_lost_stream(spark, str(landing), layout))
    found = spark.read.schema(pit_losses.SCHEMA).parquet(layout.presentation_path(pit_losses.TABLE)).collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 10, 25000)]
    # Laps wait in plain files, not in the memory of a task.
    assert not (checkpoint / "state").exists()
