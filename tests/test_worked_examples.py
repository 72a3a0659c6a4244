"""Small inputs, made up for these tests, with answers worked out by hand."""

import time

import pytest
from pyspark.sql import functions as F
from pitwall.operators.ranking import dense_rank_desc
from pitwall.plans import laps, results_analytics, standings
from pitwall.plans.processed import add_ingestion_date

DAY, LATER = "2021-03-21", "2021-03-28"
RACES = "raceId long, year int, round int, file_date string"
RESULTS = ("resultId long, raceId long, driverId long, constructorId long, points double, positionOrder int, "
           "file_date string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def lap_times(spark):
    """One car runs 3rd, 1st, 2nd and, after a lap that is missing, 1st; the first lap came twice."""
    places = [(1, 3), (1, 3), (2, 1), (3, 2), (5, 1), (6, None)]
    return spark.createDataFrame([(1, 7, lap, place, 90_000 + lap, DAY) for lap, place in places],
                                 "raceId long, driverId long, lap int, position int, milliseconds int, file_date string")


def test_places_gained_and_lost(lap_times):
    assert rows(laps.position_changes(lap_times)) == [(1, 7, 5, 2, 1)]


def test_laps_led(lap_times):
    assert rows(laps.laps_led(lap_times)) == [(1, 7, 2)]


def test_stints_lie_between_the_stops(spark, lap_times):
    stops = spark.createDataFrame([(1, 7, 1, 2), (1, 7, 1, 2), (1, 7, 2, 6)], "raceId long, driverId long, stop int, lap int")
    assert rows(laps.stint_lengths(stops, lap_times)) == [(1, 7, 1, 1, 2, 2), (1, 7, 2, 3, 6, 4)]


def test_team_with_the_shorter_median_stop_ranks_first(spark):
    stops = spark.createDataFrame([(1, 7, 1, 9, "20.0", DAY), (1, 7, 2, 20, "1:02.0", DAY), (1, 8, 1, 9, "30.5", DAY)],
                                  "raceId long, driverId long, stop int, lap int, duration string, file_date string")
    results = spark.createDataFrame([(1, 1, 7, 100, 25.0, 1, DAY), (2, 1, 8, 200, 18.0, 2, DAY)], RESULTS)
    races = spark.createDataFrame([(1, 2021, 1, DAY)], RACES)
    assert rows(laps.team_pit_stop_ranking(stops, results, races)) == [(2021, 100, 2, 41.0, 2), (2021, 200, 1, 30.5, 1)]


def test_season_of_two_teammates(spark):
    """Driver 8 wins the first race and misses the second; a later delivery corrects the points of the second."""
    results = spark.createDataFrame([(1, 1, 7, 100, 18.0, 2, DAY), (2, 1, 8, 100, 25.0, 1, DAY),
                                     (3, 2, 7, 100, 1.0, 9, DAY), (3, 2, 7, 100, 10.0, 5, LATER)], RESULTS)
    races = spark.createDataFrame([(1, 2021, 1, DAY), (2, 2021, 2, DAY)], RACES)
    assert rows(standings.championship_progression(results, races)) == [
        (2021, 1, 7, 18.0, 2), (2021, 1, 8, 25.0, 1), (2021, 2, 7, 28.0, 1), (2021, 2, 8, 25.0, 2)]
    assert rows(results_analytics.teammate_head_to_head(results, races)) == [(2021, 100, 7, 8, 1, 0, 1)]


def test_salary_ranks_with_ties_and_missing_values(spark):
    people = spark.createDataFrame([("a", 9), ("a", 9), ("a", 5), ("a", None), (None, 3), (None, 4)], "dept string, pay int")
    assert rows(dense_rank_desc(people, ["dept"], ["pay"])) == sorted(
        [("a", 9, 1), ("a", 9, 1), ("a", 5, 2), ("a", None, 3), (None, 3, 2), (None, 4, 1)], key=repr)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_load_time_is_the_true_instant_in_any_zone(spark, zone):
    before, usual = time.time_ns() // 1000, spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = add_ingestion_date(spark.range(3).repartition(3)).select("id", F.unix_micros("ingestion_date").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert len(rows) == 3 and len({r["at"] for r in rows}) == 1
    assert before <= rows[0]["at"] <= time.time_ns() // 1000
