"""Properties that hold whatever the data: totals agree, bounds hold, reruns change nothing."""

from collections import defaultdict

import pytest

from pitwall import jobs
from pitwall.plans import dominance, standings


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_answers_do_not_depend_on_partition_count(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(jobs.driver_standings(spark, odd_dir)), rows(jobs.laps_led(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(jobs.driver_standings(spark, odd_dir)), rows(jobs.laps_led(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_driver_and_team_points_have_equal_yearly_totals(spark, request, which):
    mart = jobs.race_results(spark, request.getfixturevalue(which))
    by_driver, by_team = defaultdict(float), defaultdict(float)
    for r in standings.driver_standings(mart).collect():
        by_driver[r.race_year] += r.total_points
    for r in standings.constructor_standings(mart).collect():
        by_team[r.race_year] += r.total_points
    assert by_driver.keys() == by_team.keys()
    assert all(abs(by_driver[y] - by_team[y]) < 1e-6 for y in by_driver)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_average_rescored_points_lie_between_1_and_10(spark, request, which):
    calc = jobs.calculated_race_results(spark, request.getfixturevalue(which))
    for group in ("driver_name", "team_name"):
        for r in dominance.dominance(calc, group, min_races=1).collect():
            assert 1 <= r.avg_points <= 10
