"""Column expressions and operators on small rows built here, odd values included.

All names and rows below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import scalar
from pitwall.operators.current import latest_per_key
from pitwall.operators.ranking import competition_rank, nth_distinct_value_rows


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_race_timestamp_keeps_rows_with_bad_times(spark):
    rows = [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "\\N"),
            (dt.date(2020, 7, 5), None), (dt.date(2020, 7, 5), "14:00"), (None, "13:10:00"),
            (dt.date(2020, 7, 5), "25:61:00")]
    got = one(spark, scalar.fn_to_timestamp("date", "time"), rows, "date DATE, time STRING")
    assert got[0] == dt.datetime(2020, 7, 5, 13, 10)
    assert got[1:] == [None] * 5


def test_full_name_is_null_when_a_part_is_null(spark):
    rows = [(("Ana ", "Ruiz"),), (("Bo", None),), ((None, "Li"),)]
    got = one(spark, scalar.full_name("name"), rows,
              "name STRUCT<forename: STRING, surname: STRING>")
    assert got == ["Ana  Ruiz", None, None]


def test_iso_date_only_accepts_yyyy_mm_dd(spark):
    rows = [("1987-02-04",), ("04/02/1987",), (None,), ("1987-2-4",), ("1987-02-30",)]
    got = one(spark, scalar.iso_date("dob"), rows, "dob STRING")
    assert got == [dt.date(1987, 2, 4), None, None, None, None]


def test_durations_and_lap_times(spark):
    rows = [("23.456",), ("1:02.500",), ("\\N",), (None,), ("abc",)]
    assert one(spark, scalar.duration_seconds("d"), rows, "d STRING") == [23.456, 62.5, None, None, None]
    assert one(spark, scalar.plain_seconds("d"), rows, "d STRING") == [23.456, None, None, None, None]
    laps = [("1:39.384",), ("",), ("\\N",), (None,), ("99.384",)]
    assert one(spark, scalar.lap_time_ms("t"), laps, "t STRING") == [99384, None, None, None, None]


def test_points_scales_and_outcomes(spark):
    rows = [(1,), (10,), (11,), (None,)]
    assert one(spark, scalar.modern_points("p"), rows, "p INT") == [25, 1, 0, 0]
    assert one(spark, scalar.fn_position_points("p"), rows, "p INT") == [10, 1, 0, None]
    texts = [("3",), ("R",), ("D",), ("W",), ("N",), ("E",), ("F",), ("X",), ("3a",)]
    assert one(spark, scalar.outcome("t"), texts, "t STRING") == [
        "classified", "retired", "disqualified", "withdrawn", "not_classified", "excluded",
        "failed_to_qualify", "other", "other"]


def test_latest_per_key_takes_newest_and_collapses_copies(spark):
    # a correction re-delivered later replaces the first version; copies collapse
    rows = [(1, 1, 25.0, "2021-03-21"), (1, None, 0.0, "2021-04-11"), (2, 2, 18.0, "2021-03-21"),
            (2, 2, 18.0, "2021-03-21"), (3, None, None, "2021-03-21")]
    df = spark.createDataFrame(rows, "id BIGINT, position INT, points DOUBLE, file_date STRING")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"]).collect())
    assert got == [(1, None, 0.0, "2021-04-11"), (2, 2, 18.0, "2021-03-21"),
                   (3, None, None, "2021-03-21")]


def test_competition_rank_ties_and_tiebreak(spark):
    rows = [(2020, "a", 10.0, 1), (2020, "b", 10.0, 1), (2020, "c", 10.0, 0), (2020, "d", 5.0, 3),
            (2019, "a", 1.0, 0)]
    df = spark.createDataFrame(rows, "race_year INT, name STRING, total_points DOUBLE, wins BIGINT")
    by_points = {r.name + str(r.race_year): r.rank
                 for r in competition_rank(df, ["race_year"], ["total_points"]).collect()}
    assert by_points == {"a2020": 1, "b2020": 1, "c2020": 1, "d2020": 4, "a2019": 1}
    both = {r.name + str(r.race_year): r.rank for r in
            competition_rank(df, ["race_year"], ["total_points", "wins"]).collect()}
    assert both == {"a2020": 1, "b2020": 1, "c2020": 3, "d2020": 4, "a2019": 1}


def test_nth_distinct_salary_uses_dense_rank(spark):
    rows = [(1, "IT", 78000), (2, "IT", 78000), (3, "IT", 75000), (4, "HR", 63000),
            (5, "HR", None), (6, "Ops", 50000)]
    df = spark.createDataFrame(rows, "id BIGINT, department STRING, salary INT")
    got = sorted((r.id, r.rank) for r in nth_distinct_value_rows(df, ["department"], "salary", 2)
                 .collect())
    assert got == [(3, 2)]


def test_no_python_evaluation_in_hot_paths(spark):
    df = spark.createDataFrame([("1:02.5", "13:00:00")], "d STRING, t STRING")
    plan = df.select(scalar.duration_seconds("d"), scalar.lap_time_ms("t"),
                     F.col("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
