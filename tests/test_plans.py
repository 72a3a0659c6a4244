"""Physical plans: pushed filters, pruned scans, partial aggregation, no global windows."""

import re

from pitwall import jobs
from pitwall.plans import laps, standings
from pitwall.plans.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_filter_reaches_the_mart_scan(spark, sf_small):
    df = jobs.driver_standings(spark, sf_small, year=2020)
    text = formatted(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(race_year,2020\)", text), text


def test_standings_windows_are_partitioned_by_season(spark, sf_small):
    mart = jobs.race_results(spark, sf_small)
    for df in (standings.driver_standings(mart), standings.constructor_standings(mart),
               standings.season_points_rank(mart)):
        text = plan(df)
        assert "SinglePartition" not in text
        assert re.search(r"Window \[.*\], \[race_year", text), text


def test_lap_scan_reads_only_needed_columns(spark, sf_small):
    text = formatted(laps.fastest_lap_per_race(read_table(spark, sf_small, "lap_times")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "position" not in schema and "milliseconds" in schema


def test_current_rows_are_combined_before_the_shuffle(spark, sf_small):
    df = jobs.constructor_reliability(spark, sf_small)
    text = formatted(df)
    assert "partial_max" in text, text
    assert text.count("HashAggregate") >= 4, text


def test_no_python_workers_in_marts(spark, sf_small):
    for df in (jobs.race_results(spark, sf_small), jobs.calculated_race_results(spark, sf_small),
               jobs.lap_time_outliers(spark, sf_small), jobs.stint_lengths(spark, sf_small)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rankings_read_the_mart_without_storing_it(spark, sf_small):
    text = formatted(jobs.season_points_rank(spark, sf_small, 2019))
    assert re.search(r"races\.parquet\]\s+PushedFilters: \[[^\]]*EqualTo\(year,2019\)", text), text
    assert "presentation" not in formatted(jobs.dominant_teams_2011_2020(spark, sf_small))


def test_work_per_car_takes_one_shuffle(spark, sf_small):
    rows = read_table(spark, sf_small, "lap_times")
    for df in (laps.lap_time_consistency(rows), laps.position_changes(rows)):
        assert len(re.findall(r"Exchange hashpartitioning", plan(df))) == 1
