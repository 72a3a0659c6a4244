"""Runnable jobs: each takes a session and a folder of stored input tables.

A job binds its input tables (``<source_dir>/<table>.parquet``), runs one plan
and, where the job's purpose is to publish something, writes it into a new
layout under the shared storage root (``pitwall.storage.root`` or the
warehouse) and returns what was written. Plans are in ``pitwall.plans``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.layout import Layout, run_layout, storage_root
from pitwall.plans import (careers, deliveries, dominance, employees, forecast, laps, marts, quality, race_documents, race_traces,
                           ratings, results_analytics, rollback, standings, strength, title_odds)
from pitwall.plans.ingest import PARTITIONS, load_time
from pitwall.plans.processed import clean_results
from pitwall.plans.tables import RACING_TABLES, delivered, processed_view, read_table
from pitwall.session import checkpoint_dir
from pitwall.sources import compaction
from pitwall.sources.sinks import write_presentation_folder, write_presentation_table, write_processed

MART_FEEDS = ("results", "races", "circuits", "drivers", "constructors")


def _processed(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [processed_view(spark, source_dir, n) for n in names]


def race_results_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The race_results mart as a lazy plan, for jobs that only read it."""
    return marts.race_results(*_processed(spark, source_dir, *MART_FEEDS))


def calculated_race_results_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calculated_race_results mart as a lazy plan, for jobs that only read it."""
    return marts.calculated_race_results(
        *_processed(spark, source_dir, "results", "drivers", "constructors", "races"))


def build_race_results(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    """Replace presentation folder race_results and return it as stored."""
    return write_presentation_folder(spark, race_results_view(spark, source_dir), layout, "race_results")


def build_calculated_race_results(spark: SparkSession, source_dir: str,
                                  layout: Layout) -> DataFrame:
    """Replace presentation table calculated_race_results and return it."""
    return write_presentation_table(spark, calculated_race_results_view(spark, source_dir), layout,
                                    "calculated_race_results")


# Marts and standings.

def race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_race_results(spark, source_dir, run_layout(spark, "race_results"))


def driver_standings(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    layout = run_layout(spark, "driver_standings")
    table = standings.driver_standings(build_race_results(spark, source_dir, layout))
    stored = write_presentation_folder(spark, table, layout, "driver_standings")
    return stored if year is None else stored.filter(stored.race_year == year)


def constructor_standings(spark: SparkSession, source_dir: str,
                          year: int | None = None) -> DataFrame:
    layout = run_layout(spark, "constructor_standings")
    table = standings.constructor_standings(build_race_results(spark, source_dir, layout))
    stored = write_presentation_folder(spark, table, layout, "constructor_standings")
    return stored if year is None else stored.filter(stored.race_year == year)


def season_points_rank(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return standings.season_points_rank(race_results_view(spark, source_dir), year)


def season_champions(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = race_results_view(spark, source_dir)
    return standings.season_champions(standings.driver_standings(mart),
                                      standings.constructor_standings(mart))


def race_in_years_by_points(spark: SparkSession, source_dir: str, race_name: str | None = None,
                            years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    return standings.race_in_years_by_points(race_results_view(spark, source_dir), race_name, years)


def calculated_race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_calculated_race_results(spark, source_dir,
                                         run_layout(spark, "calculated_race_results"))


def _dominance(spark: SparkSession, source_dir: str, group: str,
               years: tuple[int, int] | None, min_races: int) -> DataFrame:
    return dominance.dominance(calculated_race_results_view(spark, source_dir), group, min_races, years)


def dominant_drivers_all_time(spark: SparkSession, source_dir: str,
                              min_races: int = dominance.MIN_DRIVER_FINISHES) -> DataFrame:
    return _dominance(spark, source_dir, "driver_name", None, min_races)


def dominant_drivers_2011_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dominance(spark, source_dir, "driver_name", (2011, 2020),
                      dominance.MIN_DRIVER_FINISHES)


def dominant_drivers_2001_2010(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dominance(spark, source_dir, "driver_name", (2001, 2010),
                      dominance.MIN_DRIVER_FINISHES)


def dominant_teams_all_time(spark: SparkSession, source_dir: str,
                            min_races: int = dominance.MIN_TEAM_FINISHES) -> DataFrame:
    return _dominance(spark, source_dir, "team_name", None, min_races)


def dominant_teams_2011_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dominance(spark, source_dir, "team_name", (2011, 2020),
                      dominance.MIN_TEAM_FINISHES)


def dominant_teams_2001_2011(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dominance(spark, source_dir, "team_name", (2001, 2011),
                      dominance.MIN_TEAM_FINISHES)


def driver_points_by_name_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings.driver_points_by_name_struct(
        *delivered(spark, source_dir, "results", "races", "drivers"))


def rescored_points_current_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings.rescored_points_current_scale(
        *delivered(spark, source_dir, "results", "races"))


def championship_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings.championship_progression(*delivered(spark, source_dir, "results", "races"))


# Employee jobs.

def _employee_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "employees"),
            read_table(spark, source_dir, "employee_updates"))


def incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = run_layout(spark, "incremental_append")
    stored = employees.append_employees(spark, layout, *_employee_inputs(spark, source_dir))
    return stored.orderBy("id")


def employees_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = run_layout(spark, "employees_csv_export")
    merged = employees.incremental_append(*_employee_inputs(spark, source_dir))
    return employees.export_csv(spark, merged, layout.presentation_path("employees_csv"))


def employee_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = run_layout(spark, "employee_upsert_latest")
    return employees.merge_employees(spark, layout, *_employee_inputs(spark, source_dir))


def employee_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = run_layout(spark, "employee_history_versions")
    return employees.write_history(spark, layout, *_employee_inputs(spark, source_dir))


def department_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.department_headcount(read_table(spark, source_dir, "employees"))


def department_max_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.department_max_salary(read_table(spark, source_dir, "employees"))


def nth_highest_salary(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    return employees.nth_highest_salary(read_table(spark, source_dir, "employees"), n)


def department_salary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.department_salary_stats(read_table(spark, source_dir, "employees"))


# Result, lap, pit-stop and qualifying analyses over the delivered tables.

def constructor_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.constructor_reliability(*delivered(spark, source_dir, "results", "races"))


def race_winning_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.race_winning_margin(read_table(spark, source_dir, "results"))


def nationality_wins_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.nationality_wins_by_decade(
        *delivered(spark, source_dir, "results", "races", "drivers"))


def grid_vs_finish(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.grid_vs_finish(*delivered(spark, source_dir, "results", "races"))


def finish_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.finish_status_breakdown(*delivered(spark, source_dir, "results", "races"))


def driver_age_at_first_win(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.driver_age_at_first_win(
        *delivered(spark, source_dir, "results", "races", "drivers"))


def driver_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.driver_career_summary(
        *delivered(spark, source_dir, "results", "races", "drivers"))


def constructor_driver_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.constructor_driver_lineups(
        *delivered(spark, source_dir, "results", "races"))


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.teammate_head_to_head(*delivered(spark, source_dir, "results", "races"))


def qualifying_vs_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.qualifying_vs_grid(
        *delivered(spark, source_dir, "results", "qualifying"))


def approx_distinct_drivers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.approx_distinct_drivers_per_year(
        *delivered(spark, source_dir, "results", "races"))


def circuits_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.circuits_by_country(*delivered(spark, source_dir, "races", "circuits"))


def season_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.season_calendar(*delivered(spark, source_dir, "races", "circuits"))


def fastest_lap_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.fastest_lap_per_race(read_table(spark, source_dir, "lap_times"))


def circuit_lap_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.circuit_lap_records(*delivered(spark, source_dir, "lap_times", "races"))


def driver_season_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.driver_season_pace(*delivered(spark, source_dir, "lap_times", "races"))


def laps_led(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.laps_led(read_table(spark, source_dir, "lap_times"))


def position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.position_changes(read_table(spark, source_dir, "lap_times"))


def lap_time_outliers(spark: SparkSession, source_dir: str, factor: float = 1.5) -> DataFrame:
    return laps.lap_time_outliers(read_table(spark, source_dir, "lap_times"), factor)


def lap_time_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.lap_time_consistency(read_table(spark, source_dir, "lap_times"))


def approx_lap_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.approx_lap_time_percentiles(*delivered(spark, source_dir, "lap_times", "races"))


def stint_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.stint_lengths(*delivered(spark, source_dir, "pit_stops", "lap_times"))


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.pit_stop_summary(read_table(spark, source_dir, "pit_stops"))


def team_pit_stop_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.team_pit_stop_ranking(*delivered(spark, source_dir, "pit_stops", "results", "races"))


def qualifying_best_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.qualifying_best_times(read_table(spark, source_dir, "qualifying"))


# Data quality.

def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = dict(zip(RACING_TABLES, delivered(spark, source_dir, *RACING_TABLES)))
    return quality.feed_quality_report(tables)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("results", "lap_times", "pit_stops")
    return quality.late_arrivals(dict(zip(names, delivered(spark, source_dir, *names))))


def results_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write loadable results to the processed table and the rest to a quarantine table."""
    layout = run_layout(spark, "results_quarantine")
    good, bad = quality.quarantine_split(
        *delivered(spark, source_dir, "results", "races", "drivers", "constructors"))
    write_processed(spark, clean_results(good), layout, "results", ["race_id"])
    return write_processed(spark, bad, layout, "results_quarantine")


# Delivery-by-delivery loads and the driver dimension.

def results_merge_deliveries(spark: SparkSession, source_dir: str,
                             until: str | None = None) -> DataFrame:
    layout = run_layout(spark, "results_merge_deliveries")
    return deliveries.merge_results_deliveries(spark, read_table(spark, source_dir, "results"),
                                               layout, until)


def lap_times_incremental_load(spark: SparkSession, source_dir: str,
                               until: str | None = None) -> DataFrame:
    layout = run_layout(spark, "lap_times_incremental_load")
    return deliveries.load_lap_deliveries(spark, read_table(spark, source_dir, "lap_times"),
                                          layout, until)


def drivers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.drivers_current(read_table(spark, source_dir, "drivers"))


def driver_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = run_layout(spark, "driver_history_versions")
    history = deliveries.driver_history(read_table(spark, source_dir, "drivers"))
    return write_processed(spark, history, layout, "driver_history")


def beat_graph_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of drivers; uses the session's checkpoint folder, else one under the root."""
    checkpoint_dir(spark, fallback=f"{storage_root(spark)}/_checkpoints")
    return ratings.beat_graph_pagerank(read_table(spark, source_dir, "results"))


def driver_points_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_analytics.driver_points_share(*delivered(spark, source_dir, "results", "races"))


def pit_stop_position_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.pit_stop_position_delta(*delivered(spark, source_dir, "pit_stops", "lap_times"))


# Inside races, and across seasons and careers.

def race_gap_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return race_traces.race_gap_trace(read_table(spark, source_dir, "lap_times"))


def on_track_overtakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return race_traces.on_track_overtakes(*delivered(spark, source_dir, "lap_times", "pit_stops"))


def stint_pace_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return race_traces.stint_pace_trend(*delivered(spark, source_dir, "lap_times", "pit_stops"))


def title_decided_round(spark: SparkSession, source_dir: str) -> DataFrame:
    return careers.title_decided_round(*delivered(spark, source_dir, "results", "races"))


def driver_longest_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return careers.driver_longest_streaks(*delivered(spark, source_dir, "results", "races"))


def standings_changes(spark: SparkSession, source_dir: str, before: str = "2021-03-21", after: str | None = None) -> DataFrame:
    """What the deliveries after ``before`` and up to ``after`` (all, if None) changed in the driver standings."""
    def until(date: str | None) -> DataFrame:
        feeds = _processed(spark, source_dir, *MART_FEEDS)
        return standings.driver_standings(marts.race_results(*(f if date is None else f.where(F.col("file_date") <= date) for f in feeds)))

    return careers.standings_changes(until(before), until(after))


def driver_and_car_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark, fallback=f"{storage_root(spark)}/_checkpoints")
    return strength.driver_and_car_strength(*delivered(spark, source_dir, "results", "races"))


def podium_forecast(spark: SparkSession, source_dir: str, first_year: int = 2021) -> DataFrame:
    return forecast.podium_forecast(*delivered(spark, source_dir, "results", "races", "qualifying"), first_year)


def undercut_attempts(spark: SparkSession, source_dir: str, max_laps: int = 5) -> DataFrame:
    return race_traces.undercut_attempts(*delivered(spark, source_dir, "lap_times", "pit_stops"), max_laps)


def driver_aging_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return careers.driver_aging_curve(*delivered(spark, source_dir, "results", "races", "drivers"))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_presentation_table(spark, marts.dashboard_cube(race_results_view(spark, source_dir)), run_layout(spark, "dashboard_cube"),
                                    "dashboard_cube")


def results_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fate of every delivered results row; raises ``RuntimeError`` if the mart holds other rows than it says."""
    found = quality.results_row_accounting(*delivered(spark, source_dir, *MART_FEEDS))
    published = found.where("outcome = 'published'").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    stored = race_results_view(spark, source_dir).count()
    if published != stored:
        raise RuntimeError(f"{published} rows should be published, but the mart has {stored}")
    return found


def season_title_odds(spark: SparkSession, source_dir: str, share: float = 0.5) -> DataFrame:
    return title_odds.season_title_odds(*delivered(spark, source_dir, "results", "races"), share)


# Publishing and upkeep of stored tables.

def publish_race_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    documents = race_documents.race_documents(*delivered(spark, source_dir, *MART_FEEDS, "lap_times", "pit_stops"))
    return race_documents.publish_race_documents(spark, documents, run_layout(spark, "race_documents").presentation_path("race_documents"))


def delivery_rollback(spark: SparkSession, source_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """Load the current rows of all feeds, then take the delivery of ``file_date`` back."""
    layout, at = run_layout(spark, "delivery_rollback"), load_time()
    feeds = {name: processed_view(spark, source_dir, name, at=at) for name in RACING_TABLES}
    rollback.load_current_tables(spark, feeds, layout)
    return rollback.take_back_delivery(spark, feeds, layout, file_date)


def compact_processed_tables(spark: SparkSession, source_dir: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Store results, laps, stops and qualifying delivery by delivery, then merge their files."""
    layout, at = run_layout(spark, "compact_processed_tables"), load_time()

    def compact(name: str) -> tuple:
        rows, path, partition_by = processed_view(spark, source_dir, name, at=at), layout.processed_path(name), next(iter(PARTITIONS.get(name, ())), None)
        compaction.write_deliveries(spark, rows, path, partition_by)
        return name, *compaction.compact_table(spark, path, rows.schema, partition_by, target_bytes)

    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(compact, ("results", "lap_times", "pit_stops", "qualifying")))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT, files_before BIGINT, files_after BIGINT")
