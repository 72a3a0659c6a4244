"""Building blocks of the pipelines, each runnable on the stored tables.

These are the single operations the jobs are made of (projections, filters,
joins, aggregates, ranks, sorts, set operations and column functions), each
applied to the table where the pipelines use it, so each can be checked on
its own. All are lazy DataFrame plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.scalar import (fn_case_when, fn_concat, fn_position_points,
                                      fn_struct_field, fn_to_timestamp)
from pitwall.operators.current import distinct_rows, union_all, union_distinct
from pitwall.operators.ranking import (agg_conditional_count, agg_count, agg_count_sum_avg,
                                       agg_global_max, agg_having, agg_max, agg_sum,
                                       dense_rank_desc)
from pitwall.plans.marts import CALCULATED_RACE_RESULTS_SQL, CURRENT_FEEDS_SQL, join_inner, join_star
from pitwall.plans.processed import (add_ingestion_date, add_lineage, current_circuits, current_constructors,
                                     current_drivers, current_races, current_results)
from pitwall.layout import run_layout
from pitwall.plans.employees import export_csv
from pitwall.plans.tables import read_table
from pitwall.sources.readers import scan_table
from pitwall.sources.sinks import (create_database, create_table_as_select, write_presentation_folder,
                                   write_processed)


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# Projections.

def select_columns(spark, source_dir):
    return _t(spark, source_dir, "races").select("raceId", "year", "round", "circuitId", "name")


def drop_columns(spark, source_dir):
    return _t(spark, source_dir, "constructors").drop("url")


def rename_columns(spark, source_dir):
    mapping = {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
               "lng": "longitude", "alt": "altitude", "no_such_column": "ignored"}
    return _t(spark, source_dir, "circuits").withColumnsRenamed(mapping)


def lineage_columns(spark, source_dir):
    return add_lineage(_t(spark, source_dir, "circuits").drop("file_date"), "feed-api",
                       "2021-03-21")


def circuits_with_load_time(spark, source_dir):
    return add_ingestion_date(_t(spark, source_dir, "circuits"))


def select_expr(spark, source_dir):
    return _t(spark, source_dir, "races").selectExpr(
        "raceId AS race_id", "year AS race_year", "round * 100 + year % 100 AS round_code",
        "year - year % 10 AS decade")


# Filters.

def filter_equals(spark, source_dir):
    return _t(spark, source_dir, "races").where("year = 2020")


def filter_compare(spark, source_dir):
    return _t(spark, source_dir, "results").filter(F.col("position") <= 10)


def filter_between(spark, source_dir):
    return _t(spark, source_dir, "races").filter(F.col("year").between(2011, 2020))


# Joins.

def races_with_circuits(spark, source_dir):
    races = current_races(_t(spark, source_dir, "races"))
    circuits = current_circuits(_t(spark, source_dir, "circuits")).select(
        "circuitId", F.col("location").alias("circuit_location"))
    return join_inner(races, circuits, "circuitId").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
        F.col("name").alias("race_name"), "date", "circuit_location")


def results_star(spark, source_dir):
    results = current_results(_t(spark, source_dir, "results")).select(
        "resultId", "raceId", "driverId", "constructorId", "points")
    races = current_races(_t(spark, source_dir, "races")).select("raceId", "year")
    drivers = current_drivers(_t(spark, source_dir, "drivers")).select(
        "driverId", F.col("nationality").alias("driver_nationality"))
    teams = current_constructors(_t(spark, source_dir, "constructors")).select(
        "constructorId", F.col("name").alias("team_name"))
    return join_star(results, [(races, "raceId"), (drivers, "driverId"),
                               (teams, "constructorId")])


def join_sql_multiway(spark, source_dir):
    """The rescored top-ten results as one SQL statement over temporary views.

    The views get a per-call suffix, so concurrent callers never share them.
    """
    tag = uuid.uuid4().hex[:8]
    for name, current in (("results", current_results), ("races", current_races),
                          ("drivers", current_drivers), ("constructors", current_constructors)):
        current(_t(spark, source_dir, name)).createOrReplaceTempView(f"current_{name}_{tag}")
    return spark.sql(f"""
        SELECT ra.year AS race_year, c.name AS team_name,
               concat(d.name.forename, ' ', d.name.surname) AS driver_name,
               r.position, CAST(r.points AS DOUBLE) AS points, 11 - r.position AS calculated_points
        FROM current_results_{tag} r
        JOIN current_drivers_{tag} d ON r.driverId = d.driverId
        JOIN current_constructors_{tag} c ON r.constructorId = c.constructorId
        JOIN current_races_{tag} ra ON r.raceId = ra.raceId
        WHERE r.position <= 10""")


# Aggregates.

def _current_results(spark, source_dir):
    return current_results(_t(spark, source_dir, "results"))


def points_by_driver_and_race(spark, source_dir):
    return agg_sum(_current_results(spark, source_dir), ["raceId", "driverId"], "points")


def wins_by_driver(spark, source_dir):
    return agg_conditional_count(_current_results(spark, source_dir), ["driverId"],
                                 F.col("position") == 1)


def results_per_race(spark, source_dir):
    return agg_count(_current_results(spark, source_dir), ["raceId"])


def max_salary_by_department(spark, source_dir):
    return agg_max(_t(spark, source_dir, "employees"), ["department"], "salary")


def latest_update_mark(spark, source_dir):
    return agg_global_max(_t(spark, source_dir, "employees"), "last_updated")


def _calculated(spark, source_dir):
    return join_sql_multiway(spark, source_dir)


def rescored_measures_by_driver(spark, source_dir):
    return agg_count_sum_avg(_calculated(spark, source_dir), ["driver_name"], "calculated_points")


def drivers_with_enough_finishes(spark, source_dir, min_count: int = 50):
    return agg_having(rescored_measures_by_driver(spark, source_dir), "total_races", min_count)


def distinct_employees(spark, source_dir):
    return distinct_rows(_t(spark, source_dir, "employees"))


# Ranks and sorts.

def salary_dense_rank(spark, source_dir):
    return dense_rank_desc(_t(spark, source_dir, "employees"), ["department"], ["salary"])


def employees_by_id(spark, source_dir):
    return _t(spark, source_dir, "employees").orderBy("id")


def results_by_points(spark, source_dir):
    return _current_results(spark, source_dir).orderBy(F.col("points").desc())


# Set operations.

def employees_union_all(spark, source_dir):
    return union_all(_t(spark, source_dir, "employees"), _t(spark, source_dir, "employee_updates"))


def employees_union_distinct(spark, source_dir):
    return union_distinct(_t(spark, source_dir, "employees"),
                          _t(spark, source_dir, "employee_updates"))


# Column functions.

def driver_name_parts(spark, source_dir):
    return _t(spark, source_dir, "drivers").select(
        "driverId", fn_struct_field("name", "forename").alias("forename"),
        fn_struct_field("name", "surname").alias("surname"),
        fn_concat(F.col("name.forename"), F.col("name.surname")).alias("full_name"), "file_date")


def race_start_times(spark, source_dir):
    return _t(spark, source_dir, "races").select(
        "raceId", "date", "time", fn_to_timestamp("date", "time").alias("race_timestamp"))


def win_flags(spark, source_dir):
    return _t(spark, source_dir, "results").select(
        "resultId", "position", fn_case_when(F.col("position") == 1, 1, 0).alias("win"))


def position_points(spark, source_dir):
    return _t(spark, source_dir, "results").filter(F.col("position") <= 10).select(
        "resultId", "position", fn_position_points("position").alias("calculated_points"))


# DuckDB statements over the stored tables.

_CUR = f"WITH {CURRENT_FEEDS_SQL}"

SELECT_COLUMNS_SQL = "SELECT raceId, year, round, circuitId, name FROM races"
DROP_COLUMNS_SQL = ("SELECT constructorId, constructorRef, name, nationality, file_date "
                    "FROM constructors")
RENAME_COLUMNS_SQL = ("SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, "
                      "country, lat AS latitude, lng AS longitude, alt AS altitude, url, file_date "
                      "FROM circuits")
LINEAGE_COLUMNS_SQL = ("SELECT circuitId, circuitRef, name, location, country, lat, lng, alt, url, "
                       "'feed-api' AS data_source, '2021-03-21' AS file_date FROM circuits")
SELECT_EXPR_SQL = ("SELECT raceId AS race_id, year AS race_year, round * 100 + year % 100 AS round_code, "
                   "year - year % 10 AS decade FROM races")
FILTER_EQUALS_SQL = "SELECT * FROM races WHERE year = 2020"
FILTER_COMPARE_SQL = "SELECT * FROM results WHERE position <= 10"
FILTER_BETWEEN_SQL = "SELECT * FROM races WHERE year BETWEEN 2011 AND 2020"
RACES_WITH_CIRCUITS_SQL = f"""{_CUR}
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, ra.date,
       ci.location AS circuit_location
FROM cur_races ra JOIN cur_circuits ci ON ra.circuitId = ci.circuitId
"""
RESULTS_STAR_SQL = f"""{_CUR}
SELECT r.constructorId, r.driverId, r.raceId, r.resultId, r.points, ra.year,
       d.nationality AS driver_nationality, c.name AS team_name
FROM cur_results r JOIN cur_races ra ON r.raceId = ra.raceId
JOIN cur_drivers d ON r.driverId = d.driverId
JOIN cur_constructors c ON r.constructorId = c.constructorId
"""
JOIN_SQL_MULTIWAY_SQL = CALCULATED_RACE_RESULTS_SQL
POINTS_BY_DRIVER_AND_RACE_SQL = f"""{_CUR}
SELECT raceId, driverId, sum(points) AS total_points FROM cur_results GROUP BY ALL
"""
WINS_BY_DRIVER_SQL = f"""{_CUR}
SELECT driverId, count(*) FILTER (WHERE position = 1) AS wins FROM cur_results GROUP BY ALL
"""
RESULTS_PER_RACE_SQL = f"""{_CUR}
SELECT raceId, count(*) AS count FROM cur_results GROUP BY ALL
"""
MAX_SALARY_BY_DEPARTMENT_SQL = ("SELECT department, max(salary) AS max_salary FROM employees "
                                "GROUP BY department")
LATEST_UPDATE_MARK_SQL = "SELECT max(last_updated) AS mark FROM employees"
RESCORED_MEASURES_BY_DRIVER_SQL = f"""
SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) GROUP BY driver_name
"""
DRIVERS_WITH_ENOUGH_FINISHES_SQL = f"""
SELECT * FROM ({RESCORED_MEASURES_BY_DRIVER_SQL}) WHERE total_races >= 50
"""
DISTINCT_EMPLOYEES_SQL = "SELECT DISTINCT * FROM employees"
SALARY_DENSE_RANK_SQL = """
SELECT *, CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INT)
       AS rank
FROM employees
"""
EMPLOYEES_BY_ID_SQL = "SELECT * FROM employees ORDER BY id"
RESULTS_BY_POINTS_SQL = f"{_CUR} SELECT * FROM cur_results ORDER BY points DESC"
EMPLOYEES_UNION_ALL_SQL = "SELECT * FROM employees UNION ALL SELECT * FROM employee_updates"
EMPLOYEES_UNION_DISTINCT_SQL = "SELECT * FROM employees UNION SELECT * FROM employee_updates"
DRIVER_NAME_PARTS_SQL = ("SELECT driverId, name.forename AS forename, name.surname AS surname, "
                         "name.forename || ' ' || name.surname AS full_name, file_date FROM drivers")
RACE_START_TIMES_SQL = """
SELECT raceId, date, time,
       CASE WHEN regexp_full_match(time, '\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END
       AS race_timestamp
FROM races
"""
WIN_FLAGS_SQL = ("SELECT resultId, position, CASE WHEN position = 1 THEN 1 ELSE 0 END AS win "
                 "FROM results")
POSITION_POINTS_SQL = ("SELECT resultId, position, 11 - position AS calculated_points FROM results "
                       "WHERE position <= 10")


# Stored tables: scans by path and by name, and writers read back.

def scan_parquet_results(spark, source_dir):
    return read_table(spark, source_dir, "results")


def scan_results_table(spark, source_dir, layout=None):
    layout = layout or run_layout(spark, "scan_table")
    create_database(spark, layout.raw_db, layout.raw)
    name = f"`{layout.raw_db}`.`results`"
    spark.catalog.createTable(f"{layout.raw_db}.results",
                              path=f"{source_dir.rstrip('/')}/results.parquet", source="parquet")
    return scan_table(spark, name)


def write_table_and_read(spark, source_dir):
    return write_processed(spark, _t(spark, source_dir, "constructors"),
                           run_layout(spark, "sink_table_overwrite"), "constructors")


def write_partitioned_and_read(spark, source_dir):
    return write_processed(spark, _t(spark, source_dir, "results"),
                           run_layout(spark, "sink_table_partitioned"), "results", ["raceId"])


def write_parquet_and_read(spark, source_dir):
    return write_presentation_folder(spark, _t(spark, source_dir, "races"),
                                     run_layout(spark, "sink_parquet"), "races")


def write_csv_and_read(spark, source_dir):
    layout = run_layout(spark, "sink_csv_single")
    return export_csv(spark, _t(spark, source_dir, "employees"),
                      layout.presentation_path("employees_csv"))


def table_from_query(spark, source_dir):
    layout = run_layout(spark, "create_table_as_select")
    create_database(spark, layout.presentation_db, layout.presentation)
    view = f"employees_snapshot_{uuid.uuid4().hex[:8]}"
    _t(spark, source_dir, "employees").createOrReplaceTempView(view)
    return create_table_as_select(
        spark, f"`{layout.presentation_db}`.`department_sizes`",
        f"SELECT department, count(*) AS employees FROM {view} GROUP BY department",
        layout.presentation_path("department_sizes"))


SCAN_PARQUET_RESULTS_SQL = "SELECT * FROM results"
SCAN_RESULTS_TABLE_SQL = "SELECT * FROM results"
WRITE_TABLE_AND_READ_SQL = "SELECT * FROM constructors"
WRITE_PARTITIONED_AND_READ_SQL = ("SELECT * EXCLUDE (raceId), raceId FROM results")
WRITE_PARQUET_AND_READ_SQL = "SELECT * FROM races"
WRITE_CSV_AND_READ_SQL = "SELECT * FROM employees"
TABLE_FROM_QUERY_SQL = "SELECT department, count(*) AS employees FROM employees GROUP BY department"
