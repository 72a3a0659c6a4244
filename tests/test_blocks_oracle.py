"""Single building blocks on the stored tables against DuckDB statements."""

import pytest

from oracle import assert_same
from pitwall.plans import blocks

CASES = [
    (blocks.select_columns, blocks.SELECT_COLUMNS_SQL),
    (blocks.drop_columns, blocks.DROP_COLUMNS_SQL),
    (blocks.rename_columns, blocks.RENAME_COLUMNS_SQL),
    (blocks.lineage_columns, blocks.LINEAGE_COLUMNS_SQL),
    (blocks.select_expr, blocks.SELECT_EXPR_SQL),
    (blocks.filter_equals, blocks.FILTER_EQUALS_SQL),
    (blocks.filter_compare, blocks.FILTER_COMPARE_SQL),
    (blocks.filter_between, blocks.FILTER_BETWEEN_SQL),
    (blocks.races_with_circuits, blocks.RACES_WITH_CIRCUITS_SQL),
    (blocks.results_star, blocks.RESULTS_STAR_SQL),
    (blocks.join_sql_multiway, blocks.JOIN_SQL_MULTIWAY_SQL),
    (blocks.points_by_driver_and_race, blocks.POINTS_BY_DRIVER_AND_RACE_SQL),
    (blocks.wins_by_driver, blocks.WINS_BY_DRIVER_SQL),
    (blocks.results_per_race, blocks.RESULTS_PER_RACE_SQL),
    (blocks.max_salary_by_department, blocks.MAX_SALARY_BY_DEPARTMENT_SQL),
    (blocks.latest_update_mark, blocks.LATEST_UPDATE_MARK_SQL),
    (blocks.rescored_measures_by_driver, blocks.RESCORED_MEASURES_BY_DRIVER_SQL),
    (blocks.drivers_with_enough_finishes, blocks.DRIVERS_WITH_ENOUGH_FINISHES_SQL),
    (blocks.distinct_employees, blocks.DISTINCT_EMPLOYEES_SQL),
    (blocks.salary_dense_rank, blocks.SALARY_DENSE_RANK_SQL),
    (blocks.employees_by_id, blocks.EMPLOYEES_BY_ID_SQL),
    (blocks.results_by_points, blocks.RESULTS_BY_POINTS_SQL),
    (blocks.employees_union_all, blocks.EMPLOYEES_UNION_ALL_SQL),
    (blocks.employees_union_distinct, blocks.EMPLOYEES_UNION_DISTINCT_SQL),
    (blocks.driver_name_parts, blocks.DRIVER_NAME_PARTS_SQL),
    (blocks.race_start_times, blocks.RACE_START_TIMES_SQL),
    (blocks.win_flags, blocks.WIN_FLAGS_SQL),
    (blocks.position_points, blocks.POSITION_POINTS_SQL),
    (blocks.scan_parquet_results, blocks.SCAN_PARQUET_RESULTS_SQL),
    (blocks.scan_results_table, blocks.SCAN_RESULTS_TABLE_SQL),
    (blocks.write_table_and_read, blocks.WRITE_TABLE_AND_READ_SQL),
    (blocks.write_partitioned_and_read, blocks.WRITE_PARTITIONED_AND_READ_SQL),
    (blocks.write_parquet_and_read, blocks.WRITE_PARQUET_AND_READ_SQL),
    (blocks.write_csv_and_read, blocks.WRITE_CSV_AND_READ_SQL),
    (blocks.table_from_query, blocks.TABLE_FROM_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql)


def test_sorts_are_ordered(spark, sf_small):
    ids = [r.id for r in blocks.employees_by_id(spark, sf_small).collect()]
    assert ids == sorted(ids)
    points = [r.points for r in blocks.results_by_points(spark, sf_small).collect()]
    assert points == sorted(points, reverse=True)
