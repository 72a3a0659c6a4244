"""Table versions, deliveries taken back, and merged files."""

import os

import pytest
from pyspark.sql import functions as F
from pitwall.layout import Layout
from pitwall.operators.current import latest_per_key
from pitwall.plans import rollback
from pitwall.plans.ingest import load_time
from pitwall.plans.tables import processed_view


def rows(frame):
    return sorted((str(r) for r in frame.select(*sorted(frame.columns)).collect()))


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    at = load_time()
    return {n: processed_view(spark, odd_dir, n, at=at) for n in ("constructors", "drivers", "results", "pit_stops")}


def tables(spark, feeds, layout):
    return {n: rows(rollback.current_table(spark, layout, n, f.schema)) for n, f in feeds.items()}


def loaded_without(feeds, *dates):
    return {n: rows(latest_per_key(f.where(~F.col("file_date").isin(list(dates))), rollback.KEYS[n])) for n, f in feeds.items()}


def test_taking_deliveries_back_and_loading_them_again(spark, tmp_path, feeds):
    layout = Layout(str(tmp_path))
    rollback.load_current_tables(spark, feeds, layout)
    first = tables(spark, feeds, layout)
    assert first == loaded_without(feeds, "none")
    dates = sorted({r.file_date for n in ("drivers", "results") for r in feeds[n].select("file_date").distinct().collect()})
    early, late = dates[0], dates[-1]
    counts = {r.table_name: r for r in rollback.take_back_delivery(spark, feeds, layout, late).collect()}
    after = tables(spark, feeds, layout)
    assert after == loaded_without(feeds, late) and set(counts) == set(feeds)
    for name, r in counts.items():
        held = sum(f"file_date='{late}'" in x for x in first[name])
        assert r.row_count == len(after[name]) and r.removed == len(first[name]) - len(after[name]) and r.restored == held - r.removed

    again = rollback.take_back_delivery(spark, feeds, layout, late)
    assert again.agg(F.sum(F.col("removed") + F.col("restored"))).first()[0] == 0 and tables(spark, feeds, layout) == after
    rollback.take_back_delivery(spark, feeds, layout, early)
    assert tables(spark, feeds, layout) == loaded_without(feeds, early, late)
    rollback.load_delivery(spark, feeds, layout, late)
    assert tables(spark, feeds, layout) == loaded_without(feeds, early)
    rollback.load_delivery(spark, feeds, layout, early)
    assert tables(spark, feeds, layout) == first


def test_a_version_from_a_delivery_taken_back_does_not_return(spark, tmp_path):
    # Made-up circuit that three deliveries name differently.
    named = spark.createDataFrame([(1, "a", "2021-01-01"), (1, "b", "2021-01-02"), (1, "c", "2021-01-03")], "circuit_id long, name string, file_date string")
    feeds, layout = {"circuits": named}, Layout(str(tmp_path))
    rollback.load_current_tables(spark, feeds, layout)
    for date, name, counts in (("2021-01-02", "c", (0, 0, 1)), ("2021-01-03", "a", (0, 1, 1)), ("2021-01-01", None, (1, 0, 0))):
        assert tuple(rollback.take_back_delivery(spark, feeds, layout, date).first())[1:] == counts
        assert [r.name for r in rollback.current_table(spark, layout, "circuits", named.schema).collect()] == ([name] if name else [])
