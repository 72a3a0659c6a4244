"""Race documents and title odds against plain Python versions."""

import json
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest

from pitwall import jobs
from pitwall.plans import race_documents, title_odds


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def latest(spark, source, name, key):
    """The current row of each key."""
    found = {}
    for r in sorted(spark.read.parquet(f"{source}/{name}.parquet").collect(), key=lambda r: r.file_date):
        found[r[key]] = r
    return found


def test_race_documents(spark, source):
    circuits, drivers, teams = (latest(spark, source, n, k) for n, k in (("circuits", "circuitId"), ("drivers", "driverId"), ("constructors", "constructorId")))
    best, stops, entries = {}, defaultdict(dict), defaultdict(list)
    for r in spark.read.parquet(f"{source}/lap_times.parquet").collect():
        if r.milliseconds is not None:
            best[r.raceId, r.driverId] = min(r.milliseconds, best.get((r.raceId, r.driverId), r.milliseconds))
    for r in spark.read.parquet(f"{source}/pit_stops.parquet").collect():
        stops[r.raceId, r.driverId][r.stop] = r.lap
    for r in sorted(latest(spark, source, "results", "resultId").values(), key=lambda r: (r.positionOrder, r.resultId)):
        name = drivers[r.driverId].name if r.driverId in drivers else None
        car = r.raceId, r.driverId
        entries[r.raceId].append((r.resultId, r.driverId, f"{name.forename} {name.surname}" if name and None not in tuple(name) else None,
                                  teams[r.constructorId].name if r.constructorId in teams else None, r.positionText, r.points, best.get(car),
                                  [lap for _, lap in sorted(stops[car].items())]))
    wanted = {i: (r.year, r.name, circuits[r.circuitId].name if r.circuitId in circuits else None, entries[i])
              for i, r in latest(spark, source, "races", "raceId").items()}
    documents = jobs.publish_race_documents(spark, source).collect()
    assert len(documents) == len(wanted)
    assert {r.race_id: (r.race_year, r.race_name, r.circuit_name, [tuple(e) for e in r.entries]) for r in documents} == wanted


def test_documents_are_lines_in_season_folders_and_replaced(spark, sf_small, tmp_path):
    documents = race_documents.race_documents(*jobs.delivered(spark, sf_small, *jobs.MART_FEEDS, "lap_times", "pit_stops"))
    path = str(tmp_path / "documents")
    seasons = sorted({r.race_year for r in race_documents.publish_race_documents(spark, documents, path).collect()})
    race_documents.publish_race_documents(spark, documents.where(documents.race_year > seasons[0]), path)
    assert sorted(int(f.name.split("=")[1]) for f in Path(path).glob("race_year=*")) == seasons[1:]
    lines = [json.loads(x) for f in Path(path).glob("race_year=*/*.json") for x in f.read_text("utf-8").splitlines()]
    assert len(lines) == documents.where(documents.race_year > seasons[0]).count() and all("entries" in x for x in lines)


def exact_chances(scored, still_open):
    """Title shares over every way in which the open rounds can repeat the run ones; ``scored`` is {driver: points by round}."""
    chances, ways = defaultdict(float), list(product(range(len(next(iter(scored.values())))), repeat=still_open))
    for way in ways:
        totals = {d: sum(own) + sum(own[i] for i in way) for d, own in scored.items()}
        top = [d for d, t in totals.items() if t == max(totals.values())]
        for d in top:
            chances[d] += 1 / len(top) / len(ways)
    return {d: (sum(own), chances[d]) for d, own in scored.items()}


def test_title_chances_are_close_to_exact_ones(spark, source):
    races, rounds = latest(spark, source, "races", "raceId"), defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for r in latest(spark, source, "results", "resultId").values():
        if r.raceId in races:
            rounds[races[r.raceId].year][races[r.raceId].round][r.driverId] += r.points
    found = defaultdict(dict)
    for r in jobs.season_title_odds(spark, source).collect():
        found[r.race_year][r.driver_id] = r.points, r.title_chance
    compared = 0
    for year, held in rounds.items():
        run = sorted(held)[:len(held) // 2]
        drivers = {d for k in run for d in held[k]}
        assert set(found[year]) == drivers and (not run or sum(c for _, c in found[year].values()) == pytest.approx(1))
        if run and len(run) ** (len(held) - len(run)) <= 5000:
            wanted = exact_chances({d: [held[k].get(d, 0.0) for k in run] for d in drivers}, len(held) - len(run))
            assert all(found[year][d] == pytest.approx(wanted[d], abs=0.02) for d in drivers)
            compared += 1
    assert compared


def season(spark, points):
    """A made-up season: ``points[round][driver]``, one race for each round."""
    results = [(10 * i + d, i, d, p, "2021-03-21") for i, own in enumerate(points) for d, p in own.items()]
    return (spark.createDataFrame(results, "resultId long, raceId long, driverId long, points float, file_date string"),
            spark.createDataFrame([(i, 2020, i + 1) for i in range(len(points))], "raceId long, year int, round int"))


def test_title_chances_of_a_made_up_season(spark):
    run = [{1: 25.0, 2: 18.0}, {2: 25.0, 3: 18.0}, {1: 12.5, 3: 25.0, 4: 0.0}]
    exact = exact_chances({d: [own.get(d, 0.0) for own in run] for d in (1, 2, 3, 4)}, 3)
    forecasts = []
    for still_open in ([{5: 25.0}, {3: 25.0}, {1: 1.0}], [{4: 99.0}] * 3):
        odds = {r.driver_id: (r.points, r.title_chance) for r in title_odds.season_title_odds(*season(spark, run + still_open)).collect()}
        assert odds.keys() == exact.keys() and all(odds[d] == pytest.approx(exact[d], abs=0.01) for d in exact)
        forecasts.append(odds)
    assert forecasts[0] == forecasts[1]
    level = title_odds.season_title_odds(*season(spark, [{1: 25.0, 2: 25.0, 3: 0.5}]), share=1.0).collect()
    assert {r.driver_id: r.title_chance for r in level} == {1: 0.5, 2: 0.5, 3: 0.0}
    assert title_odds.season_title_odds(*season(spark, [{1: 25.0}])).isEmpty()
