"""Race traces, season deciders, streaks, standings changes, strengths and forecasts against plain Python versions."""

import math
from collections import defaultdict
from itertools import combinations, groupby
from statistics import median

import numpy as np
import pytest

from oracle import norm
from pitwall import jobs
from pitwall.plans import careers, forecast, race_traces, standings, strength


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def table(spark, source, name):
    return [r.asDict() for r in spark.read.parquet(f"{source}/{name}.parquet").collect()]


def rows(frame):
    return sorted((tuple(norm(x) for x in r) for r in frame.collect()), key=repr)


def expected(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def laps_of(spark, source):
    cars = defaultdict(dict)
    for r in table(spark, source, "lap_times"):
        cars[r["raceId"], r["driverId"]][r["lap"]] = r
    return cars


def stops_of(spark, source):
    stops = defaultdict(set)
    for r in table(spark, source, "pit_stops"):
        stops[r["raceId"], r["driverId"]].add(r["lap"])
    return stops


def current(spark, source):
    """Current results of known races, each with its race."""
    races = {r["raceId"]: r for r in table(spark, source, "races")}
    latest = {}
    for r in sorted(table(spark, source, "results"), key=lambda r: r["file_date"]):
        latest[r["resultId"]] = r
    return [r | {"race": races[r["raceId"]]} for r in latest.values() if r["raceId"] in races]


def test_race_gap_trace(spark, source):
    elapsed = {}
    for car, laps in laps_of(spark, source).items():
        for lap in laps:
            times = [laps[k]["milliseconds"] if k in laps else None for k in range(1, lap + 1)]
            elapsed[car, lap] = None if None in times else sum(times)
    fields = defaultdict(list)
    for ((race, _), lap), ms in elapsed.items():
        if ms is not None:
            fields[race, lap].append(ms)
    wanted = []
    for ((race, driver), lap), ms in elapsed.items():
        field = fields[race, lap]
        ahead = [x for x in field if ms is not None and x < ms]
        wanted.append((race, driver, lap, ms, None if ms is None else ms - min(field), ms - max(ahead) if ahead else None))
    assert rows(jobs.race_gap_trace(spark, source)) == expected(wanted)


def test_on_track_overtakes(spark, source):
    cars, stops, found = laps_of(spark, source), stops_of(spark, source), defaultdict(int)
    known = {race for race, _ in stops}
    by_race = defaultdict(list)
    for race, driver in cars:
        by_race[race].append(driver)
    for race in known & set(by_race):
        for a in by_race[race]:
            for b in by_race[race]:
                x, y = cars[race, a], cars[race, b]
                for lap in x:
                    if all(k in c for c in (x, y) for k in (lap - 1, lap)) and not {lap - 1, lap} & (stops[race, a] | stops[race, b]):
                        found[race, a, b] += x[lap - 1]["position"] > y[lap - 1]["position"] and x[lap]["position"] < y[lap]["position"]
    assert rows(jobs.on_track_overtakes(spark, source)) == expected((*key, n) for key, n in found.items() if n)


def test_stint_pace_trend(spark, source):
    stops, wanted = stops_of(spark, source), []
    known = {race for race, _ in stops}
    for (race, driver), laps in laps_of(spark, source).items():
        bounds = [0, *sorted(s for s in stops.get((race, driver), ()) if s < max(laps)), max(laps)]
        for stint, (before, end) in enumerate(zip(bounds, bounds[1:]), 1):
            used = [(k, laps[k]["milliseconds"]) for k in sorted(laps) if before + 1 < k < end and laps[k]["milliseconds"] is not None]
            if race in known and len(used) >= 3:
                wanted.append((race, driver, stint, len(used), median((y - x) / (j - i) for (i, x), (j, y) in combinations(used, 2))))
    assert rows(jobs.stint_pace_trend(spark, source)) == expected(wanted)


def test_title_decided_round(spark, source):
    seasons, wanted = defaultdict(list), []
    for r in current(spark, source):
        seasons[r["race"]["year"]].append(r)
    for year, own in seasons.items():
        rounds = sorted({r["race"]["round"] for r in own})
        for place, last in enumerate(rounds):
            totals, later = defaultdict(float), defaultdict(float)
            for r in own:
                (totals if r["race"]["round"] <= last else later)[r["driverId"] if r["race"]["round"] <= last else (r["raceId"], r["driverId"])] += r["points"]
            best = defaultdict(lambda: -math.inf)
            for (race, _), points in later.items():
                best[race] = max(best[race], points)
            first, *rest = sorted(totals.items(), key=lambda x: -x[1])
            rival = max([0.0, *(p for _, p in rest)])
            if first[1] > rival + sum(best.values()):
                wanted.append((year, last, first[0], first[1] - rival, len(rounds) - place - 1))
                break
    assert wanted and rows(jobs.title_decided_round(spark, source)) == expected(wanted)


def plain_streaks(results):
    kinds = {"win": lambda r: r["position"] == 1, "podium": lambda r: r["position"] in (1, 2, 3), "points": lambda r: r["points"] > 0}
    drivers, wanted = defaultdict(list), []
    for r in results:
        drivers[r["driverId"]].append(r)
    for driver, own in drivers.items():
        own.sort(key=lambda r: (r["race"]["date"] is None, r["race"]["date"] or 0, r["raceId"], r["resultId"]))
        for kind, hit in kinds.items():
            runs = [list(g) for is_hit, g in groupby(own, hit) if is_hit]
            if runs:
                best = max(runs, key=len)
                wanted.append((driver, kind, len(best), best[0]["raceId"], best[-1]["raceId"]))
    return wanted


def test_driver_longest_streaks(spark, source):
    assert rows(jobs.driver_longest_streaks(spark, source)) == expected(plain_streaks(current(spark, source)))


def test_standings_changes(spark, source):
    date = "2021-03-21"
    feeds = {n: spark.read.parquet(f"{source}/{n}.parquet") for n in jobs.MART_FEEDS}

    def table_until(limit):
        from pitwall.plans.marts import race_results
        from pitwall.plans.processed import CLEANERS
        mart = race_results(*(CLEANERS[n](f.where(f.file_date <= limit), "", None) for n, f in feeds.items()))
        return {tuple(r)[:4]: tuple(r)[4:] for r in standings.driver_standings(mart).collect()}

    old, new, wanted = table_until(date), table_until("9999"), []
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            pairs = [x for pair in zip(a or (None,) * 3, b or (None,) * 3) for x in pair]
            wanted.append((*key, "added" if a is None else "removed" if b is None else "changed", *pairs))
    found = jobs.standings_changes(spark, source)
    assert wanted and rows(found) == expected(wanted)
    swapped = jobs.standings_changes(spark, source, "9999", date)
    assert swapped.where("change = 'removed'").count() == found.where("change = 'added'").count()
    assert jobs.standings_changes(spark, source, date, date).count() == 0


def test_driver_and_car_strength(spark, source):
    races = defaultdict(list)
    for r in current(spark, source):
        if r["position"] is not None:
            races[r["raceId"]].append(r)
    names, entries = {}, []
    for own in races.values():
        for r in own if len(own) > 1 else ():
            worse = sum(x["position"] > r["position"] for x in own) + (sum(x["position"] == r["position"] for x in own) - 1) / 2
            pair = [names.setdefault(key, len(names)) for key in (("driver", r["driverId"], None), ("team", r["constructorId"], r["race"]["year"]))]
            entries.append((*pair, worse / (len(own) - 1) - 0.5))
    left, right = np.eye(len(names)), np.zeros(len(names))
    sizes = np.zeros(len(names), int)
    for d, t, y in entries:
        left[d, d] += 1
        left[t, t] += 1
        left[d, t] += 1
        left[t, d] += 1
        right[[d, t]] += y
        sizes[[d, t]] += 1
    effects = np.linalg.solve(left, right)
    found = {(r.kind, r.id, r.race_year): (r.results, r.strength) for r in jobs.driver_and_car_strength(spark, source).collect()}
    assert found.keys() == names.keys()
    assert all(found[key][0] == sizes[i] and abs(found[key][1] - 0.5 - effects[i]) < 1e-8 for key, i in names.items())


def test_forecast_knows_nothing_of_the_future(spark, source):
    feeds = [spark.read.parquet(f"{source}/{n}.parquet") for n in ("results", "races", "qualifying")]
    found = forecast.podium_forecast(*feeds).collect()
    assert all(0 <= r.podium_chance <= 1 for r in found)
    known = current(spark, source)
    assert {r.result_id for r in found} == {r["resultId"] for r in known if r["race"]["year"] >= 2021}
    past = [r["position"] in (1, 2, 3) for r in known if r["race"]["year"] < 2021]
    share = sum(past) / len(past)
    loss = lambda chance: -np.mean([math.log(max(chance(r) if r.podium else 1 - chance(r), 1e-12)) for r in found])
    if len(found) >= 100:
        assert loss(lambda r: r.podium_chance) <= 0.9 * loss(lambda r: share)
    dates = {r["raceId"]: r["race"]["date"] for r in known}
    turn = sorted({dates[r.race_id] for r in found if dates[r.race_id]})[len(found) // 60]
    after = [race for race, date in dates.items() if date and date >= turn]
    changed = feeds[0].withColumn("position", forecast.F.when(feeds[0].raceId.isin(after), 1).otherwise(feeds[0].position))
    again = {r.result_id: r.podium_chance for r in forecast.podium_forecast(changed, *feeds[1:]).collect()}
    assert all(math.isclose(again[r.result_id], r.podium_chance, rel_tol=1e-9) for r in found if dates[r.race_id] and dates[r.race_id] <= turn)
    assert any(not math.isclose(again[r.result_id], r.podium_chance, rel_tol=1e-6) for r in found)


def test_no_rows(spark, sf_small):
    names = ("results", "races", "qualifying", "lap_times", "pit_stops")
    results, races, qualifying, lap_times, pit_stops = (spark.read.parquet(f"{sf_small}/{n}.parquet").where("false") for n in names)
    for frame in (race_traces.race_gap_trace(lap_times), race_traces.on_track_overtakes(lap_times, pit_stops),
                  race_traces.stint_pace_trend(lap_times, pit_stops), careers.title_decided_round(results, races),
                  careers.driver_longest_streaks(results, races), strength.driver_and_car_strength(results, races),
                  forecast.podium_forecast(results, races, qualifying)):
        assert frame.collect() == []


def test_undercut_attempts(spark, source):
    cars, stops, wanted = laps_of(spark, source), stops_of(spark, source), []
    places = defaultdict(dict)
    for (race, driver), laps in cars.items():
        for lap, row in laps.items():
            places[race, lap][driver] = row["position"]
    for (race, driver), own in stops.items():
        for k in own:
            place = places[race, k - 1].get(driver)
            for rival in [r for r, p in places[race, k - 1].items() if place is not None and p == place - 1]:
                later = sorted(s for s in stops.get((race, rival), ()) if s > k)
                if k in stops.get((race, rival), ()) or not later or later[0] > k + 5 or any(k < s <= later[0] for s in own):
                    continue
                after = places[race, later[0] + 1]
                wanted.append((race, driver, k, rival, later[0], after[driver] < after[rival] if {driver, rival} <= after.keys() else None))
    assert wanted and rows(jobs.undercut_attempts(spark, source)) == expected(wanted)


def test_driver_aging_curve(spark, source):
    fields, scores = defaultdict(list), defaultdict(list)
    for r in current(spark, source):
        if r["position"] is not None:
            fields[r["raceId"]].append(r)
    for own in fields.values():
        for r in own if len(own) > 1 else ():
            worse = sum(x["position"] > r["position"] for x in own) + (sum(x["position"] == r["position"] for x in own) - 1) / 2
            scores[r["driverId"], r["race"]["year"]].append(worse / (len(own) - 1))
    means = {key: sum(x) / len(x) for key, x in scores.items()}
    born = {r["driverId"]: r["dob"] for r in sorted(table(spark, source, "drivers"), key=lambda r: r["file_date"])}
    changes = defaultdict(list)
    for (driver, year), mean in means.items():
        dob = born.get(driver) or ""
        if (driver, year - 1) in means and len(dob) == 10 and dob[4] == "-":
            changes[year - int(dob[:4])].append(mean - means[driver, year - 1])
    level, wanted = 0.0, []
    for age in sorted(changes):
        mean = sum(changes[age]) / len(changes[age])
        level += mean
        wanted.append((age, len(changes[age]), mean, level))
    assert wanted and rows(jobs.driver_aging_curve(spark, source)) == expected(wanted)


def test_dashboard_cube(spark, source):
    mart = [r.asDict() for r in jobs.race_results_view(spark, source).collect()]
    dimensions, wanted = ("race_year", "circuit_location", "driver_nationality", "team_name"), []
    for size in range(5):
        for kept in combinations(dimensions, size):
            groups = defaultdict(list)
            for r in mart:
                groups[tuple(r[d] if d in kept else None for d in dimensions)].append(r)
            wanted += [(",".join(kept), *key, len(own), len({r["driver_name"] for r in own} - {None}),
                        sum(r["position"] == 1 for r in own), sum(r["points"] for r in own)) for key, own in groups.items()]
    assert rows(jobs.dashboard_cube(spark, source)) == expected(wanted)


def test_every_results_row_is_accounted_for(spark, source):
    ids = {n: {r[k] for r in table(spark, source, n)} for n, k in (("circuits", "circuitId"), ("drivers", "driverId"), ("constructors", "constructorId"))}
    races = {r["raceId"]: r["circuitId"] for r in table(spark, source, "races")}
    delivered, latest, seen, wanted = table(spark, source, "results"), {}, set(), defaultdict(int)
    for r in delivered:
        latest[r["resultId"]] = max(latest.get(r["resultId"], ""), r["file_date"])
    for r in delivered:
        key = r["resultId"], r["file_date"]
        reasons = [("copy", key in seen), ("superseded", r["file_date"] < latest[r["resultId"]]), ("unknown_race", r["raceId"] not in races),
                   ("unknown_circuit", races.get(r["raceId"]) not in ids["circuits"]), ("unknown_driver", r["driverId"] not in ids["drivers"]),
                   ("unknown_constructor", r["constructorId"] not in ids["constructors"]), ("published", True)]
        seen.add(key)
        wanted[r["file_date"], next(name for name, applies in reasons if applies)] += 1
    assert rows(jobs.results_row_accounting(spark, source)) == expected((*key, n) for key, n in wanted.items())
