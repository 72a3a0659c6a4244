"""Approximate percentiles: returned values sit within 1% of the exact ranks."""

import math
from collections import defaultdict

import pytest

from oracle import duck
from pitwall import jobs

TIMED_LAPS = """
WITH laps AS (SELECT * FROM (SELECT DISTINCT * FROM lap_times)
              QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
                                         ORDER BY file_date DESC) = 1),
ra AS (SELECT * FROM (SELECT DISTINCT * FROM races)
       QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)
SELECT ra.circuitId, l.milliseconds FROM laps l JOIN ra ON l.raceId = ra.raceId
WHERE l.milliseconds IS NOT NULL
"""


def within(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return hi >= lo and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_percentiles_within_rank_tolerance(spark, request, which):
    source = request.getfixturevalue(which)
    by_circuit = defaultdict(list)
    for circuit, ms in duck(source).execute(TIMED_LAPS).fetchall():
        by_circuit[circuit].append(ms)
    got = {r.circuit_id: r for r in jobs.approx_lap_time_percentiles(spark, source).collect()}
    assert set(got) == set(by_circuit)
    for circuit, values in by_circuit.items():
        row = got[circuit]
        assert row.laps == len(values)
        assert within(values, row.p50_ms, 0.5) and within(values, row.p90_ms, 0.9)
