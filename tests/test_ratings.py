"""PageRank over finishing order against a brute-force power iteration."""

from collections import defaultdict

import numpy as np
import pytest

from oracle import duck
from pitwall import jobs

CURRENT_CLASSIFIED = """
SELECT raceId, driverId, position FROM (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
WHERE position IS NOT NULL
"""


def brute_force(rows, d=0.85, tol=1e-12):
    races = defaultdict(list)
    for race, driver, pos in rows:
        races[race].append((driver, pos))
    nodes = sorted({driver for _, driver, _ in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for entries in races.values():
        for a, pa in entries:
            for b, pb in entries:
                if pb < pa:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(10000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        dangling = s[out == 0].sum()
        new = (1 - d) / n + d * (flow + dangling / n)
        done = np.abs(new - s).max() <= tol
        s = new
        if done:
            break
    return dict(zip(nodes, s))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pagerank_matches_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    rows = duck(source).execute(CURRENT_CLASSIFIED).fetchall()
    expected = brute_force(rows)
    got = {r.driver_id: r.score for r in jobs.beat_graph_pagerank(spark, source).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in expected) < 1e-9
