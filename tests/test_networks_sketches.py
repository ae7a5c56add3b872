"""Graph jobs against brute-force versions, and sketches against exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from sportlake.plans import football as FB
from sportlake.plans import networks as NW


def _games(spark, root, timed=True):
    return NW.rated_matches(FB.load_matches(spark, root), timed).toPandas()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_elo_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    games = _games(spark, root).sort_values(["event_timestamp_utc", "event_id"])
    rating, played, peak = {}, {}, {}
    for r in games.itertuples():
        h, a = r.home_team_id, r.away_team_id
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r.home_score > r.away_score else 0.5 if r.home_score == r.away_score else 0.0
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (h, a):
            played[t] = played.get(t, 0) + 1
            peak[t] = max(peak.get(t, rating[t]), rating[t])
    got = {r.team_id: r for r in NW.team_elo_ratings_from(spark, root).collect()}
    assert set(got) == set(rating)
    for t, r in got.items():
        assert r.rating == pytest.approx(rating[t], abs=1e-9)
        assert r.peak_rating == pytest.approx(peak[t], abs=1e-9)
        assert r.matches == played[t]


def test_pagerank_equals_power_iteration(spark, sf001):
    games = _games(spark, sf001, timed=False)
    teams = sorted(set(games.home_team_id) | set(games.away_team_id))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for r in games.itertuples():
        h, a = idx[r.home_team_id], idx[r.away_team_id]
        if r.home_score > r.away_score:
            w[a, h] += 1
        elif r.home_score < r.away_score:
            w[h, a] += 1
        else:
            w[h, a] += 0.5
            w[a, h] += 0.5
    out = w.sum(axis=1)
    x = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = x[out == 0].sum()
        flow = (x[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        x = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.team_id: r for r in NW.team_pagerank_from(spark, sf001).collect()}
    assert sum(r.score for r in got.values()) == pytest.approx(1.0, abs=1e-9)
    order = sorted(teams, key=lambda t: (-x[idx[t]], t))
    for t in teams:
        assert got[t].score == pytest.approx(x[idx[t]], abs=1e-9)
    assert [got[t].rank for t in order] == list(range(1, n + 1))


def test_pagerank_operator_with_dangling_vertices(spark):
    from sportlake.operators.graph import pagerank

    # Small made-up graph: 4 and 5 have no out-edges, 1->2 appears twice.
    rows = [(1, 2, 1.0), (1, 2, 2.0), (2, 3, 1.0), (3, 1, 0.5), (3, 4, 1.0), (1, 5, 1.0), (6, 1, 1.0)]
    got = {r.vertex: r.score for r in pagerank(spark.createDataFrame(rows, "src long, dst long, weight double")).collect()}
    teams = [1, 2, 3, 4, 5, 6]
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for s_, d_, wt in rows:
        w[idx[s_], idx[d_]] += wt
    out = w.sum(axis=1)
    x = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = x[out == 0].sum()
        flow = (x[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        x = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(teams)
    for t in teams:
        assert got[t] == pytest.approx(x[idx[t]], abs=1e-9)


def test_components_equal_union_find(spark, sf001):
    links = NW.assist_links(FB.load_match_timeline(spark, sf001)).toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links.itertuples():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    got = {r.player_id: r for r in NW.assist_network_components_from(spark, sf001).collect()}
    assert {k: r.component_id for k, r in got.items()} == want
    sizes = {min(g): len(g) for g in groups.values()}
    assert all(r.component_size == sizes[r.component_id] for r in got.values())
    n_links = links.assign(c=links.src.map(want)).groupby("c").size().to_dict()
    assert all(r.links == n_links[r.component_id] for r in got.values())


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number_matches_sorted_order(spark, parts):
    from pyspark.sql import functions as F

    from sportlake.operators.rank import global_row_number

    rng = np.random.default_rng(7)
    # Made-up rows: heavy ties on the score, some NULL scores, a unique id.
    scores = [None if i % 11 == 0 else float(rng.integers(0, 5)) for i in range(500)]
    rows = [(i, s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id long, score double")
    got = global_row_number(df, [F.desc_nulls_last("score"), F.asc("id")], "rank", partitions=parts).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert sorted((r.rank, r.id) for r in got) == [(k + 1, r[0]) for k, r in enumerate(expected)]
