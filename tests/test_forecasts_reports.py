"""Features before kick-off, forecasts, match documents and table tests."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same, duck
from sportlake.plans import forecasts, quality, reports
from sportlake.plans.reference_sql import TYPED_CTES, latest_matches_sql, once_per_sql, typed_sql

JOBS = [
    ("prematch_features", forecasts.prematch_features_from, forecasts.PREMATCH_FEATURES_SQL),
    ("table_tests", quality.table_tests_job, quality.TABLE_TESTS_SQL),
]


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), duck(root), sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_reports_hold_every_record_in_order(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got, con = reports.match_reports_job(spark, root, f"{tmp_path}/reports"), duck(root)
    matches = f"SELECT event_id, match_status, home_score, venue_name FROM ({latest_matches_sql()})"
    assert assert_same(got.select("event_id", "match_status", "home_score", "venue_name"), con, matches) > 0
    incidents = got.selectExpr("event_id", "posexplode(incidents) AS (place, i)").selectExpr("event_id", "place", "i.timeline_id", "i.minute", "i.side", "i.type", "i.player_name")
    once = once_per_sql(typed_sql("timeline"), "(event_id, timeline_id)", "timeline")
    assert assert_same(incidents, con, f"""
        SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY minute NULLS LAST, timeline_id) - 1 AS place, timeline_id, minute,
               CASE is_home WHEN 'Yes' THEN 'home' WHEN 'No' THEN 'away' END AS side, timeline_type AS type, player_name
        FROM ({once}) WHERE event_id IN (SELECT event_id FROM ({matches}))""") > 0
    values = got.selectExpr("event_id", "posexplode(statistics) AS (place, s)").selectExpr("event_id", "place", "s.stat_name", "s.home_value", "s.away_value")
    assert assert_same(values, con, f"""
        WITH {TYPED_CTES}, d AS (SELECT DISTINCT event_id, stat_name, home_value, away_value FROM ts WHERE event_id IN (SELECT event_id FROM lm))
        SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY stat_name NULLS FIRST, home_value NULLS FIRST, away_value NULLS FIRST) - 1 AS place,
               stat_name, home_value, away_value FROM d""") > 0
    files = [f"{tmp_path}/reports/{f}" for f in os.listdir(f"{tmp_path}/reports") if f.endswith(".json")]
    lines = [json.loads(line) for f in files for line in open(f)]
    assert len(lines) == got.count() and all(set(line) == set(got.columns) for line in lines)


def test_fitted_goals_are_the_minimum():
    rng = np.random.default_rng(1)
    design, goals = rng.integers(-1, 2, (80, 7)).astype(float), rng.poisson(1.5, 80).astype(float)
    found = forecasts.fit_goals(design, goals)
    loss = lambda w: np.exp(design @ w).sum() - goals @ design @ w + 0.5 * w @ w
    assert all(loss(found) < loss(found + 1e-3 * rng.normal(size=7)) for _ in range(50))


def test_result_chances_by_summing_scores():
    poisson = lambda m, k: math.exp(-m) * m**k / math.factorial(k)
    means = [(1.4, 1.1), (0.01, 3.0), (6.0, 5.5)]
    for (home, away), got in zip(means, forecasts.result_chances(*np.array(means).T), strict=True):
        sums = [0.0, 0.0, 0.0]
        for i in range(60):
            for j in range(60):
                sums[(i == j) + 2 * (i < j)] += poisson(home, i) * poisson(away, j)
        assert np.allclose(got, sums, atol=1e-9)


def test_forecast_of_open_matches(spark, sf001):
    found = forecasts.fixture_forecast_from(spark, sf001).toPandas()
    assert len(found) and found.event_id.is_unique and (found[["home_goals", "away_goals"]] > 0).all(axis=None)
    assert (found[["p_home", "p_draw", "p_away"]].sum(axis=1) - 1).abs().max() < 1e-9
    rows = pd.DataFrame([(i, 1, "1", "2", 3.0, 0.0, False) for i in range(9)] + [(9, 1, "1", "2", None, None, True), (10, 1, "8", "9", None, None, True)],
                        columns=["event_id", "league_id", "home", "away", "home_score", "away_score", "is_open"])
    strong, unknown = forecasts.league_forecast(rows).itertuples()
    assert strong.p_home > 0.8 and strong.home_goals > unknown.home_goals > unknown.away_goals
