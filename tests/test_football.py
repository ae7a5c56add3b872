"""Loaders and marts against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from sportlake.plans import football as FB

LOADERS = [
    ("leagues", FB.load_leagues, FB.LOAD_LEAGUES_SQL),
    ("seasons", FB.load_seasons, FB.LOAD_SEASONS_SQL),
    ("teams", FB.load_teams, FB.LOAD_TEAMS_SQL),
    ("players", FB.load_players, FB.LOAD_PLAYERS_SQL),
    ("matches", FB.load_matches, FB.LOAD_MATCHES_SQL),
    ("timeline", FB.load_match_timeline, FB.LOAD_MATCH_TIMELINE_SQL),
    ("stats", FB.load_match_stats, FB.LOAD_MATCH_STATS_SQL),
]

MARTS = [
    ("event_outlook", FB.event_outlook_from, FB.EVENT_OUTLOOK_SQL),
    ("event_log", FB.event_log_from, FB.EVENT_LOG_SQL),
    ("players_timeline", FB.players_timeline_from, FB.PLAYERS_TIMELINE_SQL),
    ("team_performance_metrics", FB.team_performance_metrics_from, FB.TEAM_PERFORMANCE_METRICS_SQL),
    ("players_performance", FB.players_performance_from, FB.PLAYERS_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", LOADERS, ids=[x[0] for x in LOADERS])
def test_loader_matches_reference(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    n = assert_same(fn(spark, root), duck(root), sql)
    assert n > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", MARTS, ids=[x[0] for x in MARTS])
def test_mart_matches_reference(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    n = assert_same(fn(spark, root), duck(root), sql)
    assert n > 0


def test_team_mart_equals_regrouped_join(spark, sf001):
    """The mart skips the final regroup; regrouping must change nothing."""
    from pyspark.sql import functions as F

    tpm = FB.team_performance_metrics_from(spark, sf001)
    regrouped = tpm.groupBy(*FB.CONTEXT).agg(*[F.sum(c).alias(c) for c, _ in FB.METRICS])
    assert tpm.count() == regrouped.count()
    assert tpm.exceptAll(regrouped.select(*tpm.columns)).count() == 0


def test_loader_output_columns(spark, sf001):
    m = FB.load_matches(spark, sf001)
    assert m.columns[-2:] == ["source_file", "ingested_at"]
    types = dict(m.dtypes)
    assert types["event_id"] == "bigint" and types["home_score"] == "int"
    assert types["event_timestamp_utc"] == "timestamp" and types["is_postponed"] == "boolean"
