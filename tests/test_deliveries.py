"""Deliveries of raw JSON files, requests derived from them, and title odds."""

from __future__ import annotations

import itertools
import json

import pandas as pd
import pytest
from sportlake.plans.title_odds import league_odds, season_title_odds_from


# The match, its incident and its statistics below are made up for the test.
MATCH = {"idEvent": " 5 ", "strEvent": "Alba vs Brio", "idLeague": 4370, "strLeague": "First", "strSport": "Soccer", "strHomeTeam": "Alba ",
         "strAwayTeam": "Brio", "idHomeTeam": "1", "idAwayTeam": "2", "intHomeScore": 2, "intAwayScore": "1", "strStatus": "Match Finished"}
INCIDENT = {"idTimeline": "9", "idEvent": "5", "strTimeline": "Goal", "strTimelineDetail": "Penalty", "strHome": "Yes", "strPlayer": "Ann", "intTime": "7", "strSeason": "2024-2025"}
STATISTIC = {"idEvent": "5", "strStat": "Fouls", "intHome": "11", "intAway": "55%"}


def _delivery(spark, match):
    files = {"events-4370-2024-2025.json": {"schedule": [match, match]}, "event-timeline-5.json": {"lookup": [INCIDENT]},
             "event-stats-5.json": {"lookup": [STATISTIC]}, "event-stats-6.json": {"lookup": "none"}, "event-stats-7.json": {"message": "busy"}, "event-stats-8.json": {"lookup": None}}
    rows = [(f"file:/in/{name}", json.dumps(body, indent=1)) for name, body in files.items()] + [("file:/in/teams-1.json", '{"list": ['), ("file:/in/players-1.json", None)]
    return spark.createDataFrame(rows, "file_uri string, content string")


def test_odds_match_all_possible_endings():
    played = [(1, "1", "2", 1.0), (2, "2", "3", 0.0), (3, "3", "1", -2.0), (4, "3", "2", 1.0)]
    left = [(5, "2", "1"), (6, "1", "3"), (7, "2", "3")]
    rows = pd.DataFrame([(e, 8, h, a, m) for e, h, a, m in played] + [(e, 8, h, a, None) for e, h, a in left], columns=["event_id", "league_id", "home", "away", "margin"])
    got = league_odds(rows).set_index("team_id")
    points, shares = {1: 6, 2: 1, 3: 4}, (0.5, 0.25, 0.25)
    first, mean = dict.fromkeys(points, 0.0), dict.fromkeys(points, 0.0)
    for ending in itertools.product(range(3), repeat=3):
        final, chance = dict(points), 1.0
        for result, (_, h, a) in zip(ending, left, strict=True):
            chance *= shares[result]
            final[int(h)] += (3, 1, 0)[result]
            final[int(a)] += (0, 1, 3)[result]
        top = [t for t in final if final[t] == max(final.values())]
        for t in final:
            mean[t] += chance * final[t]
            first[t] += chance * (t in top) / len(top)
    for t in points:
        assert got.points[t] == points[t] and got.open_matches[t] == 2
        assert abs(got.expected_points[t] - mean[t]) < 1e-5 and abs(got.p_first[t] - first[t]) < 0.02


def test_title_odds_sum_to_one(spark, sf001):
    odds = season_title_odds_from(spark, sf001).toPandas()
    assert len(odds) and (odds.groupby("league_id").p_first.sum() - 1).abs().max() < 1e-6
    assert (odds.expected_points >= odds.points).all()
