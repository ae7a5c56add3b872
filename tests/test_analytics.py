"""Football reports against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from sportlake.plans import analytics as A

REPORTS = [
    "league_standings", "home_advantage", "clean_sheets", "head_to_head", "team_form_last5",
    "goal_minute_distribution", "running_score", "comeback_wins", "first_goal_outcomes",
    "stat_league_averages", "xg_vs_goals", "top_scorers", "player_discipline", "yellow_card_suspensions",
    "scoring_streaks", "substitution_timing", "penalty_conversion", "squad_profile", "player_transfers",
    "team_season_summary", "most_leagues_in_sport",
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    fn = getattr(A, name + "_from")
    sql = getattr(A, name.upper() + "_SQL")
    assert_same(fn(spark, root), duck(root), sql)


def test_season_is_a_whole_token(spark):
    from pyspark.sql import functions as F

    from sportlake.functions.columns import season_from_file

    df = spark.createDataFrame(
        [("file:/x/events-10002-2022-2023.json",), ("events-4-2024-2025-retry.json",), ("leagues.json",)], ["p"]
    )
    got = [r[0] for r in df.select(season_from_file(F.col("p"))).collect()]
    assert got == ["2022-2023", "2024-2025", None]


def test_most_leagues_in_sport_top_k(spark, sf001):
    from sportlake.plans import football as FB

    full = A.most_leagues_in_sport(FB.load_leagues(spark, sf001)).collect()
    top = A.most_leagues_in_sport(FB.load_leagues(spark, sf001), k=2).collect()
    assert top == full[:2]
    counts = [r.league_count for r in full]
    assert counts == sorted(counts, reverse=True)
