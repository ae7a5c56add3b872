"""Title odds of a running season, from the matches still to play."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.plans.analytics import current_matches
from sportlake.plans.football import keyed_rows

SEASON = "2025-2026"
#: Simulated ends of the season; a chance is off by 0.004 at most (one standard error).
RUNS, SEED = 20_000, 3
ODDS_SCHEMA = "league_id long, team_id long, points long, open_matches long, expected_points double, p_first double"


def league_odds(matches: pd.DataFrame) -> pd.DataFrame:
    """Odds of one league from its matches: event_id, league_id, home, away, margin (NULL if still open)."""
    matches = matches.sort_values("event_id")
    played, left = matches[matches.margin.notna()], matches[matches.margin.isna()]
    if played.empty:
        return pd.DataFrame(columns=["league_id", "team_id", "points", "open_matches", "expected_points", "p_first"])
    margins = np.sign(played.margin.to_numpy(dtype=float))
    shares = np.array([(margins == sign).mean() for sign in (1, 0, -1)])
    teams = sorted({t for side in (matches.home, matches.away) for t in side.dropna()}, key=int)

    def gained(rows: pd.DataFrame) -> np.ndarray:
        """Points of each team (last axis) from each match, for a home win, a draw and an away win."""
        home, away = (np.array([[t == x for t in teams] for x in side], dtype=np.float32).reshape(len(rows), len(teams)) for side in (rows.home, rows.away))
        return np.stack([3 * home, home + away, 3 * away])

    points = sum(gained(played[margins == sign])[k].sum(axis=0) for k, sign in enumerate((1, 0, -1)))
    gains = gained(left)
    results = np.random.default_rng(SEED).choice(3, size=(RUNS, len(left)), p=shares).astype(np.int8)
    final = points + sum((results == k).astype(np.float32) @ gains[k] for k in range(3))
    first = final == final.max(axis=1, keepdims=True)
    return pd.DataFrame({
        "league_id": matches.league_id.iloc[0], "team_id": [int(t) for t in teams], "points": points.astype(np.int64),
        "open_matches": (gains[1].sum(axis=0)).astype(np.int64),
        "expected_points": points + np.tensordot(shares, gains.sum(axis=1, dtype=np.float64), axes=1),
        "p_first": (first / first.sum(axis=1, keepdims=True)).mean(axis=0),
    })


def season_title_odds(matches: DataFrame, season: str = SEASON) -> DataFrame:
    """Each team's chance of finishing the season with most points, and its expected final points.

    Open matches end like the league's played ones, in the same shares of home
    wins, draws and away wins. Teams level on top share the title. One task
    holds one league's season, a few hundred matches.
    """
    current = current_matches(matches).where(C.season_from_file("source_file") == season)
    played = C.is_finished("match_status", "home_score", "away_score")
    rows = current.where(F.coalesce(played, F.lit(False)) | (F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())).select(
        "event_id", "league_id", F.col("home_team_id").cast("string").alias("home"), F.col("away_team_id").cast("string").alias("away"),
        F.when(played, F.col("home_score") - F.col("away_score")).cast("double").alias("margin"),
    )
    return rows.groupBy("league_id").applyInPandas(league_odds, ODDS_SCHEMA)


def season_title_odds_from(spark: SparkSession, root: str) -> DataFrame:
    """Title odds of every league in the running season."""
    return season_title_odds(keyed_rows(spark, root, "matches"))
