"""What is known before kick-off, and forecasts of the matches still to play."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.plans.analytics import current_matches
from sportlake.plans.football import keyed_rows
from sportlake.plans.reference_sql import FINISHED_SQL, TYPED_CTES

RUNNING_SEASON = "2025-2026"

# -------------------------------------------------------- features per side

#: Means over the latest matches, and how many of those count.
FORM = ["goals_for", "goals_against", "shots_on_goal", "possession", "expected_goals"]
FORM_MATCHES = 5
#: Statistics by label, and their columns.
FORM_STATISTICS = {"Shots on Goal": "shots_on_goal", "Ball Possession": "possession", "expected_goals": "expected_goals"}


def prematch_features(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """For each side of every match: the team's record and form in counted matches that kicked off before.

    Windows run over one team's matches. A side finds its form through the number of
    earlier counted matches, so matches at the same moment never see each other.
    """
    sides = F.inline(F.array(*(
        F.struct(F.lit(side).alias("homeaway"), F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_score").alias("goals_for"), F.col(f"{other}_score").alias("goals_against"))
        for side, other in (("home", "away"), ("away", "home"))
    )))
    known = current_matches(matches).where("event_timestamp_utc IS NOT NULL AND home_team_id <> away_team_id")
    counted = F.coalesce(C.is_finished("match_status", "home_score", "away_score"), F.lit(False))
    rows = known.select("event_id", F.col("event_timestamp_utc").alias("kickoff"), counted.alias("counted"), sides)

    of_side = F.inline(F.array(*(F.struct(F.lit(side).alias("homeaway"), F.col(f"{side}_value").alias("value")) for side in ("home", "away"))))
    values = stats.where(F.col("stat_name").isin(*FORM_STATISTICS)).select("event_id", "stat_name", of_side)
    values = values.groupBy("event_id", "homeaway").agg(*(F.avg(F.when(F.col("stat_name") == label, F.col("value"))).alias(c) for label, c in FORM_STATISTICS.items()))

    in_order = Window.partitionBy("team_id").orderBy("kickoff", "event_id")
    latest = in_order.rowsBetween(1 - FORM_MATCHES, 0)
    form = rows.where("counted").join(values, ["event_id", "homeaway"], "left").select(
        "team_id", F.row_number().over(in_order).cast("bigint").alias("earlier_matches"), F.col("kickoff").alias("last_kickoff"), *(F.avg(c).over(latest).alias(c) for c in FORM))
    before = Window.partitionBy("team_id").orderBy(F.unix_seconds("kickoff")).rangeBetween(Window.unboundedPreceding, -1)
    placed = rows.select("event_id", "homeaway", "team_id", "kickoff", F.coalesce(F.sum(F.col("counted").cast("bigint")).over(before), F.lit(0)).alias("earlier_matches"))
    rest = F.floor((F.unix_seconds("kickoff") - F.unix_seconds("last_kickoff")) / 86400).cast("int")
    return placed.join(form, ["team_id", "earlier_matches"], "left").select("event_id", "homeaway", "team_id", "kickoff", "earlier_matches", rest.alias("rest_days"), *FORM)


def prematch_features_from(spark: SparkSession, root: str) -> DataFrame:
    """Features of all matches under ``root``."""
    return prematch_features(keyed_rows(spark, root, "matches"), keyed_rows(spark, root, "stats"))


_SIDES_SQL = " UNION ALL ".join(
    f"SELECT event_id, '{a}' AS homeaway, {a}_team_id AS team_id, event_timestamp_utc AS kickoff, {a}_score AS gf, {b}_score AS ga, coalesce({FINISHED_SQL}, false) AS counted "
    "FROM lm WHERE event_timestamp_utc IS NOT NULL AND home_team_id <> away_team_id" for a, b in (("home", "away"), ("away", "home")))

PREMATCH_FEATURES_SQL = f"""
WITH {TYPED_CTES}, s AS ({_SIDES_SQL}),
v AS (SELECT event_id, 'home' AS homeaway, stat_name, home_value AS value FROM ts UNION ALL SELECT event_id, 'away', stat_name, away_value FROM ts),
x AS (SELECT event_id, homeaway, {", ".join(f"avg(value) FILTER (stat_name = '{label}') AS {c}" for label, c in FORM_STATISTICS.items())} FROM v GROUP BY ALL),
e AS (SELECT s.event_id, s.homeaway, p.kickoff, p.gf, p.ga, x.*  EXCLUDE (event_id, homeaway),
             row_number() OVER (PARTITION BY s.event_id, s.homeaway ORDER BY p.kickoff DESC, p.event_id DESC) AS back
      FROM s JOIN s p ON p.team_id = s.team_id AND p.counted AND p.kickoff < s.kickoff LEFT JOIN x ON x.event_id = p.event_id AND x.homeaway = p.homeaway),
a AS (SELECT event_id, homeaway, count(*) AS n, max(kickoff) AS last, avg(gf) FILTER (back <= 5) AS goals_for, avg(ga) FILTER (back <= 5) AS goals_against,
             {", ".join(f"avg({c}) FILTER (back <= 5) AS {c}" for c in FORM_STATISTICS.values())} FROM e GROUP BY ALL)
SELECT s.event_id, s.homeaway, s.team_id, s.kickoff, coalesce(n, 0) AS earlier_matches, CAST(floor(epoch(s.kickoff - last) / 86400) AS INTEGER) AS rest_days, {", ".join(FORM)}
FROM s LEFT JOIN a ON a.event_id = s.event_id AND a.homeaway = s.homeaway
"""

# ---------------------------------------------------------------- forecasts

FORECAST = "event_id long, league_id long, home_team_id long, away_team_id long, home_goals double, away_goals double, p_home double, p_draw double, p_away double"
#: Weight of the penalty on squared parameters.
PENALTY = 0.5


def fit_goals(design: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Parameters of a Poisson regression with a penalty on their squares, by Newton's method with halved steps."""
    loss = lambda w: np.exp(design @ w).sum() - goals @ design @ w + PENALTY * w @ w
    found = np.zeros(design.shape[1])
    for _ in range(100):
        mean = np.exp(design @ found)
        slope = design.T @ (mean - goals) + 2 * PENALTY * found
        step = np.linalg.solve((design.T * mean) @ design + 2 * PENALTY * np.eye(len(found)), slope)
        while loss(found - step) > loss(found) + 1e-12:
            step /= 2
        found = found - step
        if np.abs(step).max() < 1e-12:
            break
    return found


def result_chances(home: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Chances of a home win, a draw and an away win (columns) if both sides score independently at these means."""
    goals = np.arange(int(20 + 10 * max(home.max(initial=1), away.max(initial=1))))
    factorials = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
    own, other = (np.exp(goals * np.log(mean)[:, None] - mean[:, None] - factorials) for mean in (home, away))
    draw = (own * other).sum(1)
    win = (own[:, 1:] * np.cumsum(other, axis=1)[:, :-1]).sum(1)
    return np.column_stack([win, draw, 1 - win - draw])


def league_forecast(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast one league's open matches from its counted ones; `is_open` tells them apart."""
    rows = rows.sort_values("event_id")
    played, left = rows[~rows.is_open], rows[rows.is_open]
    if played.empty or left.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in FORECAST.split(", ")])
    teams = {t: i for i, t in enumerate(sorted({*played.home, *played.away}))}

    def design(matches: pd.DataFrame) -> np.ndarray:
        """Rows of all home sides, then of all away sides: level, home side, attack and defence of each team."""
        home, away = (np.array([[t == x for x in teams] for t in side], dtype=float).reshape(len(matches), len(teams)) for side in (matches.home, matches.away))
        one = np.ones((len(matches), 1))
        return np.vstack([np.hstack([one, one, home, -away]), np.hstack([one, 0 * one, away, -home])])

    fitted = fit_goals(design(played), np.concatenate([played.home_score, played.away_score]).astype(float))
    home, away = np.exp(design(left) @ fitted).reshape(2, -1)
    return pd.DataFrame({
        "event_id": left.event_id, "league_id": left.league_id, "home_team_id": left.home.astype("int64"), "away_team_id": left.away.astype("int64"),
        "home_goals": home, "away_goals": away, **dict(zip(("p_home", "p_draw", "p_away"), result_chances(home, away).T)),
    })


def fixture_forecast(matches: DataFrame, season: str = RUNNING_SEASON) -> DataFrame:
    """Expected goals of both sides, and the chances of each result, for every open match of a season.

    Goals follow the attack of one team and the defence of the other, fitted to all counted
    matches of the league. One task holds one league, a few hundred matches a season.
    """
    known = current_matches(matches).where("home_team_id IS NOT NULL AND away_team_id IS NOT NULL")
    is_open = ~F.coalesce(C.is_finished("match_status", "home_score", "away_score"), F.lit(False))
    rows = known.where(~is_open | F.coalesce(C.season_from_file("source_file") == season, F.lit(False)))
    columns = [F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"), "home_score", "away_score", is_open.alias("is_open")]
    return rows.select("event_id", "league_id", *columns).groupBy("league_id").applyInPandas(league_forecast, FORECAST)


def fixture_forecast_from(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the running season."""
    return fixture_forecast(keyed_rows(spark, root, "matches"))
