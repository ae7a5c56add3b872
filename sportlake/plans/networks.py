"""Team and player networks: Elo ratings, PageRank of results, assist groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportlake.functions import columns as C
from sportlake.operators.graph import connected_components, pagerank
from sportlake.operators.rank import global_row_number
from sportlake.plans import football as FB
from sportlake.plans.analytics import current_matches

ELO_START = 1500.0
ELO_K = 20.0

ELO_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("rating", T.DoubleType()),
    T.StructField("matches", T.LongType()), T.StructField("peak_rating", T.DoubleType()),
])


def rated_matches(matches: DataFrame, timed: bool = True) -> DataFrame:
    """Finished current match records with both scores and both team ids
    (different); with ``timed``, also a known kick-off time."""
    cur = current_matches(matches).where(
        C.is_finished("match_status", "home_score", "away_score")
        & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    if timed:
        cur = cur.where(F.col("event_timestamp_utc").isNotNull())
    return cur.select("event_id", "event_timestamp_utc", "event_date", "home_team_id", "away_team_id",
                      "home_score", "away_score")


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component's matches in kick-off order."""
    pdf = pdf.sort_values(["event_timestamp_utc", "event_id"], kind="mergesort")
    rating: dict[int, float] = {}
    played: dict[int, int] = {}
    peak: dict[int, float] = {}
    for h, a, hs, as_ in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["home_score"], pdf["away_score"]):
        rh, ra = rating.get(h, ELO_START), rating.get(a, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        actual = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        delta = ELO_K * (actual - expected)
        rating[h], rating[a] = rh + delta, ra - delta
        for t in (h, a):
            played[t] = played.get(t, 0) + 1
            peak[t] = max(peak.get(t, rating[t]), rating[t])
    teams = list(rating)
    return pd.DataFrame({
        "team_id": pd.Series(teams, dtype="int64"),
        "rating": pd.Series([rating[t] for t in teams], dtype="float64"),
        "matches": pd.Series([played[t] for t in teams], dtype="int64"),
        "peak_rating": pd.Series([peak[t] for t in teams], dtype="float64"),
    })


def team_elo_ratings(matches: DataFrame) -> DataFrame:
    """Elo rating of every team after replaying all finished matches in order.

    Elo is a sequential recurrence, but ratings only flow between teams that
    meet, so each connected component of the "played against" graph (in
    practice, a league) is replayed independently, one component per group
    of ``applyInPandas``, all components in parallel.
    """
    games = rated_matches(matches)
    comps = connected_components(games.select(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst")))
    keyed = games.join(comps.select(F.col("vertex").alias("home_team_id"), "component"), "home_team_id")
    return keyed.groupBy("component").applyInPandas(_replay, ELO_SCHEMA)


def team_elo_ratings_from(spark: SparkSession, root: str) -> DataFrame:
    return team_elo_ratings(FB.keyed_rows(spark, root, "matches"))


def result_edges(matches: DataFrame) -> DataFrame:
    """A loss passes weight 1 from loser to winner; a draw 0.5 each way."""
    g = rated_matches(matches, timed=False)
    h, a = F.col("home_team_id"), F.col("away_team_id")
    hs, as_ = F.col("home_score"), F.col("away_score")
    edges = F.when(hs > as_, F.array(F.struct(a.alias("src"), h.alias("dst"), F.lit(1.0).alias("weight")))).when(
        hs < as_, F.array(F.struct(h.alias("src"), a.alias("dst"), F.lit(1.0).alias("weight")))).otherwise(
        F.array(F.struct(h.alias("src"), a.alias("dst"), F.lit(0.5).alias("weight")),
                F.struct(a.alias("src"), h.alias("dst"), F.lit(0.5).alias("weight"))))
    return g.select(F.inline(edges))


def team_pagerank(matches: DataFrame) -> DataFrame:
    """PageRank of teams over results, ranked by score then team id.

    Teams in matches that produce no edge still count as vertices; every
    finished match produces an edge, so the vertex set is all teams played.
    """
    scores = pagerank(result_edges(matches)).select(F.col("vertex").alias("team_id"), "score")
    return global_row_number(scores, [F.desc("score"), F.asc("team_id")], "rank")


def team_pagerank_from(spark: SparkSession, root: str) -> DataFrame:
    return team_pagerank(FB.keyed_rows(spark, root, "matches"))


def assist_links(timeline: DataFrame) -> DataFrame:
    """Distinct unordered scorer-assistant pairs of normal goals."""
    g = timeline.where(
        (F.col("timeline_type") == "Goal") & (F.col("timeline_detail") == "Normal Goal")
        & F.col("player_id").isNotNull() & F.col("assist_id").isNotNull()
        & (F.col("player_id") != 0) & (F.col("assist_id") != 0) & (F.col("player_id") != F.col("assist_id"))
    )
    return g.select(F.least("player_id", "assist_id").alias("src"),
                    F.greatest("player_id", "assist_id").alias("dst")).distinct()


def assist_network_components(timeline: DataFrame) -> DataFrame:
    """Connected groups of players linked by goals and assists."""
    links = assist_links(timeline)
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    link_counts = links.join(comps.select(F.col("vertex").alias("src"), "component"), "src").groupBy(
        "component").agg(F.count("*").alias("links"))
    return comps.join(sizes, "component").join(link_counts, "component").select(
        F.col("vertex").alias("player_id"), F.col("component").alias("component_id"), "component_size", "links")


def assist_network_components_from(spark: SparkSession, root: str) -> DataFrame:
    return assist_network_components(FB.keyed_rows(spark, root, "timeline"))
