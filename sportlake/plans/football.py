"""Football loaders and marts.

Loaders turn the landed feed tables into typed entity tables. The marts answer
"how did each team, and each player, do in each match":

* ``event_outlook``: one context row per match side and season,
* ``event_log``: 20 metric columns per match side,
* ``players_timeline``: seven incident counters per match side, player,
  assistant and minute,
* ``team_performance_metrics`` and ``players_performance``: the two marts.

Every function takes and returns DataFrames, so a caller composing them gets
one plan per output and Catalyst sees through all layers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.operators import normalize as N
from sportlake.operators.reshape import match_sides, metric_log
from sportlake.plans.reference_sql import TYPED_CTES, typed_sql
from sportlake.session import run_folder
from sportlake.sources.sinks import publish, write_parquet
from sportlake.sources.feeds import read_feed

# The context columns of a match side, in output order.
CONTEXT = ["event_id", "league_name", "sport_name", "homeaway", "team_name", "season", "venue_name", "country_name"]

# The 20 metrics in output order: (column, metric label). Labels compare
# exactly, case included; "score" and "point" come from the match itself.
METRICS = [
    ("Shots_on_Goal", "Shots on Goal"),
    ("Shots_outsidebox", "Shots outsidebox"),
    ("Shots_insidebox", "Shots insidebox"),
    ("Goalkeeper_Saves", "Goalkeeper Saves"),
    ("score", "score"),
    ("Blocked_Shots", "Blocked Shots"),
    ("Shots_off_Goal", "Shots off Goal"),
    ("Passes_accurate", "Passes accurate"),
    ("Fouls", "Fouls"),
    ("Total_passes", "Total passes"),
    ("Passes_pct", "Passes %"),
    ("Total_Shots", "Total Shots"),
    ("goals_prevented", "goals_prevented"),
    ("Corner_Kicks", "Corner Kicks"),
    ("Offsides", "Offsides"),
    ("Yellow_Cards", "Yellow Cards"),
    ("Red_Cards", "Red Cards"),
    ("expected_goals", "expected_goals"),
    ("points", "point"),
    ("Ball_Possession", "Ball Possession"),
]

# The 18 statistic labels the feed sends that the metric models recognise.
KNOWN_STAT_LABELS = [label for _, label in METRICS if label not in ("score", "point")]

# The seven incident counters in output order: (column, type, detail or None for any).
COUNTERS = [
    ("yellow_cards", "Card", "Yellow Card"),
    ("red_cards", "Card", "Red Card"),
    ("var", "Var", None),
    ("subst", "subst", None),
    ("normal_goals", "Goal", "Normal Goal"),
    ("penalties", "Goal", "Penalty"),
    ("own_goals", "Goal", "Own Goal"),
]

PLAYER_KEYS = ["player_name", "assist_name", "minute"]


# ---------------------------------------------------------------- loaders

def typed_feed(spark: SparkSession, root: str, feed: str, ingested_at: Column | None = None) -> DataFrame:
    """Read a landed feed table and type it as its loader does."""
    return N.normalize(read_feed(spark, root, feed), feed, ingested_at)


def load_leagues(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "leagues", ingested_at)


def load_seasons(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "seasons", ingested_at)


def load_teams(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "teams", ingested_at)


def load_players(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "players", ingested_at)


def load_matches(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "matches", ingested_at)


def load_match_timeline(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "timeline", ingested_at)


def load_match_stats(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    return typed_feed(spark, root, "stats", ingested_at)


# ------------------------------------------------------------------ marts

def event_outlook(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """One context row per match side and season.

    The season comes only from the match's incidents, so a match without
    incidents is absent and a match with two season spellings appears twice.
    The timeline is reduced to its distinct ``(event_id, season)`` pairs before
    the join, so the join never sees one row per incident.
    """
    seasons = timeline.select("event_id", "season").distinct()
    return match_sides(matches).join(seasons, "event_id", "inner").select(*CONTEXT).distinct()


def _metric_sums(value: Column, label: Column) -> list[Column]:
    return [F.sum(F.when(label == lab, value)).alias(col) for col, lab in METRICS]


def event_log(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """20 metric columns per ``(event_id, homeaway)``.

    Conditional sums over one metric log, so one shuffle with partial
    aggregation; a metric without a value is NULL, never 0.
    """
    log = metric_log(matches, stats)
    return log.groupBy("event_id", "homeaway").agg(*_metric_sums(F.col("value"), F.col("stat_name")))


def players_timeline(timeline: DataFrame) -> DataFrame:
    """Seven incident counters per match, side, player, assistant and minute."""
    typ, det = F.col("timeline_type"), F.col("timeline_detail")
    counts = []
    for col, t, d in COUNTERS:
        cond = (typ == t) if d is None else ((typ == t) & (det == d))
        counts.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(col))
    keyed = timeline.select(
        "event_id", C.side_label("is_home").alias("homeaway"), *PLAYER_KEYS, "timeline_type", "timeline_detail"
    )
    out = keyed.groupBy("event_id", "homeaway", *PLAYER_KEYS).agg(*counts)
    return out.select("event_id", "homeaway", *[c for c, _, _ in COUNTERS], *PLAYER_KEYS)


def players_performance(outlook: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Match context for each player-minute row; a NULL side never matches."""
    joined = outlook.join(player_rows, ["event_id", "homeaway"], "inner")
    return joined.select(*CONTEXT, *[c for c, _, _ in COUNTERS], *PLAYER_KEYS)


def team_performance_metrics(outlook: DataFrame, log: DataFrame) -> DataFrame:
    """The 20 metrics for each match side and season.

    ``outlook`` is distinct on the eight context columns and ``log`` is unique
    on ``(event_id, homeaway)``, so the join already yields one row per
    context; regrouping by the context would change nothing and is skipped.
    """
    joined = outlook.join(log, ["event_id", "homeaway"], "inner")
    return joined.select(*CONTEXT, *[c for c, _ in METRICS])


# ------------------------------------------------------ marts from a feed root

def football_tables(spark: SparkSession, root: str, ingested_at: Column | None = None) -> dict[str, DataFrame]:
    """Typed matches, timeline and statistics of a feed root, sharing one load time."""
    at = ingested_at if ingested_at is not None else N.load_time()
    return {
        "matches": load_matches(spark, root, at),
        "timeline": load_match_timeline(spark, root, at),
        "stats": load_match_stats(spark, root, at),
    }


def keyed_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Typed rows with their required keys, before the loader's whole-row dedup.

    For consumers that only use distinct values (such as the outlook's
    ``(event_id, season)`` pairs), the dedup cannot change the answer, and
    skipping it saves a shuffle of every column of the feed; the scan then
    reads only the columns the consumer selects.
    """
    return N.require_keys(N.type_records(read_feed(spark, root, feed), feed), N.SPECS[feed].keys)


def keyed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Typed matches, timeline and statistics without the whole-row dedup, for
    jobs that only take the current record per key or distinct values."""
    at = N.load_time()
    return {
        "matches": N.require_keys(N.type_records(read_feed(spark, root, "matches"), "matches", at), ["event_id"]),
        "timeline": N.require_keys(N.type_records(read_feed(spark, root, "timeline"), "timeline", at),
                                   ["timeline_id", "event_id"]),
        "stats": load_match_stats(spark, root, at),
    }


def outlook_from(spark: SparkSession, root: str) -> DataFrame:
    return event_outlook(keyed_rows(spark, root, "matches"), keyed_rows(spark, root, "timeline"))


def team_performance_metrics_from(spark: SparkSession, root: str) -> DataFrame:
    matches = load_matches(spark, root)
    return team_performance_metrics(outlook_from(spark, root), event_log(matches, load_match_stats(spark, root)))


def players_performance_from(spark: SparkSession, root: str) -> DataFrame:
    return players_performance(outlook_from(spark, root), players_timeline(load_match_timeline(spark, root)))


def event_outlook_from(spark: SparkSession, root: str) -> DataFrame:
    return outlook_from(spark, root)


def event_log_from(spark: SparkSession, root: str) -> DataFrame:
    t = football_tables(spark, root)
    return event_log(t["matches"], t["stats"])


def players_timeline_from(spark: SparkSession, root: str) -> DataFrame:
    return players_timeline(load_match_timeline(spark, root))


# ------------------------------------------------------------ reference SQL

def _sides_sql(cols: str = "event_id, league_name, sport_name, {side} AS homeaway, {team} AS team_name, venue_name, country_name") -> str:
    home = cols.format(side="'home'", team="home_team_name")
    away = cols.format(side="'away'", team="away_team_name")
    return f"SELECT {home} FROM tm UNION ALL SELECT {away} FROM tm"


def _points_sql(own: str, other: str) -> str:
    return f"CASE WHEN {own} > {other} THEN 3 WHEN {own} = {other} THEN 1 WHEN {own} < {other} THEN 0 END"


_METRIC_LOG_SQL = (
    "SELECT event_id, 'home' AS homeaway, stat_name, home_value AS value FROM ts "
    "UNION ALL SELECT event_id, 'away', stat_name, away_value FROM ts "
    "UNION ALL SELECT event_id, 'home', 'score', CAST(home_score AS DOUBLE) FROM tm "
    "UNION ALL SELECT event_id, 'away', 'score', CAST(away_score AS DOUBLE) FROM tm "
    f"UNION ALL SELECT event_id, 'home', 'point', CAST({_points_sql('home_score', 'away_score')} AS DOUBLE) FROM tm "
    f"UNION ALL SELECT event_id, 'away', 'point', CAST({_points_sql('away_score', 'home_score')} AS DOUBLE) FROM tm"
)
_METRIC_SUMS_SQL = ", ".join(f"SUM(CASE WHEN stat_name = '{lab}' THEN value END) AS {col}" for col, lab in METRICS)
_COUNTERS_SQL = ", ".join(
    f"COUNT(*) FILTER (WHERE timeline_type = '{t}'" + (f" AND timeline_detail = '{d}'" if d else "") + f") AS {c}"
    for c, t, d in COUNTERS
)

_OUTLOOK_CTE = (
    f"sides AS ({_sides_sql()}), "
    "outlook AS (SELECT DISTINCT s.event_id, s.league_name, s.sport_name, s.homeaway, s.team_name, t.season, "
    "s.venue_name, s.country_name FROM sides s JOIN tl t ON s.event_id = t.event_id)"
)
_PLAYERS_CTE = (
    "pt AS (SELECT event_id, CASE WHEN is_home = 'Yes' THEN 'home' WHEN is_home = 'No' THEN 'away' END AS homeaway, "
    f"{_COUNTERS_SQL}, player_name, assist_name, minute FROM tl GROUP BY ALL)"
)

EVENT_OUTLOOK_SQL = f"WITH {TYPED_CTES}, {_OUTLOOK_CTE} SELECT * FROM outlook"

EVENT_LOG_SQL = (
    f"WITH {TYPED_CTES}, mlog AS ({_METRIC_LOG_SQL}) "
    f"SELECT event_id, homeaway, {_METRIC_SUMS_SQL} FROM mlog GROUP BY event_id, homeaway"
)

PLAYERS_TIMELINE_SQL = f"WITH {TYPED_CTES}, {_PLAYERS_CTE} SELECT * FROM pt"

TEAM_PERFORMANCE_METRICS_SQL = (
    f"WITH {TYPED_CTES}, {_OUTLOOK_CTE}, mlog AS ({_METRIC_LOG_SQL}), "
    f"elog AS (SELECT event_id, homeaway, {_METRIC_SUMS_SQL} FROM mlog GROUP BY event_id, homeaway) "
    "SELECT o.event_id, o.league_name, o.sport_name, o.homeaway, o.team_name, o.season, o.venue_name, o.country_name, "
    + ", ".join(f"SUM(e.{c}) AS {c}" for c, _ in METRICS)
    + " FROM outlook o JOIN elog e ON o.event_id = e.event_id AND o.homeaway = e.homeaway GROUP BY ALL"
)

PLAYERS_PERFORMANCE_SQL = (
    f"WITH {TYPED_CTES}, {_OUTLOOK_CTE}, {_PLAYERS_CTE} "
    "SELECT o.event_id, o.league_name, o.sport_name, o.homeaway, o.team_name, o.season, o.venue_name, o.country_name, "
    + ", ".join(f"p.{c}" for c, _, _ in COUNTERS)
    + ", p.player_name, p.assist_name, p.minute FROM outlook o JOIN pt p ON o.event_id = p.event_id AND o.homeaway = p.homeaway"
)


# ------------------------------------------------------------------- jobs

def run_loader(spark: SparkSession, root: str, feed: str, target: str, ingested_at: Column | None = None) -> DataFrame:
    """Type one feed and write it to ``target``, replacing the previous version."""
    write_parquet(typed_feed(spark, root, feed, ingested_at), target)
    return spark.read.parquet(target)


def load_leagues_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the leagues feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "leagues", run_folder(spark, "load-leagues"))


def load_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the seasons feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "seasons", run_folder(spark, "load-seasons"))


def load_teams_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the teams feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "teams", run_folder(spark, "load-teams"))


def load_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the players feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "players", run_folder(spark, "load-players"))


def load_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the matches feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "matches", run_folder(spark, "load-matches"))


def load_match_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the timeline feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "timeline", run_folder(spark, "load-timeline"))


def load_match_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stats feed under ``root`` into a typed table in a fresh run folder."""
    return run_loader(spark, root, "stats", run_folder(spark, "load-stats"))


def team_performance_metrics_job(spark: SparkSession, root: str, as_table: bool = False,
                                 name: str = "team_performance_metrics") -> DataFrame:
    """Build the team mart and publish it as a view (default) or a table."""
    return publish(team_performance_metrics_from(spark, root), name, as_table)


def players_performance_job(spark: SparkSession, root: str, as_table: bool = False,
                            name: str = "players_performance") -> DataFrame:
    """Build the player mart and publish it as a view (default) or a table."""
    return publish(players_performance_from(spark, root), name, as_table)

# Typed entity tables, as each loader returns them (load time aside).
LOAD_LEAGUES_SQL = typed_sql("leagues")
LOAD_SEASONS_SQL = typed_sql("seasons")
LOAD_TEAMS_SQL = typed_sql("teams")
LOAD_PLAYERS_SQL = typed_sql("players")
LOAD_MATCHES_SQL = typed_sql("matches")
LOAD_MATCH_TIMELINE_SQL = typed_sql("timeline")
LOAD_MATCH_STATS_SQL = typed_sql("stats")
