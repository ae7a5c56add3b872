"""Football reports built on the typed tables.

Shared steps:

* ``counted_matches``: the current record of each finished match (one per
  event_id, greatest ``source_file`` then greatest row) with the season taken
  from its schedule file name;
* ``team_sides``: one row per team and counted match;
* ``once_per_incident``: one record per incident id;
* ``with_match_league``: the league of an incident's match.

Aggregations run with map-side partial aggregation; windows partition by a
team, match, player or league-season, so no window ever spans the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.operators.latest import latest_per_key
from sportlake.plans import football as FB
from sportlake.plans.reference_sql import COUNTED_CTE, TYPED_CTES, once_per_sql, season_of_file_sql, typed_sql

GOAL_DETAILS = ["Normal Goal", "Penalty", "Own Goal"]
SCORING_DETAILS = ["Normal Goal", "Penalty"]


# ----------------------------------------------------------- shared steps

def current_matches(matches: DataFrame) -> DataFrame:
    """One record per event_id: greatest source_file, then greatest typed row."""
    return latest_per_key(matches, "event_id")


def counted_matches(matches: DataFrame) -> DataFrame:
    """Current records of finished matches with both scores, plus their season."""
    cur = current_matches(matches)
    return cur.where(C.is_finished("match_status", "home_score", "away_score")).withColumn(
        "season", C.season_from_file("source_file")
    )


def team_sides(cm: DataFrame, *extra: str) -> DataFrame:
    """One row per team and match: team_id, goals for and against, opponent."""
    def side(team, opp, gf, ga, label):
        return F.struct(
            F.lit(label).alias("homeaway"), F.col(team).alias("team_id"), F.col(opp).alias("opponent_id"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
        )

    return cm.select(
        "event_id", "league_id", "season", *extra,
        F.inline(F.array(
            side("home_team_id", "away_team_id", "home_score", "away_score", "home"),
            side("away_team_id", "home_team_id", "away_score", "home_score", "away"),
        )),
    )


def once_per_incident(timeline: DataFrame, *columns: str) -> DataFrame:
    """One record per timeline_id, that of the greatest source_file, with only the named columns.

    The record is chosen by comparing the columns it keeps, so naming few of them
    keeps long comments and names out of the scan and the shuffle.
    """
    return latest_per_key(timeline.select("timeline_id", *columns, "source_file"), "timeline_id")


def with_match_league(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach league_id of the incident's current match record; no record, no row."""
    league = current_matches(matches).select("event_id", "league_id")
    return df.join(league, "event_id", "inner")


def goal_incidents(timeline: DataFrame, details=GOAL_DETAILS) -> DataFrame:
    return timeline.where((F.col("timeline_type") == "Goal") & F.col("timeline_detail").isin(*details))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return FB.keyed_tables(spark, root)


# ------------------------------------------------------------- standings

def league_standings(matches: DataFrame) -> DataFrame:
    """League table per league and season with a gap-free position."""
    rows = team_sides(counted_matches(matches)).where(F.col("team_id").isNotNull())
    gf, ga = F.col("goals_for"), F.col("goals_against")
    agg = rows.groupBy("league_id", "season", "team_id").agg(
        F.count("*").alias("played"),
        F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
    )
    agg = agg.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("won") + F.col("drawn")
    )
    return rank_standings(agg)


def rank_standings(table: DataFrame) -> DataFrame:
    w = Window.partitionBy("league_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id")
    )
    return table.withColumn("position", F.row_number().over(w)).select(
        "league_id", "season", "team_id", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points", "position",
    )


def league_standings_from(spark: SparkSession, root: str) -> DataFrame:
    return league_standings(FB.keyed_rows(spark, root, "matches"))


LEAGUE_STANDINGS_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
sides AS (
  SELECT league_id, season, home_team_id AS team_id, home_score AS gf, away_score AS ga FROM cm
  UNION ALL SELECT league_id, season, away_team_id, away_score, home_score FROM cm),
agg AS (
  SELECT league_id, season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM sides WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT league_id, season, team_id, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
       row_number() OVER (PARTITION BY league_id, season
         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS position
FROM agg
"""


def home_advantage(matches: DataFrame) -> DataFrame:
    cm = counted_matches(matches)
    hs, as_ = F.col("home_score"), F.col("away_score")
    out = cm.groupBy("league_id", "season").agg(
        F.count("*").alias("matches"),
        F.count_if(hs > as_).alias("home_wins"),
        F.count_if(hs == as_).alias("draws"),
        F.count_if(hs < as_).alias("away_wins"),
        F.avg(hs).alias("avg_home_goals"),
        F.avg(as_).alias("avg_away_goals"),
    )
    return out.select(
        "league_id", "season", "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / F.col("matches")).alias("home_win_rate"), "avg_home_goals", "avg_away_goals",
    )


def home_advantage_from(spark: SparkSession, root: str) -> DataFrame:
    return home_advantage(FB.keyed_rows(spark, root, "matches"))


HOME_ADVANTAGE_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE}
SELECT league_id, season, count(*) AS matches,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins,
       (count(*) FILTER (WHERE home_score > away_score)) / count(*) AS home_win_rate,
       avg(home_score) AS avg_home_goals, avg(away_score) AS avg_away_goals
FROM cm GROUP BY ALL
"""


def clean_sheets(matches: DataFrame) -> DataFrame:
    rows = team_sides(counted_matches(matches)).where(F.col("team_id").isNotNull())
    return rows.groupBy("league_id", "season", "team_id").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.sum("goals_against").cast("bigint").alias("goals_conceded"),
    )


def clean_sheets_from(spark: SparkSession, root: str) -> DataFrame:
    return clean_sheets(FB.keyed_rows(spark, root, "matches"))


CLEAN_SHEETS_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
sides AS (SELECT league_id, season, home_team_id AS team_id, away_score AS ga FROM cm
          UNION ALL SELECT league_id, season, away_team_id, home_score FROM cm)
SELECT league_id, season, team_id, count(*) AS matches, count(*) FILTER (WHERE ga = 0) AS clean_sheets,
       sum(ga) AS goals_conceded
FROM sides WHERE team_id IS NOT NULL GROUP BY ALL
"""


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record per unordered pair of teams that met."""
    cm = counted_matches(matches).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = cm.select(
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_goals.alias("ga"), b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


def head_to_head_from(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(FB.keyed_rows(spark, root, "matches"))


HEAD_TO_HEAD_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
p AS (SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
             CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS ga,
             CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS gb
      FROM cm WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS team_a_wins,
       count(*) FILTER (WHERE ga < gb) AS team_b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       sum(ga) AS team_a_goals, sum(gb) AS team_b_goals
FROM p GROUP BY ALL
"""


def team_form_last5(matches: DataFrame) -> DataFrame:
    cm = counted_matches(matches).where(
        F.col("event_date").isNotNull() & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    )
    rows = team_sides(cm, "event_date").withColumn("points", C.match_points("goals_for", "goals_against"))
    w = Window.partitionBy("team_id").orderBy("event_date", "event_id").rowsBetween(-4, 0)
    return rows.select(
        "team_id", "event_id", "event_date", F.col("points").cast("int").alias("points"),
        F.sum("points").over(w).cast("bigint").alias("form_points"),
        F.count("*").over(w).cast("int").alias("window_matches"),
    )


def team_form_last5_from(spark: SparkSession, root: str) -> DataFrame:
    return team_form_last5(FB.keyed_rows(spark, root, "matches"))


TEAM_FORM_LAST5_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
c AS (SELECT * FROM cm WHERE event_date IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL),
s AS (SELECT home_team_id AS team_id, event_id, event_date,
             CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS points FROM c
      UNION ALL
      SELECT away_team_id, event_id, event_date,
             CASE WHEN away_score > home_score THEN 3 WHEN away_score = home_score THEN 1 ELSE 0 END FROM c)
SELECT team_id, event_id, event_date, points,
       sum(points) OVER w AS form_points, count(*) OVER w AS window_matches
FROM s WINDOW w AS (PARTITION BY team_id ORDER BY event_date, event_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


# ------------------------------------------------------------------ goals

def minute_band(minute: str = "minute"):
    """Fifteen-minute band of a match minute; a NULL minute is ``unknown``."""
    m = F.col(minute)
    return (
        F.when(m.isNull(), "unknown")
        .when(m <= 15, "0-15").when(m <= 30, "16-30").when(m <= 45, "31-45")
        .when(m <= 60, "46-60").when(m <= 75, "61-75").when(m <= 90, "76-90")
        .otherwise("91+")
    )


def goal_minute_distribution(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    goals = with_match_league(once_per_incident(goal_incidents(timeline), "event_id", "season", "minute"), matches)
    return goals.groupBy("league_id", "season", minute_band().alias("band")).agg(F.count("*").alias("goals"))


def goal_minute_distribution_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return goal_minute_distribution(t["matches"], t["timeline"])


_GOALS_SQL = "SELECT * FROM tl WHERE timeline_type = 'Goal' AND timeline_detail IN ('Normal Goal', 'Penalty', 'Own Goal')"

GOAL_MINUTE_DISTRIBUTION_SQL = f"""
WITH {TYPED_CTES}, g AS ({once_per_sql(_GOALS_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'minute')})
SELECT lm.league_id, g.season,
       CASE WHEN minute IS NULL THEN 'unknown' WHEN minute <= 15 THEN '0-15' WHEN minute <= 30 THEN '16-30'
            WHEN minute <= 45 THEN '31-45' WHEN minute <= 60 THEN '46-60' WHEN minute <= 75 THEN '61-75'
            WHEN minute <= 90 THEN '76-90' ELSE '91+' END AS band,
       count(*) AS goals
FROM g JOIN lm ON g.event_id = lm.event_id GROUP BY ALL
"""


def running_score(timeline: DataFrame) -> DataFrame:
    """Score after each goal, in minute order within each match."""
    goals = goal_incidents(timeline).where(
        F.col("is_home").isin("Yes", "No") & F.col("minute").isNotNull()
    )
    goals = once_per_incident(goals, "event_id", "minute", "is_home").select(
        "event_id", "timeline_id", "minute", C.side_label("is_home").alias("side")
    )
    w = Window.partitionBy("event_id").orderBy("minute", "timeline_id").rowsBetween(Window.unboundedPreceding, 0)
    return goals.select(
        "event_id", "timeline_id", "minute", "side",
        F.sum(F.when(F.col("side") == "home", 1).otherwise(0)).over(w).cast("int").alias("home_goals"),
        F.sum(F.when(F.col("side") == "away", 1).otherwise(0)).over(w).cast("int").alias("away_goals"),
    )


def running_score_from(spark: SparkSession, root: str) -> DataFrame:
    return running_score(FB.keyed_rows(spark, root, "timeline"))


_RUN_GOALS_SQL = _GOALS_SQL + " AND is_home IN ('Yes', 'No') AND minute IS NOT NULL"
_RUNNING_CTE = f"""g AS ({once_per_sql(_RUN_GOALS_SQL, 'timeline_id', 'timeline', 'event_id', 'minute', 'is_home')}),
rs AS (SELECT event_id, timeline_id, minute, CASE WHEN is_home = 'Yes' THEN 'home' ELSE 'away' END AS side,
              CAST(count(*) FILTER (WHERE is_home = 'Yes') OVER w AS INTEGER) AS home_goals,
              CAST(count(*) FILTER (WHERE is_home = 'No') OVER w AS INTEGER) AS away_goals
       FROM g WINDOW w AS (PARTITION BY event_id ORDER BY minute, timeline_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

RUNNING_SCORE_SQL = f"WITH {TYPED_CTES}, {_RUNNING_CTE} SELECT * FROM rs"


def comeback_wins(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Matches won by a side that trailed, with the largest deficit overcome."""
    cm = current_matches(matches).where(
        C.is_finished("match_status", "home_score", "away_score") & (F.col("home_score") != F.col("away_score"))
    ).select("event_id", F.when(F.col("home_score") > F.col("away_score"), "home").otherwise("away").alias("winner_side"))
    rs = running_score(timeline)
    deficit = F.when(
        F.col("winner_side") == "home", F.col("away_goals") - F.col("home_goals")
    ).otherwise(F.col("home_goals") - F.col("away_goals"))
    out = rs.join(cm, "event_id", "inner").groupBy("event_id", "winner_side").agg(
        F.max(deficit).cast("int").alias("max_deficit")
    )
    return out.where(F.col("max_deficit") >= 1)


def comeback_wins_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return comeback_wins(t["matches"], t["timeline"])


COMEBACK_WINS_SQL = f"""
WITH {TYPED_CTES}, {_RUNNING_CTE},
w AS (SELECT event_id, CASE WHEN home_score > away_score THEN 'home' ELSE 'away' END AS winner_side
      FROM lm WHERE match_status IN ('Match Finished', 'FT') AND home_score IS NOT NULL AND away_score IS NOT NULL
        AND home_score <> away_score)
SELECT w.event_id, w.winner_side,
       CAST(max(CASE WHEN w.winner_side = 'home' THEN away_goals - home_goals ELSE home_goals - away_goals END) AS INTEGER) AS max_deficit
FROM rs JOIN w ON rs.event_id = w.event_id GROUP BY ALL HAVING max_deficit >= 1
"""


def first_goal_outcomes(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    first = running_score(timeline).groupBy("event_id").agg(
        F.min(F.struct("minute", "timeline_id", "side")).getField("side").alias("first_side")
    )
    cm = counted_matches(matches).select("event_id", "league_id", "season", "home_score", "away_score")
    j = first.join(cm, "event_id", "inner")
    own = F.when(F.col("first_side") == "home", F.col("home_score")).otherwise(F.col("away_score"))
    other = F.when(F.col("first_side") == "home", F.col("away_score")).otherwise(F.col("home_score"))
    return j.groupBy("league_id", "season").agg(
        F.count("*").alias("matches"),
        F.count_if(own > other).alias("first_scorer_won"),
        F.count_if(own == other).alias("first_scorer_drew"),
        F.count_if(own < other).alias("first_scorer_lost"),
    )


def first_goal_outcomes_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return first_goal_outcomes(t["matches"], t["timeline"])


FIRST_GOAL_OUTCOMES_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE}, {_RUNNING_CTE},
f AS (SELECT event_id, arg_min(side, (minute, timeline_id)) AS first_side FROM rs GROUP BY event_id),
j AS (SELECT cm.league_id, cm.season,
             CASE WHEN first_side = 'home' THEN home_score ELSE away_score END AS own,
             CASE WHEN first_side = 'home' THEN away_score ELSE home_score END AS other
      FROM f JOIN cm ON f.event_id = cm.event_id)
SELECT league_id, season, count(*) AS matches, count(*) FILTER (WHERE own > other) AS first_scorer_won,
       count(*) FILTER (WHERE own = other) AS first_scorer_drew, count(*) FILTER (WHERE own < other) AS first_scorer_lost
FROM j GROUP BY ALL
"""


# ------------------------------------------------------------- statistics

def stat_league_averages(matches: DataFrame, stats: DataFrame) -> DataFrame:
    typed = stats.drop("ingested_at").distinct()
    values = typed.select(
        "event_id", "stat_name", F.explode(F.array("home_value", "away_value")).alias("value")
    ).where(F.col("value").isNotNull())
    league = current_matches(matches).select("event_id", "league_id", C.season_from_file("source_file").alias("season"))
    return values.join(league, "event_id", "inner").groupBy("league_id", "season", "stat_name").agg(
        F.count("*").alias("n_values"), F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def stat_league_averages_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return stat_league_averages(t["matches"], t["stats"])


STAT_LEAGUE_AVERAGES_SQL = f"""
WITH {TYPED_CTES},
d AS (SELECT DISTINCT * FROM ts),
v AS (SELECT event_id, stat_name, home_value AS value FROM d UNION ALL SELECT event_id, stat_name, away_value FROM d)
SELECT lm.league_id, {season_of_file_sql('lm.source_file')} AS season,
       v.stat_name, count(*) AS n_values, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM v JOIN lm ON v.event_id = lm.event_id WHERE value IS NOT NULL GROUP BY ALL
"""


def xg_vs_goals(matches: DataFrame, stats: DataFrame) -> DataFrame:
    cm = counted_matches(matches)
    sides = team_sides(cm).where(F.col("team_id").isNotNull())
    xg = (
        stats.where(F.col("stat_name") == "expected_goals")
        .groupBy("event_id").agg(F.avg("home_value").alias("home"), F.avg("away_value").alias("away"))
        .select("event_id", F.inline(F.array(
            F.struct(F.lit("home").alias("homeaway"), F.col("home").alias("xg")),
            F.struct(F.lit("away").alias("homeaway"), F.col("away").alias("xg")),
        )))
    )
    j = sides.join(xg, ["event_id", "homeaway"], "left")
    return j.groupBy("team_id", "season").agg(
        F.count("*").alias("matches"),
        F.count("xg").alias("matches_with_xg"),
        F.sum("goals_for").cast("bigint").alias("goals"),
        F.sum("xg").alias("xg_total"),
        F.sum(F.col("goals_for") - F.col("xg")).alias("goals_minus_xg"),
    )


def xg_vs_goals_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return xg_vs_goals(t["matches"], t["stats"])


XG_VS_GOALS_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
x AS (SELECT event_id, avg(home_value) AS hx, avg(away_value) AS ax FROM ts WHERE stat_name = 'expected_goals' GROUP BY event_id),
s AS (SELECT cm.home_team_id AS team_id, cm.season, cm.home_score AS goals, x.hx AS xg FROM cm LEFT JOIN x ON cm.event_id = x.event_id
      UNION ALL
      SELECT cm.away_team_id, cm.season, cm.away_score, x.ax FROM cm LEFT JOIN x ON cm.event_id = x.event_id)
SELECT team_id, season, count(*) AS matches, count(xg) AS matches_with_xg, sum(goals) AS goals,
       sum(xg) AS xg_total, sum(goals - xg) AS goals_minus_xg
FROM s WHERE team_id IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- players

def top_scorers(matches: DataFrame, timeline: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scorers per league and season; ties at the boundary kept."""
    goals = goal_incidents(timeline, SCORING_DETAILS).where(
        F.col("player_id").isNotNull() & (F.col("player_id") != 0)
    )
    goals = with_match_league(
        once_per_incident(goals, "event_id", "season", "player_id", "player_name", "timeline_detail"), matches)
    per = goals.groupBy("league_id", "season", "player_id").agg(
        F.count("*").alias("goals"),
        F.count_if(F.col("timeline_detail") == "Penalty").alias("penalties"),
        F.max("player_name").alias("player_name"),
    )
    w = Window.partitionBy("league_id", "season").orderBy(F.desc("goals"))
    ranked = per.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "league_id", "season", "player_id", "player_name", "goals", "penalties", "rank"
    )


def top_scorers_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return top_scorers(t["matches"], t["timeline"])


_SCORING_SQL = ("SELECT * FROM tl WHERE timeline_type = 'Goal' AND timeline_detail IN ('Normal Goal', 'Penalty') "
                "AND player_id IS NOT NULL AND player_id <> 0")

TOP_SCORERS_SQL = f"""
WITH {TYPED_CTES}, g AS ({once_per_sql(_SCORING_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'player_id', 'player_name', 'timeline_detail')}),
p AS (SELECT lm.league_id, g.season, g.player_id, count(*) AS goals,
             count(*) FILTER (WHERE timeline_detail = 'Penalty') AS penalties, max(player_name) AS player_name
      FROM g JOIN lm ON g.event_id = lm.event_id GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY goals DESC) AS INTEGER) AS rank FROM p)
SELECT league_id, season, player_id, player_name, goals, penalties, rank FROM r WHERE rank <= 10
"""


def penalty_conversion(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Penalties taken, scored and missed per league, season and team.

    A taken penalty is a ``Goal`` incident with detail ``Penalty`` (scored) or
    ``Missed Penalty``; each incident counts once. The conversion rate is
    scored over taken. The team is the incident's own team, so a penalty
    counts for the side that took it; incidents without a team or without a
    current match record are left out. One partial aggregation, shuffled on
    (league, season, team).
    """
    pens = timeline.where(
        (F.col("timeline_type") == "Goal") & F.col("timeline_detail").isin("Penalty", "Missed Penalty")
        & F.col("team_id").isNotNull()
    )
    pens = with_match_league(once_per_incident(pens, "event_id", "season", "team_id", "timeline_detail"), matches)
    per = pens.groupBy("league_id", "season", "team_id").agg(
        F.count("*").alias("penalties_taken"),
        F.count_if(F.col("timeline_detail") == "Penalty").alias("penalties_scored"),
        F.count_if(F.col("timeline_detail") == "Missed Penalty").alias("penalties_missed"),
    )
    return per.withColumn("conversion_rate", F.col("penalties_scored") / F.col("penalties_taken"))


def penalty_conversion_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return penalty_conversion(t["matches"], t["timeline"])


_PENALTIES_SQL = ("SELECT * FROM tl WHERE timeline_type = 'Goal' AND timeline_detail IN ('Penalty', 'Missed Penalty') "
                  "AND team_id IS NOT NULL")

PENALTY_CONVERSION_SQL = f"""
WITH {TYPED_CTES}, p AS ({once_per_sql(_PENALTIES_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'team_id', 'timeline_detail')})
SELECT lm.league_id, p.season, p.team_id, count(*) AS penalties_taken,
       count(*) FILTER (WHERE timeline_detail = 'Penalty') AS penalties_scored,
       count(*) FILTER (WHERE timeline_detail = 'Missed Penalty') AS penalties_missed,
       CAST(count(*) FILTER (WHERE timeline_detail = 'Penalty') AS DOUBLE) / count(*) AS conversion_rate
FROM p JOIN lm ON p.event_id = lm.event_id GROUP BY ALL
"""


def player_discipline(timeline: DataFrame) -> DataFrame:
    cards = timeline.where(
        (F.col("timeline_type") == "Card") & F.col("timeline_detail").isin("Yellow Card", "Red Card")
        & F.col("player_id").isNotNull() & (F.col("player_id") != 0)
    )
    cards = once_per_incident(cards, "event_id", "season", "player_id", "player_name", "timeline_detail")
    return cards.groupBy("season", "player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count_if(F.col("timeline_detail") == "Yellow Card").alias("yellow_cards"),
        F.count_if(F.col("timeline_detail") == "Red Card").alias("red_cards"),
        F.count_distinct("event_id").alias("carded_matches"),
    )


def player_discipline_from(spark: SparkSession, root: str) -> DataFrame:
    return player_discipline(FB.keyed_rows(spark, root, "timeline"))


_CARDS_SQL = ("SELECT * FROM tl WHERE timeline_type = 'Card' AND timeline_detail IN ('Yellow Card', 'Red Card') "
              "AND player_id IS NOT NULL AND player_id <> 0")

PLAYER_DISCIPLINE_SQL = f"""
WITH {TYPED_CTES}, c AS ({once_per_sql(_CARDS_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'player_id', 'player_name', 'timeline_detail')})
SELECT season, player_id, max(player_name) AS player_name,
       count(*) FILTER (WHERE timeline_detail = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (WHERE timeline_detail = 'Red Card') AS red_cards,
       count(DISTINCT event_id) AS carded_matches
FROM c GROUP BY ALL
"""


def yellow_card_suspensions(matches: DataFrame, timeline: DataFrame, every: int = 5) -> DataFrame:
    cards = timeline.where(
        (F.col("timeline_type") == "Card") & (F.col("timeline_detail") == "Yellow Card")
        & F.col("player_id").isNotNull() & (F.col("player_id") != 0) & F.col("event_date").isNotNull()
    )
    cards = with_match_league(once_per_incident(cards, "event_id", "season", "player_id", "event_date", "minute"), matches)
    w = Window.partitionBy("player_id", "league_id", "season").orderBy(
        "event_date", F.asc_nulls_first("minute"), "timeline_id"
    )
    n = cards.withColumn("card_count", F.row_number().over(w))
    return n.where(F.col("card_count") % every == 0).select(
        "player_id", "league_id", "season", F.col("card_count").cast("int"), "event_id", "event_date"
    )


def yellow_card_suspensions_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return yellow_card_suspensions(t["matches"], t["timeline"])


_YELLOW_SQL = ("SELECT * FROM tl WHERE timeline_type = 'Card' AND timeline_detail = 'Yellow Card' "
               "AND player_id IS NOT NULL AND player_id <> 0 AND event_date IS NOT NULL")

YELLOW_CARD_SUSPENSIONS_SQL = f"""
WITH {TYPED_CTES}, c AS ({once_per_sql(_YELLOW_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'player_id', 'event_date', 'minute')}),
n AS (SELECT c.player_id, lm.league_id, c.season, c.event_id, c.event_date,
             row_number() OVER (PARTITION BY c.player_id, lm.league_id, c.season
                                ORDER BY c.event_date, c.minute NULLS FIRST, c.timeline_id) AS card_count
      FROM c JOIN lm ON c.event_id = lm.event_id)
SELECT player_id, league_id, season, CAST(card_count AS INTEGER) AS card_count, event_id, event_date
FROM n WHERE card_count % 5 = 0
"""


def scoring_streaks(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Longest run of consecutive team matches with a goal, per player and team.

    Gaps and islands: each team match gets its index in the team's order; a
    run of consecutive indices has a constant ``index - rank`` within the
    player's scored matches.
    """
    cm = counted_matches(matches).where(F.col("event_date").isNotNull())
    tm = team_sides(cm, "event_date").where(F.col("team_id").isNotNull())
    tm = tm.withColumn(
        "idx", F.row_number().over(Window.partitionBy("team_id").orderBy("event_date", "event_id"))
    ).select("team_id", "event_id", "idx")
    scored = goal_incidents(timeline, SCORING_DETAILS).where(
        F.col("player_id").isNotNull() & (F.col("player_id") != 0) & F.col("team_id").isNotNull()
    ).select("event_id", "player_id", "team_id").distinct()
    s = scored.join(tm, ["event_id", "team_id"], "inner")
    s = s.withColumn(
        "grp", F.col("idx") - F.row_number().over(Window.partitionBy("player_id", "team_id").orderBy("idx"))
    )
    runs = s.groupBy("player_id", "team_id", "grp").agg(
        F.count("*").alias("len"), F.min_by("event_id", "idx").alias("start_event"), F.min("idx").alias("start_idx")
    )
    best = runs.groupBy("player_id", "team_id").agg(
        F.max(F.struct(F.col("len"), -F.col("start_idx"), F.col("start_event"))).alias("b")
    )
    return best.select(
        "player_id", "team_id", F.col("b.len").cast("int").alias("longest_streak"),
        F.col("b.start_event").alias("streak_start_event"),
    )


def scoring_streaks_from(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return scoring_streaks(t["matches"], t["timeline"])


SCORING_STREAKS_SQL = f"""
WITH {TYPED_CTES}, {COUNTED_CTE},
c AS (SELECT * FROM cm WHERE event_date IS NOT NULL),
tmi AS (SELECT team_id, event_id, row_number() OVER (PARTITION BY team_id ORDER BY event_date, event_id) AS idx
       FROM (SELECT home_team_id AS team_id, event_id, event_date FROM c UNION ALL SELECT away_team_id, event_id, event_date FROM c)
       WHERE team_id IS NOT NULL),
sc AS (SELECT DISTINCT event_id, player_id, team_id FROM tl WHERE timeline_type = 'Goal'
       AND timeline_detail IN ('Normal Goal', 'Penalty') AND player_id IS NOT NULL AND player_id <> 0 AND team_id IS NOT NULL),
s AS (SELECT sc.player_id, sc.team_id, tmi.idx, sc.event_id,
             tmi.idx - row_number() OVER (PARTITION BY sc.player_id, sc.team_id ORDER BY tmi.idx) AS grp
      FROM sc JOIN tmi ON sc.event_id = tmi.event_id AND sc.team_id = tmi.team_id),
runs AS (SELECT player_id, team_id, count(*) AS len, min(idx) AS start_idx, arg_min(event_id, idx) AS start_event
         FROM s GROUP BY player_id, team_id, grp),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id, team_id ORDER BY len DESC, start_idx) AS rn FROM runs)
SELECT player_id, team_id, CAST(len AS INTEGER) AS longest_streak, start_event AS streak_start_event FROM r WHERE rn = 1
"""


def substitution_timing(timeline: DataFrame) -> DataFrame:
    subs = once_per_incident(
        timeline.where((F.col("timeline_type") == "subst") & F.col("team_id").isNotNull()),
        "event_id", "season", "team_id", "minute",
    )
    return subs.groupBy("team_id", "season").agg(
        F.count("*").alias("substitutions"),
        F.count_distinct("event_id").alias("matches"),
        F.avg("minute").alias("avg_minute"),
        F.min("minute").alias("earliest_minute"),
    )


def substitution_timing_from(spark: SparkSession, root: str) -> DataFrame:
    return substitution_timing(FB.keyed_rows(spark, root, "timeline"))


_SUBS_SQL = "SELECT * FROM tl WHERE timeline_type = 'subst' AND team_id IS NOT NULL"

SUBSTITUTION_TIMING_SQL = f"""
WITH {TYPED_CTES}, s AS ({once_per_sql(_SUBS_SQL, 'timeline_id', 'timeline', 'event_id', 'season', 'team_id', 'minute')})
SELECT team_id, season, count(*) AS substitutions, count(DISTINCT event_id) AS matches,
       avg(minute) AS avg_minute, min(minute) AS earliest_minute
FROM s GROUP BY ALL
"""


# ------------------------------------------------------------------ squads

def squad_profile(players: DataFrame, reference_date: str = "2026-04-01") -> DataFrame:
    """Squad size, goalkeepers and average age on ``reference_date`` per team."""
    p = players.where(F.col("team_id").isNotNull() & F.col("player_id").isNotNull())
    dob_ok = C.parse_date("date_of_birth")
    members = p.groupBy("team_id", "player_id").agg(
        F.max(F.coalesce(F.lower("position_name") == "goalkeeper", F.lit(False))).alias("gk"),
        F.min(F.when(dob_ok.isNotNull(), F.col("date_of_birth"))).alias("dob_text"),
    )
    ref = F.to_date(F.lit(reference_date))
    dob = F.to_date("dob_text")
    age = (F.year(ref) - F.year(dob)) - F.when(
        F.date_format(ref, "MMdd") < F.date_format(dob, "MMdd"), 1
    ).otherwise(0)
    return members.groupBy("team_id").agg(
        F.count("*").alias("players"),
        F.count_if("gk").alias("goalkeepers"),
        F.count("dob_text").alias("dated_players"),
        F.avg(age).alias("avg_age"),
    )


def squad_profile_from(spark: SparkSession, root: str) -> DataFrame:
    return squad_profile(FB.keyed_rows(spark, root, "players"))


SQUAD_PROFILE_SQL = f"""
WITH p AS ({typed_sql('players')}),
m AS (SELECT team_id, player_id, bool_or(coalesce(lower(position_name) = 'goalkeeper', false)) AS gk,
             min(CASE WHEN regexp_full_match(date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       AND TRY_CAST(date_of_birth AS DATE) IS NOT NULL THEN date_of_birth END) AS dob_text
      FROM p WHERE team_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL),
a AS (SELECT *, CAST(dob_text AS DATE) AS dob FROM m)
SELECT team_id, count(*) AS players, count(*) FILTER (WHERE gk) AS goalkeepers, count(dob_text) AS dated_players,
       avg(year(DATE '2026-04-01') - year(dob) - CASE WHEN strftime(DATE '2026-04-01', '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END) AS avg_age
FROM a GROUP BY team_id
"""


def player_transfers(players: DataFrame) -> DataFrame:
    p = players.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    pairs = p.groupBy("player_id", "team_id").agg(F.max("team_name").alias("team_name"), F.max("player_name").alias("pn"))
    w = Window.partitionBy("player_id")
    out = pairs.withColumn("clubs", F.count("*").over(w)).withColumn("player_name", F.max("pn").over(w))
    return out.where(F.col("clubs") >= 2).select("player_id", "team_id", "player_name", "team_name", "clubs")


def player_transfers_from(spark: SparkSession, root: str) -> DataFrame:
    return player_transfers(FB.keyed_rows(spark, root, "players"))


PLAYER_TRANSFERS_SQL = f"""
WITH p AS (SELECT * FROM ({typed_sql('players')}) WHERE team_id IS NOT NULL),
pl AS (SELECT player_id, count(DISTINCT team_id) AS clubs, max(player_name) AS player_name FROM p GROUP BY player_id),
pr AS (SELECT player_id, team_id, max(team_name) AS team_name FROM p GROUP BY ALL)
SELECT pr.player_id, pr.team_id, pl.player_name, pr.team_name, pl.clubs
FROM pr JOIN pl ON pr.player_id = pl.player_id WHERE pl.clubs >= 2
"""


# ------------------------------------------------------------ from the mart

def team_season_summary(tpm: DataFrame) -> DataFrame:
    return tpm.groupBy("league_name", "season", "team_name").agg(
        F.count("*").alias("match_sides"),
        F.sum("score").alias("goals"),
        F.sum("points").alias("points"),
        F.sum("Total_Shots").alias("total_shots"),
        F.sum("expected_goals").alias("expected_goals"),
        F.avg("Ball_Possession").alias("avg_possession"),
    )


def team_season_summary_from(spark: SparkSession, root: str) -> DataFrame:
    return team_season_summary(FB.team_performance_metrics_from(spark, root))


TEAM_SEASON_SUMMARY_SQL = f"""
WITH t AS ({FB.TEAM_PERFORMANCE_METRICS_SQL})
SELECT league_name, season, team_name, count(*) AS match_sides, sum(score) AS goals, sum(points) AS points,
       sum(Total_Shots) AS total_shots, sum(expected_goals) AS expected_goals, avg(Ball_Possession) AS avg_possession
FROM t GROUP BY ALL
"""


def most_leagues_in_sport(leagues: DataFrame, k: int | None = None) -> DataFrame:
    """Distinct leagues per sport, most first, ties by sport name (NULL last)."""
    out = leagues.groupBy("sport_name").agg(F.count_distinct("league_id").alias("league_count")).orderBy(
        F.desc("league_count"), F.asc_nulls_last("sport_name")
    )
    return out.limit(k) if k is not None else out


def most_leagues_in_sport_from(spark: SparkSession, root: str) -> DataFrame:
    return most_leagues_in_sport(FB.keyed_rows(spark, root, "leagues"))


MOST_LEAGUES_IN_SPORT_SQL = f"""
SELECT sport_name, count(DISTINCT league_id) AS league_count FROM ({typed_sql('leagues')})
GROUP BY sport_name ORDER BY league_count DESC, sport_name ASC NULLS LAST
"""
