"""One nested document per match, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.plans import football as FB
from sportlake.plans.analytics import current_matches
from sportlake.session import run_folder
from sportlake.sources.sinks import write_ndjson

#: Columns of an incident, as far as they decide which of several records of it counts.
INCIDENT_COLUMNS = ["timeline_id", "event_id", "api_football_id", "timeline_type", "timeline_detail", "is_home", "event_name",
                    "player_id", "player_name", "assist_id", "assist_name", "minute"]


def match_incidents(timeline: DataFrame) -> DataFrame:
    """Each match's incidents as a list, by minute (NULL last), then timeline_id."""
    record = F.max(F.struct("source_file", *INCIDENT_COLUMNS)).alias("r")
    once = timeline.groupBy(F.col("event_id").alias("match"), F.col("timeline_id").alias("incident")).agg(record)
    shown = F.struct(
        "r.timeline_id", "r.minute", C.side_label("r.is_home").alias("side"), F.col("r.timeline_type").alias("type"),
        F.col("r.timeline_detail").alias("detail"), "r.player_name", "r.assist_name",
    )
    placed = F.struct(F.col("r.minute").isNull().alias("late"), "r.minute", "r.timeline_id", shown.alias("shown"))
    lists = once.groupBy(F.col("match").alias("event_id")).agg(F.array_sort(F.collect_list(placed)).alias("placed"))
    return lists.select("event_id", F.col("placed.shown").alias("incidents"))


def match_statistics(stats: DataFrame) -> DataFrame:
    """Each match's distinct statistics as a list, by label, home and away value, NULL first."""
    return stats.groupBy("event_id").agg(F.sort_array(F.collect_set(F.struct("stat_name", "home_value", "away_value"))).alias("statistics"))


def match_reports(matches: DataFrame, timeline: DataFrame, stats: DataFrame) -> DataFrame:
    """Result, incidents and statistics of every match, played or not; lists may be empty, but are never NULL."""
    current = current_matches(matches).select(
        "event_id", "league_id", "league_name", C.season_from_file("source_file").alias("season"), F.col("event_timestamp_utc").alias("kickoff"),
        "match_status", "venue_name", "home_team_name", "away_team_name", "home_score", "away_score",
    )
    full = current.join(match_incidents(timeline), "event_id", "left").join(match_statistics(stats), "event_id", "left")
    return full.withColumns({name: F.coalesce(name, F.array()) for name in ("incidents", "statistics")})


def match_reports_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the reports as newline-delimited JSON, NULL fields included, and return what was written."""
    tables = FB.keyed_tables(spark, root)
    reports = match_reports(tables["matches"], tables["timeline"], FB.keyed_rows(spark, root, "stats"))
    return spark.read.schema(reports.schema).json(write_ndjson(reports, target or run_folder(spark, "match-reports")))
