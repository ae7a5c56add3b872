"""Entity normalisers: raw feed rows to typed, deduplicated entity tables.

One generic function, driven by a field spec per feed, does the work of all
seven loaders: trim, type, rename, add lineage, deduplicate whole typed rows
(lineage included, so a record repeated inside one file collapses while copies
in different files stay), and drop rows missing a required key.

The deduplication is one hash aggregation over the whole row; Catalyst pushes
the key filter below it and prunes unused columns when a caller selects only
a few.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.operators.late import distinct_rows


@dataclass(frozen=True)
class FeedSpec:
    """How a feed's raw fields become typed columns."""

    fields: tuple[tuple[str, str, str], ...]  # (raw field, column, kind)
    keys: tuple[str, ...]
    dedup: bool = True
    long_text: bool = False  # rows hold long prose, which deduplication should not shuffle


def _typed(raw: str, kind: str) -> Column:
    c = F.col(raw)
    if kind == "text":
        return C.clean_text(c)
    if kind == "long":
        return C.lenient_integer(c, "bigint")
    if kind == "int":
        return C.lenient_integer(c, "int")
    if kind == "number":
        return C.stat_number(c)
    if kind == "date":
        return C.parse_date(c)
    if kind == "timestamp":
        return C.parse_timestamp(c)
    if kind == "flag":
        return C.postponed_flag(c)
    raise ValueError(f"unknown field kind {kind!r}")


SPECS: dict[str, FeedSpec] = {
    "leagues": FeedSpec(
        (
            ("idLeague", "league_id", "long"),
            ("strLeague", "league_name", "text"),
            ("strSport", "sport_name", "text"),
            ("strLeagueAlternate", "league_alternate_name", "text"),
        ),
        keys=("league_id",),
    ),
    "seasons": FeedSpec(
        (
            ("strSeason", "season_name", "text"),
            ("strPoster", "poster_url", "text"),
            ("strBadge", "badge_url", "text"),
            ("strDescriptionEN", "description_en", "text"),
        ),
        keys=("season_name",),
        long_text=True,
    ),
    "teams": FeedSpec(
        (
            ("idTeam", "team_id", "long"),
            ("strTeam", "team_name", "text"),
            ("strTeamShort", "team_short_name", "text"),
            ("strColour1", "color_1", "text"),
            ("strColour2", "color_2", "text"),
            ("strColour3", "color_3", "text"),
            ("idLeague", "league_id", "long"),
            ("strLeague", "league_name", "text"),
            ("strBadge", "badge_url", "text"),
            ("strLogo", "logo_url", "text"),
            ("strBanner", "banner_url", "text"),
            ("strFanart1", "fanart_1_url", "text"),
            ("strEquipment", "equipment_url", "text"),
            ("strCountry", "country_name", "text"),
        ),
        keys=("team_id",),
    ),
    "players": FeedSpec(
        (
            ("idPlayer", "player_id", "long"),
            ("strPlayer", "player_name", "text"),
            ("idTeam", "team_id", "long"),
            ("strTeam", "team_name", "text"),
            ("strThumb", "thumb_url", "text"),
            ("strCutout", "cutout_url", "text"),
            ("strRender", "render_url", "text"),
            ("dateBorn", "date_of_birth", "text"),
            ("strPosition", "position_name", "text"),
        ),
        keys=("player_id",),
    ),
    "matches": FeedSpec(
        (
            ("idEvent", "event_id", "long"),
            ("strEvent", "event_name", "text"),
            ("idLeague", "league_id", "long"),
            ("strLeague", "league_name", "text"),
            ("strSport", "sport_name", "text"),
            ("strHomeTeam", "home_team_name", "text"),
            ("strAwayTeam", "away_team_name", "text"),
            ("idHomeTeam", "home_team_id", "long"),
            ("idAwayTeam", "away_team_id", "long"),
            ("intRound", "round_number", "int"),
            ("intHomeScore", "home_score", "int"),
            ("intAwayScore", "away_score", "int"),
            ("strTimestamp", "event_timestamp_utc", "timestamp"),
            ("dateEvent", "event_date", "date"),
            ("dateEventLocal", "event_date_local", "date"),
            ("strTime", "event_time_utc", "text"),
            ("strTimeLocal", "event_time_local", "text"),
            ("strVenue", "venue_name", "text"),
            ("strCountry", "country_name", "text"),
            ("strThumb", "thumb_url", "text"),
            ("strPoster", "poster_url", "text"),
            ("strVideo", "video_url", "text"),
            ("strPostponed", "is_postponed", "flag"),
            ("strFilename", "source_filename", "text"),
            ("strStatus", "match_status", "text"),
        ),
        keys=("event_id",),
    ),
    "timeline": FeedSpec(
        (
            ("idTimeline", "timeline_id", "long"),
            ("idEvent", "event_id", "long"),
            ("idAPIfootball", "api_football_id", "long"),
            ("strTimeline", "timeline_type", "text"),
            ("strTimelineDetail", "timeline_detail", "text"),
            ("strHome", "is_home", "text"),
            ("strEvent", "event_name", "text"),
            ("idPlayer", "player_id", "long"),
            ("strPlayer", "player_name", "text"),
            ("idAssist", "assist_id", "long"),
            ("strAssist", "assist_name", "text"),
            ("intTime", "minute", "int"),
            ("strPeriod", "period", "text"),
            ("idTeam", "team_id", "long"),
            ("strTeam", "team_name", "text"),
            ("strComment", "comment", "text"),
            ("dateEvent", "event_date", "date"),
            ("strSeason", "season", "text"),
            ("strCutout", "player_cutout", "text"),
        ),
        keys=("timeline_id", "event_id"),
    ),
    "stats": FeedSpec(
        (
            ("idStatistic", "statistic_id", "long"),
            ("idEvent", "event_id", "long"),
            ("idApiFootball", "api_football_id", "long"),
            ("strEvent", "event_name", "text"),
            ("strStat", "stat_name", "text"),
            ("intHome", "home_value", "number"),
            ("intAway", "away_value", "number"),
        ),
        keys=(),
        dedup=False,
    ),
}


def load_time(at: _dt.datetime | None = None) -> Column:
    """One load time for a whole run, as a literal so every row and every
    loader of the run carries the same value."""
    at = at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return F.lit(at).cast("timestamp")


def typed_columns(feed: str) -> list[str]:
    return [col for _, col, _ in SPECS[feed].fields] + ["source_file", "ingested_at"]


def type_records(raw: DataFrame, feed: str, ingested_at: Column | None = None) -> DataFrame:
    """Trim, type and rename one feed's raw rows; no deduplication or filter."""
    spec = SPECS[feed]
    cols = [_typed(r, kind).alias(col) for r, col, kind in spec.fields]
    at = ingested_at if ingested_at is not None else load_time()
    return raw.select(*cols, F.col("source_file"), at.alias("ingested_at"))


def dedup_rows(df: DataFrame, long_text: bool = False) -> DataFrame:
    """Whole-row distinct, lineage included.

    For long rows, a first scan finds the hashes that repeat, and only rows with those are
    shuffled. That reads the rows three times, which shorter ones don't repay.
    """
    return distinct_rows(df) if long_text else df.dropDuplicates()


def require_keys(df: DataFrame, keys) -> DataFrame:
    """Drop rows where any key column is NULL."""
    keys = list(keys)
    return df.dropna(subset=keys) if keys else df


def normalize(raw: DataFrame, feed: str, ingested_at: Column | None = None, reread: bool = False) -> DataFrame:
    """Raw feed rows to the feed's typed entity table.

    ``reread`` deduplicates every feed as those with long text: ``raw`` is read three
    times, and only rows that may be repeated are shuffled.
    """
    spec = SPECS[feed]
    typed = type_records(raw, feed, ingested_at)
    if spec.dedup:
        typed = dedup_rows(typed, spec.long_text or reread)
    return require_keys(typed, spec.keys)


def normalize_leagues(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "leagues", ingested_at)


def normalize_seasons(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "seasons", ingested_at)


def normalize_teams(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "teams", ingested_at)


def normalize_players(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "players", ingested_at)


def normalize_events(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "matches", ingested_at)


def normalize_event_timeline(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "timeline", ingested_at)


def normalize_event_stats(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return normalize(raw, "stats", ingested_at)
