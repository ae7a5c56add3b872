"""Raw feed schemas and readers.

Every raw leaf is declared as text: the jobs do all typing themselves, and a
declared schema means no inference pass over the input and no job failure when
one file sends a number where another sends text.

Feeds arrive in two layouts:

* landed feed tables, one Parquet dataset per feed, one row per raw record with
  its ``source_file`` (``read_feed``), and
* raw response files, one JSON envelope ``{"<key>": [records]}`` per file
  (``read_envelopes``), where lineage comes from the scan's file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportlake.functions import columns as C

# Raw field names per feed, in the provider's order.
FEED_FIELDS: dict[str, list[str]] = {
    "leagues": ["idLeague", "strLeague", "strSport", "strLeagueAlternate"],
    "seasons": ["strSeason", "strPoster", "strBadge", "strDescriptionEN"],
    "teams": [
        "idTeam", "strTeam", "strTeamShort", "strColour1", "strColour2", "strColour3", "idLeague",
        "strLeague", "strBadge", "strLogo", "strBanner", "strFanart1", "strEquipment", "strCountry",
    ],
    "players": [
        "idPlayer", "strPlayer", "idTeam", "strTeam", "strThumb", "strCutout", "strRender",
        "dateBorn", "strPosition",
    ],
    "matches": [
        "idEvent", "strEvent", "idLeague", "strLeague", "strSport", "strHomeTeam", "strAwayTeam",
        "idHomeTeam", "idAwayTeam", "intRound", "intHomeScore", "intAwayScore", "strTimestamp",
        "dateEvent", "dateEventLocal", "strTime", "strTimeLocal", "strVenue", "strCountry",
        "strThumb", "strPoster", "strVideo", "strPostponed", "strFilename", "strStatus",
    ],
    "timeline": [
        "idTimeline", "idEvent", "idAPIfootball", "strTimeline", "strTimelineDetail", "strHome",
        "strEvent", "idPlayer", "strPlayer", "idAssist", "strAssist", "intTime", "strPeriod",
        "idTeam", "strTeam", "strComment", "dateEvent", "strSeason", "strCutout",
    ],
    "stats": ["idStatistic", "idEvent", "idApiFootball", "strEvent", "strStat", "intHome", "intAway"],
    "motor_calendar": [
        "idEvent", "idAPIfootball", "strTimestamp", "strEvent", "strEventAlternate", "strFilename",
        "strSport", "idLeague", "strLeague", "strLeagueBadge", "strSeason", "strDescriptionEN",
        "strHomeTeam", "strAwayTeam", "intHomeScore", "intRound", "intAwayScore", "intSpectators",
        "strOfficial", "dateEvent", "dateEventLocal", "strTime", "strTimeLocal", "strGroup",
        "idHomeTeam", "strHomeTeamBadge", "idAwayTeam", "strAwayTeamBadge", "intScore",
        "intScoreVotes", "strResult", "idVenue", "strVenue", "strCountry", "strCity", "strPoster",
        "strSquare", "strFanart", "strThumb", "strBanner", "strMap", "strTweet1", "strVideo",
        "strStatus", "strPostponed", "strLocked",
    ],
    "motor_results": [
        "idResult", "idEvent", "strEvent", "strSeason", "intPosition", "idPlayer", "strPlayer",
        "strTeam", "intGrid", "intPoints", "strDetail", "strResult",
    ],
}

# Landed feed table name per feed.
FEED_TABLES: dict[str, str] = {
    "leagues": "feed_leagues",
    "seasons": "feed_seasons",
    "teams": "feed_teams",
    "players": "feed_players",
    "matches": "feed_matches",
    "timeline": "feed_timeline",
    "stats": "feed_stats",
    "motor_calendar": "motor_calendar",
    "motor_results": "motor_results",
}

# Envelope key(s) and file-name glob of each football feed's raw response files.
# The league list is read under either key.
ENVELOPES: dict[str, tuple[list[str], str]] = {
    "leagues": (["leagues", "all"], "leagues*.json"),
    "seasons": (["list"], "seasons*.json"),
    "teams": (["list"], "teams*.json"),
    "players": (["list"], "players*.json"),
    "matches": (["schedule"], "events*.json"),
    "timeline": (["lookup"], "event-timeline*.json"),
    "stats": (["lookup"], "event-stats*.json"),
}

LANDED_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def record_schema(feed: str) -> T.StructType:
    """All-text schema of one raw record of a feed."""
    return T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS[feed]])


def feed_table_schema(feed: str) -> T.StructType:
    """All-text schema of a landed feed table: the record plus ``source_file``."""
    return T.StructType(record_schema(feed).fields + [T.StructField("source_file", T.StringType())])


def envelope_schema(feed: str) -> T.StructType:
    keys, _ = ENVELOPES[feed]
    rec = T.ArrayType(record_schema(feed))
    return T.StructType([T.StructField(k, rec) for k in keys] + [T.StructField("_corrupt_record", T.StringType())])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a landed feed table under ``root`` with its declared all-text schema."""
    return spark.read.schema(feed_table_schema(feed)).parquet(table_path(root, FEED_TABLES[feed]))


def read_landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed API responses table under ``root``."""
    return spark.read.schema(LANDED_PAYLOADS_SCHEMA).parquet(table_path(root, "landed_payloads"))


def read_envelopes(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read raw response files of a feed into feed-table rows.

    Every multi-line JSON file under ``root`` whose name matches the feed's
    glob is one envelope; each record becomes a row with its file's full URI
    as ``source_file``. A NULL, empty or absent record array gives no rows. A
    file that is not a well-formed envelope gives no rows here; see
    ``corrupt_envelopes`` to list such files.
    """
    keys, glob = ENVELOPES[feed]
    raw = (
        spark.read.schema(envelope_schema(feed))
        .options(multiLine=True, pathGlobFilter=glob, recursiveFileLookup=True, mode="PERMISSIVE")
        .json(root)
        .select(*keys, F.col("_metadata.file_path").alias("source_file"))
    )
    records = F.coalesce(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    return (
        raw.select(F.explode(records).alias("r"), "source_file")
        .select("r.*", "source_file")
    )


def corrupt_envelopes(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Files of a feed under ``root`` that are not well-formed envelopes.

    A file is corrupt when it is not valid JSON, is not an object, or holds
    an envelope key whose value is neither an array nor null. Each file is
    parsed whole as a variant; no record schema is needed to judge it.
    """
    keys, glob = ENVELOPES[feed]
    files = (
        spark.read.text(root, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
        .select(F.try_parse_json("value").alias("v"), F.col("_metadata.file_path").alias("source_file"))
    )
    bad = F.col("v").isNull() | ~F.schema_of_variant("v").startswith("OBJECT")
    for k in keys:
        val = F.variant_get("v", f"$.{k}", "variant")
        ok = val.isNull() | F.is_variant_null(val) | F.schema_of_variant(val).startswith("ARRAY")
        bad = bad | ~F.coalesce(ok, F.lit(True))
    return files.where(bad).select("source_file")


def read_record_arrays(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read JSON files that must each be one bare array of records.

    Returns ``(records, rejected)``: one row per object element of every
    well-formed file (fields read as ``schema`` says, JSON numbers as text
    for string fields, plus ``source_file``), and one row per file that is
    not a JSON array, with the reason. Whole files are parsed as variants, so
    an object in place of an array is caught rather than silently read as a
    single record.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("source_file"))
    v = C.parse_json("body")
    typed = files.select("source_file", v.alias("v"))
    shape = F.schema_of_variant("v")
    rejected = typed.where(F.col("v").isNull() | ~shape.startswith("ARRAY")).select(
        "source_file", F.when(F.col("v").isNull(), F.lit("invalid_json")).otherwise(F.lit("not_an_array")).alias("reason"))
    elems = typed.where(shape.startswith("ARRAY")).select(
        "source_file", F.explode(F.variant_get("v", "$", "array<variant>")).alias("e"))
    elems = elems.where(F.schema_of_variant("e").startswith("OBJECT"))
    records = elems.select(
        *[F.variant_get("e", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields],
        "source_file")
    return records, rejected
