"""Data-quality reports over the raw feeds and landed responses.

They tell an operator what the loaders drop, which matches are counted twice,
which records point at unknown matches, where scores and incidents disagree,
which statistic labels the models ignore, how complete each season is, and
which API responses failed. All are aggregations over the same typed tables
the marts use, so their numbers reconcile with the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.operators import normalize as N
from sportlake.plans import football as FB
from sportlake.plans.analytics import current_matches, once_per_incident
from sportlake.plans.reference_sql import (
    FINISHED_SQL, TYPED_CTES, once_per_sql, season_of_file_sql, sql_int, typed_sql,
)
from sportlake.session import run_folder
from sportlake.sources.feeds import FEED_FIELDS, FEED_TABLES, read_feed, read_landed_payloads
from sportlake.sources.sinks import write_parquet

FOOTBALL_FEEDS = ["leagues", "seasons", "teams", "players", "matches", "timeline", "stats"]
#: Typed table of each feed.
TYPED_TABLES = {"leagues": "leagues", "seasons": "seasons", "teams": "teams", "players": "players", "matches": "matches", "timeline": "event_timeline", "stats": "event_stats"}
FOOTBALL_PAYLOAD_FEEDS = ["event_timeline", "event_stats"]


# ----------------------------------------------------------- feed quality

def _null_key_condition(feed: str) -> Column:
    keys = N.SPECS[feed].keys
    if not keys:
        return F.lit(False)
    typed = {col: N._typed(raw, kind) for raw, col, kind in N.SPECS[feed].fields}
    return reduce(lambda a, b: a | b, [typed[k].isNull() for k in keys])


def _row_keys(columns: dict[str, Column], prefix: str) -> list[Column]:
    """Two 64-bit hashes that stand for a whole row; the hashes skip NULLs, so where those are goes in, too."""
    nulls = sum((F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns.values())), F.lit(0).cast("bigint"))
    return [F.xxhash64(F.lit(seed), nulls, *columns.values()).alias(f"{prefix}_{seed}") for seed in (1, 2)]


def feed_quality(raw: DataFrame, feed: str) -> DataFrame:
    """One row of counts for one feed.

    Each raw row becomes the hashes of itself and of the typed row that its loader makes
    of it. Those few numbers are dealt by source file once; repeats, dropped and
    kept rows are then counted within each file, and the files' counts are added up.
    """
    spec, file = N.SPECS[feed], F.col("source_file")
    typed = {column: N._typed(field, kind) for field, column, kind in spec.fields}
    rows = raw.select("source_file", *_row_keys({c: F.col(c) for c in raw.columns}, "raw"), *_row_keys({**typed, "source_file": file}, "typed"), _null_key_condition(feed).alias("null_key"))
    distinct = rows.repartition("source_file").groupBy(*rows.columns).agg(F.count("*").alias("n"))
    loaded = distinct.groupBy("source_file", "typed_1", "typed_2", "null_key").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    per_file = loaded.groupBy("source_file").agg(
        F.sum("n").alias("n"), F.sum("kinds").alias("kinds"), F.sum(F.when(F.col("null_key"), F.col("n")).otherwise(0)).alias("null_key"), F.count_if(~F.col("null_key")).alias("kept"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    return per_file.agg(
        total("n").alias("raw_rows"), F.count("source_file").alias("files"), total(F.col("n") - F.col("kinds")).alias("repeated_rows"),
        total(F.col("n") - F.col("kept") if spec.dedup else F.lit(0)).alias("dropped_rows"), total("null_key").alias("null_key_rows"),
    ).select(F.lit(feed).alias("feed"), "*")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts per football feed: rows, files, repeats, drops and missing keys."""
    parts = [feed_quality(read_feed(spark, root, f), f) for f in FOOTBALL_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _feed_quality_sql(feed: str) -> str:
    table = FEED_TABLES[feed]
    spec = N.SPECS[feed]
    if spec.keys:
        fmap = {col: raw for raw, col, kind in spec.fields}
        kmap = {col: kind for raw, col, kind in spec.fields}
        conds = []
        for k in spec.keys:
            conds.append(f"{sql_int(fmap[k], 'BIGINT' if kmap[k] == 'long' else 'INTEGER')} IS NULL"
                         if kmap[k] in ("long", "int") else f"{fmap[k]} IS NULL")
        null_keys = f"count(*) FILTER (WHERE {' OR '.join(conds)})"
        dropped = f"count(*) - (SELECT count(*) FROM ({typed_sql(feed)}))"
    else:
        null_keys = "0"
        dropped = "0"
    cols = ", ".join(FEED_FIELDS[feed] + ["source_file"])
    return (f"SELECT '{feed}' AS feed, count(*) AS raw_rows, count(DISTINCT source_file) AS files, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS repeated_rows, "
            f"{dropped} AS dropped_rows, {null_keys} AS null_key_rows FROM {table}")


FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(_feed_quality_sql(f) for f in FOOTBALL_FEEDS)


# ------------------------------------------------------------- duplicates

def duplicate_match_records(matches: DataFrame) -> DataFrame:
    """Matches whose record sits in two or more schedule files."""
    other = [c for c in matches.columns if c not in ("source_file", "ingested_at")]
    out = matches.groupBy("event_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count("*").alias("records"),
        (F.count_distinct(F.struct(*other)) > 1).alias("differing"),
    )
    return out.where(F.col("files") >= 2)


def duplicate_match_records_from(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_match_records(FB.load_matches(spark, root))


_MATCH_OTHER_COLS = ", ".join(c for _, c, _ in N.SPECS["matches"].fields)

DUPLICATE_MATCH_RECORDS_SQL = f"""
WITH {TYPED_CTES}
SELECT event_id, count(DISTINCT source_file) AS files, count(*) AS records,
       count(DISTINCT struct_pack({_MATCH_OTHER_COLS})) > 1 AS differing
FROM tm GROUP BY event_id HAVING count(DISTINCT source_file) >= 2
"""


def orphan_match_records(matches: DataFrame, timeline: DataFrame, stats: DataFrame) -> DataFrame:
    """Incident and statistic rows whose match id no schedule knows.

    All three tables are counted by match id in one aggregation, so only ids and counts are shuffled.
    """
    feeds = {"matches": matches, "timeline": timeline, "stats": stats}
    ids = [rows.select("event_id", *[F.lit(int(feed == own)).alias(feed) for feed in feeds]) for own, rows in feeds.items()]
    counted = reduce(DataFrame.unionByName, ids).where("event_id IS NOT NULL").groupBy("event_id").agg(*[F.sum(feed).alias(feed) for feed in feeds])
    rows = F.explode(F.create_map(F.lit("timeline"), "timeline", F.lit("stats"), "stats")).alias("feed", "rows")
    return counted.where("matches = 0").select("event_id", rows).where("rows > 0").select("feed", "event_id", "rows")


def orphan_match_records_from(spark: SparkSession, root: str) -> DataFrame:
    """The loaders' incident rows are told apart by hashes of the whole row, which are all that is shuffled of them."""
    t = FB.keyed_tables(spark, root)
    timeline = t["timeline"].select("event_id", *_row_keys({c: F.col(c) for c in t["timeline"].columns}, "row")).distinct()
    return orphan_match_records(t["matches"], timeline, t["stats"])


ORPHAN_MATCH_RECORDS_SQL = f"""
WITH {TYPED_CTES}
SELECT 'timeline' AS feed, event_id, count(*) AS rows FROM tl
 WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM tm) GROUP BY event_id
UNION ALL
SELECT 'stats', event_id, count(*) FROM ts
 WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM tm) GROUP BY event_id
"""


def score_incident_mismatch(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Finished matches whose goal incidents do not add up to the final score."""
    cur = current_matches(matches).where(C.is_finished("match_status", "home_score", "away_score"))
    with_incidents = timeline.select("event_id").distinct()
    goals = once_per_incident(
        timeline.where((F.col("timeline_type") == "Goal") & F.col("timeline_detail").isin("Normal Goal", "Penalty", "Own Goal")),
        "event_id", "is_home",
    ).groupBy("event_id").agg(
        F.count_if(F.col("is_home") == "Yes").alias("hg"), F.count_if(F.col("is_home") == "No").alias("ag")
    )
    j = cur.join(with_incidents, "event_id", "left_semi").join(goals, "event_id", "left")
    out = j.select(
        "event_id", "home_score", "away_score",
        F.coalesce("hg", F.lit(0)).alias("home_goal_incidents"),
        F.coalesce("ag", F.lit(0)).alias("away_goal_incidents"),
    )
    return out.where(
        (F.col("home_goal_incidents") != F.col("home_score")) | (F.col("away_goal_incidents") != F.col("away_score"))
    )


def score_incident_mismatch_from(spark: SparkSession, root: str) -> DataFrame:
    t = FB.keyed_tables(spark, root)
    return score_incident_mismatch(t["matches"], t["timeline"])


_GOALS = "SELECT * FROM tl WHERE timeline_type = 'Goal' AND timeline_detail IN ('Normal Goal', 'Penalty', 'Own Goal')"

SCORE_INCIDENT_MISMATCH_SQL = f"""
WITH {TYPED_CTES}, g AS ({once_per_sql(_GOALS, 'timeline_id', 'timeline', 'event_id', 'is_home')}),
gc AS (SELECT event_id, count(*) FILTER (WHERE is_home = 'Yes') AS hg, count(*) FILTER (WHERE is_home = 'No') AS ag
       FROM g GROUP BY event_id),
m AS (SELECT lm.event_id, home_score, away_score, coalesce(hg, 0) AS home_goal_incidents,
             coalesce(ag, 0) AS away_goal_incidents
      FROM lm LEFT JOIN gc ON lm.event_id = gc.event_id
      WHERE {FINISHED_SQL} AND lm.event_id IN (SELECT event_id FROM tl))
SELECT * FROM m WHERE home_goal_incidents <> home_score OR away_goal_incidents <> away_score
"""


def unknown_stat_labels(stats: DataFrame) -> DataFrame:
    """Statistic labels the metric models do not recognise, NULL included."""
    name = F.col("stat_name")
    unknown = stats.where(name.isNull() | ~name.isin(*FB.KNOWN_STAT_LABELS))
    return unknown.groupBy("stat_name").agg(
        F.count("*").alias("rows"), F.count_distinct("event_id").alias("matches")
    )


def unknown_stat_labels_from(spark: SparkSession, root: str) -> DataFrame:
    return unknown_stat_labels(FB.load_match_stats(spark, root))


_KNOWN_SQL = ", ".join("'" + x + "'" for x in FB.KNOWN_STAT_LABELS)

UNKNOWN_STAT_LABELS_SQL = f"""
WITH {TYPED_CTES}
SELECT stat_name, count(*) AS rows, count(DISTINCT event_id) AS matches FROM ts
WHERE stat_name IS NULL OR stat_name NOT IN ({_KNOWN_SQL}) GROUP BY stat_name
"""


def season_coverage(matches: DataFrame, timeline: DataFrame, stats: DataFrame) -> DataFrame:
    """Per league and season: scheduled, played, and played with timelines and statistics."""
    cur = current_matches(matches).select(
        "event_id", "league_id", C.season_from_file("source_file").alias("season"),
        C.is_finished("match_status", "home_score", "away_score").alias("played"),
    )
    tl_ids = timeline.select("event_id").distinct().withColumn("has_tl", F.lit(True))
    st_ids = stats.select("event_id").where(F.col("event_id").isNotNull()).distinct().withColumn("has_st", F.lit(True))
    j = cur.join(tl_ids, "event_id", "left").join(st_ids, "event_id", "left")
    out = j.groupBy("league_id", "season").agg(
        F.count("*").alias("scheduled"),
        F.count_if("played").alias("played"),
        F.count_if(F.col("played") & F.col("has_tl").isNotNull()).alias("with_timeline"),
        F.count_if(F.col("played") & F.col("has_st").isNotNull()).alias("with_stats"),
    )
    return out.select(
        "*",
        (F.col("played") - F.col("with_timeline")).alias("missing_timeline"),
        (F.col("played") - F.col("with_stats")).alias("missing_stats"),
    )


def season_coverage_from(spark: SparkSession, root: str) -> DataFrame:
    t = FB.keyed_tables(spark, root)
    return season_coverage(t["matches"], t["timeline"], t["stats"])


SEASON_COVERAGE_SQL = f"""
WITH {TYPED_CTES},
c AS (SELECT league_id, {season_of_file_sql('source_file')} AS season, {FINISHED_SQL} AS played,
             event_id IN (SELECT event_id FROM tl) AS has_tl,
             event_id IN (SELECT event_id FROM ts WHERE event_id IS NOT NULL) AS has_st
      FROM lm)
SELECT league_id, season, count(*) AS scheduled, count(*) FILTER (WHERE played) AS played,
       count(*) FILTER (WHERE played AND has_tl) AS with_timeline, count(*) FILTER (WHERE played AND has_st) AS with_stats,
       count(*) FILTER (WHERE played) - count(*) FILTER (WHERE played AND has_tl) AS missing_timeline,
       count(*) FILTER (WHERE played) - count(*) FILTER (WHERE played AND has_st) AS missing_stats
FROM c GROUP BY ALL
"""


# ---------------------------------------------------------------- payloads

def payload_shape(body: Column, feed: Column) -> Column:
    """Why a 200 response body is unusable, or NULL when it is well formed.

    Football responses must be an object whose ``lookup`` is an array, JSON
    null or absent; race results must be a bare array. Parsing uses Spark's
    variant type, so no schema is needed to judge the shape.
    """
    v = F.try_parse_json(body)
    top = F.schema_of_variant(v)
    lookup = F.variant_get(v, "$.lookup", "variant")
    lookup_ok = lookup.isNull() | F.is_variant_null(lookup) | F.schema_of_variant(lookup).startswith("ARRAY")
    football_ok = top.startswith("OBJECT") & lookup_ok
    ok = F.when(feed == "f1_results", top.startswith("ARRAY")).otherwise(football_ok)
    return (
        F.when(body.isNull(), F.lit("empty_body"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~ok, F.lit("wrong_shape"))
    )


def failure_reason(payloads: DataFrame) -> Column:
    return F.when(
        F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string"))
    ).otherwise(payload_shape(F.col("body"), F.col("feed")))


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Failed responses per feed and reason."""
    r = payloads.select("feed", "file_name", failure_reason(payloads).alias("reason")).where(F.col("reason").isNotNull())
    return r.groupBy("feed", "reason").agg(F.count("*").alias("responses"), F.count_distinct("file_name").alias("files"))


def payload_failures_from(spark: SparkSession, root: str) -> DataFrame:
    return payload_failures(read_landed_payloads(spark, root))


PAYLOAD_FAILURES_SQL = """
WITH r AS (
  SELECT feed, file_name,
         CASE WHEN http_status <> 200 THEN 'http_' || http_status
              WHEN body IS NULL THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN feed = 'f1_results' AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
              WHEN feed <> 'f1_results' AND (json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, '$.lookup'), 'NULL') NOT IN ('NULL', 'ARRAY')) THEN 'wrong_shape'
         END AS reason
  FROM landed_payloads)
SELECT feed, reason, count(*) AS responses, count(DISTINCT file_name) AS files FROM r
WHERE reason IS NOT NULL GROUP BY ALL
"""


# -------------------------------------------------------------- quarantine

_REQUIRED = {
    "leagues": ["idLeague"],
    "teams": ["idTeam"],
    "players": ["idPlayer"],
    "matches": ["idEvent"],
    "timeline": ["idTimeline", "idEvent"],
}


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows whose required id does not type, with the failing raw text and why.

    For a feed with two required ids, the first failing one is reported.
    """
    ids = _REQUIRED[feed]
    fails = [C.lenient_integer(i).isNull() for i in ids]
    raw_id = F.when(fails[0], F.col(ids[0]))
    for i, cond in zip(ids[1:], fails[1:]):
        raw_id = raw_id.when(cond, F.col(i))
    bad = reduce(lambda a, b: a | b, fails)
    reason = F.when(F.coalesce(F.trim("raw_id"), F.lit("")) == "", F.lit("missing")).otherwise(F.lit("malformed"))
    out = raw.where(bad).select(F.lit(feed).alias("feed"), "source_file", raw_id.alias("raw_id"))
    return out.withColumn("reason", reason)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    parts = [quarantine(read_feed(spark, root, f), f) for f in _REQUIRED]
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_records_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """List unusable raw records and write them next to the typed tables."""
    target = target or run_folder(spark, "quarantine")
    write_parquet(quarantine_bad_records(spark, root), target)
    return spark.read.parquet(target)


def _quarantine_sql(feed: str) -> str:
    ids = _REQUIRED[feed]
    bad = [f"{sql_int(i)} IS NULL" for i in ids]
    raw_id = "CASE " + " ".join(f"WHEN {b} THEN {i}" for b, i in zip(bad, ids)) + " END"
    return (f"SELECT '{feed}' AS feed, source_file, {raw_id} AS raw_id FROM {FEED_TABLES[feed]} "
            f"WHERE {' OR '.join(bad)}")


QUARANTINE_BAD_RECORDS_SQL = (
    "SELECT feed, source_file, raw_id, CASE WHEN coalesce(trim(raw_id, ' '), '') = '' THEN 'missing' "
    "ELSE 'malformed' END AS reason FROM ("
    + " UNION ALL ".join(_quarantine_sql(f) for f in _REQUIRED) + ")"
)


# ------------------------------------------------------------ table tests

#: Test, table, column and, for relationships, the table and column that must have the value.
TABLE_TESTS = [
    ("unique", "leagues.league_id", None), ("unique", "teams.team_id", None), ("unique", "players.player_id", None),
    ("unique", "matches.event_id", None), ("unique", "event_timeline.timeline_id", None),
    ("not_null", "matches.event_timestamp_utc", None), ("not_null", "event_timeline.season", None), ("not_null", "event_stats.event_id", None),
    ("relationships", "teams.league_id", "leagues.league_id"), ("relationships", "matches.league_id", "leagues.league_id"),
    ("relationships", "players.team_id", "teams.team_id"), ("relationships", "matches.home_team_id", "teams.team_id"),
    ("relationships", "matches.away_team_id", "teams.team_id"), ("relationships", "event_timeline.player_id", "players.player_id"),
    ("relationships", "event_timeline.event_id", "matches.event_id"), ("relationships", "event_stats.event_id", "matches.event_id"),
]


def table_tests(tables: dict[str, DataFrame], tests: list[tuple[str, str, str | None]] = TABLE_TESTS) -> DataFrame:
    """Run tests over typed tables; one row per test with its number of failures, 0 if it passed.

    ``unique`` counts values found in several rows, ``not_null`` rows with NULL, and
    ``relationships`` rows whose value is missing from the other table. Each tested column
    is first reduced to its distinct values with their counts, so a frequent value is
    one row to every join, and all tests of a column share that step.
    """
    def values(name: str) -> DataFrame:
        table, column = name.split(".")
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))

    def failures(test: str, name: str, parent: str | None) -> DataFrame:
        found = values(name)
        if test == "unique":
            found = found.select(F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("failures"))
        elif test == "not_null":
            found = found.select(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("failures"))
        elif test == "relationships":
            missing = found.where("value IS NOT NULL").join(values(parent).select("value"), "value", "left_anti")
            found = missing.select(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        else:
            raise ValueError(f"unknown test {test!r}")
        table, column = name.split(".")
        return found.select(F.lit(test).alias("test"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures")

    return reduce(DataFrame.unionAll, [failures(*test) for test in tests])


def table_tests_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the typed tables that the tests need from the feeds under ``root``, then test them."""
    store, feeds = store or run_folder(spark, "tested-tables"), {table: feed for feed, table in TYPED_TABLES.items()}
    names = {name.split(".")[0] for _, *columns in TABLE_TESTS for name in columns if name}
    return table_tests({table: FB.run_loader(spark, root, feeds[table], f"{store}/{table}") for table in sorted(names)})


def _table_test_sql(test: str, name: str, parent: str | None) -> str:
    table, column = name.split(".")
    source = {
        "unique": f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1",
        "not_null": f"SELECT 1 FROM {table} WHERE {column} IS NULL",
    }.get(test) or "SELECT 1 FROM {} WHERE {} NOT IN (SELECT {} FROM {} WHERE {} IS NOT NULL)".format(table, column, parent.split(".")[1], parent.split(".")[0], parent.split(".")[1])
    return f"SELECT '{test}' AS test, '{table}' AS table_name, '{column}' AS column_name, count(*) AS failures FROM ({source})"


TABLE_TESTS_SQL = (
    "WITH " + ", ".join(f"{table} AS ({typed_sql(feed)})" for feed, table in TYPED_TABLES.items() if feed != "seasons")
    + " " + " UNION ALL ".join(_table_test_sql(*test) for test in TABLE_TESTS)
)
