"""Formula 1 calendar and results.

The provider sends the season calendar as session records (practice,
qualifying, sprint, Grand Prix, testing) and race results as separate
per-driver records. These jobs keep the Grand Prix races, stack seasons,
expand the classification text stored on a race record into rows, compute
championships, and decide which result files still need fetching.

Raw calendar and result fields stay text, as sent; only the columns a job
publishes as dates, timestamps or numbers are typed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportlake.functions import columns as C
from sportlake.session import checkpoint_dir, run_folder
from sportlake.sources.feeds import FEED_FIELDS, feed_table_schema, read_feed, read_landed_payloads
from sportlake.sources.sinks import load_ndjson_table, publish, read_seasons, write_ndjson, write_season
from sportlake.sources.versions import NewVersion, bucket_of, read_tables

FORMULA_1 = "4370"

# Nationalities that prefix a driver's name in classification text, as the
# provider writes them (several are more than one word).
DEFAULT_NATIONALITIES = [
    "Aldonia", "Belmar", "United Corvia", "New Drosk", "Estmark", "Falgar",
    "South Gervan", "Hollin", "Isteria", "Jorvik Isles", "Kestrel", "Lunaria",
]

CALENDAR_COLUMNS = [
    "strStatus", "strVenue", "dateEventLocal", "strTime", "strDescriptionEN",
    "strTimestamp", "strCountry", "dateEvent", "strCity", "strEvent",
]

RESULT_FIELDS = FEED_FIELDS["motor_results"]


def is_grand_prix(name: str | Column = "strEvent") -> Column:
    """A Grand Prix race: the name says grand prix and is no qualifying,
    practice or sprint session, in any case. A NULL name is not a race."""
    return C.name_matches(name, ["grand prix"], ["qualifying", "practice", "sprint"])


def grand_prix_races(calendar: DataFrame) -> DataFrame:
    return calendar.where(is_grand_prix())


def series_races(calendar: DataFrame, series: str = FORMULA_1, seasons: list[str] | None = None) -> DataFrame:
    races = grand_prix_races(calendar).where(F.trim("idLeague") == series)
    if seasons is not None:
        races = races.where(F.col("strSeason").isin(*seasons))
    return races


def completed_races(races: DataFrame) -> DataFrame:
    return races.where(F.col("strStatus") == "Match Finished")


# --------------------------------------------------------------- calendar

def f1_calendar(calendar: DataFrame, series: str = FORMULA_1, seasons: list[str] | None = None) -> DataFrame:
    """Grand Prix races of a series over the chosen seasons, ten typed columns."""
    races = series_races(calendar, series, seasons)
    typed = {
        "dateEventLocal": C.parse_date("dateEventLocal"),
        "dateEvent": C.parse_date("dateEvent"),
        "strTimestamp": C.parse_timestamp("strTimestamp"),
    }
    return races.select(*[typed.get(c, F.col(c)).alias(c) for c in CALENDAR_COLUMNS])


def f1_calendar_from(spark: SparkSession, root: str) -> DataFrame:
    return f1_calendar(read_feed(spark, root, "motor_calendar"))


def f1_calendar_job(spark: SparkSession, root: str, store: str | None = None, as_table: bool = False,
                    name: str = "f1_calendar") -> DataFrame:
    """Store each season's races as its own partition, then publish the stacked calendar."""
    store = store or run_folder(spark, "f1-calendar")
    races = series_races(read_feed(spark, root, "motor_calendar"))
    write_season(races, store, "strSeason")
    stored = read_seasons(spark, store, feed_table_schema("motor_calendar"))
    return publish(f1_calendar(stored), name, as_table)


F1_CALENDAR_SQL = """
SELECT strStatus, strVenue,
       CASE WHEN regexp_full_match(dateEventLocal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dateEventLocal AS DATE) END AS dateEventLocal,
       strTime, strDescriptionEN,
       CASE WHEN regexp_matches(strTimestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$')
            THEN try_strptime(left(strTimestamp, 19), '%Y-%m-%dT%H:%M:%S')
                 - to_minutes(CASE WHEN length(strTimestamp) = 25 THEN
                     (CASE WHEN substr(strTimestamp, 20, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(strTimestamp, 21, 2) AS INTEGER) * 60 + CAST(substr(strTimestamp, 24, 2) AS INTEGER))
                   ELSE 0 END) END AS strTimestamp,
       strCountry,
       CASE WHEN regexp_full_match(dateEvent, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dateEvent AS DATE) END AS dateEvent,
       strCity, strEvent
FROM motor_calendar
WHERE strEvent IS NOT NULL AND contains(lower(strEvent), 'grand prix') AND NOT contains(lower(strEvent), 'qualifying')
  AND NOT contains(lower(strEvent), 'practice') AND NOT contains(lower(strEvent), 'sprint')
  AND trim(idLeague, ' ') = '4370'
"""

_GP_SQL = ("strEvent IS NOT NULL AND contains(lower(strEvent), 'grand prix') AND NOT contains(lower(strEvent), 'qualifying') "
           "AND NOT contains(lower(strEvent), 'practice') AND NOT contains(lower(strEvent), 'sprint')")


def race_summary(calendar: DataFrame) -> DataFrame:
    """Nine-column summary of every Grand Prix race record, any series."""
    return grand_prix_races(calendar).select(
        C.lenient_integer("intRound", "int").alias("intRound"), "strEvent",
        C.parse_date("dateEvent").alias("dateEvent"), "strTime", "strVenue", "strCity", "strCountry",
        "strResult", "strStatus",
    )


def race_summary_from(spark: SparkSession, root: str) -> DataFrame:
    return race_summary(read_feed(spark, root, "motor_calendar"))


RACE_SUMMARY_SQL = f"""
SELECT TRY_CAST(NULLIF(regexp_extract(trim(intRound, ' '), '^([+-]?[0-9]+)(?:[.][0-9]*)?$', 1), '') AS INTEGER) AS intRound,
       strEvent,
       CASE WHEN regexp_full_match(dateEvent, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(dateEvent AS DATE) END AS dateEvent,
       strTime, strVenue, strCity, strCountry, strResult, strStatus
FROM motor_calendar WHERE {_GP_SQL}
"""


# --------------------------------------------------------- classification

def _nationality(field: Column, nationalities: list[str]) -> Column:
    """Longest listed nationality that the field starts with, followed by a space."""
    expr = None
    for nat in sorted(set(nationalities), key=lambda n: (-len(n), n)):
        cond = field.startswith(nat + " ")
        expr = F.when(cond, F.lit(nat)) if expr is None else expr.when(cond, F.lit(nat))
    return expr if expr is not None else F.lit(None).cast("string")


def race_classification(calendar: DataFrame, nationalities: list[str] | None = None) -> DataFrame:
    """One row per classified driver line of each Grand Prix's result text.

    Lines split at LF (a CR before it dropped) and fields at tabs. Lines of 7
    or 8 fields are classification rows (the last line omits its empty points
    field); prose, empty or NULL text gives no rows.
    """
    nats = nationalities if nationalities is not None else DEFAULT_NATIONALITIES
    races = grand_prix_races(calendar).select("idEvent", "strSeason", "strResult")
    lines = races.select(
        "idEvent", "strSeason", F.posexplode(F.split(F.col("strResult"), "\r?\n")).alias("pos", "line")
    )
    fields = lines.select("idEvent", "strSeason", (F.col("pos") + 1).alias("line_no"),
                          F.split(F.col("line"), "\t", -1).alias("f"))
    rows = fields.where(F.size("f").isin(7, 8))
    who = F.col("f")[2]
    points_text = F.trim(F.get(F.col("f"), 7))
    out = rows.select(
        "idEvent", "strSeason", F.col("line_no").cast("int"),
        F.col("f")[0].alias("position"),
        C.lenient_integer(F.col("f")[1], "int").alias("driver_number"),
        who.alias("who"),
        F.col("f")[3].alias("constructor"),
        C.lenient_integer(F.col("f")[4], "int").alias("laps"),
        F.col("f")[5].alias("time_retired"),
        F.col("f")[6].alias("grid"),
        F.when(points_text != "", points_text.try_cast("double")).alias("points"),
    ).withColumn("nationality", _nationality(F.col("who"), nats))
    name = F.when(F.col("nationality").isNull(), F.col("who")).otherwise(
        F.expr("substring(who, length(nationality) + 2)")
    )
    return out.select(
        "idEvent", "strSeason", "line_no", "position", "driver_number", "nationality", name.alias("driver_name"),
        "constructor", "laps", "time_retired", "grid", "points",
    )


def race_classification_from(spark: SparkSession, root: str) -> DataFrame:
    return race_classification(read_feed(spark, root, "motor_calendar"))


def _nat_sql() -> str:
    nats = sorted(set(DEFAULT_NATIONALITIES), key=lambda n: (-len(n), n))
    return "CASE " + " ".join(f"WHEN starts_with(f[3], '{n} ') THEN '{n}'" for n in nats) + " END"


RACE_CLASSIFICATION_SQL = f"""
WITH r AS (SELECT idEvent, strSeason, strResult FROM motor_calendar WHERE {_GP_SQL}),
l AS (SELECT idEvent, strSeason, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
      FROM (SELECT *, string_split_regex(strResult, '\\r?\\n') AS ls FROM r WHERE strResult IS NOT NULL)),
f AS (SELECT idEvent, strSeason, line_no, string_split(line, chr(9)) AS f FROM l),
g AS (SELECT *, {_nat_sql()} AS nationality FROM f WHERE len(f) IN (7, 8))
SELECT idEvent, strSeason, line_no, f[1] AS position,
       TRY_CAST(NULLIF(regexp_extract(trim(f[2], ' '), '^([+-]?[0-9]+)(?:[.][0-9]*)?$', 1), '') AS INTEGER) AS driver_number,
       nationality,
       CASE WHEN nationality IS NULL THEN f[3] ELSE substr(f[3], length(nationality) + 2) END AS driver_name,
       f[4] AS constructor,
       TRY_CAST(NULLIF(regexp_extract(trim(f[5], ' '), '^([+-]?[0-9]+)(?:[.][0-9]*)?$', 1), '') AS INTEGER) AS laps,
       f[6] AS time_retired, f[7] AS grid,
       CASE WHEN len(f) = 8 AND trim(f[8], ' ') <> '' THEN TRY_CAST(trim(f[8], ' ') AS DOUBLE) END AS points
FROM g
"""


# ---------------------------------------------------------------- results

def f1_race_results(results: DataFrame, calendar: DataFrame, series: str = FORMULA_1) -> DataFrame:
    """Result records of races in the series, by name, repeats kept."""
    events = calendar.where(F.trim("idLeague") == series).select(F.trim("idEvent").alias("__ev")).distinct()
    return results.join(events, F.trim(results["idEvent"]) == events["__ev"], "left_semi")


def f1_race_results_from(spark: SparkSession, root: str) -> DataFrame:
    return f1_race_results(read_feed(spark, root, "motor_results"), read_feed(spark, root, "motor_calendar"))


def f1_race_results_job(spark: SparkSession, root: str, store: str | None = None, as_table: bool = False,
                        name: str = "f1_race_results") -> DataFrame:
    """Store each season's results as its own partition, then publish the union."""
    store = store or run_folder(spark, "f1-results")
    results = f1_race_results_from(spark, root)
    write_season(results, store, "strSeason")
    stored = read_seasons(spark, store, feed_table_schema("motor_results"))
    return publish(stored.select(*RESULT_FIELDS, "source_file"), name, as_table)


F1_RACE_RESULTS_SQL = """
SELECT r.* FROM motor_results r
WHERE trim(r.idEvent, ' ') IN (SELECT trim(idEvent, ' ') FROM motor_calendar WHERE trim(idLeague, ' ') = '4370')
"""


def _number_or_zero(c: str) -> Column:
    text = F.trim(c)
    return F.coalesce(F.when(text.rlike(C.DECIMAL), text.try_cast("double")), F.lit(0.0))


def driver_standings(results: DataFrame) -> DataFrame:
    """Drivers' championship per season; exact repeats count once."""
    r = results.distinct().select(
        F.trim("strSeason").alias("season"), F.trim("idPlayer").alias("player_id"), "strPlayer",
        _number_or_zero("intPoints").alias("pts"), (F.trim("intPosition") == "1").alias("win"),
        F.trim("idEvent").alias("event"),
    ).where(F.col("player_id").isNotNull())
    agg = r.groupBy("season", "player_id").agg(
        F.max("strPlayer").alias("driver_name"), F.sum("pts").alias("points"),
        F.count_if("win").alias("wins"), F.count_distinct("event").alias("races"),
    )
    w = Window.partitionBy("season").orderBy(F.desc("points"), F.desc("wins"), F.asc("player_id"))
    return agg.withColumn("rank", F.row_number().over(w))


def driver_standings_from(spark: SparkSession, root: str) -> DataFrame:
    return driver_standings(read_feed(spark, root, "motor_results"))


DRIVER_STANDINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM motor_results),
a AS (SELECT trim(strSeason, ' ') AS season, trim(idPlayer, ' ') AS player_id, max(strPlayer) AS driver_name,
             sum(coalesce(TRY_CAST(trim(intPoints, ' ') AS DOUBLE), 0)) AS points,
             count(*) FILTER (WHERE trim(intPosition, ' ') = '1') AS wins, count(DISTINCT trim(idEvent, ' ')) AS races
      FROM r WHERE idPlayer IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, wins DESC, player_id) AS INTEGER) AS rank FROM a
"""


def constructor_standings(results: DataFrame) -> DataFrame:
    """Constructors' championship per season; exact repeats count once."""
    r = results.distinct().select(
        F.trim("strSeason").alias("season"), F.trim("strTeam").alias("team_name"),
        _number_or_zero("intPoints").alias("pts"), (F.trim("intPosition") == "1").alias("win"),
    ).where(F.col("team_name").isNotNull())
    agg = r.groupBy("season", "team_name").agg(F.sum("pts").alias("points"), F.count_if("win").alias("wins"))
    w = Window.partitionBy("season").orderBy(F.desc("points"), F.desc("wins"), F.asc("team_name"))
    return agg.withColumn("rank", F.row_number().over(w))


def constructor_standings_from(spark: SparkSession, root: str) -> DataFrame:
    return constructor_standings(read_feed(spark, root, "motor_results"))


CONSTRUCTOR_STANDINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM motor_results),
a AS (SELECT trim(strSeason, ' ') AS season, trim(strTeam, ' ') AS team_name,
             sum(coalesce(TRY_CAST(trim(intPoints, ' ') AS DOUBLE), 0)) AS points,
             count(*) FILTER (WHERE trim(intPosition, ' ') = '1') AS wins
      FROM r WHERE strTeam IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, wins DESC, team_name) AS INTEGER) AS rank FROM a
"""


# ------------------------------------------------------ landed race results

def latest_per_file(payloads: DataFrame) -> DataFrame:
    """Per file name, the row fetched last (ties: larger payload_id)."""
    cols = payloads.columns
    best = F.max(F.struct("fetched_at", "payload_id", *[c for c in cols if c not in ("fetched_at", "payload_id")]))
    return payloads.groupBy("file_name").agg(best.alias("b")).select(*[F.col(f"b.{c}").alias(c) for c in cols])


def result_array_status(payloads: DataFrame) -> DataFrame:
    """Each considered race-result response with its parsed body and a reject reason."""
    f1 = latest_per_file(payloads.where(F.col("feed") == "f1_results"))
    v = C.parse_json("body")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(F.col("v").isNull(), F.lit("invalid_json"))
        .when(~F.schema_of_variant("v").startswith("ARRAY"), F.lit("wrong_shape"))
    )
    return f1.select("file_name", "http_status", "body", v.alias("v")).withColumn("reason", reason)


def season_results_from_payloads(payloads: DataFrame) -> DataFrame:
    """One row per object element of each accepted bare-array response."""
    ok = result_array_status(payloads).where(F.col("reason").isNull())
    elems = ok.select("file_name", F.explode(F.variant_get("v", "$", "array<variant>")).alias("e"))
    elems = elems.where(F.schema_of_variant("e").startswith("OBJECT"))
    return elems.select(
        "file_name", *[F.variant_get("e", f"$.{f}", "string").alias(f) for f in RESULT_FIELDS]
    )


def rejected_result_payloads(payloads: DataFrame) -> DataFrame:
    return result_array_status(payloads).where(F.col("reason").isNotNull()).select("file_name", "reason")


def season_results_from_payloads_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the race results of landed files to ``store``, each file once, and report rejected files there."""
    version = NewVersion(spark, store or run_folder(spark, "f1-payload-results"))
    payloads, number = read_landed_payloads(spark, root), len(version.before.get("results", ())) + 1
    for table, rows in (("results", season_results_from_payloads(payloads)), ("rejected", rejected_result_payloads(payloads))):
        if table in version.before:
            rows = rows.join(version.read(table).select("file_name").distinct(), "file_name", "left_anti")
        version.write(rows, table, part=number)
    version.commit()
    return read_tables(spark, version.store)["results"]


_RESULT_COLS_SQL = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in RESULT_FIELDS)

SEASON_RESULTS_FROM_PAYLOADS_SQL = f"""
WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY file_name
            ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM landed_payloads WHERE feed = 'f1_results') WHERE rn = 1),
ok AS (SELECT file_name, body FROM p WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
       AND json_type(body) = 'ARRAY'),
e AS (SELECT file_name, unnest(CAST(body AS JSON[])) AS e FROM ok)
SELECT file_name, {_RESULT_COLS_SQL} FROM e WHERE json_type(e) = 'OBJECT'
"""


# ---------------------------------------------------------- daily refresh

def newest_race_records(payloads: DataFrame) -> DataFrame:
    """Result records of landed files as stored ones, for each race those of the file fetched last (ties: larger payload_id)."""
    race, records = F.trim("idEvent").alias("race"), season_results_from_payloads(payloads)
    fetched = payloads.where(F.col("feed") == "f1_results").groupBy("file_name").agg(F.max(F.struct("fetched_at", "payload_id")).alias("at"))
    last = records.select(race, "file_name").distinct().join(fetched, "file_name").groupBy("race").agg(F.max_by("file_name", "at").alias("file_name"))
    return records.withColumn("race", race).join(last, ["race", "file_name"]).select(*RESULT_FIELDS, F.col("file_name").alias("source_file"))


def refresh_race_tables(stored: DataFrame, calendar: DataFrame, payloads: DataFrame, store: str, series: str = FORMULA_1,
                        as_table: bool = False) -> DataFrame:
    """Fold newly landed race results into the stored ones, then publish the series' calendar and results.

    ``stored`` counts only for a new ``store``; after that its own tables do. New records of
    a race replace all that are stored for it. Only the parts of the seasons concerned are
    rewritten, and calendar, results and the list of rejected responses change in one step.
    Publishes ``f1_calendar`` and ``f1_race_results``, and returns the latter.
    """
    spark, version = stored.sparkSession, NewVersion(stored.sparkSession, store)
    new, race, part = newest_race_records(payloads).checkpoint(), F.trim("idEvent"), bucket_of("strSeason", version.buckets)
    races, touched = new.select(race.alias("race")).distinct(), None
    if "results" in version.before:
        stored = version.read("results")
        replaced = stored.join(races, race == F.col("race"), "left_semi").select("strSeason").union(new.select("strSeason"))
        touched = {r[0] for r in replaced.select(part).distinct().collect()}
        stored = version.read("results", touched)
    version.write(stored.join(races, race == F.col("race"), "left_anti").unionByName(new), "results", "strSeason", touched)
    version.write(series_races(calendar, series), "races", "strSeason")
    version.write(rejected_result_payloads(payloads), "rejected")
    version.commit()
    tables = read_tables(spark, store)
    publish(f1_calendar(tables["races"], series), "f1_calendar", as_table)
    return publish(f1_race_results(tables["results"], calendar, series), "f1_race_results", as_table)


def refresh_race_tables_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the Formula 1 tables from the landed files and responses under ``root``."""
    checkpoint_dir(spark)
    feeds = (read_feed(spark, root, "motor_results"), read_feed(spark, root, "motor_calendar"), read_landed_payloads(spark, root))
    return refresh_race_tables(*feeds, store or run_folder(spark, "race-tables"))


REFRESH_RACE_TABLES_SQL = f"""
WITH n AS ({SEASON_RESULTS_FROM_PAYLOADS_SQL}),
t AS (SELECT file_name, max((fetched_at, payload_id)) AS fetched FROM landed_payloads WHERE feed = 'f1_results' GROUP BY file_name),
w AS (SELECT trim(idEvent, ' ') AS race, arg_max(file_name, fetched) AS file_name FROM n JOIN t USING (file_name) WHERE idEvent IS NOT NULL GROUP BY ALL),
r AS (SELECT {", ".join(RESULT_FIELDS)}, source_file FROM motor_results WHERE trim(idEvent, ' ') NOT IN (SELECT race FROM w)
      UNION ALL SELECT {", ".join(f"n.{f}" for f in RESULT_FIELDS)}, n.file_name FROM n JOIN w ON trim(n.idEvent, ' ') = w.race AND n.file_name = w.file_name)
SELECT * FROM r WHERE trim(idEvent, ' ') IN (SELECT trim(idEvent, ' ') FROM motor_calendar WHERE trim(idLeague, ' ') = '4370')
"""


def race_result_requests(calendar: DataFrame, results: DataFrame, payloads: DataFrame,
                         series: str = FORMULA_1) -> DataFrame:
    """Result requests for finished series races neither loaded nor landed."""
    ids = completed_races(series_races(calendar)).select(F.trim("idEvent").alias("idEvent")).where(
        F.col("idEvent") != ""
    ).distinct()
    req = ids.withColumn("endpoint", F.concat(F.lit("eventresults.php?id="), F.col("idEvent")))
    loaded = results.select(F.trim("idEvent").alias("idEvent")).where(F.col("idEvent").isNotNull()).distinct()
    landed = payloads.where(F.col("http_status") == 200).select("endpoint").distinct()
    return req.join(loaded, "idEvent", "left_anti").join(landed, "endpoint", "left_anti").select("idEvent", "endpoint")


def race_result_requests_from(spark: SparkSession, root: str) -> DataFrame:
    return race_result_requests(
        read_feed(spark, root, "motor_calendar"), read_feed(spark, root, "motor_results"),
        read_landed_payloads(spark, root),
    )


RACE_RESULT_REQUESTS_SQL = f"""
WITH c AS (SELECT DISTINCT trim(idEvent, ' ') AS idEvent FROM motor_calendar
           WHERE trim(idLeague, ' ') = '4370' AND {_GP_SQL} AND strStatus = 'Match Finished'
             AND trim(idEvent, ' ') <> '')
SELECT idEvent, 'eventresults.php?id=' || idEvent AS endpoint FROM c
WHERE idEvent NOT IN (SELECT trim(idEvent, ' ') FROM motor_results WHERE idEvent IS NOT NULL)
  AND 'eventresults.php?id=' || idEvent NOT IN (SELECT endpoint FROM landed_payloads WHERE http_status = 200)
"""


# ------------------------------------------------------------------ sinks

def export_calendar_ndjson(spark: SparkSession, calendar: DataFrame, folder: str, table: str,
                           series: str = FORMULA_1) -> DataFrame:
    """Write each season's races as NDJSON (explicit nulls), then load them
    into ``table``, replacing its rows."""
    write_ndjson(series_races(calendar, series).drop("source_file"), folder, "strSeason")
    schema = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS["motor_calendar"]])
    return load_ndjson_table(spark, folder, table, schema)


def export_calendar_ndjson_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the Formula 1 calendar as NDJSON and load it twice into one table."""
    folder = run_folder(spark, "f1-ndjson")
    table = f"f1_calendar_ndjson_{uuid.uuid4().hex[:12]}"
    calendar = read_feed(spark, root, "motor_calendar")
    export_calendar_ndjson(spark, calendar, folder, table)
    loaded = export_calendar_ndjson(spark, calendar, folder, table)
    return loaded.select("strSeason", "idEvent", "strEvent", "strStatus", "strResult")


EXPORT_CALENDAR_NDJSON_SQL = f"""
SELECT strSeason, idEvent, strEvent, strStatus, strResult FROM motor_calendar
WHERE trim(idLeague, ' ') = '4370' AND {_GP_SQL}
"""


def write_calendar_season_job(spark: SparkSession, root: str, season: str = "2025", store: str | None = None) -> DataFrame:
    """Store all races by season, rewrite one season from its finished races,
    then write an empty input for it (which must change nothing)."""
    store = store or run_folder(spark, "f1-seasons")
    races = grand_prix_races(read_feed(spark, root, "motor_calendar"))
    write_season(races, store, "strSeason")
    write_season(completed_races(races.where(F.col("strSeason") == season)), store, "strSeason")
    write_season(races.where(F.lit(False)), store, "strSeason")
    stored = read_seasons(spark, store, feed_table_schema("motor_calendar"))
    return stored.select("strSeason", "idEvent", "strEvent", "strStatus", "dateEvent")


WRITE_CALENDAR_SEASON_SQL = f"""
SELECT strSeason, idEvent, strEvent, strStatus, dateEvent FROM motor_calendar
WHERE {_GP_SQL} AND (strSeason IS DISTINCT FROM '2025' OR strStatus = 'Match Finished')
"""
