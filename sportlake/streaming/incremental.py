"""Streaming jobs: incremental ingest, hourly arrival counts, live standings.

All three read a landed table as a file stream and use ``foreachBatch`` sinks
that write each micro-batch to its own ``batch_id`` partition with overwrite.
Spark's checkpoint records which input files each batch read; if a batch is
replayed after a failure it rewrites exactly its own partition, so output is
exactly-once without a transactional table format. Nothing is ever dropped
as late: these jobs keep no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from sportlake.operators import normalize as N
from sportlake.plans import analytics as A
from sportlake.session import run_folder
from sportlake.sources.feeds import LANDED_PAYLOADS_SCHEMA, feed_table_schema
from sportlake.plans.reference_sql import typed_sql
from sportlake.sources.payloads import parse_envelopes, parse_envelopes_sql, successful
from sportlake.sources.versions import NewVersion, bucket_of, read_tables

INGESTED_COLUMNS = [
    "timeline_id", "event_id", "timeline_type", "timeline_detail", "is_home", "player_id", "player_name",
    "assist_name", "minute", "team_name", "season", "source_file",
]


def stream_table(spark: SparkSession, root: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table as a file stream: ``{root}/{table}.parquet``, a file
    or a folder of part files, or every Parquet file in ``root`` for table ``*``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    folder = table != "*" and files.exists(path) and files.getFileStatus(path).isDirectory()
    root, glob = (f"{root}/{table}.parquet", "*.parquet") if folder else (root, f"{table}.parquet")
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def _partition(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _read_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch never sees its own output)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.foreachBatch(fn).outputMode(output_mode)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


# -------------------------------------------------------------- landed names

LANDED_NAMES = "payload_id bigint, feed string, file_name string, endpoint string, http_status int, fetched_at timestamp, has_body boolean"


def log_landed_names(spark: SparkSession, root: str, log: str, table: str = "landed_payloads") -> DataFrame:
    """Extend the log of landed responses by what has come in since the last call; returns the whole log.

    The log has everything that planning needs to know about a response. Bodies are read
    once in their life, to see whether there is one; whoever asks the log reads none.
    """
    landed = stream_table(spark, root, table, LANDED_PAYLOADS_SCHEMA)
    names = landed.select("payload_id", "feed", "file_name", "endpoint", "http_status", "fetched_at", F.col("body").isNotNull().alias("has_body"))
    query = names.writeStream.format("parquet").option("checkpointLocation", f"{log}/checkpoint").trigger(availableNow=True).start(f"{log}/names")
    query.awaitTermination()
    return spark.read.schema(LANDED_NAMES).parquet(f"{log}/names")


# -------------------------------------------------------- incremental ingest

def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Type one micro-batch of landed incident responses.

    Each file name is taken once, at its first successful response (earliest
    fetched_at, then smaller payload_id); names taken by earlier batches are
    skipped. Corrupt bodies go to a quarantine partition.
    """
    log_schema = T.StructType([T.StructField("file_name", T.StringType())])
    seen = _read_before(spark, f"{out}/files", log_schema, batch_id).select("file_name")
    ok = successful(batch, "event_timeline")
    first = ok.groupBy("file_name").agg(F.min(F.struct("fetched_at", "payload_id", "body")).alias("f"))
    first = first.join(seen, "file_name", "left_anti").select("file_name", F.col("f.body").alias("body")).cache()
    parsed = parse_envelopes(first, "timeline")
    records = parsed.where(F.col("corrupt_record").isNull()).drop("corrupt_record").withColumnRenamed(
        "file_name", "source_file")
    typed = N.normalize(records, "timeline", F.lit(None).cast("timestamp"))
    typed.select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(_partition(f"{out}/timeline", batch_id))
    parsed.where(F.col("corrupt_record").isNotNull()).select("file_name", "corrupt_record").write.mode(
        "overwrite").parquet(_partition(f"{out}/quarantine", batch_id))
    first.select("file_name").write.mode("overwrite").parquet(_partition(f"{out}/files", batch_id))
    first.unpersist()


def ingest_new_payloads(spark: SparkSession, root: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, table: str = "landed_payloads") -> None:
    """Process every landed response file not processed by an earlier run."""
    stream = stream_table(spark, root, table, LANDED_PAYLOADS_SCHEMA, max_files_per_trigger)
    _run(stream, lambda df, bid: ingest_batch(spark, df, bid, out), checkpoint)


def ingested_timeline(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out}/timeline").select(*INGESTED_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        schema = ", ".join(f"{c} string" for c in INGESTED_COLUMNS)
        return spark.createDataFrame([], schema)


def ingest_new_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental ingest, then restart it (which must add nothing)."""
    base = run_folder(spark, "ingest-stream")
    for _ in range(2):
        ingest_new_payloads(spark, root, f"{base}/out", f"{base}/checkpoint")
    return ingested_timeline(spark, f"{base}/out")


_FIRST_BODIES_SQL = """
SELECT file_name, 200 AS http_status, 'event_timeline' AS feed,
       arg_min(body, (fetched_at, payload_id)) AS body
FROM landed_payloads WHERE feed = 'event_timeline' AND http_status = 200 AND body IS NOT NULL GROUP BY file_name
"""

INGEST_NEW_PAYLOADS_SQL = (
    f"WITH first_bodies AS ({_FIRST_BODIES_SQL}), "
    f"parsed AS ({parse_envelopes_sql('event_timeline', source='first_bodies')}), "
    "records AS (SELECT * EXCLUDE (file_name, corrupt_record), file_name AS source_file FROM parsed "
    "WHERE corrupt_record IS NULL) "
    f"SELECT {', '.join(INGESTED_COLUMNS)} FROM ({typed_sql('timeline', source='records')})"
)


# ------------------------------------------------------------ arrivals

ARRIVAL_KEYS = ["window_start", "feed", "http_status"]
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("feed", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


def arrivals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Record one batch's arrivals and emit the updated counts of the windows it touched.

    Counts are recomputed from all recorded arrivals of the touched windows
    (a pushed-down time range bounds the scan), so late rows simply update
    their window and distinct files stay exact.
    """
    rows = batch.select(
        F.window("fetched_at", "1 hour").start.alias("window_start"), "feed", "http_status", "file_name",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("bytes"),
    ).cache()
    rows.write.mode("overwrite").parquet(_partition(f"{out}/arrivals", batch_id))
    touched = rows.select(*ARRIVAL_KEYS).distinct()
    bounds = rows.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if bounds.lo is not None:
        every = spark.read.schema(T.StructType(ARRIVAL_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]))
        every = every.parquet(f"{out}/arrivals").where(
            (F.col("batch_id") <= batch_id) & F.col("window_start").between(bounds.lo, bounds.hi)
        )
        updated = every.join(touched, ARRIVAL_KEYS, "left_semi").groupBy(*ARRIVAL_KEYS).agg(
            F.count("*").alias("responses"), F.count_distinct("file_name").alias("files"),
            F.sum("bytes").cast("bigint").alias("bytes"),
        )
    else:
        updated = spark.createDataFrame([], "window_start timestamp, feed string, http_status int, "
                                            "responses bigint, files bigint, bytes bigint")
    updated.write.mode("overwrite").parquet(_partition(f"{out}/updates", batch_id))
    rows.unpersist()


def payload_arrivals_hourly(spark: SparkSession, root: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, table: str = "landed_payloads") -> None:
    """Hourly arrival counts per feed and status, updated as responses stream in."""
    stream = stream_table(spark, root, table, LANDED_PAYLOADS_SCHEMA, max_files_per_trigger)
    _run(stream, lambda df, bid: arrivals_batch(spark, df, bid, out), checkpoint)


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The most recent emitted row per key across all batch partitions."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")


def payload_arrivals_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "arrivals-stream")
    payload_arrivals_hourly(spark, root, f"{base}/out", f"{base}/checkpoint")
    return latest_updates(spark, f"{base}/out/updates", ARRIVAL_KEYS).select(
        *ARRIVAL_KEYS, "responses", "files", "bytes")


PAYLOAD_ARRIVALS_HOURLY_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, feed, http_status, count(*) AS responses,
       count(DISTINCT file_name) AS files, coalesce(sum(octet_length(encode(body))), 0) AS bytes
FROM landed_payloads GROUP BY ALL
"""


# ------------------------------------------------------------ live table

def live_league_table_batch(spark: SparkSession, updated: DataFrame, out: str) -> None:
    """Fold changed match records into the stored ones, and rank the leagues that they touch anew.

    Matches and standings are kept in buckets of leagues. Only the buckets of leagues that
    have, or had, a changed match are read and rewritten. A batch that Spark repeats
    writes the same rows again.
    """
    version, bucket = NewVersion(spark, out), lambda rows: rows.select(bucket_of("league_id", version.buckets).alias("bucket"))
    updated, touched = updated.cache(), None
    matches = updated
    if "matches" in version.before:
        left = version.read("matches").select("event_id", "league_id").join(updated.select("event_id"), "event_id", "left_semi")
        touched = {r.bucket for r in bucket(left).union(bucket(updated)).distinct().collect()}
        matches = version.read("matches", touched).join(updated.select("event_id"), "event_id", "left_anti").unionByName(updated)
    matches = version.write(matches, "matches", "league_id", touched)
    version.write(A.league_standings(matches), "standings", "league_id", touched)
    version.commit()
    updated.unpersist()


def live_league_table(spark: SparkSession, root: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, table: str = "feed_matches") -> None:
    """Streaming standings: Spark's state store keeps the current record per
    match (a ``max`` over the typed row, so any order of arrival gives the
    same current record); each batch's changed matches re-rank their leagues."""
    raw = stream_table(spark, root, table, feed_table_schema("matches"), max_files_per_trigger)
    typed = N.type_records(raw, "matches", F.lit(None).cast("timestamp")).where(F.col("event_id").isNotNull())
    cols = [c for c in typed.columns if c != "source_file"]
    current = typed.groupBy("event_id").agg(
        F.max(F.struct(F.col("source_file").alias("__first"), *[F.col(c) for c in cols])).alias("b")
    ).select(*[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.__first").alias("source_file"))
    _run(current, lambda df, _: live_league_table_batch(spark, df, out), checkpoint, "update")


def current_standings(spark: SparkSession, out: str) -> DataFrame:
    """Standings after the last batch."""
    return read_tables(spark, out)["standings"]


def live_league_table_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "live-table")
    live_league_table(spark, root, f"{base}/out", f"{base}/checkpoint")
    return current_standings(spark, f"{base}/out")


# ----------------------------------------------------- raw envelope files

def ingest_new_files(spark: SparkSession, root: str, feed: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Load each raw envelope file of a feed once, across runs.

    The raw files under ``root`` are read as a JSON file stream with the
    feed's declared schema; each micro-batch is normalised exactly like the
    batch loader (a file never spans micro-batches, and the loader only
    deduplicates within a file, so no state is needed) and written to its own
    ``batch_id`` partition of ``target``. A later run reads only new files.
    """
    from sportlake.sources.feeds import ENVELOPES, envelope_schema

    keys, glob = ENVELOPES[feed]
    reader = (spark.readStream.schema(envelope_schema(feed))
              .option("multiLine", True).option("pathGlobFilter", glob).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.json(root).select(*keys, F.col("_metadata.file_path").alias("source_file"))
    records = F.coalesce(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    rows = raw.select(F.explode(records).alias("r"), "source_file").select("r.*", "source_file")

    def batch(df: DataFrame, batch_id: int) -> None:
        N.normalize(df, feed).write.mode("overwrite").parquet(_partition(target, batch_id))

    _run(rows, batch, checkpoint)
