"""Fetch from a provider so that no answer is ever lost or asked for twice.

Each response is stored by the task that received it, as soon as it arrives. A task
that Spark repeats, or a run that follows a stopped one, first looks at what is
stored and calls only for requests without an answer. Failures are stored too: they
count as calls, and a request is called again after a growing wait.

A store is a folder that all executors share (any that pyarrow can write to):

* ``arrivals/run=R``: one small JSON file per response, written while run R fetches;
* ``calls/run=R-...``: the same responses as Parquet, written by the tasks of run R as they
  go. It counts once the run has ended. Only the arrivals of a stopped run are read again:
  they are gathered when the next one ends.
"""

from __future__ import annotations

import heapq
import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALLS = "feed string, endpoint string, file_name string, call int, http_status int, fetched_at timestamp, body string"
#: Responses, and characters of their bodies, that a task holds before it writes them as Parquet, too.
BATCH = (1000, 8 << 20)
#: Takes a request, as a dict of its columns, and the number of the call (from 1); returns status and body.
Provider = Callable[[dict, int], tuple[int, str | None]]


def growing_wait(first: float = 1.0, longest: float = 60.0) -> Callable[[int], float]:
    """Seconds to wait after the n-th call of a request has failed: twice as long each time."""
    return lambda n: min(longest, first * 2 ** (n - 1))


def is_answer(status: int | None, body: str | None) -> bool:
    return status == 200 and body is not None


class Arrivals:
    """Responses of one run, one file each; a file appears whole or not at all."""

    def __init__(self, folder: str) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder)

    def _path(self, request: dict, call: int) -> str:
        return f"{self.folder}/{sha256(request['file_name'].encode()).hexdigest()}-{call}.json"

    def find(self, request: dict, call: int) -> dict | None:
        path = self._path(request, call)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as file:
            return json.loads(file.read())

    def keep(self, request: dict, call: int, status: int | None, body: str | None) -> dict:
        record = {c: request[c] for c in ("feed", "endpoint", "file_name")} | {
            "call": call, "http_status": status, "fetched_at": datetime.now(timezone.utc).isoformat(), "body": body}
        unfinished = f"{self.folder}/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(unfinished) as file:
            file.write(json.dumps(record).encode())
        self.files.move(unfinished, self._path(request, call))
        return record


def answer_requests(requests: Iterator[dict], get: Provider, arrivals: Arrivals, most_calls: int, wait: Callable[[int], float]) -> Iterator[dict]:
    """Call for each request until it is answered or has failed ``most_calls`` times; gives every response once it is stored.

    ``request["calls"]`` says how often it was called in earlier runs. While a request
    waits for its next call, others are served. An ``OSError`` of the provider is a failure.
    """
    waiting: list[tuple[float, int, int, dict]] = []
    order = 0

    def serve(request: dict, n: int) -> dict:
        nonlocal order
        call = request["calls"] + n
        stored = arrivals.find(request, call)
        if stored is None:
            try:
                status, body = get(request, call)
            except OSError:
                status, body = None, None
            record = arrivals.keep(request, call, status, body)
        else:
            record = stored
        if not is_answer(record["http_status"], record["body"]) and n < most_calls:
            order += 1
            heapq.heappush(waiting, (time.monotonic() + (wait(n) if stored is None else 0), order, n + 1, request))
        return record

    for request in requests:
        while waiting and waiting[0][0] <= time.monotonic():
            _, _, n, due = heapq.heappop(waiting)
            yield serve(due, n)
        yield serve(request, 1)
    while waiting:
        at, _, n, due = heapq.heappop(waiting)
        time.sleep(max(0.0, at - time.monotonic()))
        yield serve(due, n)


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Stored responses as rows of ``CALLS``."""
    text = lambda value: None if value is None else value.encode(errors="replace")
    schema = pa.schema([("feed", pa.string()), ("endpoint", pa.string()), ("file_name", pa.string()), ("call", pa.int32()),
                        ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string())])
    rows, size = [], 0
    for record in records:
        rows.append(record | {"fetched_at": datetime.fromisoformat(record["fetched_at"]), "body": text(record["body"])})
        size += len(record["body"] or "")
        if len(rows) == BATCH[0] or size >= BATCH[1]:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _names(spark: SparkSession, folder: str) -> set[str]:
    """Names of what lies in a folder; a missing folder is empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in files.listStatus(path)} if files.exists(path) else set()


def _gathered_runs(spark: SparkSession, store: str) -> dict[str, str]:
    """For each gathered run, the folder that holds it; a gathering that was stopped doesn't count."""
    found = _names(spark, f"{store}/calls")
    return {name.rsplit("-", 1)[0]: name for name in found if "_SUCCESS" in _names(spark, f"{store}/calls/{name}")}


def _read_runs(spark: SparkSession, folder: str, kind: str, names: Iterable[str]) -> DataFrame:
    paths = [f"{folder}/{name}" for name in sorted(names)]
    return spark.read.schema(CALLS).format(kind).load(paths) if paths else spark.createDataFrame([], CALLS)


def stored_calls(spark: SparkSession, store: str) -> DataFrame:
    """Every call made so far, failed ones included."""
    gathered = _gathered_runs(spark, store)
    others = _names(spark, f"{store}/arrivals") - gathered.keys()
    return _read_runs(spark, f"{store}/calls", "parquet", gathered.values()).unionByName(_read_runs(spark, f"{store}/arrivals", "json", others))


def gather_arrivals(spark: SparkSession, store: str) -> None:
    """Turn the arrivals of stopped runs into Parquet, each run once.

    A task of a stopped run may have stored an answer after the next run had read
    the store, so a second answer to a request is left out.
    """
    gathered = _gathered_runs(spark, store)
    for run in sorted(_names(spark, f"{store}/arrivals") - gathered.keys()):
        answered = _read_runs(spark, f"{store}/calls", "parquet", gathered.values()).where(_answers()).select(F.col("file_name").alias("answered"))
        arrived = _read_runs(spark, f"{store}/arrivals", "json", [run])
        gathered[run] = f"{run}-{uuid.uuid4().hex[:8]}"
        arrived.join(answered, _answers() & (F.col("file_name") == F.col("answered")), "left_anti").write.parquet(f"{store}/calls/{gathered[run]}")


def _answers() -> Column:
    return F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))


def fetched(spark: SparkSession, store: str) -> DataFrame:
    """The answer of each answered request; ``calls`` says how many calls it took."""
    return stored_calls(spark, store).where(_answers()).withColumnRenamed("call", "calls")


def unanswered(spark: SparkSession, requests: DataFrame, store: str) -> DataFrame:
    """Requests without an answer, with the calls made for them and the last status (NULL: none, or no response)."""
    calls = stored_calls(spark, store).groupBy("file_name").agg(
        F.max("call").alias("calls"), F.max_by("http_status", "call").alias("last_status"), F.bool_or(_answers()).alias("answered"))
    found = requests.join(calls, "file_name", "left").where(~F.coalesce("answered", F.lit(False)))
    return found.withColumn("calls", F.coalesce("calls", F.lit(0))).drop("answered")


def fetch_requests(requests: DataFrame, get: Provider, store: str, concurrency: int = 4, most_calls: int = 3,
                   wait: Callable[[int], float] | None = None) -> DataFrame:
    """Call the provider for every request not yet answered in ``store``; returns all answers stored there.

    ``requests`` has ``feed``, ``endpoint``, ``file_name`` (unique, not NULL) and whatever else
    ``get`` needs. At most ``concurrency`` calls run at once: the requests are dealt to so many
    tasks, and each calls one at a time. A request that fails ``most_calls`` times is left to
    a later run; ``unanswered`` reports those. If the run is stopped or fails, start it again
    with the same store: stored answers are kept, and only the calls in flight are repeated.
    """
    spark, wait = requests.sparkSession, wait or growing_wait()
    pending = unanswered(spark, requests, store).drop("last_status")
    name = f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    folder = f"{store}/arrivals/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for row in part.to_pylist())
        yield from _batches(answer_requests(rows, get, Arrivals(folder), most_calls, wait))

    pending.repartition(concurrency).mapInArrow(run, CALLS).write.parquet(f"{store}/calls/{name}-{uuid.uuid4().hex[:8]}")
    gather_arrivals(spark, store)
    return fetched(spark, store)
