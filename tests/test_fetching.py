"""Fetching with failures, stops and repeated runs; the provider writes down every call it gets."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from sportlake.plans import fetching
from sportlake.plans.fetching import fetch_requests, fetched, unanswered


def requests(spark, n):
    return spark.createDataFrame([("event_stats", f"lookup/{i}", f"stats é/{i}.json") for i in range(n)], "feed string, endpoint string, file_name string")


def provider(log, deadly=()):
    """Answers request i at call 1 + i % 3; request 7 is never found; those in `deadly` break the task once."""
    log = str(log)

    def get(request, call):
        i = int(request["endpoint"].split("/")[1])
        if i in deadly and not os.path.exists(f"{log}/broke-{i}"):
            open(f"{log}/broke-{i}", "w").close()
            raise RuntimeError("the task dies here")
        with open(f"{log}/calls-{os.getpid()}", "a") as file:
            file.write(f"{i} {call}\n")
        if i == 7:
            return 404, None
        if call < 1 + i % 3:
            if i % 2:
                raise TimeoutError
            return 503, "busy"
        return 200, f'{{"lookup": [],\r\n "id": "{i} é \\u2028"}}'

    return get


def calls(log):
    lines = [line for name in os.listdir(log) if name.startswith("calls") for line in open(f"{log}/{name}")]
    return Counter(tuple(map(int, line.split())) for line in lines)


def check(found, n):
    rows = {r.endpoint: r for r in found.collect()}
    assert len(rows) == found.count() == n - 1
    for i in set(range(n)) - {7}:
        row = rows[f"lookup/{i}"]
        assert (row.calls, row.file_name, row.body) == (1 + i % 3, f"stats é/{i}.json", f'{{"lookup": [],\r\n "id": "{i} é \\u2028"}}')


def test_failures_are_called_again_and_reported(spark, tmp_path):
    asked, get, store = requests(spark, 30), provider(tmp_path), f"{tmp_path}/store"
    check(fetch_requests(asked, get, store, most_calls=3, wait=lambda n: 0.01 * n), 30)
    left = unanswered(spark, asked, store).collect()
    assert [(r.endpoint, r.calls, r.last_status) for r in left] == [("lookup/7", 3, 404)]
    before = calls(tmp_path)
    check(fetch_requests(asked, get, store, most_calls=1, wait=lambda n: 0), 30)
    assert calls(tmp_path) - before == Counter({(7, 4): 1})


def test_a_stopped_run_repeats_only_unanswered_requests(spark, tmp_path):
    asked, store = requests(spark, 40), f"{tmp_path}/store"
    get = provider(tmp_path, deadly=(11, 23, 38))
    stops = 0
    while True:
        try:
            found = fetch_requests(asked, get, store, concurrency=2, wait=lambda n: 0)
            break
        except Exception as error:
            assert "the task dies here" in str(error)
            stops += 1
    assert stops > 0
    check(found, 40)
    repeated = {i for (i, _), n in calls(tmp_path).items() if n > 1}
    assert not repeated


def test_a_later_run_goes_on_where_calls_failed(spark, tmp_path):
    asked, store, get = requests(spark, 12), f"{tmp_path}/store", provider(tmp_path)
    for _ in range(3):
        fetch_requests(asked, get, store, most_calls=1)
    check(fetched(spark, store), 12)
    assert max(calls(tmp_path).values()) == 1
    assert fetch_requests(asked.limit(0), get, f"{tmp_path}/none").collect() == []


def test_a_finished_run_reads_no_arrival_again(spark, tmp_path, monkeypatch):
    kinds, read = [], fetching._read_runs
    monkeypatch.setattr(fetching, "_read_runs", lambda spark, folder, kind, names: kinds.extend(kind for _ in names) or read(spark, folder, kind, names))
    asked, store = requests(spark, 12), f"{tmp_path}/store"
    check(fetch_requests(asked, provider(tmp_path), store, wait=lambda n: 0), 12)
    assert "json" not in kinds
    made = {(r.endpoint, r.call): r.http_status for r in fetching.stored_calls(spark, store).collect()}
    assert len(made) == sum(calls(tmp_path).values()) and made["lookup/7", 3] == 404 and made["lookup/2", 1] == 503


def test_failures_of_a_stopped_run_stay_known(spark, tmp_path):
    asked, store = requests(spark, 12), f"{tmp_path}/store"
    get = provider(tmp_path, deadly=(11,))
    while True:
        try:
            fetch_requests(asked, get, store, concurrency=1, most_calls=1)
            break
        except Exception as error:
            assert "the task dies here" in str(error)
    check(fetch_requests(asked, get, store, wait=lambda n: 0), 12)
    assert fetching.stored_calls(spark, store).count() == sum(calls(tmp_path).values())


@pytest.mark.parametrize("n,seconds", [(1, 1), (3, 4), (30, 60)])
def test_waits_grow_to_a_limit(n, seconds):
    from sportlake.plans.fetching import growing_wait

    assert growing_wait()(n) == seconds
