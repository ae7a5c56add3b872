"""Streaming jobs: final results equal the batch answers, whatever the split,
order or restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same, duck, spark_rows
from sportlake.plans import analytics as A
from sportlake.plans import football as FB
from sportlake.sources.feeds import read_feed, read_landed_payloads
from sportlake.streaming import incremental as S


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_jobs_match_reference(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(S.ingest_new_payloads_job(spark, root), con, S.INGEST_NEW_PAYLOADS_SQL)
    assert_same(S.payload_arrivals_hourly_job(spark, root), con, S.PAYLOAD_ARRIVALS_HOURLY_SQL)
    assert_same(S.live_league_table_job(spark, root), con, A.LEAGUE_STANDINGS_SQL)


def _split(df, folder, parts, order_col, descending=False):
    """Write ``df`` as ``parts`` files named so the stream reads them in order."""
    order = F.desc(order_col) if descending else F.asc(order_col)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def test_ingest_in_batches_with_restarts(spark, sf001, tmp_path):
    payloads = read_landed_payloads(spark, sf001)
    src = str(tmp_path / "src")
    _split(payloads, src, 4, "fetched_at")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    files = sorted(p for p in (tmp_path / "src").rglob("*.parquet"))
    stage = tmp_path / "stage"
    stage.mkdir()
    for i, f in enumerate(files):
        (stage / f"p{i:03d}.parquet").write_bytes(f.read_bytes())
        S.ingest_new_payloads(spark, str(stage), out, ck, max_files_per_trigger=1, table="*")
    got = S.ingested_timeline(spark, out)
    assert_same(got, duck(sf001), S.INGEST_NEW_PAYLOADS_SQL)


def test_live_table_any_order(spark, odd, tmp_path):
    matches = read_feed(spark, odd, "matches").withColumn("__k", F.xxhash64("idEvent"))
    src = tmp_path / "src"
    _split(matches, str(src), 3, "__k", descending=True)
    stage = tmp_path / "stage"
    stage.mkdir()
    for i, f in enumerate(sorted(src.rglob("*.parquet"))):
        (stage / f"m{i:03d}.parquet").write_bytes(f.read_bytes())
    out = str(tmp_path / "out")
    S.live_league_table(spark, str(stage), out, str(tmp_path / "ck"), max_files_per_trigger=1, table="*")
    got = S.current_standings(spark, out)
    want = A.league_standings(FB.load_matches(spark, odd))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_arrivals_with_late_rows(spark, sf001, tmp_path):
    payloads = read_landed_payloads(spark, sf001)
    src = tmp_path / "src"
    _split(payloads, str(src), 3, "fetched_at", descending=True)
    stage = tmp_path / "stage"
    stage.mkdir()
    for i, f in enumerate(sorted(src.rglob("*.parquet"))):
        (stage / f"a{i:03d}.parquet").write_bytes(f.read_bytes())
    out = str(tmp_path / "out")
    S.payload_arrivals_hourly(spark, str(stage), out, str(tmp_path / "ck"), max_files_per_trigger=1, table="*")
    got = S.latest_updates(spark, f"{out}/updates", S.ARRIVAL_KEYS)
    assert_same(got, duck(sf001), S.PAYLOAD_ARRIVALS_HOURLY_SQL)
