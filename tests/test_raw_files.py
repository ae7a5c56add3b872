"""Raw provider files: JSON envelopes, bare record arrays, and incremental loads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sportlake.operators import normalize as N
from sportlake.sources.feeds import corrupt_envelopes, read_envelopes, read_record_arrays
from sportlake.streaming.incremental import ingest_new_files

# Team records below are made up for the tests.
TEAM_A = {"idTeam": " 7 ", "strTeam": "Alba ", "idLeague": "1", "strColour1": "#aabbcc"}
TEAM_B = {"idTeam": "8", "strTeam": "Brio", "idLeague": 2}


def _write(path, name, payload, raw=False):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(payload if raw else json.dumps(payload, indent=2))


def test_envelopes_and_corrupt_files(spark, tmp_path):
    land = tmp_path / "land"
    _write(land, "teams-1.json", {"list": [TEAM_A, TEAM_A]})
    _write(land, "teams-2.json", {"list": [TEAM_B]})
    _write(land, "teams-3.json", {"list": None})
    _write(land, "teams-4.json", {"list": []})
    _write(land, "teams-5.json", '{"list": [{"idTeam": "9"', raw=True)
    _write(land, "teams-6.json", {"list": "not an array"})
    _write(land, "players-1.json", {"list": [{"idPlayer": "1"}]})
    rows = read_envelopes(spark, str(land), "teams")
    assert rows.count() == 3
    typed = N.normalize(rows, "teams")
    got = sorted((r.team_id, r.team_name, r.league_id, r.source_file.rsplit("/", 1)[1]) for r in typed.collect())
    assert got == [(7, "Alba", 1, "teams-1.json"), (8, "Brio", 2, "teams-2.json")]
    bad = sorted(r.source_file.rsplit("/", 1)[1] for r in corrupt_envelopes(spark, str(land), "teams").collect())
    assert bad == ["teams-5.json", "teams-6.json"]


def test_leagues_under_either_key(spark, tmp_path):
    land = tmp_path / "land"
    _write(land, "leagues.json", {"leagues": [{"idLeague": "1", "strLeague": "A"}]})
    _write(land, "leagues-all.json", {"all": [{"idLeague": "2", "strLeague": "B"}]})
    ids = sorted(r.league_id for r in N.normalize(read_envelopes(spark, str(land), "leagues"), "leagues").collect())
    assert ids == [1, 2]


def test_record_arrays_reject_objects(spark, tmp_path):
    from pyspark.sql import types as T

    land = tmp_path / "results"
    _write(land, "f1_race_results_2025.json", [{"idEvent": "5", "points": 25, "driver": "Ádá"}, 3])
    _write(land, "f1_race_results_2026.json", {"results": []})
    _write(land, "f1_race_results_2024.json", "[{", raw=True)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("idEvent", "driver", "points")])
    records, rejected = read_record_arrays(spark, str(land), schema)
    assert [(r.idEvent, r.driver, r.points) for r in records.collect()] == [("5", "Ádá", "25")]
    reasons = sorted((r.source_file.rsplit("/", 1)[1], r.reason) for r in rejected.collect())
    assert reasons == [("f1_race_results_2024.json", "invalid_json"), ("f1_race_results_2026.json", "not_an_array")]


def test_ingest_new_files_each_once(spark, tmp_path):
    land, target, ck = tmp_path / "land", str(tmp_path / "typed"), str(tmp_path / "ck")
    _write(land, "teams-1.json", {"list": [TEAM_A, TEAM_A]})
    ingest_new_files(spark, str(land), "teams", target, ck)
    assert spark.read.parquet(target).count() == 1
    _write(land, "teams-2.json", {"list": [TEAM_B]})
    ingest_new_files(spark, str(land), "teams", target, ck)
    ingest_new_files(spark, str(land), "teams", target, ck)
    batch = N.normalize(read_envelopes(spark, str(land), "teams"), "teams").drop("ingested_at")
    stream = spark.read.parquet(target).drop("ingested_at", "batch_id")
    assert stream.count() == 2
    assert stream.exceptAll(batch.select(*stream.columns)).count() == 0
    assert spark.read.parquet(target).select(F.countDistinct("batch_id")).first()[0] == 2
