"""Formula 1 jobs against their reference SQL, plus parsing edge cases."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from sportlake.plans import motorsport as M

JOBS = [
    ("f1_calendar", M.f1_calendar_job, M.F1_CALENDAR_SQL),
    ("race_summary", M.race_summary_from, M.RACE_SUMMARY_SQL),
    ("race_classification", M.race_classification_from, M.RACE_CLASSIFICATION_SQL),
    ("f1_race_results", M.f1_race_results_job, M.F1_RACE_RESULTS_SQL),
    ("driver_standings", M.driver_standings_from, M.DRIVER_STANDINGS_SQL),
    ("constructor_standings", M.constructor_standings_from, M.CONSTRUCTOR_STANDINGS_SQL),
    ("season_results_from_payloads", M.season_results_from_payloads_job, M.SEASON_RESULTS_FROM_PAYLOADS_SQL),
    ("race_result_requests", M.race_result_requests_from, M.RACE_RESULT_REQUESTS_SQL),
    ("export_calendar_ndjson", M.export_calendar_ndjson_job, M.EXPORT_CALENDAR_NDJSON_SQL),
    ("refresh_race_tables", M.refresh_race_tables_job, M.REFRESH_RACE_TABLES_SQL),
    ("write_calendar_season", M.write_calendar_season_job, M.WRITE_CALENDAR_SEASON_SQL),
]


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_motorsport_job_matches_reference(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_grand_prix_filter(spark):
    names = [("Alba Grand Prix", True), ("ALBA GRAND PRIX", True), ("Alba Grand Prix Qualifying", False),
             ("Alba Grand Prix Practice 1", False), ("Alba Grand Prix Sprint", False), ("Winter Testing", False),
             (None, False)]
    df = spark.createDataFrame(names, "strEvent string, want boolean")
    assert all(r.want == r.got for r in df.select("want", M.is_grand_prix().alias("got")).collect())


def test_classification_lines(spark):
    # Classification text made up for the test: CRLF and LF, a trailing tab,
    # a seven-field last line, two-word and unknown nationalities, prose.
    text = ("1\t7\tUnited Corvia Ada Bo\tTeam A\t58\t1:30:00.0\t3\t25\r\n"
            "2\t8\tMoonland Cy Dee\tTeam B\t58\t+1.5\t1\t\n"
            "Ret\t9\tHollin Eli\tTeam C\t12\tEngine\t-2")
    rows = [("1", "2026", "Alba Grand Prix", text), ("2", "2026", "Alba Grand Prix", "Race report prose."),
            ("3", "2026", "Alba Grand Prix", None)]
    cal = spark.createDataFrame(rows, "idEvent string, strSeason string, strEvent string, strResult string")
    got = {r.line_no: r for r in M.race_classification(cal).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].nationality, got[1].driver_name, got[1].points) == ("United Corvia", "Ada Bo", 25.0)
    assert (got[2].nationality, got[2].driver_name, got[2].points) == (None, "Moonland Cy Dee", None)
    assert (got[3].position, got[3].laps, got[3].grid, got[3].points) == ("Ret", 12, "-2", None)


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_write_season_replaces_only_its_seasons(spark, tmp_path, kind):
    from sportlake.sources.sinks import read_seasons, write_season

    seasons = lambda *rows: spark.createDataFrame(list(rows), "strSeason string, v string")
    path, stored = str(tmp_path / "seasons"), lambda: {tuple(r) for r in read_seasons(spark, path, seasons().schema, kind).collect()}
    first = seasons(("2024", "a"), ("2025", "b"), (None, "c"), ("", "d"), ("none", "e"), (" 2024", "f"), ("x/y=%", None))
    assert write_season(first, path, fmt=kind)
    assert stored() == {tuple(r) for r in first.collect()}
    assert write_season(first.limit(0), path, fmt=kind) is False
    assert write_season(seasons(("2025", "g"), ("", "h")), path, fmt=kind)
    assert stored() == {("2024", "a"), ("2025", "g"), (None, "c"), ("", "h"), ("none", "e"), (" 2024", "f"), ("x/y=%", None)}


@pytest.mark.parametrize("job", [M.season_results_from_payloads_job, M.refresh_race_tables_job])
def test_second_run_doubles_nothing(spark, sf0001, tmp_path, job):
    runs = [sorted(map(str, job(spark, sf0001, str(tmp_path / "store")).collect())) for _ in range(2)]
    assert runs[0] == runs[1] != []


def test_newest_file_of_a_race_counts(spark):
    # Responses made up for the test: race 1 comes in two files, race 2 in a stale one.
    body = lambda *rows: "[" + ", ".join(f'{{"idEvent": "{race}", "strPlayer": "{player}", "intPoints": 1.50}}' for race, player in rows) + "]"
    rows = [(1, "a.json", "2026-03-01", body((1, "Ada"), (2, "Bo"))), (2, "b.json", "2026-03-02", body((" 1 ", "Cy"), (" 1 ", "Cy"))), (3, "c.json", "2026-03-03", "[]")]
    landed = spark.createDataFrame([(i, "f1_results", n, "", 200, t, b) for i, n, t, b in rows], "payload_id long, feed string, file_name string, endpoint string, http_status int, fetched_at string, body string")
    found = M.newest_race_records(landed).collect()
    assert sorted((r.idEvent, r.strPlayer, r.intPoints, r.source_file) for r in found) == [(" 1 ", "Cy", "1.50", "b.json")] * 2 + [("2", "Bo", "1.50", "a.json")]
