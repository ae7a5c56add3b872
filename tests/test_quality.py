"""Data-quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from sportlake.plans import quality as Q

REPORTS = [
    ("feed_quality_report", Q.feed_quality_report, Q.FEED_QUALITY_REPORT_SQL),
    ("duplicate_match_records", Q.duplicate_match_records_from, Q.DUPLICATE_MATCH_RECORDS_SQL),
    ("orphan_match_records", Q.orphan_match_records_from, Q.ORPHAN_MATCH_RECORDS_SQL),
    ("score_incident_mismatch", Q.score_incident_mismatch_from, Q.SCORE_INCIDENT_MISMATCH_SQL),
    ("unknown_stat_labels", Q.unknown_stat_labels_from, Q.UNKNOWN_STAT_LABELS_SQL),
    ("season_coverage", Q.season_coverage_from, Q.SEASON_COVERAGE_SQL),
    ("payload_failures", Q.payload_failures_from, Q.PAYLOAD_FAILURES_SQL),
    ("quarantine_bad_records", Q.quarantine_bad_records, Q.QUARANTINE_BAD_RECORDS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_quality_report_matches_reference(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_payload_shapes(spark):
    # Response bodies made up for the test.
    rows = [
        ("event_timeline", 200, '{"lookup": [{"idTimeline": "1"}]}', None),
        ("event_timeline", 200, '{"lookup": null}', None),
        ("event_timeline", 200, "{}", None),
        ("event_timeline", 200, '{"lookup": "x"}', "wrong_shape"),
        ("event_timeline", 200, "[1, 2]", "wrong_shape"),
        ("event_timeline", 200, '{"lookup": [1', "invalid_json"),
        ("event_timeline", 200, None, "empty_body"),
        ("event_timeline", 503, None, "http_503"),
        ("f1_results", 200, "[]", None),
        ("f1_results", 200, '{"results": []}', "wrong_shape"),
    ]
    df = spark.createDataFrame(rows, "feed string, http_status int, body string, want string")
    got = df.select("want", Q.failure_reason(df).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_quarantine_job_writes_rows(spark, odd):
    out = Q.quarantine_bad_records_job(spark, odd)
    assert out.count() == Q.quarantine_bad_records(spark, odd).count() > 0


def test_orphans_are_counted_without_shuffling_whole_incidents(spark, sf0001, capsys):
    Q.orphan_match_records_from(spark, sf0001).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert exchanges and not any("timeline_detail" in line or "comment" in line for line in exchanges)
