"""Late fetching of wide columns: exact results, and no wide row shuffled without need."""

from __future__ import annotations

import random

import pytest

from helpers import spark_rows
from sportlake.operators import late
from sportlake.sources.feeds import read_feed


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_distinct_rows_equal_drop_duplicates(spark, monkeypatch, words):
    monkeypatch.setattr(late, "WORDS", words)
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 3, i]), rng.choice([None, "", "a", f"text {i}"]), rng.choice([0.0, -0.0, 1.5])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, text string, x double")
    plain = lambda df: spark_rows(df.withColumn("x", df.x + 0.0))  # the sign of zero may differ
    assert plain(late.distinct_rows(table)) == plain(table.dropDuplicates())
    assert late.distinct_rows(table.limit(0)).collect() == []


def test_distinct_rows_of_a_feed(spark, sf001):
    timeline = read_feed(spark, sf001, "timeline")
    found = late.distinct_rows(timeline)
    assert spark_rows(found) == spark_rows(timeline.dropDuplicates()) and found.count() < timeline.count()


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_rows_of_keys_equal_a_semi_join(spark, monkeypatch, words):
    monkeypatch.setattr(late, "WORDS", words)
    rows = spark.createDataFrame([(i % 500, f"body {i}") for i in range(2000)] + [(None, "none")], "id long, body string")
    keys = spark.createDataFrame([(i,) for i in (3, 3, 77, 499, 9999, None)], "id int")
    assert spark_rows(late.rows_of_keys(rows, keys, "id")) == spark_rows(rows.join(keys, "id", "left_semi"))


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_rows_without_keys_equal_an_anti_join(spark, monkeypatch, words):
    monkeypatch.setattr(late, "WORDS", words)
    rows = spark.createDataFrame([(i % 500, f"body {i}") for i in range(2000)] + [(None, "none")], "id long, body string")
    keys = spark.createDataFrame([(i,) for i in (3, 3, 77, 499, 9999, None)], "id int")
    assert spark_rows(late.rows_without_keys(rows, keys, "id")) == spark_rows(rows.join(keys, "id", "left_anti"))
