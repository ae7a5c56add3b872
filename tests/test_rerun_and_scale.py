"""Jobs that run again on one store, tables of many files, and rules for odd text."""

from __future__ import annotations

from pyspark.sql import functions as F

from sportlake.functions import columns as C
from sportlake.operators.rank import global_row_number
from sportlake.sources.feeds import LANDED_PAYLOADS_SCHEMA
from sportlake.streaming import incremental


def test_streams_read_a_folder_of_part_files(spark, sf0001, tmp_path):
    table = spark.read.schema(LANDED_PAYLOADS_SCHEMA).parquet(f"{sf0001}/landed_payloads.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/in/landed_payloads.parquet")
    found = []
    for i, root in enumerate((sf0001, f"{tmp_path}/in")):
        incremental.ingest_new_payloads(spark, root, f"{tmp_path}/out{i}", f"{tmp_path}/checkpoint{i}")
        found.append(sorted(map(str, incremental.ingested_timeline(spark, f"{tmp_path}/out{i}").collect())))
    assert found[0] == found[1] and found[0]


def test_row_numbers_are_unique_with_other_columns(spark):
    rows = spark.range(3_000_000, numPartitions=8).select(F.xxhash64("id").alias("key"), "id")
    n, low, high, distinct = global_row_number(rows, [F.col("key")]).agg(
        F.count("*"), F.min("row_number"), F.max("row_number"), F.count_distinct("row_number")).first()
    assert (n, low, high, distinct) == (3_000_000, 1, 3_000_000, 3_000_000)


def test_season_follows_a_league_id_of_any_length(spark):
    names = {"events-7-2022-2023.json": "2022-2023", "events-4332-2022-2023.json": "2022-2023",
             "a/events-10002-2022-2023-retry.json": "2022-2023", "events-4332.json": None}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", C.season_from_file("name"))
    assert dict(map(tuple, rows.collect())) == names


def test_only_decimal_text_is_a_statistic(spark):
    values = {"55%": 55.0, " -0.42 ": -0.42, "NaN": None, "Infinity": None, "1d": None, "": None, "n/a": None, "7": 7.0}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", C.stat_number("v"))
    assert dict(map(tuple, rows.collect())) == values
