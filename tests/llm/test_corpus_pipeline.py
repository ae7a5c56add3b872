"""Each stage of the corpus pipeline on what the stage before it kept, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose with ids from 0, junk from 1000 on, and odd rows."""
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices(["ka", "to", "mi", "re", "lo", "sun"], k=rng.choice([1, 2, 3]))) for _ in range(900)]
    line = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    prose = lambda: "\n".join(line(rng.choice([12, 20, 30])) for _ in range(12))
    passage = "\n".join(line(30) for _ in range(3))
    texts = {i: prose() for i in range(300)} | {1000 + i: " ".join(rng.choices(["$$$", "!!", "#1", "BUY", "99"], k=80)) for i in range(150)}
    texts |= {7: f"{prose()}\n{passage}\n{line(20)}", 8: f"{prose()}\n{passage}\n{line(20)}", 300: None, 301: "", 302: " \n\t"}
    near = [line(24) for _ in range(12)]  # no run of unchanged lines is long enough to be deleted from the copy
    texts |= {20: "\n".join(near), 21: "\n".join(x if i % 3 else f"Other {x.split(' ', 1)[1]}" for i, x in enumerate(near))}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()] + [(None, prose(), None, "s1", None)]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000), 0) for i in texts if i % 5], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_every_stage_does_its_part(spark, folder, tmp_path):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == 4 or after.dtypes == docs.dtypes
        docs = after
        kept.append({r.doc_id: r for r in docs.collect()})
    good, lines, near, mixed, pieces = kept
    without_id = [i for i in good if i < 0 or i > 2000]
    assert len(without_id) == 1 and len(set(range(300)) & good.keys()) >= 285 and sum(1000 <= i < 1150 for i in good) <= 5
    assert set(without_id) <= lines.keys() & near.keys() & mixed.keys() & pieces.keys()
    assert len(lines[8].text.split("\n")) == len(good[8].text.split("\n")) - 3 and lines[7].text == good[7].text
    assert 20 in near and 21 not in near and lines.keys() - near.keys() == {21}
    count = lambda path: spark.read.parquet(path).agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert count(f"{tmp_path}/3") == pytest.approx(1.5 * count(f"{tmp_path}/2"), rel=0.01)
    assert all(r.restored for r in pieces.values()) and spark.read.parquet(f"{tmp_path}/4").count() == spark.read.parquet(f"{tmp_path}/3").count()


def test_empty_corpus(spark, folder, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
