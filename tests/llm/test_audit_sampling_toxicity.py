"""Filter audit against SQL, resampling against brute force, toxicity on held-out texts; all on odd rows too."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from sportlake.llm import filter_audit, target_sampling, toxicity

ODD = [(2, ""), (3, " \n\t"), (4, "One"), (5, "▁ é \x00 𝔘 É|x\n\n"), (6, "Long " * 60000), (7, "y" * 300000), (1, None)]


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_filter_audit_equals_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(filter_audit.audit_document_filters(spark, root), duck(root), filter_audit.FILTER_AUDIT_SQL) % 600 == 0


def test_filter_audit_of_odd_rows(spark, documents):
    rows = [*((i, t, None) for i, t in ODD), (8, "One", "b"), (9, None, "b"), (10, "w " * 300, "b"), (11, " ".join(f"w{i}" for i in range(300)), "b")]
    table = documents([(*r, 1) for r in rows], "doc_id long, text string, source string, A int")
    marks = documents([(4, 1, 1), (4, 0, None), (8, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    for name, frame in (("documents", table.drop("A").toPandas()), ("labels", marks.toPandas())):
        con.register(name, frame)
    assert assert_same(filter_audit.audit_filters(table, marks), con, filter_audit.FILTER_AUDIT_SQL) == 1200
    without_id = filter_audit.audit_filters(documents([(None, "x", "s"), (1, "x", "s")], "doc_id long, text string, source string"), marks)
    assert {r.unique_fails + r.redundant + r.removed for r in without_id.where("substring(filter_order, step, 1) = 'E'").collect()} == {1}
    assert filter_audit.audit_filters(table.limit(0), marks.limit(0)).collect() == []


def runs_of(text):
    found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def by_brute_force(rows, target):
    bucket = lambda f: crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in runs_of(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    found = []
    for doc_id, text in rows:
        n, features = runs_of(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in features)
        found.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(features), weight))
    eligible = sorted((r for r in found if r[0]), key=lambda r: (-r[1], r[2]))
    rank = {r[2]: i for i, r in enumerate(eligible[: 5 * len(eligible) // 100], 1)}
    return {(doc_id, n, weight, score, rank.get(doc_id)) for _, score, doc_id, n, weight in found}


def test_resampling_equals_brute_force(documents):
    rng = random.Random(13)
    words = [f"{w}{i}" for i in range(150) for w in ("Tor", "é", "x")]
    rows = [*ODD, *((10 + i, rng.choice([" ", "-", ", "]).join(rng.choices(words[: 150 if i % 9 else 450], k=rng.choice([5, 19, 20, 90])))) for i in range(400))]
    target = [" ".join(rng.choices(words[150:], k=50)) for _ in range(20)] + [None]
    found = target_sampling.resample(documents([(i, i, t) for i, t in rows], "rank long, doc_id long, text string"), documents([(1, t) for t in target]))
    assert {tuple(r) for r in found.collect()} == by_brute_force(rows, target)


def test_runs_go_on_across_segments(monkeypatch):
    text = " ".join(f"Word{i % 7}é" for i in range(500))
    whole = [(n, sorted(b.tolist())) for n, b in target_sampling.bucket_segments(text)]
    monkeypatch.setattr(target_sampling, "SEGMENT_BYTES", 20)
    parts = list(target_sampling.bucket_segments(text))
    assert len(parts) > 50 and whole == [(sum(n for n, _ in parts), sorted(x for _, b in parts for x in b.tolist()))]


def test_resampling_of_empty_tables_and_rows_without_id(documents):
    none = documents([])
    assert target_sampling.resample(none, none).collect() == []
    found = target_sampling.resample(documents([(None, "a b " * 30), (1, "a b " * 30), (1, "a b " * 30)]), none).collect()
    assert {(r.doc_id, r.n_features, r.rank) for r in found} == {(None, 177, None), (1, 177, None)} and len(found) == 3


def test_toxicity_on_held_out_texts(documents):
    rng = random.Random(12)
    words, insults = [f"w{i}" for i in range(500)], ["Dolt", "dunce", "oaf"]  # made up for the test
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.choice([5, 60, 400]))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(insults)
        rows.append((i, " ".join(text)))
    marks = documents([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents([(t, i, 1.0) for i, t in rows], "text string, doc_id long, score double"), marks, F.col("doc_id") >= 500).where("doc_id < 500").collect()
    assert len(found) == 500
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in found) >= 490


def test_toxicity_of_odd_rows(documents):
    rows, every = [*ODD, (4, "One"), (None, "no id")], F.lit(True)
    marks = documents([(4, 1), (4, 0), (5, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents(rows), marks, every).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert {r.score for r in toxicity.score_toxicity(documents(rows), marks.limit(0), every).collect()} == {0.5}
    assert toxicity.score_toxicity(documents([]), marks, every).collect() == []
