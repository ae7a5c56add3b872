"""JSON numbers come back exactly as they were sent."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sportlake.functions import columns as C

NUMBERS = ["25.0", "1.50", "1e3", "-0", "-0.0", "0.10E+2", "7", "-12", "123456789012345678901234567890123456789012345", "0"]
# Made up for the test: text around the numbers that looks like numbers or like the end of a string.
TEXTS = ['a, 1.50', '"', '\\', '\\\\" : 2.0, "', ': [1.5]', 'é\n 3e4', '']


def test_numbers_are_kept_and_texts_untouched(spark):
    record = {f"n{i}": "@" + n for i, n in enumerate(NUMBERS)} | {f"t{i}": t for i, t in enumerate(TEXTS)}
    rows = []
    for indent in (None, 1):
        for ascii_only in (True, False):
            body = json.dumps([record, record], indent=indent, ensure_ascii=ascii_only)
            for n in NUMBERS:
                body = body.replace(f'"@{n}"', n)
            json.loads(body)
            rows.append((body,))
    table = spark.createDataFrame(rows, "body string").select(F.explode(F.try_variant_get(C.parse_json("body"), "$", "array<variant>")).alias("r"))
    found = table.select(*[F.try_variant_get("r", f"$.{f}", "string").alias(f) for f in record]).collect()
    assert len(found) == 8
    for row in found:
        assert list(row) == NUMBERS + TEXTS


def test_invalid_json_stays_invalid(spark):
    bad = ['{"a": 01.5}', '{"a": 1.}', '{"a": .5, "b": 1.5}', '{"a": 1.5', '{"a": 1.5 2.5}', '{"a": "x\x01", "b": 1.5}', '[1.5, "open]', None, ""]
    rows = spark.createDataFrame([(b,) for b in bad], "body string")
    assert [r[0] for r in rows.select(C.parse_json("body").isNull()).collect()] == [True] * len(bad)
    assert spark.createDataFrame([("[1.5, true, null]",)], "b string").select(C.parse_json("b").cast("array<string>")).first()[0] == ["1.5", "true", None]
