"""Importance resampling towards a target: draw documents whose wording resembles target texts.

Every run of one to three words falls into one of a fixed number of buckets. How much
more often a bucket occurs in the target than in the corpus is its gain; a document's
weight is the sum of gains over its features. Gumbel noise seeded by doc_id turns the
top scores into a draw without replacement, by weight.

Words are cut out of the UTF-8 bytes: one table lower-cases A-Z and blanks all ASCII
but letters and digits, and a checksum continued from word to word names each longer run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.operators.rank import global_row_number
from sportlake.session import checkpoint_dir

BUCKETS, RUN = 10_000, 3
#: At least so many words make a document eligible; so many hundredths of those are drawn.
LEAST_WORDS, PERCENT, SEED = 20, 5, 42
#: Gains, noise and scores are whole thousandths.
SCALE = 1000
SEGMENT_BYTES = 1 << 17
_CLEANED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def bucket_segments(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each segment of a text, the number of its words and the buckets of the runs that end in it.

    Runs go on across segments, so memory doesn't follow the text's length.
    """
    data, tail, start = (text or "").encode("utf-8", "surrogatepass").translate(_CLEANED), [], 0
    while start < len(data):
        end = data.find(b" ", start + SEGMENT_BYTES)
        end = len(data) if end < 0 else end
        words = tail + data[start:end].split()
        known, start = len(tail), end
        following = list(map(add, repeat(b" "), words))
        sums = list(map(crc32, words))
        runs = sums[known:]
        for n in range(1, RUN):
            sums = list(map(crc32, following[n:], sums))
            runs += sums[max(known - n, 0) :]
        yield len(words) - known, np.array(runs, dtype=np.uint32) % BUCKETS
        tail = words[1 - RUN :]


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences by bucket in one partition."""
    counts: Counter[int] = Counter()
    for part in parts:
        for text in part.column(0):
            for _, buckets in bucket_segments(text.as_py()):
                counts.update(buckets.tolist())
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences by bucket over all rows of `text`; partitions are counted first, then added up."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(_counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target, as a smoothed log ratio in whole thousandths."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per row of `documents`: doc_id, n_words, n_features (runs of one to three words) and weight (their gains)."""

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text in part.column(1):
                found = [(n, len(b), int(gain[b].sum())) for n, b in bucket_segments(text.as_py())]
                rows.append([sum(x) for x in zip(*found, strict=True)] or [0, 0, 0])
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    columns = "doc_id long, n_words long, n_features long, weight long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weighed, columns)


def resample(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Draw PERCENT of the documents with LEAST_WORDS words or more, by likeness to the texts of `target`.

    Takes doc_id and text, and text of the target; other columns are ignored. Returns
    one row for each input row: doc_id, n_features, weight, score (weight plus noise) and
    rank (1 for the highest score, ties to the smaller doc_id; null if not drawn). Null
    and empty texts have no features and weight 0. Rows that repeat a doc_id are drawn
    one by one, with the same noise. A row without doc_id is weighed, but has no noise,
    so no score, and is never drawn. An empty target makes frequent wording weigh less.
    """
    weighed = weigh(documents, gains(bucket_counts(documents), bucket_counts(target)))
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((uniform + 0.5) / 2.0**32)))
    eligible = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    checkpoint_dir(documents.sparkSession)
    scored = weighed.select("*", (F.col("weight") + noise).alias("score"), eligible.alias("eligible")).checkpoint()

    drawn = scored.where("eligible").count() * PERCENT // 100
    numbered = global_row_number(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")], "position", kind="long")
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    return numbered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the whole `documents` table towards the texts of `benchmark`."""
    return resample(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
