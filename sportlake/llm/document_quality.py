"""Quality classifier: a Gaussian-kernel ridge score over document statistics, calibrated.

Random Fourier features approximate the kernel, so ridge regression needs only sums
over the labelled rows (its normal equations), which partitions add up. Isotonic
regression on rows held back from the fit turns the score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm import text as words
from sportlake.session import checkpoint_dir

FEATURES, WIDTH, RIDGE, THRESHOLD = 256, 3.0, 1e-3, 0.7
#: One in so many labelled rows calibrates the score.
CALIBRATION = 5

_CLASSES = np.full(256, 7, dtype=np.int64)  # bytes of non-ASCII characters
_CLASSES[:128] = 6  # rare symbols and control characters
for _kind, _bytes in enumerate((b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()")):
    _CLASSES[list(_bytes)] = _kind
STATISTICS = 17


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of STATISTICS numbers for each text: its make-up by kind of character, word and line."""
    rows = np.zeros((len(texts), STATISTICS))
    hashes, bounds, _, starts, ends = words.hashed_words(texts)
    lengths = ends - starts
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        own, sizes = hashes[bounds[i] : bounds[i + 1]], lengths[bounds[i] : bounds[i + 1]]
        rows[i, :2] = np.log1p(len(data)), np.log1p(len(own))
        if not len(own):
            continue
        counts = np.diff(np.flatnonzero(np.concatenate([[True], np.diff(np.sort(own)) != 0, [True]])))
        lines = text.split("\n")
        rows[i, 2:10] = np.bincount(_CLASSES[data], minlength=8) / len(data)
        rows[i, 10:] = (
            np.log(sizes.mean()), np.log1p(sizes.std()), np.log(len(counts)) / np.log(len(own) + 1), counts.max() / len(own),
            len(set(lines)) / len(lines), np.log1p(len(own) / len(lines)), np.count_nonzero(np.diff(_CLASSES[data])) / len(data),
        )
    return rows


def _measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = part.column(1).to_pylist()
        for a, b in words.batches(texts):
            found = statistics(texts[a:b])
            yield pa.RecordBatch.from_arrays([part.column(0).slice(a, b - a), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "statistics"])


class KernelRidge:
    """Random Fourier features of standardised statistics, with ridge weights once they are fitted."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray) -> None:
        rng = np.random.default_rng(8)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions, self.phases = rng.normal(size=(len(mean), FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.spread, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(x) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def fit(self, labelled: DataFrame) -> KernelRidge:
        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((FEATURES + 1, FEATURES + 2))
            for part in parts:
                for at in range(0, len(part), 4096):
                    x = self.features(np.stack(part.statistics[at : at + 4096]))
                    total += x.T @ np.column_stack([x, part.label[at : at + 4096]])
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

        def added(part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"row": part.row[:1], "sums": [np.sum(np.stack(part.sums), axis=0)]})

        rows = labelled.mapInPandas(sums, "row int, sums array<double>").groupBy("row").applyInPandas(added, "row int, sums array<double>")
        total = np.array([r.sums for r in rows.orderBy("row").collect()])
        ridge = np.diag([RIDGE * max(1.0, total[-1, -2])] * FEATURES + [1e-9])
        self.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
        return self

    def scored(self, measured: DataFrame, columns: str, calibration: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
        """Replace the statistics by `score`; `columns` is the schema of the other columns."""

        def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                found = np.concatenate([self.features(np.stack(part.statistics[at : at + 4096])) @ self.weights for at in range(0, len(part), 4096)]) if len(part) else np.zeros(0)
                yield part.drop(columns="statistics").assign(score=found if calibration is None else np.interp(found, *calibration))

        return measured.mapInPandas(score, f"{columns}, score double")


def isotonic(scores: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of positives rises with the score; returns points to interpolate between.

    Each pool counts one row of either label more, so no score is entirely certain.
    """
    pools: list[list[float]] = []
    for s, n, p in zip(scores, rows, positives, strict=True):
        pools.append([s * n, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    at, n, p = np.array(pools).T
    return at / n, np.maximum.accumulate((p + 1) / (n + 2))


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every document's text: doc_id, score (0 to 1, higher is better) and predicted (1 from THRESHOLD on).

    `labels` has doc_id and quality (0 or 1; null rows are skipped); those for which
    `learn`, a condition on doc_id, holds are learnt from. The score sees only the
    text; null texts count as empty. Without labels of both kinds every score is the
    share of label 1, or one half if there are none.
    """
    checkpoint_dir(documents.sparkSession)
    measured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measured, "doc_id long, statistics array<double>").checkpoint()
    known = labels.where(learn & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label")).dropDuplicates(["doc_id"])
    labelled = measured.join(known, "doc_id").withColumn("held_back", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0).checkpoint()

    moments = [f(F.element_at("statistics", i + 1)) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    n, share, *found = labelled.agg(F.count("*"), F.avg("label"), *moments).first()
    if not n or share in (0.0, 1.0):
        scored = measured.select("doc_id", F.lit(0.5 if share is None else share).alias("score"))
    else:
        model = KernelRidge(np.array(found[0::2]), np.array(found[1::2])).fit(labelled.where("NOT held_back"))
        own = model.scored(labelled.where("held_back").select("label", "statistics"), "label double")
        bins = own.groupBy(F.round("score", 3).alias("score")).agg(F.count("*").alias("n"), F.sum("label").alias("p")).orderBy("score").toPandas()
        if len(bins):
            scored = model.scored(measured, "doc_id long", isotonic(*(bins[c].to_numpy(dtype=float) for c in ("score", "n", "p"))))
        else:
            scored = model.scored(measured, "doc_id long", (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of a row's doc_id, written as text, puts it into this fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole `documents` table, learning from the labels outside fold 2 of 4."""
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")]
    return score_quality(*tables, ~in_fold(4, 2)).select("doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted")
