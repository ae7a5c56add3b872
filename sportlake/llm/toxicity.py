"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, learnt by FTRL-proximal.

Each coordinate has its own learning rate, and the L1 penalty keeps the weights of
uninformative features at exactly zero, so the fitted model is a short list of weights
that every task can hold.

Learners go through shards of the labelled rows at the same time, each row once in an
epoch. After each epoch their states are averaged, coordinate by coordinate, over those
learners that met the feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm import text as words
from sportlake.llm.document_quality import in_fold
from sportlake.session import checkpoint_dir

BITS = 18
#: Learning rate, its smoothing, and the two penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1
SHARDS, EPOCHS, THRESHOLD = 8, 5, 0.3
#: The model learns from about so many labelled documents, or from all if there are fewer.
LEARNT_ROWS = 50_000
_MARKS = np.random.default_rng(12).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)


def features(own: np.ndarray) -> np.ndarray:
    """Buckets of a text's hashed words: single words, pairs, triples, and pairs around one or two words.

    Bucket 0 stands for every text, also one without words. Repeats are not removed.
    """
    grams = [np.zeros(1, dtype=np.uint64), words.mix(own)]
    grams += [words.mix(own[:-gap] * _MARKS[gap] + own[gap:]) for gap in (1, 2, 3) if len(own) > gap]
    if len(own) > 2:
        grams.append(words.mix((own[:-2] * _MARKS[1] + own[1:-1]) * _MARKS[2] + own[2:]))
    return (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def texts_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The features of each text."""
    for a, b in words.batches(texts):
        hashes, bounds, *_ = words.hashed_words(texts[a:b])
        yield from (features(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True))


def chance(total: float | np.ndarray) -> float | np.ndarray:
    """The probability that a sum of weights stands for."""
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class ProximalRegression:
    """State of an FTRL-proximal learner: per bucket, adjusted gradient sums and sums of squared gradients."""

    def __init__(self) -> None:
        self.gradients, self.squares = np.zeros((2, 1 << BITS), dtype=np.float32)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, found: np.ndarray, label: float) -> None:
        """Take one step; `found` are distinct buckets."""
        own, squares = self.weights(found), self.squares[found]
        error = chance(own.sum()) - label
        self.squares[found] = grown = squares + error * error
        self.gradients[found] += error - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * own

    def fit(self, learnt: DataFrame) -> ProximalRegression:
        """Learn from `text` and `label` of each partition in turn, starting each epoch from the averaged states."""

        def learner(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, rows = ProximalRegression(), 0
            own.gradients, own.squares = self.gradients.copy(), self.squares.copy()
            for part in parts:
                rows += part.num_rows
                for found, label in zip(texts_features(part.column(0).to_pylist()), part.column(1).to_pylist(), strict=True):
                    own.learn(words.distinct(found), label)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (own.gradients, own.squares)], ["gradients", "squares"])

        for _ in range(EPOCHS):
            total, learners = np.zeros((2, 1 << BITS), dtype=np.float32), np.zeros(1 << BITS, dtype=np.float32)
            for state in learnt.mapInArrow(learner, "gradients binary, squares binary").collect():
                gradients, squares = (np.frombuffer(x, dtype=np.float32) for x in state)
                met = squares != self.squares
                total[:, met] += gradients[met], squares[met]
                learners += met
            met = learners > 0
            self.gradients[met], self.squares[met] = total[:, met] / learners[met]
        return self


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every document's text: doc_id, score (0 to 1, higher is more toxic) and predicted (1 from THRESHOLD on).

    `labels` has doc_id and toxic (0 or 1; null rows are skipped); those for which
    `learn`, a condition on doc_id, holds are learnt from. A document with both labels
    counts as toxic. The score sees only the text; null and empty texts have a score too,
    that of a text without words. Without labels every score is one half, so all texts
    are predicted as toxic.
    """
    checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("label"))
    place = F.xxhash64("doc_id", F.lit(12))
    share = min(1.0, LEARNT_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30)))
    learnt = (
        source.join(F.broadcast(sample), "doc_id")  # LEARNT_ROWS bounds the sample
        .repartition(SHARDS, F.pmod(place, F.lit(SHARDS))).sortWithinPartitions(place, "doc_id", "text").select("text", "label").checkpoint()
    )
    weights = ProximalRegression().fit(learnt).weights()

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            told = ((found[weights[found] != 0]) for found in texts_features(part.column(1).to_pylist()))
            total = np.array([weights[np.unique(found)].sum(dtype=np.float64) for found in told])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chance(total), pa.float64())], ["doc_id", "score"])

    return source.mapInArrow(scored, "doc_id long, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole `documents` table, learning from the labels outside fold 2 of 4."""
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")]
    return score_toxicity(*tables, ~in_fold(4, 2)).select("doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted")
