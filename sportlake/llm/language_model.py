"""Language-model scores by logistic context mixing over the bits of words.

A text is coded word by word, byte by byte, bit by bit. Several predictors each see
another hashed context of the current bit: the last one to three bytes of the word,
and all of it so far. Gated weights combine their logits, and an adaptive map
refines the result. Contexts end at word boundaries, so a word costs the same
everywhere and is coded once for each batch of texts. The context counts, the weights
and the map are all fitted to every word of the training corpus. Words that begin alike
share the contexts of their beginning, which is worked on once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm import text as words
from sportlake.llm.document_quality import in_fold
from sportlake.session import checkpoint_dir

#: Contexts of the predictors, and the logarithm of their tables' size.
CONTEXTS, SLOT_BITS = 4, 20
#: How often the two longest contexts were seen chooses the weights; steps of the refining map over logits of -LOGITS to LOGITS.
GATES, STEPS, LOGITS = 64, 64, 12.0
#: Bytes for each step of the weights; words whose bytes are worked on at once.
RATE, BATCH_BYTES, BATCH_WORDS = 0.02, 1 << 13, 1 << 16
#: Counts of at most so many frequent words go to every task; those of all others are joined.
FREQUENT = 100_000
CHUNK = (1 << 16, 12 << 20)
_END = 0x20


def _cut_words(texts: list[str | None]):
    """Sorted distinct words of a batch: hashes, words as bytes, counts, each token's word, and the texts' bounds."""
    hashes, bounds, data, starts, ends = words.hashed_words(texts)
    order = np.argsort(hashes)
    new = np.concatenate([[True], np.diff(hashes[order]) != 0]) if len(order) else np.zeros(0, dtype=bool)
    first = order[new]
    which = np.empty(len(order), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    spelled = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return hashes[first], spelled, np.bincount(which, minlength=len(first)), which, bounds


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts with their counts; the end of a text is the empty word."""
    for part in parts:
        texts = part.column(0).to_pylist()
        for a, b in words.batches(texts, *CHUNK):
            hashes, spelled, counts, *_ = _cut_words(texts[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes.view(np.int64), 0)), pa.array([*spelled, b""], pa.binary()), pa.array(np.append(counts, b - a))], ["hash", "word", "n"]
            )


class Bits:
    """The bits of a list of words, each followed by an end mark, and the slots of their contexts.

    A byte that follows the same beginning in several words is kept once; ``which`` has the
    kept byte of each byte of the words. Kept bytes are in the order of their hashes.
    """

    def __init__(self, spelled: list[bytes]) -> None:
        data = np.frombuffer(b" ".join(spelled) + b" ", dtype=np.uint8)
        sizes = np.array([len(x) + 1 for x in spelled])
        self.starts = np.cumsum(sizes) - sizes
        self.place = np.arange(len(data)) - np.repeat(self.starts, sizes)
        self.data = data.astype(np.uint64)
        recent, self.contexts = np.zeros(len(data), dtype=np.uint64), []
        for back in range(1, CONTEXTS):
            earlier = np.zeros(len(data), dtype=np.uint64)
            earlier[back:] = self.data[:-back] + np.uint64(1)
            recent = recent * np.uint64(257) + np.where(self.place >= back, earlier, 0).astype(np.uint64)
            self.contexts.append(words.mix(recent + np.uint64(back << 40)))
        sums, so_far = np.zeros(len(data), dtype=np.uint64), words.mix(self.data + np.uint64(7))
        sums[1:] = np.cumsum(so_far * words.mix(self.place.astype(np.uint64) + np.uint64(1)))[:-1]
        self.contexts.append(words.mix(sums - np.repeat(sums[self.starts], sizes)))
        _, kept, self.which = np.unique(words.mix(self.contexts[-1] + self.data), return_index=True, return_inverse=True)
        self.data, self.contexts = self.data[kept], [c[kept] for c in self.contexts]
        self.sizes = sizes

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """How often each kept byte occurs, if the words occur ``counts`` times."""
        return np.bincount(self.which, np.repeat(counts, self.sizes), minlength=len(self.data))

    def batches(self) -> Iterator[tuple[slice, int, np.ndarray, list[np.ndarray]]]:
        """For some kept bytes at a time, and each bit of a byte: which bytes, the bit's number, its values and its slots in every context."""
        for at in range(0, len(self.data), BATCH_BYTES):
            some = slice(at, at + BATCH_BYTES)
            data, contexts = self.data[some], [c[some] for c in self.contexts]
            for k in range(8):
                node = ((data >> np.uint64(8 - k)) | np.uint64(1 << k)) * np.uint64(0xD6E8FEB86659FD93)
                slots = [(((c ^ node) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for c in contexts]
                yield some, k, ((data >> np.uint64(7 - k)) & np.uint64(1)).astype(np.int64), slots


def _logits(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02))


def _level(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """How much a context has been seen, from 0 to 7."""
    return np.minimum(np.log2(ones + zeros + 1), 7).astype(np.int64)


class Mixer:
    """Tables of logits, weights for each gate and the refining map."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> None:
        self.logits = np.array([_logits(counts[2 * i + 1], counts[2 * i]) for i in range(CONTEXTS)], dtype=np.float32)
        self.levels = [_level(counts[2 * i + 1], counts[2 * i]).astype(np.uint8) for i in (CONTEXTS - 1, CONTEXTS - 2)]
        self.weights, self.refined = weights, refined

    def log10(self, spelled: list[bytes]) -> np.ndarray:
        """Log10 probability of each word and the mark that ends it."""
        found = []
        for at in range(0, len(spelled), BATCH_WORDS):
            bits = Bits(spelled[at : at + BATCH_WORDS])
            total = np.zeros(len(bits.data))
            for some, k, bit, slots in bits.batches():
                gate = self.levels[0][slots[-1]] * 8 + self.levels[1][slots[-2]]
                x = sum(self.weights[i][gate] * self.logits[i][s] for i, s in enumerate(slots))
                x = np.clip(x, -LOGITS, LOGITS - 1e-3)
                one = (1 / (1 + np.exp(-x)) + self.refined[k][((x + LOGITS) * (STEPS / 2 / LOGITS)).astype(np.int64)]) / 2
                total[some] += np.log10(np.where(bit == 1, one, 1 - one))
            found.append(np.add.reduceat(total[bits.which], bits.starts))
        return np.concatenate(found) if found else np.zeros(0)


def _word_lists(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and their counts, up to BATCH_WORDS at a time, however the rows arrive."""
    spelled, counts = [], []
    for part in parts:
        for at in range(0, part.num_rows, BATCH_WORDS):
            some = part.slice(at, BATCH_WORDS)
            if len(spelled) + some.num_rows > BATCH_WORDS:
                yield spelled, np.concatenate(counts)
                spelled, counts = [], []
            spelled += some.column(0).to_pylist()
            counts.append(some.column(1).to_numpy())
    if spelled:
        yield spelled, np.concatenate(counts)


def _context_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context slot was followed by a zero or a one, in pieces that can be added up."""
    tables = np.zeros((CONTEXTS, 2 << SLOT_BITS))
    for spelled, counts in _word_lists(parts):
        bits = Bits(spelled)
        weight = bits.weights(counts)
        for some, _, bit, slots in bits.batches():
            for table, s in zip(tables, slots, strict=True):
                np.add.at(table, s + (bit << SLOT_BITS), weight[some])
    rows = tables.astype(np.float32).reshape(-1, 1 << 14)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["piece", "counts"])


def _added(part: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(x, dtype=np.float32) for x in part.counts], axis=0, dtype=np.float64)
    return pd.DataFrame({"piece": part.piece[:1], "counts": [total.astype(np.float32).tobytes()]})


def learn(vocabulary: DataFrame) -> Mixer:
    """Fit all parts of the model to a table of words and their counts `n`."""
    spark, schema = vocabulary.sparkSession, "piece int, counts binary"
    tables = np.zeros((2 * CONTEXTS, 1 << SLOT_BITS), dtype=np.float32)
    for row in vocabulary.select("word", "n").mapInArrow(_context_counts, schema).groupBy("piece").applyInPandas(_added, schema).toLocalIterator():
        tables.reshape(-1, 1 << 14)[row.piece] = np.frombuffer(row.counts, dtype=np.float32)
    shared = spark.sparkContext.broadcast(tables)

    def mixed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Online gradient steps over the words; each is predicted without one of its own occurrences."""
        tables, seen = shared.value, 0.0
        weights, slope = np.full((CONTEXTS, GATES), 0.3), np.full((CONTEXTS, GATES), 1e-4)
        refined = np.zeros((2, 8, STEPS))
        for spelled, counts in _word_lists(parts):
            bits = Bits(spelled)
            weight_of = bits.weights(counts)
            seen += weight_of.sum()
            for some, k, bit, slots in bits.batches():
                weight, zero = weight_of[some], (1 - bit).astype(np.float32)
                pairs = [(np.maximum(tables[2 * i + 1][s] - (1 - zero), 0), np.maximum(tables[2 * i][s] - zero, 0)) for i, s in enumerate(slots)]
                inputs, gate = [_logits(*x) for x in pairs], _level(*pairs[-1]) * 8 + _level(*pairs[-2])
                x = np.clip(sum(weights[i][gate] * y for i, y in enumerate(inputs)), -LOGITS, LOGITS - 1e-3)
                error = (bit - 1 / (1 + np.exp(-x))) * weight
                total = np.bincount(gate, weight, minlength=GATES) + 1e-9
                for i, y in enumerate(inputs):
                    step = np.bincount(gate, error * y, minlength=GATES) / total
                    slope[i] += step**2
                    weights[i] += RATE * step / np.sqrt(slope[i])
                cell = ((x + LOGITS) * (STEPS / 2 / LOGITS)).astype(np.int64)
                refined[0, k] += np.bincount(cell, weight * bit, minlength=STEPS)
                refined[1, k] += np.bincount(cell, weight, minlength=STEPS)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (weights * seen, refined)] + [pa.array([seen])], ["weights", "refined", "seen"])

    fitted = vocabulary.select("word", "n").mapInArrow(mixed, "weights binary, refined binary, seen double").collect()  # one small row for each partition
    seen = sum(r.seen for r in fitted)
    weights = sum((np.frombuffer(r.weights).reshape(CONTEXTS, GATES) for r in fitted), np.zeros((CONTEXTS, GATES))) / max(seen, 1)
    ones, both = sum((np.frombuffer(r.refined).reshape(2, 8, STEPS) for r in fitted), np.zeros((2, 8, STEPS)))
    middle = 1 / (1 + np.exp(-((np.arange(STEPS) + 0.5) * 2 * LOGITS / STEPS - LOGITS)))
    shared.unpersist()
    return Mixer(tables, weights, (ones + middle * 4) / (both + 4))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every whole text under models of those for which `training` holds.

    Takes doc_id and text; other columns are ignored, and a null text is empty. The
    tokens of a text are its words and its end. Returns doc_id, n_tokens, n_known
    (tokens that the training texts have), train_tokens, base_score (log10
    probability under add-one word counts) and score (under the mixed model). A
    table without training texts gives a base score of 0 and the score of a model
    that knows nothing. Rows that repeat a doc_id are scored each.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = rows.where(training).select("text").mapInArrow(_count, "hash long, word binary, n long")
    vocabulary = counted.groupBy("hash", "word").agg(F.sum("n").alias("n")).checkpoint()
    by_count = vocabulary.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()  # one row for each count that occurs
    tokens, distinct = int((by_count.n * by_count.words).sum()), int(by_count.words.sum())
    often = by_count[by_count.words.cumsum() <= FREQUENT].n.min() if len(by_count) else 0
    often = int(often) if often == often else 2**62
    frequent = vocabulary.where(F.col("n") >= often).toPandas().sort_values("hash")
    mixer = learn(vocabulary)
    model = spark.sparkContext.broadcast((mixer, frequent.hash.to_numpy(np.int64), frequent.n.to_numpy(np.int64), mixer.log10([bytes(x) for x in frequent.word])))
    share = float(np.log10(tokens + distinct + 1))

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, keys, counts, costs = model.value
        end = mixer.log10([b""])[0]
        for part in parts:
            texts = part.column(1).to_pylist()
            for a, b in words.batches(texts, *CHUNK):
                hashes, spelled, _, which, bounds = _cut_words(texts[a:b])
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                logs = np.where(known, np.log10(counts[at] + 1.0), 0.0) if len(keys) else np.zeros(len(hashes))
                score = costs[at] if len(keys) else np.zeros(len(hashes))
                score[~known] = mixer.log10([w for w, k in zip(spelled, known.tolist(), strict=True) if not k])
                sums = [np.append(0, np.cumsum(x[which]))[bounds] for x in (score, logs, known.astype(np.int64))]
                rare = ~known[which]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).slice(a, b - a),
                        pa.array(np.diff(bounds) + 1),
                        *(pa.array(np.diff(x) + extra) for x, extra in zip(sums, (end, 0.0, 0), strict=True)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[bounds], pa.int32()), pa.array(hashes[which[rare]])),
                    ],
                    ["doc_id", "n_tokens", "score", "logs", "known", "rare"],
                )

    found = rows.mapInArrow(scored, "doc_id long, n_tokens long, score double, logs double, known long, rare array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    others = vocabulary.where((F.col("n") < often) & (F.length("word") > 0)).select("hash", "n")
    joined = found.select("row", F.explode("rare").alias("hash")).join(others, "hash").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    ends = int(vocabulary.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0)
    n = F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return found.join(joined, "row", "left").select(
        "doc_id", "n_tokens", n.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * share).alias("base_score"), "score"
    )


def language_scores_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole `documents` table, learning from all rows outside fold 2 of 7."""
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~in_fold(7, 2))
    return scores.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
