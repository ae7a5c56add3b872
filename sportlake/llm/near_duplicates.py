"""Near-duplicate documents: SetSketch registers propose pairs, full shingle sets decide.

Every document is its set of distinct five-word shingles. A SetSketch keeps, per
register, the smallest exponentially distributed hash of the set on a truncated
logarithmic scale. Registers of two sketches merge by maximum, and the more two
sets overlap, the more registers agree. Runs of registers (bands) are hashed into
buckets; documents that share a bucket are candidates, the joint likelihood of
their registers discards those that cannot be similar enough, and the full sets
confirm the rest.

A bucket may hold a large share of all documents, so its pairs are never listed.
First every member is compared with one member of its bucket, which joins large
groups of copies in time proportional to their size. Only buckets that still hold
more than one component are then searched for further links, in blocks of bounded
size, and only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm import text as words
from sportlake.operators.graph import connected_components
from sportlake.session import checkpoint_dir

#: Two documents are linked if this share of their shingles is common.
SHARE = (75, 100)
BANDS, BAND_REGISTERS = 48, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Registers count powers of this base; 16 bits hold every value that occurs.
BASE, RATE = 1.001, 20.0
#: Candidates stay while the threshold is at most this much less likely (log scale) than the best similarity.
LOG_RATIO = 12.0
#: Members of a block, and rows of the blocks that one call compares on average.
BLOCK, CELL = 256, 1024
_FACTORS = np.random.default_rng(1).integers(0, 2**31, REGISTERS, dtype=np.uint32) * 2 + 1


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes: truncated logarithms of exponential minima."""
    keys, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(keys), 1024):
        np.minimum(lowest, np.multiply(keys[at : at + 1024, None], _FACTORS).min(axis=0), out=lowest)
    minima = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        ids, texts = part.column(0), part.column(1).to_pylist()
        for a, b in words.batches(texts):
            hashes, bounds, *_ = words.hashed_words(texts[a:b])
            sets = [words.distinct(words.shingle_hashes(hashes[i:j])) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            keys = [(int(x.sum()), int(words.mix(x + np.uint64(1)).sum())) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(a, b - a),
                    pa.array([len(x) for x in sets], pa.int64()),
                    *(pa.array(np.array([k[i] for k in keys], dtype=np.uint64).view(np.int64)) for i in (0, 1)),
                    pa.array([registers(x).tobytes() if len(x) else None for x in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key_1", "key_2", "registers"],
            )


def _shingle_sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = part.column(1).to_pylist()
        for a, b in words.batches(texts):
            hashes, bounds, *_ = words.hashed_words(texts[a:b])
            sets = [words.distinct(words.shingle_hashes(hashes[i:j])) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).slice(a, b - a), pa.array([registers(x).tobytes() for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
                ["id", "registers", "shingles"],
            )


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether register counts allow the required similarity, by the joint likelihood of both sketches.

    `a` and `b` are the numbers of registers in which the first or the second
    sketch is larger; all arguments are arrays with one entry for each pair.
    """
    near = SHARE[0] / SHARE[1]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    likely = a[:, None] * np.log(more) + b[:, None] * np.log(less) + (REGISTERS - a - b)[:, None] * np.log(np.clip(1 - more - less, 1e-9, 1))
    likely[grid * np.maximum(u, 1 - u) > np.minimum(u, 1 - u) + 1e-9] = -np.inf
    best = likely[:, grid[0] >= near - 1e-9].max(axis=1)
    return best > likely.max(axis=1) - LOG_RATIO


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share the required part of their union."""
    if SHARE[1] * min(len(a), len(b)) < SHARE[0] * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return SHARE[1] * common >= SHARE[0] * (len(a) + len(b) - common)


def _confirmed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose registers are plausible and whose full sets are similar enough."""
    for part in parts:
        if not part.num_rows:
            continue
        get = lambda name, kind: [np.frombuffer(x, dtype=kind) for x in part.column(part.schema.get_field_index(name)).to_pylist()]
        sets, others = get("shingles", np.uint64), get("other_shingles", np.uint64)
        one, two = np.stack(get("registers", np.uint16)), np.stack(get("other_registers", np.uint16))
        sizes = [np.array([len(x) for x in y]) for y in (sets, others)]
        maybe = plausible((one > two).sum(1), (one < two).sum(1), *sizes)
        keep = pa.array([bool(m) and linked(x, y) for m, x, y in zip(maybe, sets, others, strict=True)], pa.bool_())
        yield part.select(["src", "dst"]).filter(keep)


def _links_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of components that a link joins, within each pair of blocks of a bucket.

    Two documents that share several bands are compared in the first of them only.
    """
    found = set()
    for (band, i, j, _), part in rows.groupby(["band", "first_block", "second_block", "bucket"], sort=False):
        left, right = (part, part) if i == j else (part[part.block == i], part[part.block == j])
        if not len(left) or not len(right):
            continue
        one, two = (np.stack([np.frombuffer(x, dtype=np.uint16) for x in y.registers]) for y in (left, right))
        sizes, components, ids = ([y[c].to_numpy() for y in (left, right)] for c in ("size", "component", "id"))
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in y.shingles] for y in (left, right)]
        for x in range(len(left)):
            first = (one[x] == two).reshape(-1, BANDS, BAND_REGISTERS).all(2).argmax(1)
            smaller, larger = np.minimum(sizes[0][x], sizes[1]), np.maximum(sizes[0][x], sizes[1])
            at = np.flatnonzero((first == band) & (components[1] != components[0][x]) & (SHARE[1] * smaller >= SHARE[0] * larger) & ((ids[1] > ids[0][x]) | (i != j)))
            if len(at):
                at = at[plausible((one[x] > two[at]).sum(1), (one[x] < two[at]).sum(1), np.full(len(at), sizes[0][x]), sizes[1][at])]
            found |= {(components[0][x], components[1][y]) for y in at if linked(sets[0][x], sets[1][y])}
    return pd.DataFrame(list(found), columns=["src", "dst"], dtype="int64")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 75% or more of their union.

    Takes `doc_id` (integer) and `text`; other columns are ignored. Returns one row
    for each input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, itself included) and kept (whether that is the document itself).
    A text of fewer than five words is one shingle; null, empty and blank texts have
    none and are linked with nothing. Rows that repeat a doc_id are one document to
    the links. A row without doc_id is linked with nothing and kept.
    """
    checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = source.mapInArrow(_sketches, "doc_id long, n_shingles long, key_1 long, key_2 long, registers binary").checkpoint()
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("key_1", "key_2", "n_shingles").agg(F.min("doc_id").alias("id"))

    distinct_sets = usable.join(classes.select(F.col("id").alias("doc_id"), "key_1", "key_2"), ["doc_id", "key_1", "key_2"])
    width = 2 * BAND_REGISTERS
    banded = distinct_sets.select(F.col("doc_id").alias("id"), "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "id", "band", F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = banded.join(shared, "bucket").checkpoint()

    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    sets = source.join(candidates, "doc_id").mapInArrow(_shingle_sets, "id long, registers binary, shingles binary").checkpoint()
    stars = members.where("hub <> id").select(F.col("hub").alias("src"), F.col("id").alias("dst")).distinct()
    hubs = sets.select(F.col("id").alias("src"), F.col("registers").alias("other_registers"), F.col("shingles").alias("other_shingles"))
    links = stars.join(hubs, "src").join(sets.withColumnRenamed("id", "dst"), "dst").mapInArrow(_confirmed, "src long, dst long").checkpoint()

    first = connected_components(links, sort_merge=True).withColumnRenamed("vertex", "id")
    labelled = members.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)).cast("int")
    other = F.explode(F.sequence(F.lit(0), (F.ceil(F.col("members") / BLOCK) - 1).cast("int")))
    blocks = (
        labelled.join(mixed.select("bucket"), "bucket")
        .select("bucket", "band", "id", "component", block.alias("block"), other.alias("other"))
        .select("*", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"))
        .checkpoint()
    )
    cell = F.pmod(F.xxhash64("bucket", "first_block", "second_block"), F.lit(1 + blocks.count() // CELL))
    cells = blocks.join(sets, "id").withColumn("size", F.length("shingles") / 8).withColumn("cell", cell)
    joined = connected_components(cells.groupBy("cell").applyInPandas(_links_in_blocks, "src long, dst long").checkpoint(), sort_merge=True)
    labels = (
        classes.join(first, "id", "left").withColumn("vertex", F.coalesce("component", "id"))
        .join(joined.withColumnRenamed("component", "whole"), "vertex", "left").select("key_1", "key_2", F.coalesce("whole", "vertex").alias("component_id"))
    )
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
    return (
        sketches.drop("registers")
        .join(labels, ["key_1", "key_2"], "left")
        .select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
