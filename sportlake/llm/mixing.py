"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The words of each source form one stream, cut into blocks. Every output shard draws
how many of its slots each source gets (a multinomial draw from what the sources
still have to give). A source's slots walk through its blocks in pseudorandom order,
a new order for each pass, and slots and documents meet in a join by block index.
Nothing depends on how rows are stored, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, SHARE, MOST_PASSES = (3.0, 1.0, 2.0), 1.5, 2.0
#: Words in a block, and slots in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 1024, 4096
#: Parts of a source's stream that are summed on their own, so a large source is never ordered in one task.
STREAM_PARTS = 1024
SEED = 11


def targets(sizes: dict, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> dict:
    """Words to take from each source.

    Sources in code point order (null last) have the weights in turn and share
    `share` times all words. None gives more than `most` times what it has; the
    excess goes to the others by weight.
    """
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    found, rest, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), [x for x in names if sizes[x]]
    while free:
        each = rest / sum(weight[x] for x in free)
        full = [x for x in free if each * weight[x] >= most * sizes[x]]
        if not full:
            return found | {x: each * weight[x] for x in free}
        found |= {x: most * sizes[x] for x in full}
        rest -= sum(found[x] for x in full)
        free = [x for x in free if x not in full]
    return found


def shard_counts(slots: np.ndarray, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> np.ndarray:
    """Slots of each source (column) in each shard (row): multinomial draws that use up `slots` exactly."""
    rng, left, rows = np.random.default_rng(seed), slots.astype(np.int64).copy(), []
    while left.sum():
        row = np.zeros_like(left)
        while (need := min(shard_slots - row.sum(), (left - row).sum())) > 0:
            rest = left - row
            row += np.minimum(rng.multinomial(need, rest / rest.sum()), rest)
        rows.append(row)
        left -= row
    return np.array(rows, dtype=np.int64).reshape(len(rows), len(slots))


@F.pandas_udf(LongType())
def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """Where each index from 0 to size - 1 goes in a pseudorandom permutation chosen by the key.

    Four Feistel rounds permute the next power of four; values past the size go round again.
    """
    out, n, k = (x.to_numpy(dtype=np.uint64, copy=True) for x in (index, size, key))
    half = np.array([max(1, math.ceil(int(x - 1).bit_length() / 2)) if x > 1 else 1 for x in n.tolist()], dtype=np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.flatnonzero(n > 1)
    while len(todo):
        a, b, h, m = out[todo] >> half[todo], out[todo] & low[todo], half[todo], low[todo]
        for turn in range(4):
            x = (b + (k[todo] << np.uint64(3)) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((x >> np.uint64(32)) & m)
        out[todo] = (a << h) | b
        todo = todo[out[todo] >= n[todo]]
    return pd.Series(out.astype(np.int64))


def _streams(documents: DataFrame) -> DataFrame:
    """Add `start`, where a document begins in its source's stream of words."""
    rows = documents.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(STREAM_PARTS)))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a source of its own
    rows = rows.withColumn("stream", source)
    parts = rows.groupBy("stream", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("stream").orderBy("part")) - F.col("words")
    within = F.sum("size").over(Window.partitionBy("stream", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("within", F.coalesce(within, F.lit(0)))
    return rows.join(parts.select("stream", "part", before.alias("before")), ["stream", "part"]).withColumn("start", F.col("before") + F.col("within")).drop("part", "before", "within")


def mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Choose what the mix takes.

    Takes doc_id, source and text; other columns are ignored. Returns two tables:
    the documents (doc_id, size in words, source_size, target) and the pieces taken
    from them (doc_id, pass, shard, slot, first and last word, the latter exclusive).
    A null or blank text has size 0 and gives nothing; an empty table gives two
    empty ones. Rows that repeat a doc_id count each, one after the other.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).checkpoint()
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes)

    plan = [(n, sizes[n], wanted[n], max(1, math.ceil(sizes[n] / BLOCK_WORDS))) for n in wanted]
    words = np.array([math.floor(t + 1e-6) for _, _, t, _ in plan], dtype=np.int64)
    has, blocks = (np.array([p[i] for p in plan], dtype=np.int64) for i in (1, 3))
    rest = words - words // np.maximum(has, 1) * has
    slots = words // np.maximum(has, 1) * blocks + -(-rest // BLOCK_WORDS)
    counts = shard_counts(slots)
    firsts = np.cumsum(counts, axis=0) - counts
    draws = [(int(s), "" if plan[i][0] is None else f"={plan[i][0]}", int(i), int(firsts[s, i]), int(counts[s, i]), int(blocks[i]), int(has[i]), int(words[i])) for s, i in zip(*np.nonzero(counts), strict=True)]
    drawn = spark.createDataFrame(draws, "shard int, stream string, number int, first long, n long, blocks long, has long, words long")

    drawn = drawn.repartition("shard", "stream").withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    drawn = drawn.select("shard", "stream", "slot", "number", "blocks", "has", "words", turn.alias("pass"), place.alias("place"))
    inner = F.greatest(F.col("blocks") - 1, F.lit(1))  # the short last block ends every pass
    block = F.when(F.col("place") == F.col("blocks") - 1, F.col("place")).otherwise(permuted(F.least("place", inner - 1), inner, F.col("number") * 1000 + F.col("pass")))
    given = F.least(F.lit(BLOCK_WORDS), F.col("words") - F.col("pass") * F.col("has") - F.col("place") * BLOCK_WORDS)
    drawn = drawn.select("shard", "stream", "slot", "pass", block.alias("block"), given.alias("given"))

    cut = _streams(sized.where("size > 0")).withColumn("end", F.col("start") + F.col("size"))
    cut = cut.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))))
    at = F.col("block") * BLOCK_WORDS
    pieces = cut.join(drawn, ["stream", "block"]).select(
        "doc_id", "size", "start", "pass", "shard", "slot",
        (F.greatest("start", at) - F.col("start")).alias("first_word"), (F.least("end", at + F.col("given")) - F.col("start")).alias("last_word"),
    )
    table = spark.createDataFrame([(n, s, float(t)) for n, s, t, _ in plan], "source string, source_size long, target double")
    chosen = sized.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target")
    return chosen, pieces.where("last_word > first_word")


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and taken, the words that the mix takes from it, repeats counted."""
    chosen, pieces = mix(documents)
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return chosen.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


@F.pandas_udf(StringType())
def _words_between(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """The parts of each text from a first to a last word, with the white space between them as it was."""

    def cut(text: str, wanted: list) -> str:
        spans = [m.span() for m in re.finditer(WORD, text)]
        return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in wanted)

    return pd.Series([cut(t, [(r["a"], r["b"]) for r in x]) for t, x in zip(texts, ranges, strict=True)], dtype=object)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus as documents: one row for each pass in which the mix takes words from a document.

    A document that a pass takes whole keeps its text as it is; otherwise the text is
    the parts taken. All columns of the input stay; n_chars, if there, is counted anew.
    """
    _, pieces = mix(documents)
    piece = F.struct(F.col("first_word").alias("a"), F.col("last_word").alias("b"))
    rows = pieces.groupBy("doc_id", "size", "start", "pass").agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    joined = F.aggregate(
        "pieces", F.array().cast("array<struct<a:bigint,b:bigint>>"),
        lambda out, x: F.when((F.size(out) > 0) & (F.element_at(out, -1).b == x.a), F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(F.element_at(out, -1).a.alias("a"), x.b.alias("b"))))).otherwise(F.concat(out, F.array(x))),
    )
    rows = rows.select("doc_id", (F.col("taken") == F.col("size")).alias("_whole"), joined.alias("_pieces"))
    mixed = documents.join(rows, "doc_id")
    text = F.when(F.col("_whole"), F.col("text")).otherwise(_words_between(F.when(~F.col("_whole"), F.col("text")).otherwise(""), F.when(~F.col("_whole"), F.col("_pieces")).otherwise(F.array())))
    mixed = mixed.withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(documents.columns)


def packed_blocks(documents: DataFrame) -> DataFrame:
    """The mixed corpus as training blocks: shard, source, slot, n_words and text.

    The draw decides which slots of which source a shard gets. Each slot holds one block of
    up to BLOCK_WORDS words, cut from one or more documents in stream order, with a line
    break between documents. Takes doc_id (unique), source and text.
    """
    _, pieces = mix(documents)
    cut = pieces.select("doc_id", "start", "shard", "slot", "first_word", "last_word").join(documents.select("doc_id", "source", "text"), "doc_id")
    piece = F.array(F.struct(F.col("first_word").alias("a"), F.col("last_word").alias("b")))
    part = F.struct((F.col("start") + F.col("first_word")).alias("at"), _words_between("text", piece).alias("text"), (F.col("last_word") - F.col("first_word")).alias("n"))
    blocks = cut.select("shard", "source", "slot", part.alias("part")).groupBy("shard", "source", "slot").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_words"))
    return blocks.select("shard", "source", "slot", "n_words", F.array_join("parts.text", "\n").alias("text"))


def words_taken_from_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes from each row of the whole `documents` table."""
    return words_taken(spark.read.parquet(f"{sf_dir}/documents.parquet"))
