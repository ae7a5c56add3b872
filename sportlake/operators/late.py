"""Decide on narrow columns first, so that wide ones are shuffled only where they are needed.

A set of keys is turned into a table of bits, broadcast to the scan of the wide rows.
A row whose bit is not set has none of the keys and is told apart without a shuffle. A
row whose bit is set may have one; an exact join or comparison then settles it. The
table has at most WORDS rows however many keys there are: more keys only let more rows
through to the exact step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the bit table, with 64 bits each.
WORDS = 1 << 18


def _place(key: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a hashed key."""
    return F.pmod(key, F.lit(WORDS)), F.shiftrightunsigned(key, 40).bitwiseAND(F.lit(63)).cast("int")


def key_bits(keys: DataFrame, key: Column) -> DataFrame:
    """The bit table of a set of keys; ``key`` is their ``xxhash64``."""
    word, bit = _place(key)
    return keys.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("__bits"))


def rows_by_bits(rows: DataFrame, bits: DataFrame, *columns: str, found: bool = True) -> DataFrame:
    """The rows that may have one of the keys, or those that have none for certain; no row is shuffled."""
    word, bit = _place(F.xxhash64(*[rows[c] for c in columns]))
    hit = (word == bits["__word"]) & (F.getbit(bits["__bits"], bit) == 1)
    return rows.join(F.broadcast(bits), hit, "left_semi" if found else "left_anti")


def rows_of_keys(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows whose key is among ``keys``: a left semi join that shuffles hardly any other row."""
    keys = keys.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in columns])  # equal numbers of other types hash differently
    return rows_by_bits(rows, key_bits(keys, F.xxhash64(*columns)), *columns).join(keys, list(columns), "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows whose key is not among ``keys``: a left anti join that shuffles hardly any of them."""
    keys = keys.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in columns])
    bits = key_bits(keys, F.xxhash64(*columns))
    return rows_by_bits(rows, bits, *columns, found=False).unionByName(rows_by_bits(rows, bits, *columns).join(keys, list(columns), "left_anti"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``dropDuplicates`` over all columns, which shuffles only rows whose hash occurs more than once."""
    columns = rows.columns
    repeated = rows.groupBy(F.xxhash64(*columns).alias("__hash")).count().where("count > 1")
    bits = key_bits(repeated, F.col("__hash"))
    return rows_by_bits(rows, bits, *columns, found=False).unionAll(rows_by_bits(rows, bits, *columns).dropDuplicates())
