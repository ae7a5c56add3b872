"""Repeated runs of lines: a suffix array over line sequences, by prefix doubling, finds them; later copies go.

Every position in the corpus starts a suffix, the sequence of lines from there to the
end of its document. Suffixes that agree in their first line share a label; joining
each label with the one that many lines further on doubles the prefix they agree in.
The labels of all depths order the suffixes, and those with a common label of depth n
are the interval whose longest common prefix has n lines or more. A run of lines
long enough to matter is deleted wherever its interval has an earlier position.

Only lines that occur more than once can be part of such a run, so texts are read
once and never sorted, and later steps handle only hashes of repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportlake.session import checkpoint_dir

#: A run is deleted if it has this many words or more.
MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _labelled(rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Label rows by the first position with the same keys; rows that are alone in theirs go."""
    groups = rows.groupBy(*keys).agg(F.min("at").alias(label), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return rows.join(groups, keys)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Ranges of lines to delete: doc_id, first_line and end_line (exclusive), apart from each other.

    Lines are parted by line feeds; blank ones neither part runs nor count. The copy
    with the smallest doc_id and line stays.
    """
    numbered = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("line"), x.alias("words")))
    there = F.posexplode(F.filter(numbered, lambda x: x.words.rlike(WORD))).alias("place", "own")
    lines = documents.select("doc_id", there).select(
        "doc_id", "place", "own.line", F.regexp_count("own.words", F.lit(WORD)).alias("n"), F.xxhash64("own.words").alias("hash"), F.hash("own.words").alias("check")
    )
    lines = lines.withColumn("at", F.struct("doc_id", "place")).checkpoint()
    first = _labelled(lines, ["hash", "check"], "label_0").drop("hash", "check").checkpoint()

    # How many lines a run needs from here to have enough words, as long as all of them are repeated lines.
    chained = first.withColumn("chain", F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place")))
    in_chain = Window.partitionBy("doc_id", "chain").orderBy("place")
    chained = chained.withColumns({"end": F.sum("n").over(in_chain), "all": F.sum("n").over(Window.partitionBy("doc_id", "chain"))}).withColumn("before", F.col("end") - F.col("n"))
    need = F.count("*").over(Window.partitionBy("doc_id", "chain").orderBy("before").rangeBetween(0, min_words - 1))
    level = chained.where(F.col("all") >= min_words).withColumn("need", need).withColumn("enough", F.col("all") - F.col("before") >= min_words).checkpoint()

    found, width, depth = [], 1, 0
    while True:
        label = f"label_{depth}"
        # A run of up to twice the width is told by the labels of its first and last `width` lines, which overlap.
        ends = level.select("doc_id", (F.col("place") + width).alias("end_place"), F.col(label).alias("tail"))
        runs = level.where(F.col("enough") & (F.col("need") >= width) & (F.col("need") < 2 * width)).withColumn("end_place", F.col("place") + F.col("need"))
        found.append(_labelled(runs.join(ends, ["doc_id", "end_place"]), ["need", label, "tail"], "earliest").where("at > earliest").select("doc_id", "place", "end_place"))
        if 2 * width > min_words:
            break
        following = level.select("doc_id", (F.col("place") - width).alias("place"), F.col(label).alias("next"))
        level = _labelled(level.join(following, ["doc_id", "place"]), [label, "next"], f"label_{depth + 1}").drop(label, "next").checkpoint()
        width, depth = 2 * width, depth + 1

    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    by_start = Window.partitionBy("doc_id").orderBy("place", "end_place")
    reach = F.max("end_place").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("new", F.when(F.col("place") <= reach, 0).otherwise(1)).withColumn("group", F.sum("new").over(by_start))
    ranges = runs.groupBy("doc_id", "group").agg(F.min("place").alias("place"), F.max("end_place").alias("end_place"))
    lines_at = first.select("doc_id", "place", "line")
    starts = ranges.join(lines_at, ["doc_id", "place"]).withColumnRenamed("line", "first_line")
    return starts.join(lines_at.select("doc_id", (F.col("place") + 1).alias("end_place"), (F.col("line") + 1).alias("end_line")), ["doc_id", "end_place"]).select("doc_id", "first_line", "end_line")


def delete_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of line runs of `min_words` words or more.

    Takes doc_id and text. All columns and rows stay; `text` loses the copies, n_chars,
    if there, is counted anew, and `deleted_lines` tells how many lines went, blank
    ones between them included. A text can end up empty. Null texts stay null. Rows
    that repeat a doc_id are read as one document and lose the same lines.
    """
    checkpoint_dir(documents.sparkSession)
    part = F.struct("first_line", "end_line")
    ranges = repeated_lines(documents, min_words).groupBy("doc_id").agg(F.collect_list(part).alias("_ranges"))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.exists("_ranges", lambda r: (i >= r.first_line) & (i < r.end_line)))
    joined = documents.drop("_ranges", "deleted_lines").join(ranges, "doc_id", "left")
    text = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    gone = F.coalesce(F.aggregate("_ranges", F.lit(0).cast("long"), lambda n, r: n + r.end_line - r.first_line), F.lit(0).cast("long"))
    out = joined.withColumns({"text": text, "deleted_lines": gone})
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*[c for c in documents.columns if c not in ("_ranges", "deleted_lines")], "deleted_lines")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole `documents` table without later copies of long line runs."""
    return delete_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
