"""Clean a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables; what it returns is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm.line_runs import delete_repeated_lines
from sportlake.llm.mixing import mixed_documents
from sportlake.llm.near_duplicates import near_duplicates
from sportlake.llm.pieces import encode_documents
from sportlake.llm.document_quality import score_quality
from sportlake.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all rows of `labels`.

    A document without doc_id gets one made from its text, by which the later stages know
    it. Several such documents with the same text are one document to them, repeated.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64(F.lit("no doc_id"), "text")))
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return docs.join(scores.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_semi")


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long line runs, and documents of which nothing else is left."""
    return delete_repeated_lines(docs).where("deleted_lines = 0 OR text <> ''").drop("deleted_lines")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight gives it; a document comes once for each pass that uses it."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids, and check that they decode to the same texts."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, with each result written under the session's warehouse."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
