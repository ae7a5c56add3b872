"""What each quality filter removes, alone and together with the others, in any order.

Filters that share their victims can't be judged by what they remove in one fixed order.
The audit treats them as players of a game: a coalition of filters is worth the documents
that it removes. Documents are counted once, by the set of filters that they fail; the
worth of all coalitions follows from those counts. A filter's share over all orders
(its Shapley value) is the potential of the whole set less the potential without that
filter, where a coalition's potential comes from those of its parts; what a filter
removes at a step is the worth that it adds to the filters before it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.session import checkpoint_dir

#: Conditions in SQL on `text` and its `words`; a document fails a filter if its condition holds.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The filter that copies of other documents fail.
COPIES = "E"
LOST = ("good", "toxic")
_COUNTS = ("kept", "removed", "redundant", "unique_fails", *(f"{x}_lost" for x in LOST), "shapley")
_SCHEMA = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in _COUNTS)}"


def coalition_worth(failing: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from their number by the exact set of filters that they fail.

    Sets of filters are bit masks, here and below.
    """
    masks = np.arange(len(failing))
    return ((masks[:, None] & masks) != 0) @ failing


def potentials(worth: np.ndarray, scale: int) -> list[int]:
    """Potential of each coalition, times `scale`, a multiple of the factorial of the number of filters.

    It is the mean, over its members, of its worth and the potential without that
    member; so a member's share is the difference that it makes to the potential.
    """
    found = [0] * len(worth)
    for s in range(1, len(worth)):
        parts = [found[s ^ (1 << i)] for i in range(s.bit_length()) if s >> i & 1]
        found[s] = (scale * int(worth[s]) + sum(parts)) // len(parts)
    return found


def audit_orders(part: str, names: str, counts: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row for each order of the filters and each step in it; `counts` are as in coalition_worth."""
    worth = {name: coalition_worth(n) for name, n in counts.items()}
    removed, total, whole = worth["rows"], int(counts["rows"].sum()), len(counts["rows"]) - 1
    potential = potentials(removed, factorial(len(names)))
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after, own = before | 1 << i, 1 << i
            gone = removed[after] - removed[before]
            rows.append((
                part, "".join(names[j] for j in order), step, total - removed[after], gone, removed[own] - gone,
                removed[whole] - removed[whole ^ own], *(worth[x][after] - worth[x][before] for x in LOST), potential[whole] - potential[whole ^ own],
            ))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *_COUNTS])


def marked_copies(documents: DataFrame, name: str) -> DataFrame:
    """Replace `digest` by a column `name`: whether a row with a smaller doc_id has the same digest.

    Only the first doc_id of each digest is looked up again, so a text with very many
    copies doesn't gather in one task.
    """
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    first = documents.groupBy("digest").agg(F.min(order).alias("first")).withColumn("is_first", F.lit(True))
    found = documents.withColumn("first", order).join(first, ["first", "digest"], "left")
    return found.withColumn(name, F.col("is_first").isNull()).drop("first", "digest", "is_first")


def audit_filters(documents: DataFrame, labels: DataFrame, text_filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """Count what the filters remove, for each source, each order of the filters and each step.

    Takes doc_id, text and source, and doc_id, quality and toxic of the labels; other
    columns are ignored. Each filter has one letter; COPIES is one more than those given.
    Returns part (the source; null: empty string), filter_order, step (from 1; its filter
    is that letter of the order), and counts of documents: kept after the step, removed
    by it, redundant (failing the filter, but removed before), unique_fails (failing this
    filter only), good_lost and toxic_lost (removed, with label quality or toxic 1), and
    shapley (what the filter removes, summed over all orders).

    Words are cut at ASCII white space only. Null texts count as empty. A row without
    doc_id comes last when copies are told from originals, and has no label. Rows that
    repeat both doc_id and text are no copies of each other. A document with several
    labels counts as good or toxic if one of them says so. Without documents there are
    no rows.
    """
    checkpoint_dir(documents.sparkSession)
    names = [*text_filters, COPIES]
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    measured = (
        source.withColumn("words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *(F.expr(failed).alias(name) for name, failed in text_filters.items()))
        .checkpoint()
    )
    said = lambda column, name: F.max(F.when(F.col(column) == 1, 1).otherwise(0)).alias(name)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(said("quality", "good"), said("toxic", "toxic"))
    mask = sum((F.col(name).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))
    failing = (
        marked_copies(measured, COPIES).join(known, "doc_id", "left").groupBy("part", mask.alias("mask"))
        .agg(F.count("*").alias("rows"), *(F.sum(F.coalesce(x, F.lit(0))).alias(x) for x in LOST))
    )

    def audited(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {c: np.zeros(1 << len(names), dtype=np.int64) for c in ("rows", *LOST)}
        for c, n in counts.items():
            n[rows["mask"]] = rows[c]
        return audit_orders(rows.part.iloc[0], "".join(names), counts)

    return failing.groupBy("part").applyInPandas(audited, _SCHEMA)


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the five filters over the whole `documents` table, with its `labels`."""
    return audit_filters(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")))


#: The same counts, by looking up for each order which of its failed filters a document meets first.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), failing AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
      || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
      || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' ELSE '' END
      || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
      || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END AS failed
  FROM texts
), said AS (
  SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id
), counted AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
  FROM failing LEFT JOIN said USING (doc_id) GROUP BY ALL
), letter AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letter a, letter b, letter c, letter d, letter e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT part, filter_order, step, filter_order[step] AS f, n, good, toxic, failed,
         list_min(list_transform(string_split(failed, ''), lambda x: CASE WHEN failed = '' THEN 6 ELSE instr(filter_order, x) END)) AS first_failed
  FROM counted, orders, (SELECT unnest(range(1, 6)) AS step)
), summed AS (
  SELECT part, filter_order, step, f,
         coalesce(sum(n) FILTER (first_failed > step), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (first_failed = step), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (contains(failed, f) AND first_failed < step), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (failed = f), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (first_failed = step), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (first_failed = step), 0)::BIGINT AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (f), (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley FROM summed
"""
