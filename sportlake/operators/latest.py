"""Pick one record per key.

Schedules are re-fetched, so a match can have several typed records. The
current one is the record with the greatest ``source_file``; ties go to the
greatest whole typed row, comparing columns in order with NULL lowest. That is
exactly the ordering of a struct ``(source_file, col1, col2, ...)``, so one
``max`` aggregate per key does it: a single shuffle on the key with map-side
partial aggregation, no window sort over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_first: str = "source_file") -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order_first``, then the row."""
    cols = [c for c in df.columns if c != order_first]
    best = F.max(F.struct(F.col(order_first).alias("__first"), *[F.col(c) for c in cols])).alias("__best")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return out.select(*[F.col(f"__best.{c}").alias(c) for c in df.columns if c != order_first],
                      F.col("__best.__first").alias(order_first)).select(*df.columns)
