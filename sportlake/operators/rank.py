"""Row numbers 1..N in a total order, without sorting everything in one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row to a
single task. Instead the rows are range-partitioned on the sort keys (so
partition ``i`` holds only keys that sort before those of partition ``i+1``),
sorted within each partition, and numbered locally. The number of rows in each
partition (one small row per partition) gives each partition its offset, and
the global row number is offset plus local number. The numbered rows are
checkpointed once, because two range exchanges could draw different bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportlake.session import checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Append ``name``: the row's 1-based position in ``order``.

    ``order`` should be a total order (end it with a unique key), otherwise
    tied rows are numbered in an arbitrary but consistent way. ``kind`` is the
    type of the new column; tables of over two billion rows need ``long``.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The lower 33 bits of monotonically_increasing_id are the row's index in
    # its partition; after the sort that is its local position.
    parted = df.repartitionByRange(p, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("__part"),
        (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("__local"),
    )
    checkpoint_dir(spark)
    parted = parted.checkpoint()
    sizes = parted.groupBy("__part").agg(F.count("*").alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return parted.join(F.broadcast(offsets), "__part").select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.col("__local") + 1).cast(kind).alias(name),
    )
