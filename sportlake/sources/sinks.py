"""Sinks and catalog steps: Parquet, NDJSON, CSV, season partitions, tables, views.

All writers take the target path or table name from the caller. Replacing
writes use Spark's overwrite, which writes the new files before the old ones
are removed by the committer; partition-scoped replacement uses dynamic
partition overwrite so only the partitions present in the input change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition column of data kept by season; the season itself stays in the records.
SEASON_PART = "season_part"


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace a dataset in full."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_ndjson(df: DataFrame, path: str, season_col: str | None = None) -> str:
    """One JSON record per line, in a folder per season if wanted; NULL fields are written as explicit nulls."""
    writer = df.write if season_col is None else df.withColumn(SEASON_PART, season_part(season_col)).write.partitionBy(SEASON_PART)
    writer.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    if schema is None:
        return spark.read.json(path)
    return spark.read.schema(schema).json(path).select(*schema.names)


def load_ndjson_table(spark: SparkSession, path: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Load NDJSON files into a table, replacing its rows (created if missing)."""
    read_ndjson(spark, path, schema).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def season_part(season: str) -> Column:
    """Partition value of a season. A partition column alone cannot tell NULL from empty text."""
    return F.coalesce(F.concat(F.lit("s"), F.col(season)), F.lit("none"))


def write_season(df: DataFrame, path: str, season_col: str = "strSeason", fmt: str = "parquet") -> bool:
    """Replace only the seasons present in ``df`` under ``path``.

    An empty input writes nothing, so a failed or empty fetch never wipes a
    stored season. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    (
        df.withColumn(SEASON_PART, season_part(season_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SEASON_PART)
        .format(fmt)
        .save(path)
    )
    return True


def read_seasons(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read what ``write_season`` stored, with the columns of ``schema``."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.names)


def write_csv_snapshot(df: DataFrame, path: str) -> str:
    """CSV with a header; fields with commas, quotes or line breaks are quoted,
    quotes doubled, records end in CR LF, NULL is an empty unquoted field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header, quoted line breaks and doubled quotes.

    ``escape='"'`` is what makes doubled quotes work; without it columns shift.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, escape='"', quote='"')
        .csv(path)
    )


def load_parquet_table(spark: SparkSession, path: str, table: str, mode: str = "append") -> DataFrame:
    """Load Parquet files into a managed table (append by default, no replace)."""
    spark.read.parquet(path).write.mode(mode).format("parquet").saveAsTable(table)
    return spark.table(table)


def create_namespaces(spark: SparkSession, *names: str) -> None:
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def register_external_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Create a table over Parquet files in place, or point an existing one to them.

    A table whose columns stay is repointed in one catalog change, so it is
    readable at every moment. The table is external, so dropping it keeps the files.
    """
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType.upper() == "EXTERNAL":
        if spark.table(table).dtypes == spark.read.parquet(path).dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType.upper() == "VIEW":
        spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def publish(df: DataFrame, name: str, as_table: bool = False) -> DataFrame:
    """Expose a result as a view (``as_table=False``) or a table.

    A view is recomputed on every read and lives as long as the session; a
    table is written once and outlives the session. Table names may be
    qualified with a namespace.
    """
    spark = df.sparkSession
    if as_table:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
    else:
        df.createOrReplaceTempView(name)
    return spark.table(name)
