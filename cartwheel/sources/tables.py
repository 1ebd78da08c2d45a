"""Reading the input tables and optional sources."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

RAW_SCHEMA = StructType([
    StructField("env", StringType()),
    StructField("cdate", DateType()),
    StructField("line", StringType()),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_snapshot_rows(header_lines: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Per env and source, the newest snapshot date and its raw row count.

    A single aggregate per table: counts per (env, cdate), then the newest
    date per env keeps its count (``max_by`` over a tiny per-date result).
    """
    def per_source(raw: DataFrame, source: str) -> DataFrame:
        per_date = raw.groupBy("env", "cdate").agg(F.count(F.lit(1)).alias("row_count"))
        return (per_date.groupBy("env")
                .agg(F.max("cdate").alias("cdate"),
                     F.max_by("row_count", "cdate").alias("row_count"))
                .select("env", F.lit(source).alias("source"), "cdate", "row_count"))

    return per_source(header_lines, "header").unionByName(per_source(detail_lines, "line"))


def scan_optional(spark: SparkSession, path: str, schema: StructType | str = RAW_SCHEMA,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path``; a path that does not exist reads as an empty relation."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def union_sources(spark: SparkSession, paths: list[str], schema: StructType = RAW_SCHEMA,
                  fmt: str = "parquet") -> DataFrame:
    """UNION ALL of several optional sources (missing ones count as empty)."""
    frames = [scan_optional(spark, p, schema, fmt) for p in paths]
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has any row; reads at most one."""
    return not df.isEmpty()
