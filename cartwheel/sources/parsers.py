"""Typed parsing of the raw ``\\001``-delimited snapshot and catalogue exports.

Every parser first classifies each raw row: it yields the typed fields and a
``reason`` that is NULL for a good row, or the first check that failed
('field_count', 'bad_id', 'bad_time').  The public parsers keep the good rows;
:func:`malformed_lines` keeps the rejected ones.  Both come from the same
classification, so a row is either parsed or quarantined, never both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (date_lit, field, parse_long, parse_wallclock,
                                         split_fields)

HEADER_FIELDS = 2
LINE_FIELDS = 5
SKU_MIN_FIELDS = 6
ITEM_MIN_FIELDS = 8

# Whole-line shapes of a good header and a good order line: field count, id
# and time formats in one pattern, so the hot path runs one match per line.
_ID = r"[+-]?[0-9]+"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]{1,9})?"
_ANY = "[^\u0001]*"
HEADER_SHAPE = f"^{_ID}\u0001{_TIME}\\z"
LINE_SHAPE = f"^{_TIME}\u0001{_ANY}\u0001{_ID}\u0001(?:null|{_ID})\u0001{_ANY}\\z"


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """Name of the first failing check, NULL when every check passes."""
    expr = None
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr


LATEST = "latest"


def snapshot_of(raw: DataFrame, run_date) -> DataFrame:
    """Rows of one snapshot: a date, ``'latest'`` (each env's newest) or None (all)."""
    if run_date is None:
        return raw
    if isinstance(run_date, str) and run_date == LATEST:
        newest = raw.groupBy("env").agg(F.max("cdate").alias("cdate"))
        return raw.join(F.broadcast(newest), ["env", "cdate"], "left_semi")
    return raw.where(F.col("cdate") == date_lit(run_date))


def classify_headers(header_lines: DataFrame, run_date=None) -> DataFrame:
    """Order headers 'order_id \\001 created_at', exactly two fields."""
    f = split_fields("line")
    parsed = snapshot_of(header_lines, run_date).select(
        "env", "cdate", "line",
        F.size(f).alias("n_fields"),
        parse_long(field(f, 0)).alias("order_id"),
        parse_wallclock(field(f, 1)).alias("created_at"))
    reason = _first_failure(
        (F.col("n_fields") == HEADER_FIELDS, "field_count"),
        (F.col("order_id").isNotNull(), "bad_id"),
        (F.col("created_at").isNotNull(), "bad_time"))
    return parsed.withColumn("reason", reason)


def classify_lines(detail_lines: DataFrame, run_date=None) -> DataFrame:
    """Order lines 'created_at \\001 tenant \\001 order \\001 sku \\001 name'."""
    f = split_fields("line")
    sku_text = field(f, 3)
    parsed = snapshot_of(detail_lines, run_date).select(
        "env", "cdate", "line",
        F.size(f).alias("n_fields"),
        parse_wallclock(field(f, 0)).alias("created_at"),
        parse_long(field(f, 1)).alias("tenant_id"),
        parse_long(field(f, 2)).alias("order_id"),
        (sku_text == "null").alias("no_sku"),
        parse_long(sku_text).alias("sku_id"),
        field(f, 4).alias("listed_name"))
    ids_ok = F.col("order_id").isNotNull() & (F.col("no_sku") | F.col("sku_id").isNotNull())
    reason = _first_failure(
        (F.col("n_fields") == LINE_FIELDS, "field_count"),
        (ids_ok, "bad_id"),
        (F.col("created_at").isNotNull(), "bad_time"))
    return parsed.withColumn("reason", reason)


def classify_skus(sku_lines: DataFrame) -> DataFrame:
    """SKU exports: [0] sku_id, [4] tenant_id, [5] item_id; six fields or more."""
    f = split_fields("line")
    parsed = sku_lines.select(
        "env", "cdate", "line",
        F.size(f).alias("n_fields"),
        parse_long(field(f, 0)).alias("sku_id"),
        parse_long(field(f, 4)).alias("tenant_id"),
        parse_long(field(f, 5)).alias("item_id"))
    reason = _first_failure(
        (F.col("n_fields") >= SKU_MIN_FIELDS, "field_count"),
        (F.col("sku_id").isNotNull() & F.col("item_id").isNotNull(), "bad_id"))
    return parsed.withColumn("reason", reason)


def classify_items(item_lines: DataFrame) -> DataFrame:
    """Item exports: [0] item_id, [4] tenant_id, [6] name, [7] short name; eight or more."""
    f = split_fields("line")
    parsed = item_lines.select(
        "env", "cdate", "line",
        F.size(f).alias("n_fields"),
        parse_long(field(f, 0)).alias("item_id"),
        parse_long(field(f, 4)).alias("tenant_id"),
        field(f, 6).alias("item_name"),
        field(f, 7).alias("short_name"))
    reason = _first_failure(
        (F.col("n_fields") >= ITEM_MIN_FIELDS, "field_count"),
        (F.col("item_id").isNotNull(), "bad_id"))
    return parsed.withColumn("reason", reason)


def order_headers(header_lines: DataFrame, run_date=None) -> DataFrame:
    """Typed headers of one snapshot (all snapshots when ``run_date`` is None).

    Keeps exactly the rows :func:`classify_headers` accepts: one pattern
    checks the shape, the typed values catch overflow and impossible dates.
    """
    f = split_fields("line")
    typed = snapshot_of(header_lines, run_date).where(F.col("line").rlike(HEADER_SHAPE)).select(
        "env", F.get(f, 0).try_cast("bigint").alias("order_id"),
        parse_wallclock(F.get(f, 1), shape_checked=True).alias("created_at"))
    return typed.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())


def order_lines(detail_lines: DataFrame, run_date=None) -> DataFrame:
    """Typed order lines; ``sku_id`` is NULL exactly for lines sold without a SKU.

    Keeps exactly the rows :func:`classify_lines` accepts, with one pattern
    match per line for the shape.
    """
    f = split_fields("line")
    sku_text = F.get(f, 3)
    typed = snapshot_of(detail_lines, run_date).where(F.col("line").rlike(LINE_SHAPE)).select(
        "env", parse_wallclock(F.get(f, 0), shape_checked=True).alias("created_at"),
        parse_long(F.get(f, 1)).alias("tenant_id"),
        F.get(f, 2).try_cast("bigint").alias("order_id"),
        (sku_text == "null").alias("no_sku"),
        F.when(sku_text != "null", sku_text.try_cast("bigint")).alias("sku_id"),
        F.get(f, 4).alias("listed_name"))
    return (typed.where(F.col("created_at").isNotNull() & F.col("order_id").isNotNull()
                        & (F.col("no_sku") | F.col("sku_id").isNotNull()))
            .select("env", "created_at", "tenant_id", "order_id", "sku_id", "listed_name"))


def catalogue_skus(sku_lines: DataFrame) -> DataFrame:
    """Typed SKU-to-item rows of every export; repeats stay."""
    return (classify_skus(sku_lines).where(F.col("reason").isNull())
            .select("env", "cdate", "sku_id", "tenant_id", "item_id"))


def catalogue_items(item_lines: DataFrame) -> DataFrame:
    """Typed catalogue items of every export; names are kept byte for byte."""
    return (classify_items(item_lines).where(F.col("reason").isNull())
            .select("env", "cdate", "item_id", "tenant_id", "item_name", "short_name"))


def malformed_lines(header_lines: DataFrame, detail_lines: DataFrame,
                    sku_lines: DataFrame, item_lines: DataFrame) -> DataFrame:
    """Every raw row a parser rejects, with its source and first failing check."""
    parts = [
        classify_headers(header_lines).withColumn("source", F.lit("header")),
        classify_lines(detail_lines).withColumn("source", F.lit("line")),
        classify_skus(sku_lines).withColumn("source", F.lit("sku")),
        classify_items(item_lines).withColumn("source", F.lit("item")),
    ]
    cols = ["source", "env", "cdate", "line", "reason"]
    return reduce(DataFrame.unionByName,
                  [p.where(F.col("reason").isNotNull()).select(*cols) for p in parts])
