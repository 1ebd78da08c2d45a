"""Catalogue views: one row per item, and the text its keywords come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.joins import bounded_broadcast


def latest_catalogue_items(items: DataFrame) -> DataFrame:
    """One row per (env, item_id): the row of the newest export.

    Ties inside the newest export go to the greatest item name, then short
    name, then tenant (NULL lowest); names compare by code point.  A single
    aggregate with map-side combining: ``max`` over an ordered struct.
    """
    best = F.max(F.struct("cdate", "item_name", "short_name", "tenant_id")).alias("b")
    return (items.groupBy("env", "item_id").agg(best)
            .select("env", "item_id", F.col("b.tenant_id").alias("tenant_id"),
                    F.col("b.item_name").alias("item_name"),
                    F.col("b.short_name").alias("short_name"), F.col("b.cdate").alias("cdate")))


def display_name(item_name: F.Column, short_name: F.Column) -> F.Column:
    """The item name, or the short name when the name is NULL or empty."""
    return (F.when(item_name.isNotNull() & (item_name != ""), item_name)
            .when(short_name.isNotNull(), short_name).otherwise(F.lit("")))


def display_names(latest: DataFrame) -> DataFrame:
    """(env, item_id, tenant_id, display_name) per latest catalogue row."""
    return latest.select("env", "item_id", "tenant_id",
                         display_name(F.col("item_name"), F.col("short_name")).alias("display_name"))


def catalogue_versions(items: DataFrame) -> DataFrame:
    """(env, item_id, tenant_id, item_name, since, until): what each item was from one export to the next change.

    Days are [since, until); the first version has no start, the last one no end.  Rows of
    one export are told apart as in :func:`latest_catalogue_items`.  An item has a row per
    export at most, and most of them repeat the last one and leave.
    """
    best = F.max(F.struct("item_name", "short_name", "tenant_id")).alias("b")
    daily = items.groupBy("env", "item_id", "cdate").agg(best)
    exports = Window.partitionBy("env", "item_id").orderBy("cdate")
    said = F.struct("b.tenant_id", "b.item_name")
    changed = daily.withColumns({"said": said, "before": F.lag(said).over(exports)}).where(~F.col("said").eqNullSafe(F.col("before")))
    since = F.when(F.col("before").isNotNull(), F.col("cdate"))
    return changed.select("env", "item_id", "said.tenant_id", "said.item_name", since.alias("since"), F.lead("cdate").over(exports).alias("until"))


def orders_by_owner(order_items: DataFrame, items: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Orders of each item by the merchant and the name it had on the day of the order.

    An order that is older than all exports counts for the first one; items that no
    export lists have neither merchant nor name.
    """
    days = (order_items.groupBy("env", "item_id", "order_id", F.to_date("created_at").alias("day"))
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))
    versions = bounded_broadcast(catalogue_versions(items).withColumnsRenamed({"env": "of_env", "item_id": "of_item"}), max_broadcast_rows)
    valid = ((F.col("of_env") == F.col("env")) & (F.col("of_item") == F.col("item_id"))
             & (F.col("since").isNull() | (F.col("day") >= F.col("since"))) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    owner = ["env", "item_id", "tenant_id", "item_name"]
    span = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    # First a row per order, so that an item in very many orders is counted in many tasks.
    return (days.join(versions, valid, "left").groupBy(*owner, "order_id").agg(*span)
            .groupBy(*owner).agg(F.count(F.lit(1)).alias("n_orders"), *span).select(*owner, "n_orders", "first_at", "last_at"))
