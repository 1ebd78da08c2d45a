"""Suggesting items for open baskets from co-purchase rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.joins import bounded_broadcast


def recommend(baskets: DataFrame, rules: DataFrame, item_freq: DataFrame,
              max_broadcast_rows: int | None = None) -> DataFrame:
    """(env, order_id, items, prediction) for every basket.

    A rule applies when its antecedent is a subset of the basket; the
    prediction is the ascending distinct set of the applying rules'
    consequents, minus the basket's own items (empty when none apply).

    Instead of testing every rule against every basket, each rule is keyed by
    the rarest item of its antecedent (``item_freq``: env, item_id, freq) and
    joined only to baskets holding that item; the subset test then runs on
    those candidates.  A popular item therefore only keys rules whose whole
    antecedent is that item.
    """
    freq = item_freq.select("env", "item_id", "freq")
    ante_items = (rules.select("env", "antecedent", "consequent",
                               F.explode("antecedent").alias("item_id"))
                  .join(bounded_broadcast(freq, max_broadcast_rows), ["env", "item_id"], "left"))
    keyed = (ante_items.groupBy("env", "antecedent", "consequent")
             .agg(F.min_by("item_id", F.struct(F.coalesce("freq", F.lit(0)), "item_id")).alias("key_item")))
    held = baskets.select("env", "order_id", "items", F.explode("items").alias("key_item"))
    hits = (held.join(keyed, ["env", "key_item"], "inner")
            .where(F.size(F.array_except("antecedent", "items")) == 0)
            .groupBy("env", "order_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("consequent"))).alias("predicted")))
    return (baskets.select("env", "order_id", "items").join(hits, ["env", "order_id"], "left")
            .select("env", "order_id", "items",
                    F.array_sort(F.array_except(F.coalesce("predicted", F.array().cast("array<bigint>")),
                                                F.col("items"))).alias("prediction")))


def related_items(baskets: DataFrame, latest_catalogue: DataFrame, top: int = 10) -> DataFrame:
    """For each item the ``top`` items of its merchant most similar to it by the baskets that hold them.

    Similarity is the number of baskets with both, divided by the geometric
    mean of the baskets with either, so items that everybody buys do not lead
    every list.  Each pair of a basket is counted once, in one direction.
    """
    held = baskets.select("env", "order_id", F.explode("items").alias("item_id"))
    counts = held.groupBy("env", "item_id").agg(F.count(F.lit(1)).alias("n"))
    owned = held.join(latest_catalogue.where(F.col("tenant_id").isNotNull()).select("env", "item_id", "tenant_id"), ["env", "item_id"])
    pairs = (owned.join(owned.withColumnRenamed("item_id", "other_id"), ["env", "order_id", "tenant_id"])
             .where(F.col("item_id") < F.col("other_id"))
             .groupBy("env", "tenant_id", "item_id", "other_id").agg(F.count(F.lit(1)).alias("together"))
             .join(counts.withColumnRenamed("n", "n_item"), ["env", "item_id"])
             .join(counts.withColumnsRenamed({"item_id": "other_id", "n": "n_other"}), ["env", "other_id"]))
    ways = F.array(F.struct(F.col("item_id").alias("a"), F.col("other_id").alias("b")),
                   F.struct(F.col("other_id").alias("a"), F.col("item_id").alias("b")))
    # Whole numbers up to the root, so that equal similarities are equal doubles.
    square = (F.col("together") * F.col("together")).cast("double") / (F.col("n_item") * F.col("n_other"))
    both = pairs.select("env", "tenant_id", "together", square.alias("square"),
                        (F.col("together") / F.sqrt(F.col("n_item") * F.col("n_other"))).alias("similarity"), F.explode(ways).alias("way"))
    rank = F.row_number().over(Window.partitionBy("env", "way.a").orderBy(F.col("square").desc(), F.col("way.b")))
    return (both.withColumn("rank", rank).where(F.col("rank") <= int(top))
            .select("env", F.col("way.a").alias("item_id"), F.col("way.b").alias("related_item_id"), "tenant_id", "together",
                    "similarity", "rank"))
