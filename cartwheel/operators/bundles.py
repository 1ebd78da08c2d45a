"""The few item combinations that together cover most of what a merchant's customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.containment import held_sets
from cartwheel.operators.joins import bounded_broadcast
from cartwheel.session import materialize

OWNER = ["env", "tenant_id"]


def top_bundles(baskets: DataFrame, itemsets: DataFrame, latest_catalogue: DataFrame, top: int = 10,
                max_broadcast_rows: int | None = None) -> DataFrame:
    """Up to ``top`` bundles of each merchant, picked one by one for what they add to the earlier picks.

    A bundle is an itemset (``items``, ``freq``) of two or more items that all
    belong to the merchant.  It covers its items in every basket that holds it
    whole, and ``new_pairs`` counts the (basket, item) pairs that no earlier
    pick covers.  Ties go to the more frequent bundle, then to the smaller list
    of ids.  Items without a merchant are in no bundle; a merchant whose items
    are never bought together has no row.

    Every round picks for all merchants at once.  Baskets in which a merchant
    has the same items are one row with a weight, and a pick is checked against
    that row alone, so a round moves only one sum for each bundle between tasks.
    """
    owners = bounded_broadcast(latest_catalogue.where("tenant_id is not null").select("env", "item_id", "tenant_id"), max_broadcast_rows)
    own = (baskets.select("env", "order_id", F.explode("items").alias("item_id")).join(owners, ["env", "item_id"])
           .groupBy(*OWNER, "order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
           .where(F.size("items") > 1).groupBy(*OWNER, "items").agg(F.count(F.lit(1)).alias("alike")))
    bundles = (itemsets.where(F.size("items") > 1).select("env", "items", "freq", F.explode("items").alias("item_id"))
               .join(owners, ["env", "item_id"]).groupBy("env", "items", "freq")
               .agg(F.min("tenant_id").alias("tenant_id"), F.max("tenant_id").alias("last"), F.count(F.lit(1)).alias("owned"))
               .where((F.col("tenant_id") == F.col("last")) & (F.col("owned") == F.size("items")))
               .select(*OWNER, F.col("items").alias("members"), "freq"))
    held = held_sets(own, bundles, tuple(OWNER), max_broadcast_rows)
    open_items = materialize(held.withColumn("open", F.col("members")), "bundle-cover")
    picks = open_items.select(*OWNER, F.lit(0).alias("rank"), F.col("members").alias("items"), "freq", F.lit(0).cast("bigint").alias("new_pairs")).limit(0)
    for rank in range(1, int(top) + 1):
        gains = open_items.groupBy(*OWNER, "members", "freq").agg(F.sum(F.col("alike") * F.size("open")).alias("new_pairs"))
        best = materialize(gains.groupBy(*OWNER).agg(F.min(F.struct((-F.col("new_pairs")).alias("gain"), (-F.col("freq")).alias("often"), "members")).alias("best"))
                           .select(*OWNER, F.lit(rank).alias("rank"), F.col("best.members").alias("items"), (-F.col("best.often")).alias("freq"),
                                   (-F.col("best.gain")).alias("new_pairs")), "bundle-picks")
        if best.isEmpty():
            break
        picks = picks.unionByName(best)
        if rank < top:
            pick = bounded_broadcast(best.select(*OWNER, F.col("items").alias("picked")), max_broadcast_rows)
            covered = F.size(F.array_except("picked", "items")) == 0
            open_items = materialize(open_items.join(pick, OWNER)
                                     .withColumn("open", F.when(covered, F.array_except("open", "picked")).otherwise(F.col("open")))
                                     .where(F.size("open") > 0).drop("picked"), "bundle-cover")
    return picks
