"""Baskets: the distinct items of one order inside a trailing window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import within_window


def window_membership(df: DataFrame, as_of, windows=config.WINDOWS,
                      ts: str = "created_at") -> DataFrame:
    """One row per (input row, window it falls in), with ``window_days``.

    All windows are cut in one pass: each row is tagged with the windows whose
    cutoff it is strictly after, then exploded, so every window shares a
    single scan and a single later shuffle.
    """
    tags = F.array(*[F.when(within_window(ts, as_of, d), F.lit(d)) for d in windows])
    return (df.withColumn("window_days", F.explode(F.filter(tags, lambda w: w.isNotNull())))
            .withColumn("window_days", F.col("window_days").cast("int")))


def build_baskets(order_items: DataFrame, as_of, windows=config.WINDOWS) -> DataFrame:
    """Per env, window and order: the ascending array of distinct items.

    One aggregation keyed by (env, order): for every window a conditional
    ``collect_set`` keeps the items of the rows inside it, and the per-window
    sets are expanded afterwards.  The order items are shuffled once, without
    first being copied per window, and ``collect_set`` combines map-side, so
    repeated lines cost nothing downstream.  Orders are small (at most a few
    dozen lines), so no group grows with the data.
    """
    sets = [F.collect_set(F.when(within_window("created_at", as_of, d), F.col("item_id"))).alias(f"w{d}")
            for d in windows]
    per_order = order_items.groupBy("env", "order_id").agg(*sets)
    per_window = F.explode(F.array(*[
        F.struct(F.lit(int(d)).alias("window_days"), F.array_sort(F.col(f"w{d}")).alias("items"))
        for d in windows]))
    return (per_order.select("env", "order_id", per_window.alias("b"))
            .where(F.size("b.items") > 0)
            .select("env", F.col("b.window_days").alias("window_days"), "order_id",
                    F.col("b.items").alias("items")))


def basket_counts(baskets: DataFrame) -> DataFrame:
    """Number of baskets per (env, window_days); a row with a column ``n`` stands for ``n`` alike baskets."""
    n = F.sum("n") if "n" in baskets.columns else F.count(F.lit(1))
    return baskets.groupBy("env", "window_days").agg(n.alias("n_baskets"))
