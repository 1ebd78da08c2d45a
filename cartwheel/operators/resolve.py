"""From order lines to order items.

Lines are attached to their header (the header's time wins), then each line is
resolved to catalogue items: through its SKU when it has one, otherwise
through every catalogue item whose name equals the listed name exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import within_window
from cartwheel.operators.joins import bounded_broadcast

ORDER_ITEM_COLS = ["env", "order_id", "item_id", "created_at"]


def trailing_window(df: DataFrame, as_of, days: int, ts: str = "created_at") -> DataFrame:
    """Rows strictly after midnight of date(as_of) - days; no upper bound."""
    return df.where(within_window(ts, as_of, days))


def join_order_lines(headers: DataFrame, lines: DataFrame, as_of,
                     history_days: int = config.HISTORY_DAYS) -> DataFrame:
    """Windowed lines attached to their windowed header; orphans are dropped.

    Both sides are cut at the history window before the join, so the filter
    reaches the scans.  The result carries the header's time.
    """
    h = trailing_window(headers, as_of, history_days).select("env", "order_id", "created_at")
    ln = trailing_window(lines, as_of, history_days).drop("created_at")
    return h.join(ln, ["env", "order_id"], "inner").select(
        "env", "order_id", "created_at", "tenant_id", "sku_id", "listed_name")


def route_lines(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with a SKU, lines sold without one)."""
    return joined.where(F.col("sku_id").isNotNull()), joined.where(F.col("sku_id").isNull())


def line_routing(lines: DataFrame, as_of, history_days: int = config.HISTORY_DAYS) -> DataFrame:
    """Windowed order lines counted by how they resolve ('sku' or 'name')."""
    route = F.when(F.col("sku_id").isNotNull(), "sku").otherwise("name")
    return (trailing_window(lines, as_of, history_days)
            .groupBy("env", route.alias("route"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def resolve_by_sku(joined: DataFrame, skus: DataFrame,
                   max_broadcast_rows: int | None = None) -> DataFrame:
    """Lines with a SKU mapped to items through every SKU export.

    An unknown SKU gives no row and does not fall back to the name.
    """
    with_sku, _ = route_lines(joined)
    dim = bounded_broadcast(skus.select("env", "sku_id", "item_id"), max_broadcast_rows)
    return with_sku.join(dim, ["env", "sku_id"], "inner").select(*ORDER_ITEM_COLS)


def resolve_by_name(joined: DataFrame, items: DataFrame, scope_tenant: bool = False,
                    max_broadcast_rows: int | None = None) -> DataFrame:
    """Lines without a SKU mapped to every item of exactly the listed name.

    Names compare byte for byte, so an empty name matches an empty name.  By
    default the line's tenant is ignored; ``scope_tenant`` adds it to the key
    (a NULL tenant then never matches).
    """
    _, no_sku = route_lines(joined)
    dim = items.select("env", F.col("item_name").alias("listed_name"), "item_id",
                       F.col("tenant_id").alias("item_tenant"))
    keys = ["env", "listed_name"]
    if scope_tenant:
        dim = dim.where(F.col("item_tenant").isNotNull()).withColumnRenamed("item_tenant", "tenant_id")
        no_sku = no_sku.where(F.col("tenant_id").isNotNull())
        keys = keys + ["tenant_id"]
    else:
        dim = dim.drop("item_tenant")
    dim = bounded_broadcast(dim, max_broadcast_rows)
    return no_sku.join(dim, keys, "inner").select(*ORDER_ITEM_COLS)


def resolution_dimension(skus: DataFrame, items: DataFrame, scope_tenant: bool = False) -> DataFrame:
    """One lookup for both routes: (env, sku_id, name_key, tenant_key, item_id).

    SKU rows carry ``sku_id`` and a NULL name; name rows carry the item name
    and a NULL SKU.  A line matches with null-safe equality on both keys, so
    a SKU line only meets SKU rows and a line without SKU only name rows.
    """
    by_sku = skus.select("env", "sku_id", F.lit(None).cast("string").alias("name_key"),
                         F.lit(None).cast("bigint").alias("tenant_key"), "item_id")
    by_name = items.select("env", F.lit(None).cast("bigint").alias("sku_id"),
                           F.col("item_name").alias("name_key"),
                           (F.col("tenant_id") if scope_tenant else F.lit(None).cast("bigint"))
                           .alias("tenant_key"), "item_id")
    if scope_tenant:
        by_name = by_name.where(F.col("tenant_key").isNotNull())
    return by_sku.unionByName(by_name)


def resolve_order_items(joined: DataFrame, skus: DataFrame, items: DataFrame,
                        scope_tenant: bool = False,
                        max_broadcast_rows: int | None = None) -> DataFrame:
    """UNION ALL of SKU and name resolution; duplicates survive until baskets.

    Computed as one join of each line against :func:`resolution_dimension`,
    so the lines are scanned and parsed once for both routes.
    """
    dim = bounded_broadcast(resolution_dimension(skus, items, scope_tenant), max_broadcast_rows)
    no_sku = F.col("sku_id").isNull()
    lines = joined.select(
        "env", "order_id", "created_at", "sku_id",
        F.when(no_sku, F.col("listed_name")).alias("name_key"),
        (F.when(no_sku, F.col("tenant_id")) if scope_tenant else F.lit(None).cast("bigint"))
        .alias("tenant_key"))
    if scope_tenant:
        lines = lines.where(~no_sku | F.col("tenant_key").isNotNull())
    on = [lines["env"] == dim["env"], lines["sku_id"].eqNullSafe(dim["sku_id"]),
          lines["name_key"].eqNullSafe(dim["name_key"]),
          lines["tenant_key"].eqNullSafe(dim["tenant_key"])]
    return lines.join(dim, on, "inner").select(
        lines["env"], lines["order_id"], dim["item_id"], lines["created_at"])


def unresolved_lines(joined: DataFrame, skus: DataFrame, items: DataFrame) -> DataFrame:
    """Joined lines that resolve to no item, with 'unknown_sku' or 'unknown_name'."""
    with_sku, no_sku = route_lines(joined)
    known_skus = skus.select("env", "sku_id").distinct()
    known_names = items.select("env", F.col("item_name").alias("listed_name")).distinct()
    cols = ["env", "order_id", "created_at", "sku_id", "listed_name"]
    bad_sku = (with_sku.join(known_skus, ["env", "sku_id"], "left_anti")
               .select(*cols, F.lit("unknown_sku").alias("reason")))
    bad_name = (no_sku.join(known_names, ["env", "listed_name"], "left_anti")
                .select(*cols, F.lit("unknown_name").alias("reason")))
    return bad_sku.unionByName(bad_name)
