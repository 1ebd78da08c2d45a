"""The pipeline on a second, independent shop with known sizes.

The shop is derived from the orders, lineitem and part tables and written in
the raw export formats, so parsing, resolution, baskets, mining, ownership
and rules all run on it.  Item names carry a suffix so that only a few of
them collide, which exercises the name route across tenants.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import attribution, baskets, catalogue, mining, resolve
from cartwheel.sources import parsers

AS_OF = dt.datetime(2001, 8, 1)
RUN = dt.date(2001, 8, 1)
SEP = "\u0001"


# sf: order items (tenant-scoped), baskets, largest basket, itemsets by size,
# owned multi-item sets, rules -- all over the 180-day window at min count 2.
EXPECTED = {
    "sf0.001": (450, 442, 103, 11, {1: 131, 2: 30, 3: 2}, 6, 66),
    "sf0.01": (4504, 4460, 1079, 12, {1: 1259, 2: 22}, 3, 44),
    "sf0.1": (47504, 47097, 10960, 16, {1: 13116, 2: 96, 3: 4}, 19, 204),
}


@pytest.fixture(scope="module", params=sorted(EXPECTED))
def raw(request, spark, data_dir):
    tables = _mapped_tables(spark, f"{data_dir}/{request.param}")
    tables["expected"] = EXPECTED[request.param]
    return tables


@pytest.fixture(scope="module")
def raw_sf001(spark, data_dir):
    return _mapped_tables(spark, f"{data_dir}/sf0.01")


def _mapped_tables(spark, root):
    orders = spark.read.parquet(f"{root}/orders.parquet")
    lineitem = spark.read.parquet(f"{root}/lineitem.parquet")
    part = spark.read.parquet(f"{root}/part.parquet")
    when = F.date_format("o_orderdate", "yyyy-MM-dd HH:mm:ss")
    run = F.lit(RUN.isoformat()).cast("date")
    items = part.select(
        F.col("p_partkey").alias("item_id"), F.pmod("p_partkey", F.lit(4)).alias("tenant_id"),
        F.concat_ws(" ", "p_name", (F.col("p_partkey") - F.pmod("p_partkey", F.lit(8))).cast("string"))
        .alias("item_name"),
        F.lower("p_type").alias("short_name"))
    header_lines = orders.select(F.lit("t").alias("env"), run.alias("cdate"),
                                 F.concat_ws(SEP, F.col("o_orderkey").cast("string"), when).alias("line"))
    sku = F.when(F.pmod(F.col("l_orderkey") + F.col("l_partkey"), F.lit(10)) != 0,
                 (F.col("l_partkey") * 2 + F.pmod("l_suppkey", F.lit(2))).cast("string")).otherwise("null")
    detail_lines = (lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                    .join(items, F.col("l_partkey") == F.col("item_id"))
                    .select(F.lit("t").alias("env"), run.alias("cdate"),
                            F.concat_ws(SEP, when, F.pmod("l_partkey", F.lit(4)).cast("string"),
                                        F.col("l_orderkey").cast("string"), sku, "item_name").alias("line")))
    sku_lines = part.withColumn("v", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        F.lit("t").alias("env"), run.alias("cdate"),
        F.concat_ws(SEP, (F.col("p_partkey") * 2 + F.col("v")).cast("string"), F.lit("_"), F.lit("_"),
                    F.lit("_"), F.pmod("p_partkey", F.lit(4)).cast("string"),
                    F.col("p_partkey").cast("string")).alias("line"))
    item_lines = items.select(
        F.lit("t").alias("env"), run.alias("cdate"),
        F.concat_ws(SEP, F.col("item_id").cast("string"), F.lit("_"), F.lit("_"), F.lit("_"),
                    F.col("tenant_id").cast("string"), F.lit("_"), "item_name", "short_name").alias("line"))
    return {"headers": parsers.order_headers(header_lines, RUN), "lines": parsers.order_lines(detail_lines, RUN),
            "skus": parsers.catalogue_skus(sku_lines), "items": parsers.catalogue_items(item_lines)}


def _order_items(raw, scope_tenant=False):
    joined = resolve.join_order_lines(raw["headers"], raw["lines"], AS_OF)
    return resolve.resolve_order_items(joined, raw["skus"], raw["items"], scope_tenant)


def test_known_sizes(spark, raw):
    n_items, n_scoped, n_baskets, largest, sizes, n_owned, n_rules = raw["expected"]
    assert _order_items(raw).count() == n_items
    assert _order_items(raw, scope_tenant=True).count() == n_scoped
    b = baskets.build_baskets(_order_items(raw), AS_OF, [180]).persist()
    assert b.count() == n_baskets
    assert b.agg(F.max(F.size("items"))).first()[0] == largest
    sets = mining.frequent_itemsets(b, 2)
    got = {r["k"]: r["count"] for r in sets.groupBy(F.size("items").alias("k")).count().collect()}
    assert got == sizes
    lookup = attribution.member_lookup(catalogue.latest_catalogue_items(raw["items"]))
    owned = attribution.attributed_itemsets(attribution.itemset_members(sets, lookup))
    assert owned.where((F.size("items") >= 2) & F.col("tenant_id").isNotNull()).count() == n_owned
    assert mining.copurchase_rules(sets, 0.1).count() == n_rules
    b.unpersist()


def test_all_history_sizes(spark, raw_sf001):
    raw = raw_sf001
    days = (AS_OF - dt.datetime(1990, 1, 1)).days
    joined = resolve.join_order_lines(raw["headers"], raw["lines"], AS_OF, history_days=days)
    items = resolve.resolve_order_items(joined, raw["skus"], raw["items"])
    b = baskets.build_baskets(items, AS_OF, [days]).persist()
    assert b.count() == 14743
    sets = mining.frequent_itemsets(b, 2)
    got = {r["k"]: r["count"] for r in sets.groupBy(F.size("items").alias("k")).count().collect()}
    assert got == {1: 2000, 2: 3737, 3: 34, 4: 1}
    lookup = attribution.member_lookup(catalogue.latest_catalogue_items(raw["items"]))
    owned = attribution.attributed_itemsets(attribution.itemset_members(sets, lookup))
    assert owned.where((F.size("items") >= 2) & F.col("tenant_id").isNotNull()).count() == 883
    assert mining.copurchase_rules(sets, 0.1).count() == 472
    b.unpersist()
