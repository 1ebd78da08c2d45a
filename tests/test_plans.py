"""Plan shape: filters reach the scans, no cartesian products, no Python UDFs."""

import pytest

from cartwheel.operators import attribution
from cartwheel.plans import queries as q


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_is_pushed_to_scan(spark, root):
    plan = _plan(q.order_items(spark, root))
    pushed = [line.split("PushedFilters: ", 1)[1] for line in plan.split("\n")
              if "detail_lines" in line and "PushedFilters" in line]
    assert pushed and "EqualTo(cdate,2026-12-02)" in pushed[0]


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(q.order_headers(spark, root))
    assert "ReadSchema: struct<env:string,cdate:date,line:string>" in plan


@pytest.mark.parametrize("name", ["order_items", "baskets", "unresolved_lines", "item_keywords",
                                  "attributed_rules", "freshness_gate", "basket_recommendations",
                                  "approx_item_support"])
def test_no_cartesian_or_python(spark, root, name):
    plan = _plan(getattr(q, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["order_items", "attributed_itemsets", "basket_recommendations",
                                  "item_keywords", "copurchase_rules"])
def test_shuffle_joins_give_the_same_rows(spark, root, name):
    from compare import spark_rows
    broadcast = spark_rows(getattr(q, name)(spark, root))
    settings = {"cartwheel.broadcast.maxRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Only tables with one row per run or per env may still be broadcast.
        shuffled = spark_rows(getattr(q, name)(spark, root))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert broadcast == shuffled


def test_all_tenant_shards_share_one_grouping(spark):
    schema = "env string, window_days int, items array<bigint>, freq bigint, item_id bigint, tenant_id bigint, keywords array<string>"
    members = spark.createDataFrame([
        (None, 7, [1, 2], 3, 1, 4, ["tea", ""]), (None, 7, [1, 2], 3, 2, 4, ["cup", "tea"]),
        ("v1", 7, [1, 3], 2, 1, 4, ["tea"]), ("v1", 7, [1, 3], 2, 3, 3, None),
        ("v1", 7, [4, 5], 2, 4, 3, ["pen"]), ("v1", 7, [4, 5], 2, 5, 6, ["ink"]),
        ("v1", 7, [4, 6], 2, 4, 3, ["pen"]), ("v1", 7, [4, 6], 2, 5, 6, ["ink"]), ("v1", 7, [4, 6], 2, 6, -1, ["cap"]),
        ("v1", 7, [9], 2, 9, None, None),
        ("v1", 7, [8], 2, 8, 5, ["jar"]), ("v1", 7, [8], 2, 8, 5, ["jar"])], schema)
    claimed = attribution.attributed_itemsets_sharded(members)
    assert _plan(claimed).count("Exchange hashpartitioning") == 1
    assert {(r.env, *r["items"]): (r.tenant_id, r.keywords) for r in claimed.collect()} == {
        (None, 1, 2): (4, ["cup", "tea"]), ("v1", 1, 3): (3, []), ("v1", 4, 6): (-1, ["cap"]), ("v1", 8): (5, ["jar"])}


def test_rules_keep_their_rank_when_attributed(spark):
    rules = spark.createDataFrame(
        [("v1", 180, [1], [2], 0.5, 1), ("v1", 180, [1, 2], [3], 0.5, 2), ("v1", 180, [1], [9], None, 3)],
        "env string, window_days int, antecedent array<bigint>, consequent array<bigint>, confidence double, rank int")
    latest = spark.createDataFrame([("v1", 1, 7), ("v1", 2, 7), ("v1", 3, 8), ("v1", 9, None), (None, 1, 8)],
                                   "env string, item_id bigint, tenant_id bigint")
    owned = attribution.attributed_rules(attribution.rule_members(rules, attribution.member_lookup(latest)))
    assert sorted((r["rank"], r.confidence, r.tenant_id, r.same_tenant) for r in owned.collect()) == [
        (1, 0.5, 7, True), (2, 0.5, None, False), (3, None, None, False)]
