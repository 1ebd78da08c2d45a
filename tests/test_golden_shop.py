"""The hand-built shop end to end: resolution, baskets, itemsets, owners, keywords, rules."""

import pytest
from pyspark.sql import functions as F

import shop
from cartwheel.operators import (attribution, baskets, catalogue, keywords, mining, ranking,
                                 resolve)
from cartwheel.sources import parsers


@pytest.fixture(scope="module")
def tables(spark):
    return shop.raw_tables(spark)


@pytest.fixture(scope="module")
def parsed(tables):
    return {
        "headers": parsers.order_headers(tables["header_lines"], shop.RUN_DATE),
        "lines": parsers.order_lines(tables["detail_lines"], shop.RUN_DATE),
        "skus": parsers.catalogue_skus(tables["sku_lines"]),
        "items": parsers.catalogue_items(tables["item_lines"]),
    }


def _order_items(parsed, scope_tenant=False):
    joined = resolve.join_order_lines(parsed["headers"], parsed["lines"], shop.AS_OF)
    return resolve.resolve_order_items(joined, parsed["skus"], parsed["items"], scope_tenant)


def test_order_items(parsed):
    got = sorted((r.order_id, r.item_id) for r in _order_items(parsed).collect())
    assert got == sorted([(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 5), (3, 4), (3, 5),
                          (4, 1), (4, 2), (5, 1), (5, 9), (6, 1), (6, 3), (6, 9), (8, 4)])
    assert _order_items(parsed, scope_tenant=True).count() == 16


def _itemsets(parsed, windows, min_count=2):
    b = baskets.build_baskets(_order_items(parsed), shop.AS_OF, windows)
    return mining.frequent_itemsets(b, min_count)


def _as_dict(df, window):
    return {tuple(r["items"]): r["freq"] for r in df.where(F.col("window_days") == window).collect()}


def test_itemsets_per_window(parsed):
    sets = _itemsets(parsed, [7, 30, 90, 180])
    assert _as_dict(sets, 7) == {(1,): 2, (2,): 2, (5,): 2, (1, 2): 2}
    assert _as_dict(sets, 30) == {(1,): 4, (2,): 3, (5,): 2, (1, 2): 3}
    full = {(1,): 5, (2,): 3, (3,): 2, (5,): 2, (9,): 2, (1, 2): 3, (1, 3): 2, (1, 9): 2}
    assert _as_dict(sets, 90) == full
    assert _as_dict(sets, 180) == full


def _lookup(tables, parsed):
    latest = catalogue.latest_catalogue_items(parsed["items"])
    tokens = keywords.item_tokens(catalogue.display_names(latest), tables["lexicon"])
    words = keywords.item_keywords(latest, tokens)
    return attribution.member_lookup(latest, words), words


def test_keywords(tables, parsed):
    _, words = _lookup(tables, parsed)
    got = {r.item_id: r.keywords for r in words.collect()}
    assert got == {1: ["green", "tea"], 2: ["tea", "cup"], 3: ["kettle"], 4: ["pen", "ink"],
                   5: ["tea", "cup"], 6: []}


def test_owners_and_keywords(tables, parsed):
    lookup, _ = _lookup(tables, parsed)
    sets = _itemsets(parsed, [180])
    owned = attribution.attributed_itemsets(attribution.itemset_members(sets, lookup))
    got = {tuple(r["items"]): (r.tenant_id, r.keywords) for r in owned.collect()}
    assert got == {
        (1,): (10, ["green", "tea"]), (2,): (10, ["cup", "tea"]), (3,): (10, ["kettle"]),
        (5,): (20, ["cup", "tea"]), (9,): (None, None), (1, 2): (10, ["cup", "green", "tea"]),
        (1, 3): (10, ["green", "kettle", "tea"]), (1, 9): (10, ["green", "tea"]),
    }


def test_cross_tenant_sets_and_shards(tables, parsed):
    lookup, _ = _lookup(tables, parsed)
    sets = _itemsets(parsed, [7], min_count=1)
    assert sets.count() == 13
    members = attribution.itemset_members(sets, lookup)
    owned = attribution.attributed_itemsets(members)
    unowned = {tuple(r["items"]) for r in owned.where(F.col("tenant_id").isNull()).collect()}
    assert unowned == {(1, 5), (2, 5), (1, 2, 5)}
    sharded = attribution.attributed_itemsets_sharded(members)
    claimed = {tuple(r["items"]): r.tenant_id for r in sharded.collect()}
    assert claimed[(1, 5)] == 10 and claimed[(2, 5)] == 10 and claimed[(1, 2, 5)] == 10


def test_rules_sorted_and_attributed(tables, parsed):
    lookup, _ = _lookup(tables, parsed)
    sets = _itemsets(parsed, [180])
    rules = mining.copurchase_rules(sets, 0.1)
    ranked = ranking.ranked_rules(rules)
    owners = attribution.attributed_rules(attribution.rule_members(rules, lookup))
    rows = (ranked.join(owners.drop("confidence"), attribution.RULE_KEY).orderBy("rank").collect())
    got = [(r.antecedent, r.consequent, round(r.confidence, 6), r.tenant_id, r.same_tenant, r["rank"])
           for r in rows]
    assert got == [
        ([2], [1], 1.0, 10, True, 1), ([3], [1], 1.0, 10, True, 2), ([9], [1], 1.0, None, False, 3),
        ([1], [2], 0.6, 10, True, 4), ([1], [3], 0.4, 10, True, 5), ([1], [9], 0.4, None, False, 6),
    ]
