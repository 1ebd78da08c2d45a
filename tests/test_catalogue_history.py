"""Owners over time, name corrections and multi-item rules against plain loops.  All shops and names are made up."""

import datetime as dt
from collections import Counter
from itertools import combinations

from cartwheel.operators import catalogue, mining
from compare import spark_rows

EXPORT = "env string, cdate date, item_id bigint, tenant_id bigint, item_name string, short_name string"
ITEM_SCHEMA = "env string, order_id bigint, item_id bigint, created_at timestamp_ntz"


def day(n):
    return dt.date(2026, 5, n)


def test_owner_on_the_day_of_the_order(spark):
    exports = [("a", day(10), 1, 7, "tea", ""), ("a", day(20), 1, 8, "tea", ""), ("a", day(25), 1, 8, "tea", "x"), ("a", day(28), 1, None, "tea", ""),
               ("a", day(10), 2, 7, "cup", ""), ("a", day(10), 2, 9, "cup", ""), ("a", day(10), 2, 5, "bowl", "z"), ("b", day(10), 1, 6, "pen", "")]
    at = lambda d, h=12: dt.datetime(2026, 5, d, h)
    orders = [("a", 1, 1, at(1)), ("a", 2, 1, at(10)), ("a", 2, 1, at(10)), ("a", 3, 1, at(19, 23)), ("a", 4, 1, at(20, 0)), ("a", 5, 1, at(26)),
              ("a", 6, 1, at(28)), ("a", 7, 1, at(15)), ("a", 7, 1, at(21)), ("a", 8, 2, at(12)), ("a", 9, 3, at(12)), ("b", 1, 1, at(12))]
    found = catalogue.orders_by_owner(spark.createDataFrame(orders, ITEM_SCHEMA), spark.createDataFrame(exports, EXPORT))
    assert spark_rows(found) == Counter([
        ("a", 1, 7, "tea", 4, at(1), at(19, 23)), ("a", 1, 8, "tea", 3, at(20, 0), at(26)), ("a", 1, None, "tea", 1, at(28), at(28)),
        ("a", 2, 9, "cup", 1, at(12), at(12)), ("a", 3, None, None, 1, at(12), at(12)), ("b", 1, 6, "pen", 1, at(12), at(12))])
    assert catalogue.catalogue_versions(spark.createDataFrame(exports, EXPORT)).where("env = 'a' and item_id = 1").count() == 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_rule_follows_from_a_multi_item_rule(spark, rng):
    baskets = [sorted(rng.sample(range(1, 8), rng.randrange(1, 6))) for _ in range(25)]
    count = Counter(part for x in baskets for n in range(1, len(x) + 1) for part in combinations(x, n))
    sets = [("a", 180, list(k), n) for k, n in count.items() if n >= 2]
    rules = [(set(r.antecedent), set(r.antecedent) | set(r.consequent), r.confidence)
             for r in mining.multi_item_rules(spark.createDataFrame(sets, mining.ITEMSET_SCHEMA), 0.3).collect()]
    for _, _, items, n in sets:
        for y in items if len(items) > 1 else []:
            condition = set(items) - {y}
            best = max((c for a, whole, c in rules if a <= condition and set(items) <= whole), default=0)
            assert best == (n / count[tuple(sorted(condition))] if n / count[tuple(sorted(condition))] >= 0.3 else best) and (best >= 0.3 or not best)
    assert len(rules) < sum(len(x[2]) for x in sets if len(x[2]) > 1)
