"""Bundles that complement each other, against a plain loop over small made-up shops."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cartwheel.operators import bundles
from compare import spark_rows

BASKETS = "env string, order_id bigint, items array<bigint>"


def by_hand(baskets, owner, top):
    out = set()
    for env, tenant in {(env, t) for (env, _), t in owner.items() if t is not None}:
        own = [x for e, _, x in baskets if e == env]
        freq = Counter(part for x in own for n in range(2, len(x) + 1) for part in combinations(sorted(x), n)
                       if all(owner.get((env, i)) == tenant for i in part))
        freq = {items: n for items, n in freq.items() if n > 1}
        covered = set()
        for rank in range(1, top + 1):
            gains = [(-len({(k, i) for k, x in enumerate(own) if set(items) <= set(x) for i in items} - covered), -n, items)
                     for items, n in freq.items()]
            if not gains or not min(gains)[0]:
                break
            gain, n, items = min(gains)
            covered |= {(k, i) for k, x in enumerate(own) if set(items) <= set(x) for i in items}
            out.add((env, tenant, rank, items, -n, -gain))
    return out


def itemsets(baskets):
    freq = Counter((env, part) for env, _, x in baskets for n in range(1, len(x) + 1) for part in combinations(sorted(x), n))
    return [(env, list(items), n) for (env, items), n in freq.items() if n > 1]


@pytest.mark.parametrize("seed,broadcast", [(1, None), (2, 0)])
def test_bundles_equal_a_plain_greedy_loop(spark, seed, broadcast):
    draw = random.Random(seed)
    owner = {(env, item): draw.choice([7, 7, 8, None]) for env in "ab" for item in range(1, 12)}  # items 12 and 13 are unknown
    baskets = [(draw.choice("aab"), order, sorted(draw.sample(range(1, 14), draw.randrange(1, 6)))) for order in range(70)]
    catalogue = spark.createDataFrame([(e, i, t) for (e, i), t in owner.items()], "env string, item_id bigint, tenant_id bigint")
    found = bundles.top_bundles(spark.createDataFrame(baskets, BASKETS), spark.createDataFrame(itemsets(baskets), "env string, items array<bigint>, freq bigint"),
                                catalogue, 4, broadcast)
    assert found.columns == ["env", "tenant_id", "rank", "items", "freq", "new_pairs"]
    assert spark_rows(found) == Counter(by_hand(baskets, owner, 4))


def test_no_orders_give_no_bundles(spark):
    empty = [spark.createDataFrame([], x) for x in (BASKETS, "env string, items array<bigint>, freq bigint", "env string, item_id bigint, tenant_id bigint")]
    assert bundles.top_bundles(*empty).count() == 0
