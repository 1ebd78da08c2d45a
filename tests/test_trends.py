"""Rising combinations, the recommendation backtest and carried counts against plain loops over small made-up shops."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cartwheel.operators import trends
from cartwheel.operators.containment import count_sets
from cartwheel.plans import incremental, queries as q
from compare import spark_rows

AS_OF = dt.datetime(2026, 12, 2, 6)
ITEM_SCHEMA = "env string, order_id bigint, item_id bigint, created_at timestamp_ntz"


def shop(draw, orders):
    """Order items of bundles bought whole or in part; some orders have items of several days."""
    bundles = [[draw.randrange(1, 15) for _ in range(draw.choice([2, 3, 5]))] for _ in range(5)]
    rows = []
    for order in range(orders):
        env, days = draw.choice("aab"), draw.choice([0, 3, 6, 7, 8, 40, 179, 181, 300])
        for item in draw.choice(bundles)[:draw.randrange(1, 6)] + [draw.randrange(1, 15)] * draw.randrange(2):
            shift = draw.choice([0] * 9 + [5])
            rows += [(env, order, item, dt.datetime(2026, 12, 2) + dt.timedelta(seconds=1) - dt.timedelta(days=days + shift))] * draw.choice([1, 1, 2])
    return rows


def by_age(rows):
    """{env: (recent baskets, earlier baskets)} for windows of 7 and 180 days."""
    orders = defaultdict(lambda: (set(), set()))
    for env, order, item, at in rows:
        for k, days in enumerate((7, 180)):
            if at > dt.datetime(2026, 12, 2) - dt.timedelta(days=days):
                orders[env, order][k].add(item)
    out = defaultdict(lambda: ([], []))
    for (env, _), (late, every) in orders.items():
        if late or every:
            out[env][0 if late else 1].append(late or every)
    return out


def counted(baskets):
    return Counter(part for x in baskets for n in range(1, len(x) + 1) for part in combinations(sorted(x), n))


@pytest.mark.parametrize("seed", [1, 2])
def test_rising_combinations(spark, seed):
    import random
    rows, want = shop(random.Random(seed), 120), set()
    for env, (late, early) in by_age(rows).items():
        new, old = counted(late), counted(early)
        for items, n in new.items():
            share, before = n / len(late), old[items] / len(early) if early else 0.0
            if len(items) > 1 and n >= 2 and share > before:
                want.add((env, items, n, old[items], share, before, share / before if before else None))
    found = trends.rising_combinations(spark.createDataFrame(rows, ITEM_SCHEMA), AS_OF)
    assert spark_rows(found, digits=None) == Counter(want)


@pytest.mark.parametrize("seed, top", [(3, 5), (4, 1)])
def test_backtest(spark, seed, top):
    import random
    rows, want = shop(random.Random(seed), 150), set()
    for env, (late, early) in by_age(rows).items():
        old, total = counted(early), Counter()
        rules = [(set(items) - {y}, y, n / old[tuple(x for x in items if x != y)]) for items, n in old.items() if n >= 2 and len(items) > 1 for y in items]
        for basket in (x for x in late if len(x) > 1):
            for left_out in basket:
                rest, best = basket - {left_out}, {}
                for condition, y, confidence in rules:
                    if condition <= rest and y not in rest and confidence >= 0.1:
                        best[y] = max(best.get(y, 0), confidence)
                order = sorted(best, key=lambda y: (-best[y], y))
                total.update(n_cases=1, n_answered=bool(best), n_hits=left_out in best, n_top_hits=left_out in order[:top])
        if total["n_cases"]:
            want.add((env, total["n_cases"], total["n_answered"], total["n_hits"], total["n_top_hits"], total["n_top_hits"] / total["n_cases"]))
    found = trends.recommendation_backtest(spark.createDataFrame(rows, ITEM_SCHEMA), AS_OF, top=top)
    assert spark_rows(found, digits=None) == Counter(want)


def test_counts_of_rare_and_unknown_sets(spark):
    baskets = spark.createDataFrame([("a", 1, [1, 2, 3]), ("a", 2, [1, 2, 3]), ("a", 3, [1]), ("b", 1, [2, 3])], "env string, order_id bigint, items array<bigint>")
    sets = spark.createDataFrame([("a", [2, 3]), ("a", [1]), ("a", [1, 9]), ("a", [8]), ("b", [1, 2]), ("b", [2, 3]), ("c", [1])], "env string, items array<bigint>")
    assert {(r.env, *r["items"]): r.n_baskets for r in count_sets(baskets, sets).collect()} == {
        ("a", 2, 3): 2, ("a", 1): 3, ("a", 1, 9): 0, ("a", 8): 0, ("b", 1, 2): 0, ("b", 2, 3): 1, ("c", 1): 0}


@pytest.mark.parametrize("min_count", [2, 3])
def test_changed_counts(spark, rng, min_count):
    def basket():
        return sorted(rng.sample(range(1, 9), rng.randrange(1, 5)))

    old = {("a", i): basket() for i in range(60)} | {("b", i): basket() for i in range(10)}
    new = {k: basket() if rng.random() < 0.1 else v for k, v in old.items() if rng.random() < 0.9} | {("a", 100 + i): basket() for i in range(5)}
    frame = lambda orders: spark.createDataFrame([(e, 7, i, x) for (e, i), x in orders.items()], "env string, window_days int, order_id bigint, items array<bigint>")
    count = lambda orders: Counter((e, part) for (e, _), x in orders.items() for part in counted([x]))
    before, after = count(old), count(new)
    stored = spark.createDataFrame([(e, 7, list(s), n) for (e, s), n in before.items() if n >= min_count], "env string, window_days int, items array<bigint>, freq bigint")
    found = incremental.count_changes(incremental._contents(frame(old)), stored, frame(new), min_count)
    got = {(r.env, tuple(r["items"])): (r.old_freq, r.freq) for r in found.collect()}
    assert got == {k: (before[k], after[k]) for k in before | after if before[k] != after[k] and max(before[k], after[k]) >= min_count}


def test_incremental_runs(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    first = spark_rows(q.incremental_mining_job(spark, root, store_root=work_dir))
    assert first == spark_rows(q.incremental_mining_job(spark, root, store_root=work_dir)), "a repeated run changes nothing"
    old = {r[:3]: r[3] for r in spark_rows(q.frequent_itemsets(spark, root, dt.datetime(2026, 11, 28, 6)))}
    new = {r[:3]: r[3] for r in spark_rows(q.frequent_itemsets(spark, root))}
    for env, window, items, change, before, after in first:
        key = (env, window, items)
        assert change == ("added" if before < 2 else "dropped" if after < 2 else "recounted")
        assert old.pop(key, before) == before
        if after >= 2:
            old[key] = after
    assert old == new
    # The stored counts serve the next run: nothing changed since.
    assert not spark_rows(q.incremental_mining_job(spark, root, previous=AS_OF, store_root=work_dir))
