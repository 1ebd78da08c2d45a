"""Mining laws checked against brute-force counting on random small baskets."""

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators import extensions, mining

BASKETS = st.lists(st.lists(st.integers(1, 7), min_size=0, max_size=5, unique=True),
                   min_size=1, max_size=12)


def _brute(baskets, min_count):
    c = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for sub in combinations(items, k):
                c[sub] += 1
    return {k: v for k, v in c.items() if v >= min_count}


def _frame(spark, baskets, env="v1", window=7):
    rows = [(env, window, i, sorted(b)) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "env string, window_days int, order_id bigint, items array<bigint>")


def _mined(df, min_count):
    return {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, min_count).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(BASKETS, st.integers(1, 3))
def test_mining_equals_brute_force(spark, baskets, min_count):
    got = _mined(_frame(spark, baskets), min_count)
    assert got == _brute(baskets, min_count)
    higher = _mined(_frame(spark, baskets), min_count + 1)
    assert all(got[k] == v for k, v in higher.items())
    for items in got:
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub] >= got[items]


def test_more_baskets_are_mined_by_more_tasks(spark, monkeypatch):
    baskets, seen = [[k % 7, 7 + k % 5, 12 + k % 3] for k in range(60)], []
    monkeypatch.setattr(mining, "BASKETS_PER_TASK", 10)
    monkeypatch.setattr(mining, "materialize", lambda df: seen.append(df.rdd.getNumPartitions()) or df.localCheckpoint())
    assert _mined(_frame(spark, baskets).coalesce(1), 2) == _brute(baskets, 2)
    assert seen == [6]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(BASKETS, BASKETS)
def test_groups_mined_together_equal_groups_mined_alone(spark, a, b):
    both = _frame(spark, a, "v1").unionByName(_frame(spark, b, "v2", 30))
    got = {(r.env, tuple(r["items"])): r.freq for r in mining.frequent_itemsets(both, 2).collect()}
    want = {("v1", k): v for k, v in _brute(a, 2).items()}
    want.update({("v2", k): v for k, v in _brute(b, 2).items()})
    assert got == want


def test_partitioning_changes_nothing(spark):
    baskets = [[1, 2, 3], [1, 2], [2, 3], [1, 3], [1, 2, 3], [4]]
    df = _frame(spark, baskets)
    assert _mined(df.repartition(5), 2) == _mined(df.coalesce(1), 2) == _brute(baskets, 2)


def test_min_count_above_baskets_gives_nothing(spark):
    assert _mined(_frame(spark, [[1, 2], [1, 2]]), 3) == {}


def test_repeated_lines_and_order_change_nothing(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from cartwheel.operators import baskets as basket_ops
    from cartwheel.plans import queries as q
    root = f"{data_dir}/sf0.001"
    items = q.order_items(spark, root)
    noisy = items.unionByName(items).orderBy(F.rand(5))
    as_of = dt.datetime(2026, 12, 2, 6)
    a = basket_ops.build_baskets(items, as_of)
    b = basket_ops.build_baskets(noisy, as_of)
    rows = lambda df: sorted((r.env, r.window_days, r.order_id, tuple(r["items"])) for r in df.collect())
    assert rows(a) == rows(b)
    sa = {(r.env, r.window_days, tuple(r["items"])): r.freq for r in mining.frequent_itemsets(a, 2).collect()}
    sb = {(r.env, r.window_days, tuple(r["items"])): r.freq for r in mining.frequent_itemsets(b, 2).collect()}
    assert sa == sb


def test_sets_with_many_rows_grow_item_by_item(spark):
    baskets = [[k % 3, 3 + k % 5, 8 + k % 2, 10] for k in range(60)] + [[1, 2], [10]]
    contents = _frame(spark, baskets).selectExpr("env", "window_days", "items", "1L as n", "2L as least")
    for room in (0, 10, 1000):
        tables = extensions.grown_sets(contents, 2, room)
        found = [(tuple(r["items"]), r["freq"]) for table in tables for r in table.collect()]
        assert len(found) == len(dict(found)) and dict(found) == _brute(baskets, 2)
        assert (len(tables) > 2) == (room < 1000)
