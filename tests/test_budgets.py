"""Budget searches agree with mining at the count they pick."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets as basket_ops
from cartwheel.operators import mining, support
from cartwheel.plans import queries as q


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _count_at(b, env, window, c):
    one = b.where((F.col("env") == env) & (F.col("window_days") == window))
    return mining.frequent_itemsets(one, c).count()


def test_support_for_budget_is_smallest_fitting_count(spark, root):
    b = q.baskets(spark, root, windows=[180]).persist()
    sets = mining.frequent_itemsets(b, 2)
    sizes = {(r.env): r["count"] for r in sets.groupBy("env").count().collect()}
    env = max(sizes, key=sizes.get)
    budget = sizes[env] // 3
    out = support.support_for_budget(basket_ops.basket_counts(b), sets, budget, 2)
    row = out.where(F.col("env") == env).first()
    assert row.min_count > 2
    assert row.n_itemsets == _count_at(b, env, 180, row.min_count) <= budget
    assert _count_at(b, env, 180, row.min_count - 1) > budget
    fits = out.where(F.col("env") != env).collect()
    assert all(r.min_count >= 2 for r in fits)


def test_escalation_picks_first_fitting_level(spark, root):
    rows = q.mining_with_escalation(spark, root, windows=[180], budget=10**9).collect()
    assert all(r.level == 0 for r in rows)
    rows = q.mining_with_escalation(spark, root, windows=[180], budget=0).collect()
    assert all(r.level == 3 or r.n_itemsets == 0 for r in rows)


def test_approx_threshold_within_rank_bounds(spark, root):
    sets = q.frequent_itemsets(spark, root, min_count=1, windows=[30])
    exact = {(r.env, r.window_days): r for r in support.size_threshold(sets, 50, 60).collect()}
    approx = support.approx_size_threshold(sets, 50, 60).collect()
    for r in approx:
        e = exact[(r.env, r.window_days)]
        assert (r.n_itemsets, r.keep_quantile, r.triggered) == (e.n_itemsets, e.keep_quantile, e.triggered)
        if r.triggered:
            freqs = sorted(x.freq for x in sets.where((F.col("env") == r.env)).collect())
            m = len(freqs)
            pos = r.keep_quantile * (m - 1)
            lo = freqs[max(0, int(pos - 0.001 * m))]
            hi = freqs[min(m - 1, -int(-(pos + 0.001 * m) // 1))]
            assert lo <= r.threshold - 1 <= hi


def test_item_support_sketch_within_bounds(spark, root):
    exact = {(r.env, r.window_days, r.item_id): r.est_baskets
             for r in q.approx_item_support(spark, root).collect()}
    sketch = {(r.env, r.window_days, r.item_id): r.est_baskets
              for r in q.approx_item_support(spark, root, rsd=0.01).collect()}
    assert set(sketch) == set(exact)
    for key, n in exact.items():
        bound = 0.05 * n if n >= 1000 else 50
        assert abs(sketch[key] - n) <= bound
