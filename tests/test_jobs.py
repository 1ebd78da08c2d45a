"""Nightly jobs: stored outputs, skipping finished runs, restarts and publication."""

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import jobs
from cartwheel.plans import queries as q
from compare import diff, spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_mining_job_matches_policy_counts(spark, root, work_dir):
    ctx = jobs.JobContext.open(spark, root, work_dir)
    stored = jobs.itemset_mining_job(ctx, ["v1", "demo"], [90, 180])
    b = q.baskets(spark, root, windows=[90, 180]).where(F.col("env").isin("v1", "demo"))
    counts = jobs.mining_counts(ctx, b)
    expected = jobs.mining.frequent_itemsets(b, counts)
    assert not diff(spark_rows(stored), spark_rows(expected))


def test_completed_runs_are_skipped(spark, root, work_dir):
    ctx = jobs.JobContext.open(spark, root, work_dir)
    first = spark_rows(jobs.itemset_mining_job(ctx, ["v1"], [7]))
    marker = ctx.store.marker("itemsets", ctx.run_date, (("env", "v1"), ("window_days", 7)))
    attempt = ctx.store.read_text(marker)
    again = spark_rows(jobs.itemset_mining_job(ctx, ["v1"], [7]))
    assert ctx.store.read_text(marker) == attempt
    assert first == again


def _half_written(spark, store, stage, run_date, env, window):
    """Files of an attempt with no completion marker, as a crashed writer leaves them."""
    path = f"{store.stage_dir(stage, run_date)}/_attempts/crashed"
    spark.createDataFrame([("{1}: 1", env, window)], "value string, env string, window_days int") \
        .write.partitionBy("env", "window_days").text(path)


def test_incomplete_run_is_mined_again(spark, root, work_dir):
    ctx = jobs.JobContext.open(spark, root, work_dir)
    runs = jobs._window_runs(["v1", "v2"], [7, 30])
    jobs.itemset_mining_job(ctx, runs=runs[1:])
    _half_written(spark, ctx.store, "itemsets", ctx.run_date, "v1", 7)
    assert not ctx.store.is_complete("itemsets", ctx.run_date, runs[0])
    got = jobs.itemset_mining_job(ctx, runs=runs)
    want = q.frequent_itemsets(spark, root, windows=[7, 30]).where(F.col("env").isin("v1", "v2"))
    assert not diff(spark_rows(got), spark_rows(want))


def test_restart_equals_uninterrupted(spark, root):
    from cartwheel.session import fresh_dir
    straight = spark_rows(q.env_refresh_job(spark, root, env="v2"))
    for stop in ("baskets", "keywords", "item_groups"):
        store = fresh_dir(spark, "restart-test")
        ctx = jobs.JobContext.open(spark, root, store)
        with pytest.raises(jobs.StageStop):
            jobs.env_refresh(ctx, "v2", stop_after=stop)
        _half_written(spark, ctx.store, "item_groups", ctx.run_date, "v2", 7)
        resumed = spark_rows(q.resume_env_refresh(spark, root, store, env="v2"))
        assert not diff(resumed, straight), stop


def test_refresh_replaces_slices_and_publishes(spark, root, work_dir):
    ctx = jobs.JobContext.open(spark, root, work_dir)
    slot = spark_rows(jobs.env_refresh(ctx, "v1"))
    groups = jobs.stored_item_groups(ctx, jobs._window_runs(["v1"], [7, 30, 90, 180]))
    assert sum(slot.values()) == groups.count()
    again = spark_rows(jobs.env_refresh(jobs.JobContext(ctx.inputs, ctx.store), "v1"))
    assert again == slot
    pointer = {r.tablename: r.sign for r in ctx.serving.pointer().collect()}
    routing = {r.env: r.table_name for r in jobs.routing_for(ctx, ["v1"]).collect()}
    assert pointer["item_group_v1"] == routing["v1"]


def test_publish_twice_equals_once(spark, root, work_dir):
    ctx = jobs.JobContext.open(spark, root, work_dir)
    once = sorted(jobs.publish_job(ctx).collect())
    twice = sorted(jobs.publish_job(ctx).collect())
    assert once == twice


def test_item_group_job_returns_owned_rows(spark, root):
    rows = q.item_group_job(spark, root, envs=["v1"], windows=[180])
    expected = q.attributed_itemsets(spark, root).where(
        (F.col("env") == "v1") & (F.col("window_days") == 180) & F.col("tenant_id").isNotNull())
    cols = ["env", "window_days", "items", "freq", "tenant_id", "keywords"]
    assert not diff(spark_rows(rows, cols), spark_rows(expected, cols))


def test_text_roundtrips(spark, root):
    for name, base in [("itemset_text_roundtrip", "frequent_itemsets"),
                       ("order_item_csv_roundtrip", "order_items"),
                       ("keyword_text_roundtrip", "item_keywords"),
                       ("rule_text_roundtrip", "copurchase_rules")]:
        a = getattr(q, name)(spark, root)
        b = getattr(q, base)(spark, root)
        assert not diff(spark_rows(a), spark_rows(b, a.columns)), name
    records = q.tenant_rule_records_roundtrip(spark, root)
    assert records.schema == q.tenant_rule_job(spark, root).schema


def test_annotated_rule_lines_parse(spark):
    from cartwheel.sources import formats
    lines = spark.createDataFrame(
        [("{1,2} => {3}: 0.5", "v1", 180), ("{2} => {1}: (confidence: 0.25; lift: None)", "v1", 180),
         ("junk", "v1", 180)], "value string, env string, window_days int")
    got = sorted((r.antecedent, r.consequent, r.confidence) for r in formats.parse_rules(lines).collect())
    assert got == [([1, 2], [3], 0.5), ([2], [1], 0.25)]


def test_basket_text_at_most_twenty_files(spark, root, work_dir):
    import glob
    from cartwheel.sources import formats
    formats.write_baskets(q.baskets(spark, root), f"{work_dir}/b")
    for folder in glob.glob(f"{work_dir}/b/env=*/window_days=*"):
        assert len(glob.glob(f"{folder}/part-*")) <= 20


def test_baskets_counted_by_content_give_the_same_itemsets(spark):
    rows = [("v1", 7, [1, 2])] * 3 + [("v1", 7, [2, 1]), ("v1", 7, [3]), ("v1", 30, [3]), ("v1", 30, []), (None, 7, [5]), (None, 7, [5])]
    baskets = spark.createDataFrame(rows, "env string, window_days int, items array<bigint>")
    contents = jobs.mining.alike_baskets(baskets)
    counts = jobs.basket_ops.basket_counts(contents)
    assert spark_rows(counts) == spark_rows(jobs.basket_ops.basket_counts(baskets))
    wanted = counts.withColumn("min_count", F.lit(2).cast("bigint"))
    got = jobs.mining.frequent_itemsets(contents, wanted)
    assert spark_rows(got) == spark_rows(jobs.mining.frequent_itemsets(baskets, 2))
    assert {(r.env, *r["items"]): r.freq for r in got.collect()} == {("v1", 1): 4, ("v1", 2): 4, ("v1", 1, 2): 4}
