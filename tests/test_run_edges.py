"""Runs without rows, envs that no setting names, and ids that end in a line break."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import jobs
from cartwheel.plans import queries as q
from cartwheel.plans.inputs import Inputs
from cartwheel.sources import parsers
from compare import spark_rows


def test_mining_jobs_of_a_run_without_itemsets_are_empty(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert q.itemset_mining_job(spark, root, envs=["demo"], min_count_floor=10**9).isEmpty()
    assert q.rule_mining_job(spark, root, envs=["demo"], min_count_floor=10**9).isEmpty()
    assert q.itemset_mining_job(spark, root, envs=["no-such-env"]).isEmpty()


def test_every_env_of_the_tables_takes_part(spark, data_dir, work_dir):
    for name in ("header_lines", "detail_lines", "served_groups"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        more = rows.where("env = 'v1'").withColumn("env", F.lit("sixth"))
        rows.unionByName(more).write.parquet(f"{work_dir}/{name}.parquet")
    assert "sixth" in Inputs(spark, work_dir).envs()
    assert q.slot_routing(spark, work_dir).where("env = 'sixth'").count() == 1


def test_an_env_with_only_a_catalogue_takes_part(spark, data_dir, work_dir):
    root = f"{work_dir}/tables"
    for name in ("header_lines", "detail_lines", "sku_lines", "item_lines", "served_groups", "lexicon"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "item_lines":
            more = rows.where("env = 'v1'").withColumn("env", F.lit("new"))
            # Made up: a catalogue line without fields, which the parser rejects.
            rows = rows.unionByName(more).unionByName(more.limit(1).withColumn("line", F.lit("broken")))
        rows.write.parquet(f"{root}/{name}.parquet")
    assert not q.keyword_job(spark, root).where("env = 'new'").isEmpty()
    ctx = jobs.JobContext.open(spark, root, f"{work_dir}/store")
    jobs.order_item_job(ctx)
    assert ctx.store.is_complete("malformed", ctx.run_date, (("env", "new"),))


def test_a_final_line_break_is_not_part_of_a_time(spark):
    day = dt.date(2026, 12, 2)
    # Made up: the same header with and without the line break of another system.
    lines = spark.createDataFrame([("v1", day, "7\u00012026-12-01 10:00:00.0"), ("v1", day, "8\u00012026-12-01 10:00:00.0\n")],
                                  "env string, cdate date, line string")
    assert [r.order_id for r in parsers.order_headers(lines, day).collect()] == [7]


def test_the_replaced_slice_is_the_requested_window(spark, data_dir):
    rows = q.replace_slice(spark, f"{data_dir}/sf0.001", window_days=90)
    assert not rows.where("env = 'v1' and timefield = '90'").isEmpty()


def test_readers_see_what_a_nightly_run_published(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    before = spark_rows(q.active_item_groups(spark, root))
    first = spark_rows(q.all_env_refresh(spark, root, store_root=work_dir))
    assert first != before
    assert spark_rows(q.active_item_groups(spark, root, store_root=work_dir)) == first
    assert spark_rows(q.all_env_refresh(spark, root, store_root=work_dir)) == first


def test_publications_of_several_envs_keep_each_other(spark, data_dir, work_dir):
    first, second = (jobs.JobContext.open(spark, f"{data_dir}/sf0.001", work_dir).serving for _ in range(2))
    first.move_pointers({"item_group_v1": "a", "item_group_unknown": "x"})
    second.move_pointers({"item_group_v2": "b"})
    signs = {row.tablename: row.sign for row in first.pointer().collect()}
    assert (signs["item_group_v1"], signs["item_group_v2"]) == ("a", "b")
    assert signs.keys() == {row.tablename for row in first.published_pointer.collect()}


def test_oversized_runs_are_pruned_and_stored(spark, data_dir, work_dir):
    root, run = f"{data_dir}/sf0.01", {"envs": ["v1"], "windows": [180]}
    sets = q.itemset_mining_job(spark, root, store_root=work_dir, **run)
    size = sets.count()
    limits = {"target": size // 2, "trigger": size // 2}
    thresholds = q.threshold_job(spark, root, store_root=work_dir, **run, **limits).collect()
    assert [row.n_itemsets for row in thresholds] == [size]
    pruned = q.prune_job(spark, root, store_root=work_dir, **run, **limits)
    assert spark_rows(pruned) == spark_rows(sets.where(sets.freq >= thresholds[0].threshold))
    assert 0 < pruned.count() < size


def test_stored_outputs_can_be_written_again(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    first, again = (spark_rows(q.order_item_csv_roundtrip(spark, root, store_root=work_dir)) for _ in range(2))
    assert first == again == spark_rows(q.order_items(spark, root))
    assert spark_rows(q.malformed_lines(spark, root, store_root=work_dir)) == spark_rows(q.malformed_lines(spark, root))


def test_a_replaced_rule_slice_is_stored(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    rows = spark_rows(q.replace_slice(spark, root, window_days=90, store_root=work_dir))
    assert rows == spark_rows(jobs.JobContext.open(spark, root, work_dir).serving.rules())


def test_a_stream_starts_empty_and_keeps_its_instant(spark, data_dir, work_dir):
    root, incoming = f"{data_dir}/sf0.001", f"{work_dir}/incoming"
    os.makedirs(incoming)
    assert q.stream_baskets(spark, root, lines_source=incoming, work_dir=f"{work_dir}/baskets").isEmpty()
    with pytest.raises(ValueError):
        q.stream_baskets(spark, root, as_of="2027-01-01 00:00:00", lines_source=incoming, work_dir=f"{work_dir}/baskets")


@pytest.mark.parametrize("mined_first", [True, False])
def test_runs_with_other_parameters_keep_apart(spark, data_dir, work_dir, mined_first):
    root, only = f"{data_dir}/sf0.001", {"envs": ["demo"], "windows": [180], "store_root": work_dir}
    mining = lambda: q.itemset_mining_job(spark, root, **only).count()
    groups = lambda: q.item_group_job(spark, root, **only).count()
    steps = [mining, groups] if mined_first else [groups, mining]
    found = dict(zip(steps, [step() for step in steps]))
    # The policy asks for more baskets in this env, so it finds fewer itemsets than the item groups are made of.
    alone = q.item_group_job(spark, root, envs=["demo"], windows=[180]).count()
    assert found[groups] == alone and found[mining] == q.itemset_mining_job(spark, root, envs=["demo"], windows=[180]).count()
