"""Releases of whole versions: what readers get while one is made, repeated or cut short."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import queries as q
from cartwheel.plans.releases import ROW_COLS, Releases
from cartwheel.plans.store import RunStore
from compare import spark_rows

SCHEMA = "env string, timefield string, item_list string, frequency bigint, tenant_id bigint, keywords string, time timestamp_ntz"


def groups(spark, *rows):
    return spark.createDataFrame([(env, "7", items, 1, 1, "", None) for env, items in rows], SCHEMA)


def seen(df):
    return sorted((r.env, r.item_list) for r in df.collect())


@pytest.fixture
def releases(spark, work_dir):
    return Releases(RunStore(spark, work_dir), groups(spark, ("a", "1"), ("a", "1"), ("b/c", "2")))


def test_readers_move_in_one_step_and_the_former_version_stays(spark, releases):
    envs = ["a", "b/c"]
    one = releases.add(groups(spark, ("a", "3"), ("b/c", "4")))
    assert seen(releases.readers(envs)) == [("a", "1"), ("a", "1"), ("b/c", "2")]
    releases.release("b/c", one)
    assert seen(releases.readers(envs)) == [("a", "1"), ("a", "1"), ("b/c", "4")]
    two = releases.add(groups(spark, ("b/c", "5")))
    releases.release("b/c", two)
    assert seen(releases.readers(["b/c"])) == [("b/c", "5")]
    assert seen(releases.readers(["b/c"], back=1)) == [("b/c", "4")]


def test_records_cut_short_are_ignored(spark, releases):
    releases.release("a", releases.add(groups(spark, ("a", "3"))))
    releases.store.write_text(f"{releases.root}/log/env=a/0000000002", "half a na")
    assert seen(releases.readers(["a"])) == [("a", "3")]
    releases.release("a", releases.add(groups(spark, ("a", "4"))))
    assert seen(releases.readers(["a"])) == [("a", "4")]
    assert seen(releases.readers(["a"], back=1)) == [("a", "3")]


def test_versions_out_of_use_are_listed_after_a_while(spark, releases):
    names = [releases.add(groups(spark, ("b/c", str(n)))) for n in range(4)]
    for name in names[:3]:
        releases.release("b/c", name)
    assert releases.out_of_use(days=1) == []
    assert {path.rsplit("/", 1)[1] for path in releases.out_of_use(days=-1)} == {names[0], names[3]}


def test_a_failed_write_leaves_nothing(spark, releases):
    broken = groups(spark, ("a", "3")).withColumn("item_list", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        releases.add(broken)
    assert releases.store.glob(f"{releases.root}/versions/*") == []


def test_release_job_repeats_and_leaves_other_envs_alone(spark, data_dir, work_dir):
    root = os.path.join(data_dir, "sf0.001")
    state = lambda df, name: spark_rows(df.where(F.col("state") == name), ROW_COLS)
    first = q.slot_release_job(spark, root, env="demo", store_root=work_dir)
    slots = spark_rows(q.active_item_groups(spark, root).where("env = 'demo'"), ROW_COLS)
    assert state(first, "before") == state(first, "loaded") == state(first, "former") == slots
    assert state(first, "released") == spark_rows(q.env_refresh_job(spark, root, env="demo"), ROW_COLS)
    again = q.slot_release_job(spark, root, env="demo", store_root=work_dir)
    assert state(again, "released") == state(again, "before") == state(first, "released")
    assert state(first, "former") == slots
    other = q.slot_release_job(spark, root, env="v1", store_root=work_dir)
    assert state(other, "before") == spark_rows(q.active_item_groups(spark, root).where("env = 'v1'"), ROW_COLS)
