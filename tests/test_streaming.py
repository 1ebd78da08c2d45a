"""Streamed order lines give the batch answers, however they are batched or restarted."""

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import queries as q
from cartwheel.plans.sql import reference_sql
from compare import diff, duck_rows, spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _split_lines(spark, root, folder, parts=6, seed=7):
    """Copy the order lines into ``parts`` files in shuffled order; returns the file folders."""
    lines = spark.read.parquet(f"{root}/detail_lines.parquet")
    lines = lines.withColumn("_part", F.pmod(F.xxhash64("line", F.rand(seed)), F.lit(parts)))
    out = []
    for p in range(parts):
        path = f"{folder}/staged/p{p}"
        lines.where(F.col("_part") == p).drop("_part").orderBy(F.rand(seed + p)).coalesce(1) \
            .write.parquet(path)
        out.append(path)
    return out


def _publish(spark, staged, incoming):
    """Move staged files into the watched folder, as new arrivals."""
    import glob
    import shutil
    for path in staged:
        for f in glob.glob(f"{path}/part-*.parquet"):
            shutil.copy(f, f"{incoming}/{path.rsplit('/', 1)[1]}-{f.rsplit('/', 1)[1]}")


def test_stream_order_items_with_restart(spark, root, work_dir):
    import os
    staged = _split_lines(spark, root, work_dir)
    incoming = f"{work_dir}/incoming"
    os.makedirs(incoming)
    state = f"{work_dir}/state"
    _publish(spark, staged[:2], incoming)
    q.stream_order_items(spark, root, lines_source=incoming, work_dir=state, files_per_batch=1)
    _publish(spark, staged[2:], incoming)
    got = q.stream_order_items(spark, root, lines_source=incoming, work_dir=state, files_per_batch=2)
    # A third run with nothing new must not repeat rows.
    got = q.stream_order_items(spark, root, lines_source=incoming, work_dir=state)
    assert not diff(spark_rows(got), spark_rows(q.order_items(spark, root)))


def test_stream_baskets_with_restart(spark, root, work_dir):
    import os
    staged = _split_lines(spark, root, work_dir, seed=11)
    incoming = f"{work_dir}/incoming"
    os.makedirs(incoming)
    state = f"{work_dir}/state"
    _publish(spark, staged[:3], incoming)
    q.stream_baskets(spark, root, lines_source=incoming, work_dir=state, files_per_batch=1)
    _publish(spark, staged[3:], incoming)
    got = q.stream_baskets(spark, root, lines_source=incoming, work_dir=state, files_per_batch=1)
    assert not diff(spark_rows(got), spark_rows(q.baskets(spark, root)))


def test_stream_pair_counts_equal_pair_supports(spark, root, work_dir):
    import os
    staged = _split_lines(spark, root, work_dir, seed=13)
    incoming = f"{work_dir}/incoming"
    os.makedirs(incoming)
    state = f"{work_dir}/state"
    _publish(spark, staged[:4], incoming)
    q.stream_pair_counts(spark, root, lines_source=incoming, work_dir=state, files_per_batch=1)
    _publish(spark, staged[4:], incoming)
    got = q.stream_pair_counts(spark, root, lines_source=incoming, work_dir=state, files_per_batch=1)
    want = duck_rows(reference_sql("stream_pair_counts"), root, got.columns)
    assert not diff(spark_rows(got), want)


def test_pair_counts_keep_one_row_per_order(spark, root, work_dir):
    q.stream_pair_counts(spark, root, work_dir=work_dir)
    kept = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    assert kept.count() == q.order_items(spark, root).select("env", "order_id").distinct().count()
