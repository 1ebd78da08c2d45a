"""Ranks inside groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import materialize


def dense_position_rank(df: DataFrame, group_cols: list[str], order: list[Column],
                        num_partitions: int | None = None, name: str = "rank") -> DataFrame:
    """1-based row number of each row inside its group, in ``order``.

    ``order`` must break every tie inside a group.  Rows are range-partitioned
    on (group, order) and sorted inside each partition, so a large group is
    spread over many tasks.  Each row's position in its partition comes from
    ``monotonically_increasing_id``; a small table of per-(partition, group)
    counts turns it into a group-wide offset.  The sorted rows are
    checkpointed first, so both uses see the same partitioning.
    """
    keys = [F.col(c) for c in group_cols] + list(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))
    laid = materialize(laid)
    blocks = laid.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group): bounded by partitions times groups.
    blocks = F.broadcast(blocks.select("_pid", *group_cols, "_first", "_offset"))
    return (laid.join(blocks, ["_pid", *group_cols])
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_first", "_offset"))


def ranked_rules(rules: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rules ranked per (env, window): confidence high to low, then antecedent
    and consequent ascending (arrays element by element, a prefix first)."""
    order = [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return dense_position_rank(rules, ["env", "window_days"], order, num_partitions)
