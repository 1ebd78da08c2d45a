"""Which baskets hold which of some given item sets, however rare the sets are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import bounded_broadcast
from cartwheel.session import materialize


def held_sets(baskets: DataFrame, sets: DataFrame, by: tuple[str, ...] = ("env",), max_broadcast_rows: int | None = None) -> DataFrame:
    """Each basket (``items``, ...) joined with the ``sets`` (``members``, ...) of the same group ``by`` that it holds whole.

    Sets meet only the baskets that hold their rarest member, where the others are
    then looked up.  An item that is in every other basket therefore brings no set
    along but those made of such items only.
    """
    counts = baskets.select(*by, F.explode("items").alias("key_item")).groupBy(*by, "key_item").agg(F.count(F.lit(1)).alias("n"))
    keys = (sets.select(*by, "members").distinct().withColumn("key_item", F.explode("members"))
            .join(bounded_broadcast(counts, max_broadcast_rows), [*by, "key_item"], "left").groupBy(*by, "members")
            .agg(F.min_by("key_item", F.struct(F.coalesce("n", F.lit(0)), "key_item")).alias("key_item")))
    keyed = bounded_broadcast(materialize(sets.join(keys, [*by, "members"]), "keyed-sets"), max_broadcast_rows)
    return (baskets.withColumn("key_item", F.explode("items")).join(keyed, [*by, "key_item"])
            .where(F.size(F.array_except("members", "items")) == 0).drop("key_item"))


def count_sets(baskets: DataFrame, sets: DataFrame, by: tuple[str, ...] = ("env",)) -> DataFrame:
    """How many baskets of its group hold each of the ``sets`` (``items``), also none, as ``n_baskets``.

    Baskets with the same items are counted together first.
    """
    contents = baskets.groupBy(*by, "items").agg(F.count(F.lit(1)).alias("alike"))
    wanted = sets.select(*by, F.col("items").alias("members")).distinct()
    found = held_sets(contents, wanted, by).select(*by, "members", "alike")
    return (found.unionByName(wanted.withColumn("alike", F.lit(0).cast("bigint")))
            .groupBy(*by, F.col("members").alias("items")).agg(F.sum("alike").alias("n_baskets")))
