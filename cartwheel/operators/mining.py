"""Frequent itemsets and co-purchase rules.

All runs, (env, window), are mined at once, each with its own minimum count.
Baskets with the same items are counted together first; ``extensions`` then
grows the sets from the baskets that hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cartwheel import config
from cartwheel.operators.baskets import basket_counts
from cartwheel.operators.containment import held_sets
from cartwheel.operators.extensions import alike_baskets, grown_sets
from cartwheel.operators.joins import bounded_broadcast
from cartwheel.session import materialize

# Baskets whose sets one task grows.
BASKETS_PER_TASK = 50_000

ITEMSET_SCHEMA = StructType([
    StructField("env", StringType()),
    StructField("window_days", IntegerType()),
    StructField("items", ArrayType(LongType())),
    StructField("freq", LongType()),
])

RULE_SCHEMA = StructType([
    StructField("env", StringType()),
    StructField("window_days", IntegerType()),
    StructField("antecedent", ArrayType(LongType())),
    StructField("consequent", ArrayType(LongType())),
    StructField("confidence", DoubleType()),
])


def group_min_counts(counts: DataFrame, min_count) -> dict[tuple[str, int], tuple[int, int]]:
    """{(env, window): (n_baskets, min_count)} for the groups that can yield rows.

    ``counts`` has (env, window_days, n_baskets).  ``min_count`` is one integer
    for every group or a DataFrame with columns (env, window_days, min_count),
    which may be ``counts`` itself.  Only per-group scalars reach the driver.
    """
    rows = counts.collect()
    counted = {(r["env"], r["window_days"]): r["n_baskets"] for r in rows}
    if isinstance(min_count, DataFrame):
        wanted = {(r["env"], r["window_days"]): r["min_count"]
                  for r in (rows if min_count is counts else min_count.select("env", "window_days", "min_count").collect())}
    else:
        wanted = {g: int(min_count) for g in counted}
    out = {}
    for g, n in counted.items():
        m = wanted.get(g)
        if m is None or n <= 0:
            continue
        m = max(1, int(m))
        if m <= n:
            out[g] = (n, m)
    return out


def frequent_itemsets(baskets: DataFrame, min_count=2, num_partitions: int | None = None) -> DataFrame:
    """Every itemset contained in at least ``min_count`` baskets of its group.

    Returns (env, window_days, items ascending, freq) with exact counts.  A
    group whose minimum count exceeds its basket count yields no rows.  The
    result is checkpointed in the shared folder: it feeds several later steps
    (thresholds, pruning, rules), and a lost executor then re-reads it
    instead of mining again.

    ``baskets`` may already be counted by content (:func:`alike_baskets`), and a
    table of minimum counts may hold their ``n_baskets``; neither is counted again.

    The sets are grown by ``num_partitions`` tasks; by default their number
    follows the number of baskets, so that a task's memory does not.
    """
    spark = baskets.sparkSession
    contents = baskets if "n" in baskets.columns else alike_baskets(baskets)
    counted = isinstance(min_count, DataFrame) and "n_baskets" in min_count.columns
    plan = group_min_counts(min_count if counted else basket_counts(contents), min_count)
    if not plan:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    least = spark.createDataFrame([(*group, m) for group, (_, m) in plan.items()], "env string, window_days int, least bigint")
    tasks = num_partitions or -(-sum(n for n, _ in plan.values()) // BASKETS_PER_TASK)
    sets = grown_sets(contents.join(F.broadcast(least), ["env", "window_days"]), tasks)  # a row per group
    return materialize(reduce(DataFrame.unionByName, sets).coalesce(tasks))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets without a strict superset of the same count in their run.

    Every set between two frequent sets is frequent itself, so it is enough to
    take one item away from each set and drop what is left if its count is equal.
    """
    implied = (itemsets.where(F.size("items") >= 2)
               .select("env", "window_days", "items", "freq", F.explode("items").alias("item_id"))
               .select("env", "window_days", F.array_remove("items", F.col("item_id")).alias("items"), "freq"))
    return itemsets.join(implied, ["env", "window_days", "items", "freq"], "left_anti")


def minimal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets of which no non-empty part has the same count in their run.

    Counts only grow as items leave, so it is enough to look at the sets that lack one item.
    """
    smaller = itemsets.select("env", "window_days", F.col("items").alias("part"), "freq")
    implied = (itemsets.where(F.size("items") >= 2).withColumn("item_id", F.explode("items"))
               .withColumn("part", F.array_remove("items", F.col("item_id")))
               .join(smaller, ["env", "window_days", "part", "freq"]).select("env", "window_days", "items").distinct())
    return itemsets.join(implied, ["env", "window_days", "items"], "left_anti")


def multi_item_rules(itemsets: DataFrame, min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """(env, window_days, antecedent, consequent, freq, confidence): rules that suggest all there is to suggest.

    Conditions are minimal sets and lead to every closed set around them.  Any other rule
    follows from one of these with a shorter condition and a fuller suggestion: its
    confidence is the greatest of those whose condition it holds and whose items include its own.
    """
    run = ("env", "window_days")
    closed = closed_itemsets(itemsets).where(F.size("items") >= 2)
    conditions = minimal_itemsets(itemsets).select(*run, F.col("items").alias("members"), F.col("freq").alias("held"))
    confidence = F.col("freq").cast("double") / F.col("held")
    return (held_sets(closed, conditions, run).where(F.size("items") > F.size("members")).where(confidence >= float(min_confidence))
            .select(*run, F.col("members").alias("antecedent"), F.array_except("items", "members").alias("consequent"), "freq",
                    confidence.alias("confidence")))


def copurchase_rules(itemsets: DataFrame, min_confidence: float = config.MIN_CONFIDENCE,
                      max_broadcast_rows: int | None = None) -> DataFrame:
    """Rules X => {y} with freq(X and y) / freq(X) >= min_confidence (inclusive).

    Built from the itemsets alone: every itemset of two or more items proposes
    one rule per member, and an equi-join on (env, window, antecedent) fetches
    the antecedent's count, which is always present because every subset of a
    frequent set is frequent.
    """
    cands = (itemsets.where(F.size("items") >= 2)
             .select("env", "window_days", "items", "freq", F.explode("items").alias("y"))
             .select("env", "window_days",
                     F.array_remove("items", F.col("y")).alias("antecedent"),
                     F.array(F.col("y")).alias("consequent"),
                     F.col("freq").alias("freq_union")))
    ante = bounded_broadcast(
        itemsets.select("env", "window_days", F.col("items").alias("antecedent"),
                        F.col("freq").alias("freq_ante")), max_broadcast_rows)
    return (cands.join(ante, ["env", "window_days", "antecedent"], "inner")
            .select("env", "window_days", "antecedent", "consequent",
                    (F.col("freq_union").cast("double") / F.col("freq_ante")).alias("confidence"))
            .where(F.col("confidence") >= F.lit(float(min_confidence))))


def rule_measures(itemsets: DataFrame, basket_counts: DataFrame,
                  min_confidence: float = config.MIN_CONFIDENCE,
                  max_broadcast_rows: int | None = None) -> DataFrame:
    """Rules with confidence, support and lift.

    support = freq(X and y) / n and lift = confidence / (freq(y) / n), with n
    the run's basket count (``basket_counts``: env, window_days, n_baskets;
    one row per run, so it is broadcast).
    """
    rules = copurchase_rules(itemsets, min_confidence, max_broadcast_rows)
    singles = bounded_broadcast(
        itemsets.where(F.size("items") == 1)
        .select("env", "window_days", F.col("items").alias("consequent"), F.col("freq").alias("freq_y")),
        max_broadcast_rows)
    unions = itemsets.select("env", "window_days", F.col("items").alias("all_items"),
                             F.col("freq").alias("freq_union"))
    n = F.broadcast(basket_counts.select("env", "window_days", "n_baskets"))
    return (rules.withColumn("all_items", F.array_sort(F.concat("antecedent", "consequent")))
            .join(unions, ["env", "window_days", "all_items"])
            .join(singles, ["env", "window_days", "consequent"])
            .join(n, ["env", "window_days"])
            .select("env", "window_days", "antecedent", "consequent", "confidence",
                    (F.col("freq_union") / F.col("n_baskets")).alias("support"),
                    (F.col("confidence") / (F.col("freq_y") / F.col("n_baskets"))).alias("lift")))
