"""What customers have begun to buy together, and how well older orders foretell newer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import within_window
from cartwheel.operators.containment import count_sets, held_sets
from cartwheel.operators.mining import copurchase_rules, frequent_itemsets
from cartwheel.session import materialize


def split_by_age(order_items: DataFrame, as_of, recent_days: int, history_days: int) -> DataFrame:
    """(env, order_id, recent, items): each order's basket in the recent window or, if it has none there, in the long one."""
    inside = [F.collect_set(F.when(within_window("created_at", as_of, d), F.col("item_id"))) for d in (recent_days, history_days)]
    orders = order_items.groupBy("env", "order_id").agg(inside[0].alias("late"), inside[1].alias("all"))
    recent = F.size("late") > 0
    return (orders.select("env", "order_id", recent.alias("recent"), F.array_sort(F.when(recent, F.col("late")).otherwise(F.col("all"))).alias("items"))
            .where(F.size("items") > 0))


def _mined(baskets: DataFrame, min_count: int) -> DataFrame:
    """Itemsets of one group of baskets per env."""
    return frequent_itemsets(baskets.select("env", F.lit(0).alias("window_days"), "order_id", "items"), min_count)


def rising_combinations(order_items: DataFrame, as_of, recent_days: int = 7, history_days: int = 180, min_count: int = 2) -> DataFrame:
    """Sets of two or more items with a larger share of the recent baskets than of the earlier ones.

    Only recent baskets are mined.  The sets found there are then counted in the earlier
    baskets, where many are too rare to be mined.
    """
    baskets = materialize(split_by_age(order_items, as_of, recent_days, history_days), "baskets-by-age")
    totals = baskets.groupBy("env").agg(F.count_if("recent").alias("n_recent"), F.count_if(~F.col("recent")).alias("n_earlier"))
    sets = _mined(baskets.where("recent"), min_count).where(F.size("items") >= 2).select("env", "items", F.col("freq").alias("recent_freq"))
    earlier = count_sets(baskets.where("not recent"), sets).withColumnRenamed("n_baskets", "earlier_freq")
    share = F.when(F.col("n_earlier") > 0, F.col("earlier_freq") / F.col("n_earlier")).otherwise(F.lit(0.0))
    return (sets.join(earlier, ["env", "items"]).join(F.broadcast(totals), "env")  # a row per env
            .withColumns({"recent_share": F.col("recent_freq") / F.col("n_recent"), "earlier_share": share})
            .where("recent_share > earlier_share")
            .select("env", "items", "recent_freq", "earlier_freq", "recent_share", "earlier_share",
                    F.when(F.col("earlier_freq") > 0, F.col("recent_share") / F.col("earlier_share")).alias("growth")))


def useful_rules(rules: DataFrame) -> DataFrame:
    """Rules less those that are no surer than the same rule without one item of its condition, which applies wherever they do."""
    key = ["env", "antecedent", "consequent"]
    shorter = rules.select("env", F.col("antecedent").alias("less"), "consequent", F.col("confidence").alias("surer"))
    beaten = (rules.where(F.size("antecedent") > 1).withColumn("item_id", F.explode("antecedent"))
              .withColumn("less", F.array_remove("antecedent", F.col("item_id")))
              .join(shorter, ["env", "less", "consequent"]).where("surer >= confidence").select(*key).distinct())
    return rules.join(beaten, key, "left_anti")


def recommendation_backtest(order_items: DataFrame, as_of, test_days: int = 7, history_days: int = 180, min_count: int = 2,
                            min_confidence: float = config.MIN_CONFIDENCE, top: int = 5) -> DataFrame:
    """Per env, how often rules of older orders suggest an item that is left out of a recent basket.

    Every item of a recent basket of two or more is left out once.  Rules are matched once
    with the whole basket.  A match that suggests one of the basket's own items answers the
    case in which that item is left out; any other match answers all cases but those that
    leave out an item of its condition.
    """
    baskets = materialize(split_by_age(order_items, as_of, test_days, history_days), "baskets-by-age")
    rules = useful_rules(copurchase_rules(_mined(baskets.where("not recent"), min_count), min_confidence))
    wanted = rules.select("env", F.col("antecedent").alias("members"), F.col("consequent")[0].alias("suggested"), "confidence")
    tests = baskets.where("recent").where(F.size("items") >= 2).select("env", "order_id", "items")
    order = ["env", "order_id"]
    matches = held_sets(tests, wanted).withColumn("own", F.array_contains("items", F.col("suggested")))
    matches = materialize(matches.select(*order, "members", "suggested", "confidence", "own"), "rule-matches")

    hits = matches.where("own").groupBy(*order, F.col("suggested").alias("left_out")).agg(F.max("confidence").alias("found"))
    others = matches.where("not own")
    # A case has no other suggestion if the item left out is in the condition of every match.
    n_others = others.groupBy(*order).agg(F.count(F.lit(1)).alias("n_others"))
    needing = others.select(*order, F.explode("members").alias("left_out")).groupBy(*order, "left_out").agg(F.count(F.lit(1)).alias("n_needing"))
    before = (F.col("confidence") > F.col("found")) | ((F.col("confidence") == F.col("found")) & (F.col("suggested") < F.col("left_out")))
    ahead = (hits.join(others, order).where(before & ~F.array_contains("members", F.col("left_out")))
             .select(*order, "left_out", "suggested").distinct().groupBy(*order, "left_out").agg(F.count(F.lit(1)).alias("n_ahead")))

    case = [*order, "left_out"]
    cases = (tests.select(*order, F.explode("items").alias("left_out")).join(n_others, order, "left")
             .join(needing, case, "left").join(hits, case, "left").join(ahead, case, "left").fillna(0, ["n_others", "n_needing", "n_ahead"]))
    hit = F.col("found").isNotNull()
    return (cases.groupBy("env").agg(F.count(F.lit(1)).alias("n_cases"), F.count_if(hit | (F.col("n_others") > F.col("n_needing"))).alias("n_answered"),
                                     F.count_if(hit).alias("n_hits"), F.count_if(hit & (F.col("n_ahead") < int(top))).alias("n_top_hits"))
            .withColumn("hit_rate", F.col("n_top_hits") / F.col("n_cases")))
