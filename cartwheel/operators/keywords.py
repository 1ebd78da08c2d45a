"""Cutting item names into tagged tokens and search keywords.

A name splits into runs: Han characters, other letters-or-digits, and single
remaining characters (space, punctuation, symbol).  A letter-or-digit run is
one token.  A Han run is cut left to right, each time taking the longest
lexicon word that starts there, else one character.  Tags come from the
lexicon; a token it does not know is 'x' when it is a space or punctuation
mark and 'n' otherwise.

Everything is a Spark plan: the runs come from ``regexp_extract_all``; the
lexicon matches from exploding each Han run's candidate substrings (bounded
by the longest lexicon word) and joining them to the lexicon; the left-to-
right cut from a higher-order ``aggregate`` over the run's positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.operators.joins import bounded_broadcast

RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+|[\s\S]"
HAN_RUN = r"^\p{IsHan}+$"
SPACE_OR_PUNCT = r"^[\p{P}\p{Z}\s]$"


def lexicon_tags(lexicon: DataFrame) -> DataFrame:
    """(word, tags): ascending distinct non-null tags of each lexicon word."""
    return (lexicon.where(F.col("word").isNotNull())
            .groupBy("word").agg(F.array_sort(F.collect_set("pos")).alias("tags")))


def _longest_word(lexicon: DataFrame) -> int:
    row = (lexicon.where(F.col("word").rlike(HAN_RUN))
           .agg(F.max(F.char_length("word")).alias("n")).first())
    return int(row["n"] or 1)


def _cut_han_runs(runs: DataFrame, lexicon: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Han runs (env, item_id, run_idx, run) -> (env, item_id, run_idx, sub, token)."""
    longest = _longest_word(lexicon)
    keys = ["env", "item_id", "run_idx"]
    runs = runs.withColumn("n", F.char_length("run"))
    if longest >= 2:
        words = bounded_broadcast(
            lexicon.where(F.col("word").rlike(HAN_RUN) & (F.char_length("word") >= 2))
            .select(F.col("word").alias("cand")).distinct(), max_broadcast_rows)
        starts = runs.select(*keys, "run", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
        cands = starts.where(F.col("n") - F.col("i") >= 2).select(
            *keys, "run", "i",
            F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.col("n") - F.col("i")))).alias("l"))
        cands = cands.withColumn("cand", F.substring(F.col("run"), F.col("i") + 1, F.col("l")))
        best = (cands.join(words, ["cand"], "left_semi")
                .groupBy(*keys, "i").agg(F.max("l").alias("l"))
                .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("i", "l"))).alias("best")))
        runs = runs.join(best, keys, "left")
    else:
        runs = runs.withColumn("best", F.lit(None).cast("map<int,int>"))
    start = F.struct(F.lit(0).alias("nxt"),
                     F.array().cast("array<struct<s:int,l:int>>").alias("cuts"))

    def step(acc, i):
        length = F.coalesce(F.try_element_at(F.col("best"), i), F.lit(1))
        return F.when(i == acc["nxt"], F.struct(
            (i + length).alias("nxt"),
            F.array_append(acc["cuts"], F.struct(i.alias("s"), length.alias("l"))).alias("cuts"))
        ).otherwise(acc)

    walked = runs.withColumn("cuts", F.aggregate(F.sequence(F.lit(0), F.col("n") - 1), start, step)["cuts"])
    return walked.select(*keys, F.posexplode(F.transform(
        "cuts", lambda c: F.substring(F.col("run"), c["s"] + 1, c["l"]))).alias("sub", "token"))


def item_tokens(names: DataFrame, lexicon: DataFrame,
                max_broadcast_rows: int | None = None) -> DataFrame:
    """(env, item_id, position, token, tags) for each token of each display name.

    ``names`` has (env, item_id, display_name).  Empty names give no rows, and
    the tokens of a name concatenate back to it.
    """
    runs = (names.where(F.col("display_name") != "")
            .select("env", "item_id", F.posexplode(
                F.regexp_extract_all("display_name", F.lit(RUN_PATTERN), 0)).alias("run_idx", "run")))
    is_han = F.col("run").rlike(HAN_RUN)
    plain = runs.where(~is_han).select("env", "item_id", "run_idx", F.lit(0).alias("sub"),
                                       F.col("run").alias("token"))
    han = _cut_han_runs(runs.where(is_han), lexicon, max_broadcast_rows)
    tokens = plain.unionByName(han)
    order = Window.partitionBy("env", "item_id").orderBy("run_idx", "sub")
    tokens = tokens.withColumn("position", (F.row_number().over(order) - 1).cast("int"))
    tags = bounded_broadcast(lexicon_tags(lexicon).withColumnRenamed("word", "token"), max_broadcast_rows)
    fallback = F.when(F.col("token").rlike(SPACE_OR_PUNCT), F.array(F.lit("x"))).otherwise(F.array(F.lit("n")))
    return (tokens.join(tags, ["token"], "left")
            .select("env", "item_id", "position", "token",
                    F.when(F.coalesce(F.size("tags"), F.lit(0)) > 0, F.col("tags"))
                    .otherwise(fallback).alias("tags")))


def item_keywords(latest: DataFrame, tokens: DataFrame, deny=config.DENY_POS) -> DataFrame:
    """(env, item_id, tenant_id, keywords): kept tokens in position order, repeats kept.

    A token is dropped when any of its tags is denied.  Every catalogue row
    keeps its row; a name without kept tokens gives an empty array.
    """
    deny_arr = F.array(*[F.lit(t) for t in deny])
    kept = (tokens.where(~F.arrays_overlap(F.col("tags"), deny_arr))
            .groupBy("env", "item_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "token"))).alias("kw")))
    return (latest.select("env", "item_id", "tenant_id").join(kept, ["env", "item_id"], "left")
            .select("env", "item_id", "tenant_id",
                    F.coalesce(F.transform("kw", lambda s: s["token"]),
                               F.array().cast("array<string>")).alias("keywords")))
