"""Serving tables: slot rotation, slice replacement and the reader pointer.

Each env has two slot tables (``<env>`` and ``<env>_1``) that alternate every
three-day refresh cycle, and a pointer row per env naming the slot readers
use.  All operations are DataFrame transformations of the serving tables;
the pointer only moves once the new slot holds fresh rows for every window.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel import config
from cartwheel.functions.columns import format_list, refresh_cycle_cols, ts_lit

GROUP_COLS = ["table_name", "env", "timefield", "item_list", "frequency", "tenant_id",
              "keywords", "time"]
RULE_COLS = ["antecedent", "consequent", "confidence", "tenant", "same_tenant", "env",
             "timefield", "time"]


def env_frame(spark: SparkSession, envs) -> DataFrame:
    """A one-column (env) relation of the given env names."""
    return spark.createDataFrame([(e,) for e in envs], StructType([StructField("env", StringType())]))


def slot_routing(envs: DataFrame, as_of, fixed_envs=config.FIXED_SLOT_ENVS) -> DataFrame:
    """(env, cycle, cycle_start, slot, table_name) of the current refresh cycle.

    Even cycles write the base table ``<env>``, odd ones ``<env>_1``; fixed
    envs always use their single base table.
    """
    cycle, start, parity = refresh_cycle_cols(ts_lit(as_of))
    slot = F.when(F.col("env").isin(list(fixed_envs)), F.lit(0)).otherwise(parity).cast("int")
    return (envs.select("env").distinct()
            .select("env", cycle.alias("cycle"), start.alias("cycle_start"), slot.alias("slot"))
            .withColumn("table_name", F.when(F.col("slot") == 0, F.col("env"))
                        .otherwise(F.concat(F.col("env"), F.lit("_1")))))


def served_group_rows(groups: DataFrame, table_name: F.Column | str) -> DataFrame:
    """Item groups (env, window_days, items, freq, tenant_id, keywords, computed_at)
    in the serving table's text form."""
    tn = F.col(table_name) if isinstance(table_name, str) else table_name
    return groups.select(
        tn.alias("table_name"), "env", F.col("window_days").cast("string").alias("timefield"),
        format_list(F.col("items")).alias("item_list"), F.col("freq").alias("frequency"),
        "tenant_id", F.coalesce(F.array_join("keywords", ","), F.lit("")).alias("keywords"),
        F.col("computed_at").alias("time"))


def served_rule_rows(rules: DataFrame) -> DataFrame:
    """Attributed rules in the served rule table's text form."""
    return rules.select(
        format_list(F.col("antecedent")).alias("antecedent"),
        format_list(F.col("consequent")).alias("consequent"), "confidence",
        F.coalesce(F.col("tenant_id").cast("string"), F.lit("none")).alias("tenant"),
        F.when(F.col("same_tenant"), "True").otherwise("False").alias("same_tenant"),
        "env", F.col("window_days").cast("string").alias("timefield"),
        F.col("computed_at").alias("time"))


def replace_slice(served_rules: DataFrame, new_rows: DataFrame, env: str,
                  window_days: int = config.RULE_WINDOW) -> DataFrame:
    """Served rules with the (env, window) slice replaced by ``new_rows``.

    Rows of other slices stay untouched, repeats included; applying the same
    replacement twice equals applying it once.
    """
    in_slice = (F.col("env") == env) & (F.col("timefield") == str(window_days))
    kept = served_rules.where(~F.coalesce(in_slice, F.lit(False)))
    return kept.select(*RULE_COLS).unionByName(
        new_rows.where((F.col("env") == env) & (F.col("timefield") == str(window_days))).select(*RULE_COLS))


def expire_and_append(served_groups: DataFrame, new_rows: DataFrame, table_name: str,
                      window_days: int, cycle_start) -> DataFrame:
    """Drop the window's rows of ``table_name`` older than the cycle, then append.

    Rows of the current cycle stay, so a rerun inside one cycle adds its rows
    again; this is the serving table's historical refresh.
    """
    expired = ((F.col("table_name") == table_name) & (F.col("timefield") == str(window_days))
               & (F.col("time") < ts_lit(cycle_start)))
    return (served_groups.where(~F.coalesce(expired, F.lit(False))).select(*GROUP_COLS)
            .unionByName(new_rows.select(*GROUP_COLS)))


def replace_group_slice(served_groups: DataFrame, new_rows: DataFrame, table_name: str,
                        env: str, window_days: int) -> DataFrame:
    """Slot table with one (table, env, window) slice replaced outright (safe to rerun)."""
    in_slice = ((F.col("table_name") == table_name) & (F.col("env") == env)
                & (F.col("timefield") == str(window_days)))
    return (served_groups.where(~F.coalesce(in_slice, F.lit(False))).select(*GROUP_COLS)
            .unionByName(new_rows.select(*GROUP_COLS)))


def freshness_gate(served_groups: DataFrame, routing: DataFrame,
                   windows=config.WINDOWS) -> DataFrame:
    """Per env: fresh row counts of each window in its current slot, and readiness.

    One pass over the serving table: rows are matched to their env's current
    slot and cycle (the routing has one row per env, so it is broadcast) and
    counted per window with ``count_if``.  An absent window counts 0.
    """
    r = F.broadcast(routing.select("env", "table_name", "cycle_start"))
    fresh = (served_groups.join(r, ["env", "table_name"], "inner")
             .where(F.col("time") >= F.col("cycle_start")))
    counts = fresh.groupBy("env").agg(
        *[F.count_if(F.col("timefield") == str(w)).alias(f"n{w}") for w in windows])
    out = routing.select("env", "table_name").join(counts, ["env"], "left")
    ncols = [F.coalesce(F.col(f"n{w}"), F.lit(0)).cast("bigint").alias(f"n{w}") for w in windows]
    out = out.select("env", "table_name", *ncols)
    ready = None
    for w in windows:
        cond = F.col(f"n{w}") > 0
        ready = cond if ready is None else ready & cond
    return out.withColumn("ready", ready)


def pointer_name(env: F.Column) -> F.Column:
    """Pointer row name of an env: 'item_group_' + env."""
    return F.concat(F.lit("item_group_"), env)


def pointer_update(pointer: DataFrame, gate: DataFrame) -> DataFrame:
    """Pointer rows moved to the fresh slot of every ready env; no row is added."""
    g = F.broadcast(gate.where(F.col("ready"))
                    .select(pointer_name(F.col("env")).alias("tablename"),
                            F.col("table_name").alias("new_sign")))
    return (pointer.join(g, ["tablename"], "left")
            .select("tablename", F.coalesce(F.col("new_sign"), F.col("sign")).alias("sign")))


def active_item_groups(served_groups: DataFrame, pointer: DataFrame) -> DataFrame:
    """The served rows readers see: those of the slot each env's pointer names.

    The pointer has one row per logical table, so it is broadcast.
    """
    p = F.broadcast(pointer.select(F.col("tablename").alias("_pt"), F.col("sign").alias("_sign")))
    return (served_groups.join(p, (pointer_name(F.col("env")) == F.col("_pt"))
                               & (F.col("table_name") == F.col("_sign")), "left_semi")
            .select(*GROUP_COLS))


def served_group_repeats(served_groups: DataFrame) -> DataFrame:
    """Rows stored more than once (equal in every column), with their copy count."""
    return (served_groups.groupBy(*GROUP_COLS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _top(rows: DataFrame, group: list[str], order: list[F.Column], top: int) -> DataFrame:
    """The first rows of each group with their ``rank``; Spark cuts groups to ``top`` rows before it shuffles them."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= int(top))


def tenant_item_groups(active_groups: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` served item groups of each (env, window, tenant), most frequent first.

    A group stored several times counts once, as its newest row (then the
    one of the greatest frequency and the last keywords).  Ties are broken by
    the item list text; the limit is the report's purpose.
    """
    group = ["env", "timefield", "tenant_id"]
    newest = (active_groups.where(F.col("tenant_id").isNotNull()).groupBy(*group, "item_list")
              .agg(F.max(F.struct("time", "frequency", "keywords")).alias("newest"))
              .select(*group, "item_list", "newest.frequency", "newest.keywords"))
    return (_top(newest, group, [F.col("frequency").desc(), F.col("item_list").asc()], top)
            .select(*group, "rank", "item_list", "frequency", "keywords"))


def tenant_top_rules(served_rules: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` served rules of each (env, window, tenant), highest confidence first.

    Rules without a tenant ('none') are left out, and a rule stored several
    times counts once, as its newest row (then the one of the highest
    confidence).  Ties are broken by the antecedent and consequent text; the
    limit is the report's purpose.
    """
    group = ["env", "timefield", "tenant"]
    newest = (served_rules.where(F.col("tenant").isNotNull() & (F.col("tenant") != "none"))
              .groupBy(*group, "antecedent", "consequent").agg(F.max(F.struct("time", "confidence")).alias("newest"))
              .select(*group, "antecedent", "consequent", "newest.confidence"))
    order = [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return _top(newest, group, order, top).select(*group, "rank", "antecedent", "consequent", "confidence")


def item_set(item_list: F.Column) -> F.Column:
    """The distinct ids of a stored item list in ascending text order."""
    return F.array_sort(F.array_distinct(F.split(item_list, ",")))


def keyword_group_index(active_groups: DataFrame) -> DataFrame:
    """One row per merchant, keyword (A-Z in lower case) and item group, with the group's newest frequency."""
    lower = F.translate("keywords", string.ascii_uppercase, string.ascii_lowercase)
    key = ["env", "timefield", "tenant_id", "keyword", "items"]
    return (active_groups.select("env", "timefield", "tenant_id", F.explode(F.array_distinct(F.split(lower, ","))).alias("keyword"),
                                 item_set(F.col("item_list")).alias("items"), "time", "frequency")
            .where(F.col("keyword") != "")
            .groupBy(*key).agg(F.max(F.struct("time", "frequency")).alias("newest"))
            .select(*key, "newest.frequency"))


def pointer_envs(pointer: DataFrame) -> DataFrame:
    """The envs that have a pointer row."""
    prefix = "item_group_"
    return (pointer.where(F.col("tablename").startswith(prefix))
            .select(F.expr(f"substring(tablename, {len(prefix) + 1})").alias("env")))


def publication_preview(served_groups: DataFrame, pointer: DataFrame, routing: DataFrame) -> DataFrame:
    """Item groups that differ between the slot readers see and the current one, per env.

    ``change`` is 'added', 'dropped' or 'recounted'; a group stored several
    times counts as its newest row.  One pass over the served rows of both
    slots; the pointer has one row per env, so it is broadcast.
    """
    moves = (routing.select(pointer_name(F.col("env")).alias("tablename"), "env", F.col("table_name").alias("new_table"))
             .join(pointer.distinct(), "tablename").where(F.col("sign") != F.col("new_table"))
             .select("env", "sign", "new_table"))
    row = F.struct("time", "frequency")
    sides = (served_groups.join(F.broadcast(moves), "env")
             .where(F.col("table_name").isin(F.col("sign"), F.col("new_table")))
             .groupBy("env", "timefield", item_set(F.col("item_list")).alias("items"))
             .agg(F.max(F.when(F.col("table_name") == F.col("sign"), row)).alias("old"),
                  F.max(F.when(F.col("table_name") == F.col("new_table"), row)).alias("new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped")
              .when(~F.col("old.frequency").eqNullSafe(F.col("new.frequency")), "recounted"))
    return (sides.withColumn("change", change).where(F.col("change").isNotNull())
            .select("env", "timefield", "items", "change", F.col("old.frequency").alias("old_frequency"),
                    F.col("new.frequency").alias("new_frequency")))
