"""Which merchant owns an itemset or a rule.

Support is global to an (env, window); the tenant of each member item is
looked up afterwards in the latest catalogue.  Members are exploded, joined to
the catalogue and grouped back by itemset: groups are as small as the
itemsets themselves, so nothing grows with the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import bounded_broadcast

N_SHARDS = 3


def member_lookup(latest: DataFrame, keywords: DataFrame | None = None,
                  max_broadcast_rows: int | None = None) -> DataFrame:
    """(env, item_id, tenant_id, keywords) of known items (non-null tenant).

    Keywords are one row per item, so the left join keeps the known items'
    row count, and the broadcast check counts those instead.
    """
    known = latest.where(F.col("tenant_id").isNotNull()).select("env", "item_id", "tenant_id")
    if keywords is not None:
        dim = known.join(keywords.select("env", "item_id", "keywords"), ["env", "item_id"], "left")
    else:
        dim = known.withColumn("keywords", F.lit(None).cast("array<string>"))
    return bounded_broadcast(dim, max_broadcast_rows, proof=known)


def itemset_members(itemsets: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per (itemset, member) with the member's tenant and keywords.

    Unknown members (absent from the catalogue or with no tenant) keep their
    row with NULL tenant and keywords.
    """
    exploded = itemsets.select("env", "window_days", "items", "freq",
                               F.explode("items").alias("item_id"))
    return exploded.join(lookup, ["env", "item_id"], "left").select(
        "env", "window_days", "items", "freq", "item_id", "tenant_id", "keywords")


def _keyword_union(kw: F.Column) -> F.Column:
    merged = F.array_distinct(F.flatten(F.collect_list(kw)))
    return F.array_sort(F.filter(merged, lambda w: w != ""))


def attributed_itemsets(members: DataFrame) -> DataFrame:
    """Owner and keywords of each itemset.

    The owner is the single distinct tenant of the known members; NULL when
    there is none or several.  Keywords (owned rows only) are the ascending
    distinct union of the known members' keywords without empty words.
    """
    g = members.groupBy("env", "window_days", "items", "freq").agg(
        F.min("tenant_id").alias("t_min"), F.max("tenant_id").alias("t_max"),
        _keyword_union(F.when(F.col("tenant_id").isNotNull(), F.col("keywords"))).alias("kw"))
    owned = F.col("t_min").isNotNull() & (F.col("t_min") == F.col("t_max"))
    return g.select("env", "window_days", "items", "freq",
                    F.when(owned, F.col("t_min")).alias("tenant_id"),
                    F.when(owned, F.col("kw")).alias("keywords"))


def split_attributed(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(owned itemsets, itemsets without an owner) of attributed itemsets."""
    owned = F.col("tenant_id").isNotNull()
    return groups.where(owned), groups.where(~owned)


def stamp_run(df: DataFrame, computed_at, env: str | None = None,
              window_days: int | None = None) -> DataFrame:
    """Results labelled with the run's instant (and env and window when given)."""
    from cartwheel.functions.columns import ts_lit
    out = df.withColumn("computed_at", ts_lit(computed_at))
    if env is not None:
        out = out.withColumn("env", F.lit(env))
    if window_days is not None:
        out = out.withColumn("window_days", F.lit(int(window_days)))
    return out


def cross_tenant_itemsets(members: DataFrame) -> DataFrame:
    """Itemsets whose known members span two or more tenants, with those tenants."""
    g = members.groupBy("env", "window_days", "items", "freq").agg(
        F.array_sort(F.collect_set("tenant_id")).alias("tenants"))
    return g.where(F.size("tenants") >= 2)


def attributed_itemsets_sharded(members: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Owner chosen shard by shard over tenants (tenant mod n_shards).

    In shard j only members whose tenant falls in shard j are known.  The
    first shard, in order, whose known members share exactly one tenant
    claims the itemset with that shard's keywords; unclaimed sets are dropped.
    All shards are judged in one grouping, so the members move only once.
    """
    tenant = F.col("tenant_id")

    def claim(shard: int) -> F.Column:
        inside = F.pmod(tenant, F.lit(n_shards)) == shard
        first, last = F.min(F.when(inside, tenant)), F.max(F.when(inside, tenant))
        return F.when(first == last, F.struct(first.alias("tenant_id"),
                                              _keyword_union(F.when(inside, F.col("keywords"))).alias("keywords")))

    claims = (members.where(tenant.isNotNull()).groupBy("env", "window_days", "items", "freq")
              .agg(F.coalesce(*[claim(j) for j in range(n_shards)]).alias("c")))
    return claims.where(F.col("c").isNotNull()).select(
        "env", "window_days", "items", "freq",
        F.col("c.tenant_id").alias("tenant_id"), F.col("c.keywords").alias("keywords"))


RULE_KEY = ["env", "window_days", "antecedent", "consequent"]


def rule_members(rules: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per (rule, side, item) with the item's tenant (NULL when unknown).

    Further columns of the rules, such as their rank, stay with them.
    """
    rule = [*RULE_KEY, "confidence"]
    rule += [c for c in rules.columns if c not in rule]
    sides = F.array(
        F.struct(F.lit("antecedent").alias("side"), F.col("antecedent").alias("ids")),
        F.struct(F.lit("consequent").alias("side"), F.col("consequent").alias("ids")))
    exploded = (rules.select(*rule, F.explode(sides).alias("s"))
                .select(*rule, F.col("s.side").alias("side"), F.explode("s.ids").alias("item_id")))
    return exploded.join(lookup.select("env", "item_id", "tenant_id"), ["env", "item_id"], "left") \
        .select(*rule, "side", "item_id", "tenant_id")


def attributed_rules(members: DataFrame, on_unknown: str = "keep") -> DataFrame:
    """Tenant and same-tenant flag of each rule, beside the columns it came with.

    A rule belongs to a tenant when every item has a known tenant and all
    share it.  Otherwise the tenant is NULL and the flag false; with
    ``on_unknown='error'`` an unknown item fails the job instead.
    """
    rule = [c for c in members.columns if c not in ("side", "item_id", "tenant_id")]
    g = members.groupBy(*rule).agg(
        F.min("tenant_id").alias("t_min"), F.max("tenant_id").alias("t_max"),
        F.count("tenant_id").alias("n_known"), F.count(F.lit(1)).alias("n_all"))
    if on_unknown == "error":
        g = g.withColumn("n_known", F.when(
            F.col("n_known") == F.col("n_all"), F.col("n_known")).otherwise(
            F.raise_error(F.lit("rule names an item missing from the catalogue"))))
    same = (F.col("n_known") == F.col("n_all")) & (F.col("t_min") == F.col("t_max"))
    same = F.coalesce(same, F.lit(False))
    return g.select(*rule, F.when(same, F.col("t_min")).alias("tenant_id"), same.alias("same_tenant"))
