"""Named queries over one folder of input tables.

Every function takes ``(spark, tables_root, **params)`` and returns a lazy
DataFrame with the query's documented columns.  ``tables_root`` holds one
``<table>.parquet`` per input table.  Queries that store outputs write under
a fresh folder of the session's shared checkpoint folder.  Jobs take
``store_root``, a lasting folder of the caller's: runs complete there are not
computed again, and ``active_item_groups`` shows what was published there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import refresh_cycle, within_window
from cartwheel.operators import (attribution, baskets as basket_ops, bundles, catalogue, keywords as kw,
                                 mining, publish, ranking, recommend, resolve, support, trends)
from cartwheel.plans import incremental, jobs, releases
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.store import RunStore
from cartwheel.session import fresh_dir, materialize
from cartwheel.sources import formats, parsers
from cartwheel.sources.tables import latest_snapshot_rows as _latest_snapshot_rows
from cartwheel.sources.tables import scan_optional, union_sources
from cartwheel.streaming import orders as streams

AS_OF = config.DEFAULT_AS_OF
ITEMSET_COLS = ["env", "window_days", "items", "freq"]
RULE_COLS = ["env", "window_days", "antecedent", "consequent", "confidence"]


def _inputs(spark, root, as_of=AS_OF, run_date=None) -> Inputs:
    return Inputs(spark, root, as_of, run_date)


# ---------------------------------------------------------------- parsing

def order_headers(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Typed order headers of the run date's snapshot."""
    return _inputs(spark, root, run_date=run_date).headers()


def order_lines(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Typed order lines of the run date's snapshot."""
    return _inputs(spark, root, run_date=run_date).lines()


def catalogue_skus(spark: SparkSession, root: str) -> DataFrame:
    """Typed SKU rows of every catalogue export."""
    return _inputs(spark, root).skus()


def catalogue_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed item rows of every catalogue export."""
    return _inputs(spark, root).items()


def malformed_lines(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Raw rows every parser rejects, with the first failing check, stored as a quarantine table."""
    inp = _inputs(spark, root)
    bad = parsers.malformed_lines(inp.raw("header_lines"), inp.raw("detail_lines"),
                                  inp.raw("sku_lines"), inp.raw("item_lines"))
    store = RunStore(spark, store_root or fresh_dir(spark, "quarantine"))
    folder = store.commit("quarantine", None, [(("rows", "malformed"),)], bad.write.parquet)
    return spark.read.schema(bad.schema).parquet(folder)


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest order snapshot per env and source, with its raw row count."""
    inp = _inputs(spark, root)
    return _latest_snapshot_rows(inp.raw("header_lines"), inp.raw("detail_lines"))


def optional_catalogue_sources(spark: SparkSession, root: str, extra_paths=None) -> DataFrame:
    """Catalogue items read from a list of sources in which missing ones count as empty.

    By default the list is the main item export plus a secondary export path
    beside it that need not exist.
    """
    base = root.rstrip("/")
    paths = [f"{base}/item_lines.parquet"] + list(
        extra_paths if extra_paths is not None else [f"{base}/item_lines_secondary.parquet"])
    return parsers.catalogue_items(union_sources(spark, paths))


# ---------------------------------------------------------------- resolution

def _joined(inp: Inputs) -> DataFrame:
    return resolve.join_order_lines(inp.headers(), inp.lines(), inp.as_of)


def line_routing(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Windowed order lines counted per env by route: through a SKU or by name."""
    inp = _inputs(spark, root, as_of, run_date)
    return resolve.line_routing(inp.lines(), as_of)


def order_lines_joined(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Windowed order lines attached to their windowed header, with the header's time."""
    return _joined(_inputs(spark, root, as_of, run_date))


def unresolved_lines(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Joined order lines that resolve to no catalogue item, with the reason."""
    inp = _inputs(spark, root, as_of, run_date)
    return resolve.unresolved_lines(_joined(inp), inp.skus(), inp.items())


def resolve_by_sku(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Joined lines with a SKU mapped to items through every SKU export."""
    inp = _inputs(spark, root, as_of, run_date)
    return resolve.resolve_by_sku(_joined(inp), inp.skus())


def resolve_by_name(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Joined lines without a SKU mapped to every item of exactly that name."""
    inp = _inputs(spark, root, as_of, run_date)
    return resolve.resolve_by_name(_joined(inp), inp.items())


def resolve_by_name_scoped(spark: SparkSession, root: str, as_of=AS_OF, run_date=None) -> DataFrame:
    """Name resolution restricted to items of the line's own tenant."""
    inp = _inputs(spark, root, as_of, run_date)
    return resolve.resolve_by_name(_joined(inp), inp.items(), scope_tenant=True)


def _order_items(inp: Inputs, scope_tenant: bool = False) -> DataFrame:
    return resolve.resolve_order_items(_joined(inp), inp.skus(), inp.items(), scope_tenant)


def order_items(spark: SparkSession, root: str, as_of=AS_OF, run_date=None,
                scope_tenant: bool = False) -> DataFrame:
    """Every windowed order line resolved to catalogue items; repeats kept."""
    return _order_items(_inputs(spark, root, as_of, run_date), scope_tenant)


def _baskets(inp: Inputs, windows=config.WINDOWS) -> DataFrame:
    return basket_ops.build_baskets(_order_items(inp), inp.as_of, windows)


def baskets(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS) -> DataFrame:
    """One basket of distinct items per (env, window, order)."""
    return _baskets(_inputs(spark, root, as_of), windows)


# ---------------------------------------------------------------- mining

def _itemsets(inp: Inputs, windows=config.WINDOWS, min_count=2) -> DataFrame:
    return mining.frequent_itemsets(_baskets(inp, windows), min_count)


def frequent_itemsets(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                      min_count: int = 2) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets per (env, window), exact counts."""
    return _itemsets(_inputs(spark, root, as_of), windows, min_count)


def bought_together_180d(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Items bought together in at least two orders of the last 180 days, per env."""
    sets = _itemsets(_inputs(spark, root, as_of), [180], 2)
    return sets.where(F.size("items") >= 2).select("env", "items", "freq")


def closed_itemsets(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                    min_count: int = 2) -> DataFrame:
    """Frequent itemsets without those that a larger set with the same count implies."""
    return mining.closed_itemsets(_itemsets(_inputs(spark, root, as_of), windows, min_count))


def related_items(spark: SparkSession, root: str, as_of=AS_OF, window: int = 180, top: int = 10) -> DataFrame:
    """For each item the merchant's items most closely bought with it."""
    inp = _inputs(spark, root, as_of)
    return recommend.related_items(_baskets(inp, [window]), catalogue.latest_catalogue_items(inp.items()), top)


def top_bundles(spark: SparkSession, root: str, as_of=AS_OF, window: int = 180, min_count: int = 2, top: int = 10) -> DataFrame:
    """The item combinations that together cover most of what each merchant's customers buy together."""
    inp = _inputs(spark, root, as_of)
    baskets = materialize(_baskets(inp, [window]), "baskets")
    return bundles.top_bundles(baskets, mining.frequent_itemsets(baskets, min_count), catalogue.latest_catalogue_items(inp.items()), top)


def rising_combinations(spark: SparkSession, root: str, as_of=AS_OF, recent_days: int = 7, history_days: int = 180,
                        min_count: int = 2) -> DataFrame:
    """Item combinations with a larger share of the recent baskets than of the earlier ones."""
    return trends.rising_combinations(_order_items(_inputs(spark, root, as_of)), as_of, recent_days, history_days, min_count)


def recommendation_backtest(spark: SparkSession, root: str, as_of=AS_OF, test_days: int = 7, history_days: int = 180,
                            min_count: int = 2, min_confidence: float = config.MIN_CONFIDENCE, top: int = 5) -> DataFrame:
    """How often rules learned from older orders suggest an item left out of a recent basket, per env."""
    return trends.recommendation_backtest(_order_items(_inputs(spark, root, as_of)), as_of, test_days, history_days,
                                          min_count, min_confidence, top)


def multi_item_rules(spark: SparkSession, root: str, as_of=AS_OF, window: int = 180, min_count: int = 2,
                     min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """Rules that suggest several items at once, without those that others imply."""
    sets = _itemsets(_inputs(spark, root, as_of), [window], min_count)
    return mining.multi_item_rules(sets, min_confidence).drop("window_days")


def orders_by_owner(spark: SparkSession, root: str, as_of=AS_OF, run_date=None, scope_tenant: bool = False) -> DataFrame:
    """Each item's orders for the merchant that owned it, and under the name it had, when they were placed."""
    inp = _inputs(spark, root, as_of, run_date)
    return catalogue.orders_by_owner(_order_items(inp, scope_tenant), inp.items())


def run_counts(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
               min_count: int = 2) -> DataFrame:
    """Cutoff, basket count and itemset count per (env, window)."""
    b = _baskets(_inputs(spark, root, as_of), windows).persist()
    counts = materialize(basket_ops.basket_counts(b))
    sets = mining.frequent_itemsets(b, min_count)
    b.unpersist()
    return support.run_counts(counts, sets, as_of)


def support_policy(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                   level: int = 0) -> DataFrame:
    """Minimum support and basket count per (env, window) from the fixed policy."""
    b = _baskets(_inputs(spark, root, as_of), windows)
    return support.support_policy(basket_ops.basket_counts(b), level)


def copurchase_rules(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                      min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """Co-purchase rules X => {y} of the 180-day baskets per env."""
    sets = _itemsets(_inputs(spark, root, as_of), [config.RULE_WINDOW], min_count)
    return mining.copurchase_rules(sets, min_confidence)


def rule_lift(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
              min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """180-day rules with their support and lift beside the confidence."""
    b = _baskets(_inputs(spark, root, as_of), [config.RULE_WINDOW]).persist()
    counts = materialize(basket_ops.basket_counts(b))
    sets = mining.frequent_itemsets(b, min_count)
    b.unpersist()
    return mining.rule_measures(sets, counts, min_confidence)


def ranked_rules(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                 min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """Rules ranked per (env, window) by confidence with explicit tie-breaking."""
    return ranking.ranked_rules(copurchase_rules(spark, root, as_of, min_count, min_confidence))


def _thresholds(sets: DataFrame, target, trigger) -> DataFrame:
    return support.size_threshold(sets, target, trigger)


def size_threshold(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                   target: int = config.SIZE_TARGET, trigger: int | None = None) -> DataFrame:
    """Count cut-off per (env, window) that trims oversized runs towards ``target``."""
    return _thresholds(_itemsets(_inputs(spark, root, as_of), min_count=min_count), target, trigger)


def approx_size_threshold(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                          target: int = config.SIZE_TARGET, trigger: int | None = None) -> DataFrame:
    """Size threshold from a percentile sketch, for runs with many millions of itemsets."""
    sets = _itemsets(_inputs(spark, root, as_of), min_count=min_count)
    return support.approx_size_threshold(sets, target, trigger)


def _pruned(inp: Inputs, min_count=2, target=config.SIZE_TARGET, trigger=None) -> DataFrame:
    sets = _itemsets(inp, min_count=min_count)
    return support.prune_itemsets(sets, _thresholds(sets, target, trigger))


def pruned_itemsets(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                    target: int = config.SIZE_TARGET, trigger: int | None = None) -> DataFrame:
    """Itemsets reaching their run's size threshold (all of an untriggered run)."""
    return _pruned(_inputs(spark, root, as_of), min_count, target, trigger)


def approx_item_support(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                        rsd: float | None = None) -> DataFrame:
    """Number of baskets holding each item, per (env, window), without building baskets.

    By default the count is exact: order items are reduced to distinct
    (item, order) pairs with the order's latest time, then each window counts
    the pairs inside it, all windows in one aggregation.  With ``rsd`` a
    HyperLogLog sketch of that relative error is kept per (window, item)
    instead, whose memory does not grow with the item's orders.
    """
    inp = _inputs(spark, root, as_of)
    items = _order_items(inp)
    if rsd is not None:
        tagged = basket_ops.window_membership(items, as_of, windows)
        return (tagged.groupBy("env", "window_days", "item_id")
                .agg(F.approx_count_distinct("order_id", rsd=rsd).cast("bigint").alias("est_baskets")))
    pairs = items.groupBy("env", "item_id", "order_id").agg(F.max("created_at").alias("created_at"))
    counts = pairs.groupBy("env", "item_id").agg(
        *[F.count_if(within_window("created_at", as_of, d)).alias(f"n{d}") for d in windows])
    per_window = F.explode(F.array(*[
        F.struct(F.lit(int(d)).alias("window_days"), F.col(f"n{d}").alias("n")) for d in windows]))
    return (counts.select("env", "item_id", per_window.alias("w")).where(F.col("w.n") > 0)
            .select("env", F.col("w.window_days").alias("window_days"), "item_id",
                    F.col("w.n").cast("bigint").alias("est_baskets")))


def support_for_budget(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                       budget: int = config.SIZE_TARGET, floor: int = 2) -> DataFrame:
    """Smallest basket count (>= floor) per (env, window) whose result fits ``budget``."""
    b = _baskets(_inputs(spark, root, as_of), windows).persist()
    counts = materialize(basket_ops.basket_counts(b))
    sets = mining.frequent_itemsets(b, floor)
    b.unpersist()
    return support.support_for_budget(counts, sets, budget, floor)


def mining_with_escalation(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                           min_count_floor: int = 2, budget: int = config.SIZE_TARGET, envs=None) -> DataFrame:
    """First support level (0 to 3) per (env, window) whose itemset count fits ``budget``.

    Escalation only raises the count, so one mining at level 0's count gives
    the itemset count of every level exactly.
    """
    b = _baskets(_inputs(spark, root, as_of), windows)
    b = (b.where(F.col("env").isin(list(envs))) if envs else b).persist()
    counts = materialize(basket_ops.basket_counts(b))
    levels = None
    for level in range(4):
        p = support.support_policy(counts, level).select(
            "env", "window_days", F.lit(level).alias("level"),
            F.greatest("min_count", F.lit(int(min_count_floor))).cast("bigint").alias("min_count"))
        levels = p if levels is None else levels.unionByName(p)
    levels = materialize(levels)
    base = levels.where(F.col("level") == 0).select("env", "window_days", "min_count")
    sets = mining.frequent_itemsets(b, base)
    b.unpersist()
    return support.mining_with_escalation(support.counts_at_levels(sets, levels), budget)


# ---------------------------------------------------------------- text round trips

def itemset_text_roundtrip(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Itemsets written as '{1,2}: 3' lines and parsed back."""
    path = fresh_dir(spark, "itemset-text")
    formats.write_itemsets(frequent_itemsets(spark, root, as_of), path)
    return formats.read_itemsets(spark, path).select(*ITEMSET_COLS)


def rule_text_roundtrip(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rules written as '{1,2} => {3}: 0.5' lines and parsed back."""
    path = fresh_dir(spark, "rule-text")
    formats.write_rules(copurchase_rules(spark, root, as_of), path)
    return formats.read_rules(spark, path).select(*RULE_COLS)


def keyword_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Item keywords written as delimited text and read back."""
    path = fresh_dir(spark, "keyword-text")
    formats.write_keywords(item_keywords(spark, root), path)
    return formats.read_keywords(spark, path).select("env", "item_id", "tenant_id", "keywords")


def order_item_csv_roundtrip(spark: SparkSession, root: str, as_of=AS_OF, run_date=None,
                             store_root: str | None = None) -> DataFrame:
    """Order items written as headerless comma-separated text per env and run date and read back.

    Writing again to the same store replaces the run date's order items.
    """
    ctx = _job_ctx(spark, root, "order-item-csv", as_of, store_root, run_date=run_date)
    return jobs.store_order_items(ctx, _order_items(ctx.inputs), ctx.envs())


def basket_text_roundtrip(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Baskets written as space-joined lines (at most 20 files per run) and read back."""
    path = fresh_dir(spark, "basket-text")
    formats.write_baskets(baskets(spark, root, as_of), path)
    return formats.read_baskets(spark, path).select("env", "window_days", "items")


# ---------------------------------------------------------------- catalogue and keywords

def latest_catalogue_items(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per item, from its newest export."""
    return catalogue.latest_catalogue_items(_inputs(spark, root).items()).select(
        "env", "item_id", "tenant_id", "item_name", "short_name", "cdate")


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """The text each item's keywords are cut from."""
    return catalogue.display_names(catalogue.latest_catalogue_items(_inputs(spark, root).items()))


def _tokens(inp: Inputs, latest: DataFrame) -> DataFrame:
    return kw.item_tokens(catalogue.display_names(latest), inp.lexicon())


def item_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tagged tokens of each item's display name."""
    inp = _inputs(spark, root)
    return _tokens(inp, catalogue.latest_catalogue_items(inp.items()))


def _keywords(inp: Inputs, latest: DataFrame | None = None) -> DataFrame:
    latest = latest if latest is not None else catalogue.latest_catalogue_items(inp.items())
    return kw.item_keywords(latest, _tokens(inp, latest))


def item_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords of each catalogue item."""
    return _keywords(_inputs(spark, root))


# ---------------------------------------------------------------- attribution

def _lookup(inp: Inputs, with_keywords: bool = True) -> DataFrame:
    latest = catalogue.latest_catalogue_items(inp.items())
    return attribution.member_lookup(latest, _keywords(inp, latest) if with_keywords else None)


def _members(inp: Inputs, with_keywords: bool = True, **prune) -> DataFrame:
    return attribution.itemset_members(_pruned(inp, **prune), _lookup(inp, with_keywords))


def itemset_members(spark: SparkSession, root: str, as_of=AS_OF, **prune) -> DataFrame:
    """Each member of each pruned itemset with its tenant and keywords."""
    return _members(_inputs(spark, root, as_of), **prune).select(
        "env", "window_days", "items", "item_id", "tenant_id", "keywords")


def attributed_itemsets(spark: SparkSession, root: str, as_of=AS_OF, **prune) -> DataFrame:
    """Each pruned itemset with its owning tenant and keyword union."""
    return attribution.attributed_itemsets(_members(_inputs(spark, root, as_of), **prune))


def cross_tenant_itemsets(spark: SparkSession, root: str, as_of=AS_OF, **prune) -> DataFrame:
    """Itemsets whose known members span several tenants."""
    return attribution.cross_tenant_itemsets(
        _members(_inputs(spark, root, as_of), with_keywords=False, **prune))


def _rule_members(spark, root, as_of, **rule_params) -> DataFrame:
    inp = _inputs(spark, root, as_of)
    return attribution.rule_members(copurchase_rules(spark, root, as_of, **rule_params), _lookup(inp, False))


def rule_members(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                 min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """Each item on either side of each rule with its tenant."""
    return _rule_members(spark, root, as_of, min_count=min_count, min_confidence=min_confidence).drop("confidence")


def attributed_rules(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                     min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """Each rule with its tenant when all its items share one."""
    return attribution.attributed_rules(
        _rule_members(spark, root, as_of, min_count=min_count, min_confidence=min_confidence))


# ---------------------------------------------------------------- serving

def slot_routing(spark: SparkSession, root: str, as_of=AS_OF, envs=None) -> DataFrame:
    """Current refresh cycle and the slot table each env (by default all in the tables) writes in it."""
    return publish.slot_routing(publish.env_frame(spark, envs or _inputs(spark, root).envs()), as_of)


def _served(spark, root, name) -> DataFrame:
    return _inputs(spark, root).raw(name)


def freshness_gate(spark: SparkSession, root: str, as_of=AS_OF, envs=None) -> DataFrame:
    """Per env: fresh row counts per window in the current slot, and readiness."""
    routing = slot_routing(spark, root, as_of, envs or _inputs(spark, root).envs(("served_groups",)))
    return publish.freshness_gate(_served(spark, root, "served_groups"), routing)


def pointer_update(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The pointer table with every ready env moved to its fresh slot."""
    return publish.pointer_update(_served(spark, root, "slot_pointer"),
                                  freshness_gate(spark, root, as_of))


def active_item_groups(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The served item groups readers currently see, with what jobs published in ``store_root``."""
    if store_root:
        return jobs.readers_groups(jobs.JobContext.open(spark, root, store_root))
    return publish.active_item_groups(_served(spark, root, "served_groups"),
                                      _served(spark, root, "slot_pointer"))


def keyword_group_index(spark: SparkSession, root: str) -> DataFrame:
    """Search table from a keyword to the item groups that readers see, per merchant."""
    return publish.keyword_group_index(active_item_groups(spark, root))


def publication_preview(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Item groups that readers would gain, lose or see recounted once pointers name the current slots."""
    pointer = _served(spark, root, "slot_pointer")
    routing = publish.slot_routing(publish.pointer_envs(pointer), as_of)
    return publish.publication_preview(_served(spark, root, "served_groups"), pointer, routing)


def tenant_item_groups(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Each tenant's most frequent item groups per env and window, as readers see them."""
    return publish.tenant_item_groups(active_item_groups(spark, root), top)


def tenant_top_rules(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Each tenant's strongest served co-purchase rules per env and window."""
    return publish.tenant_top_rules(_served(spark, root, "served_rules"), top)


def served_group_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Served item-group rows stored more than once."""
    return publish.served_group_repeats(_served(spark, root, "served_groups"))


def _job_ctx(spark, root, label, as_of=AS_OF, store_root=None, **params) -> jobs.JobContext:
    return jobs.JobContext.open(spark, root, store_root or fresh_dir(spark, label), as_of, **params)


def item_group_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None, windows=config.WINDOWS, min_count: int = 2,
                   target: int = config.SIZE_TARGET, trigger: int | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Owned, keyword-labelled item groups, stored and loaded into the slot tables."""
    ctx = _job_ctx(spark, root, "item-group-job", as_of, store_root, min_count_floor=min_count,
                   target=target, trigger=trigger, use_policy=False)
    return jobs.item_group_job(ctx, envs, windows)


def item_group_sharded_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None,
                           windows=config.WINDOWS, min_count: int = 2, target: int = config.SIZE_TARGET,
                           trigger: int | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Item groups claimed shard by shard over tenants (opt-in attribution)."""
    ctx = _job_ctx(spark, root, "item-group-sharded", as_of, store_root, min_count_floor=min_count,
                   target=target, trigger=trigger, use_policy=False)
    return jobs.item_group_job(ctx, envs, windows, sharded=True)


def item_group_file_lines(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Item groups as the five-field delimited lines stored per env and window."""
    groups = item_group_job(spark, root, as_of)
    return groups.select("env", "window_days", formats.item_group_line(groups).alias("line"))


def expire_and_append(spark: SparkSession, root: str, as_of=AS_OF, env: str = "v1",
                      window_days: int = 7) -> DataFrame:
    """One window of a slot table refreshed: old-cycle rows dropped, new groups appended."""
    _, start, _ = refresh_cycle(as_of)
    routing = {r["env"]: r["table_name"] for r in slot_routing(spark, root, as_of, [env]).collect()}
    groups = item_group_job(spark, root, as_of, [env], [window_days])
    rows = publish.served_group_rows(groups, F.lit(routing[env]))
    return publish.expire_and_append(_served(spark, root, "served_groups"), rows, routing[env],
                                      window_days, start)


def tenant_rule_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None, level: int = 0,
                    min_count_floor: int = 2,
                    store_root: str | None = None) -> DataFrame:
    """Ranked, attributed 180-day rules, stored and loaded into the rule table."""
    ctx = _job_ctx(spark, root, "tenant-rule-job", as_of, store_root, level=level, min_count_floor=min_count_floor)
    return jobs.tenant_rule_job(ctx, envs)


def tenant_rule_records_roundtrip(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Attributed rules stored as JSON records per env and window and read back."""
    ctx = _job_ctx(spark, root, "tenant-rule-records", as_of)
    rows = jobs.tenant_rules(ctx, ctx.envs())
    path = fresh_dir(spark, "tenant-rule-records")
    formats.write_tenant_rules(rows, path)
    return formats.read_tenant_rules(spark, path)


def replace_slice(spark: SparkSession, root: str, as_of=AS_OF, env: str = "v1",
                  window_days: int = config.RULE_WINDOW, store_root: str | None = None) -> DataFrame:
    """The served rule table after one (env, window) slice is replaced by new rules; only the slice is written."""
    ctx = _job_ctx(spark, root, "replace-slice", as_of, store_root)
    new = publish.served_rule_rows(jobs.tenant_rules(ctx, [env])).withColumn("timefield", F.lit(str(window_days)))
    ctx.serving.replace_rules([(env, window_days)], new)
    return ctx.serving.rules()


# ---------------------------------------------------------------- jobs

def order_item_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None,
                   scope_tenant: bool = False,
                   run_date=None, store_root: str | None = None) -> DataFrame:
    """Nightly join run: order items stored per env and run date."""
    return jobs.order_item_job(_job_ctx(spark, root, "order-item-job", as_of, store_root, run_date=run_date, scope_tenant=scope_tenant),
                               envs)


def basket_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None,
               windows=config.WINDOWS,
               run_date=None, store_root: str | None = None) -> DataFrame:
    """Nightly basket run: basket text per env, window and run date."""
    return jobs.basket_job(_job_ctx(spark, root, "basket-job", as_of, store_root, run_date=run_date), envs, windows)


def itemset_mining_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None,
                       windows=config.WINDOWS, level: int = 0, min_count_floor: int = 2,
                       store_root: str | None = None) -> DataFrame:
    """Nightly mining run at the policy's support, stored as itemset text."""
    ctx = _job_ctx(spark, root, "itemset-mining-job", as_of, store_root, level=level, min_count_floor=min_count_floor)
    return jobs.itemset_mining_job(ctx, envs, windows)


def incremental_mining_job(spark: SparkSession, root: str, as_of=AS_OF, previous=config.PREVIOUS_AS_OF, windows=config.WINDOWS,
                           min_count: int = 2, store_root: str | None = None) -> DataFrame:
    """Itemsets whose counts changed since the previous run, from that run's stored counts."""
    ctx = _job_ctx(spark, root, "incremental-mining", as_of, store_root)
    before = jobs.JobContext(Inputs(spark, root, previous), ctx.store)
    return incremental.incremental_mining_job(ctx, before, windows, min_count)


def rule_mining_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None, level: int = 0,
                    min_count_floor: int = 2,
                    store_root: str | None = None) -> DataFrame:
    """Rules of each env's 180-day run, stored as rule text."""
    ctx = _job_ctx(spark, root, "rule-mining-job", as_of, store_root, level=level, min_count_floor=min_count_floor)
    return jobs.rule_mining_job(ctx, envs)


def threshold_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None, windows=config.WINDOWS,
                  target: int = config.SIZE_TARGET, trigger: int | None = None,
                  store_root: str | None = None) -> DataFrame:
    """Size thresholds of the stored runs, stored only for oversized runs."""
    ctx = _job_ctx(spark, root, "threshold-job", as_of, store_root, target=target, trigger=trigger)
    return jobs.threshold_job(ctx, envs, windows)


def prune_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None, windows=config.WINDOWS,
              target: int = config.SIZE_TARGET, trigger: int | None = None,
              store_root: str | None = None) -> DataFrame:
    """Pruned itemsets stored for the oversized runs."""
    ctx = _job_ctx(spark, root, "prune-job", as_of, store_root, target=target, trigger=trigger)
    return jobs.prune_job(ctx, envs, windows)


def keyword_job(spark: SparkSession, root: str, envs=None, run_date=None, store_root: str | None = None) -> DataFrame:
    """Nightly keyword run: keyword text stored per env and run date."""
    ctx = _job_ctx(spark, root, "keyword-job", AS_OF, store_root, run_date=run_date)
    return jobs.keyword_job(ctx, envs)


def publish_job(spark: SparkSession, root: str, as_of=AS_OF, envs=None,
                store_root: str | None = None) -> DataFrame:
    """Pointer switched to each ready env's fresh slot; written last."""
    return jobs.publish_job(_job_ctx(spark, root, "publish-job", as_of, store_root), envs)


def env_refresh_job(spark: SparkSession, root: str, as_of=AS_OF, env: str = "v1", level: int = 0,
                    min_count_floor: int = 2, target: int = config.SIZE_TARGET,
                    trigger: int | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Raw snapshot to published slot for one env; returns the env's slot table."""
    ctx = _job_ctx(spark, root, f"env-refresh-{env}", as_of, store_root, level=level,
                   min_count_floor=min_count_floor, target=target, trigger=trigger)
    return jobs.env_refresh(ctx, env)


def all_env_refresh(spark: SparkSession, root: str, as_of=AS_OF, level: int = 0, min_count_floor: int = 2,
                    target: int = config.SIZE_TARGET, trigger: int | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Refresh and publish every env of the run date's snapshot; returns the item groups readers then see."""
    ctx = _job_ctx(spark, root, "all-env-refresh", as_of, store_root, level=level,
                   min_count_floor=min_count_floor, target=target, trigger=trigger)
    jobs.refresh(ctx, ctx.inputs.snapshot_envs(ctx.run_date))
    return jobs.readers_groups(ctx)


def slot_release_job(spark: SparkSession, root: str, as_of=AS_OF, env: str | None = None, level: int = 0,
                     min_count_floor: int = 2, target: int = config.SIZE_TARGET, trigger: int | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Release an env's refreshed windows in one step; returns what its readers get before, during and after."""
    ctx = _job_ctx(spark, root, "slot-release", as_of, store_root, level=level,
                   min_count_floor=min_count_floor, target=target, trigger=trigger)
    return releases.slot_release(ctx, [env] if env else None)


def resume_env_refresh(spark: SparkSession, root: str, store_root: str, as_of=AS_OF, env: str = "v1",
                       level: int = 0, min_count_floor: int = 2, target: int = config.SIZE_TARGET,
                       trigger: int | None = None) -> DataFrame:
    """Finish an env refresh in an existing store, redoing only incomplete stages.

    Stages whose runs are marked complete are skipped; a stage left half
    written (files without markers) is written again from scratch.  The
    result equals an uninterrupted :func:`env_refresh_job` for the same as_of.
    """
    ctx = jobs.JobContext.open(spark, root, store_root, as_of, level=level,
                               min_count_floor=min_count_floor, target=target, trigger=trigger)
    return jobs.env_refresh(ctx, env)


def serving_db_export(spark: SparkSession, root: str, as_of=AS_OF, batch_rows: int = 1000) -> DataFrame:
    """What an export of the inactive slots and the rule slice sends, per target and batch.

    The rows are shaped as the serving database's tables; ``write_jdbc``
    (in ``cartwheel.sources.jdbc``) sends such frames in batches.  Here the
    export is summarised per target table and env: rows and batches.
    """
    from cartwheel.sources import jdbc
    groups = _served(spark, root, "served_groups")
    pointer = _served(spark, root, "slot_pointer")
    inactive = jdbc.inactive_slot_rows(groups, pointer)
    rules = _served(spark, root, "served_rules").where(F.col("timefield") == str(config.RULE_WINDOW))
    frames = [jdbc.group_export_frame(inactive).select(F.lit("item_group").alias("target"), "env"),
              jdbc.rule_export_frame(rules).select(F.lit("tenant_rule").alias("target"), "env")]
    both = frames[0].unionByName(frames[1])
    return (both.groupBy("target", "env").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("batches", F.ceil(F.col("row_count") / F.lit(batch_rows)).cast("bigint")))


# ---------------------------------------------------------------- recommendations

def basket_recommendations(spark: SparkSession, root: str, as_of=AS_OF, min_count: int = 2,
                           min_confidence: float = config.MIN_CONFIDENCE) -> DataFrame:
    """For each 7-day basket, the items that 180-day rules predict."""
    inp = _inputs(spark, root, as_of)
    b = materialize(_baskets(inp, [7, 180]))
    sets = mining.frequent_itemsets(b.where(F.col("window_days") == 180), min_count)
    rules = mining.copurchase_rules(sets, min_confidence)
    singles = sets.where(F.size("items") == 1).select("env", F.col("items")[0].alias("item_id"), "freq")
    recent = b.where(F.col("window_days") == 7)
    return recommend.recommend(recent, rules, singles)



# ---------------------------------------------------------------- streams

def _resolved_stream(spark, root, lines_source, as_of, run_date, files_per_batch):
    inp = _inputs(spark, root, as_of, run_date)
    raw = streams.line_stream(spark, lines_source or f"{root.rstrip('/')}/detail_lines.parquet",
                              files_per_batch)
    return streams.resolved_stream(raw, inp.headers(), inp.skus(), inp.items(), as_of, inp.run_date)


def _same_windows(spark: SparkSession, work: str, as_of) -> None:
    """Refuse to resume a stream whose state was cut to the windows of another instant."""
    store = RunStore(spark, work)
    known = store.read_text(f"{work}/as_of")
    if known is None:
        store.write_text(f"{work}/as_of", str(as_of))
    elif known != str(as_of):
        raise ValueError(f"the stream in {work} keeps the windows of {known}; use a new folder for {as_of}")


def stream_order_items(spark: SparkSession, root: str, as_of=AS_OF, run_date=None,
                       lines_source: str | None = None, work_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Order items resolved continuously from streamed order lines.

    ``work_dir`` keeps the sink and checkpoint; calling again with the same
    folder resumes from the checkpoint and processes only new files.
    """
    work = work_dir or fresh_dir(spark, "stream-order-items")
    resolved = _resolved_stream(spark, root, lines_source, as_of, run_date, files_per_batch)
    streams.stream_order_items(resolved, f"{work}/sink", f"{work}/checkpoint")
    return scan_optional(spark, f"{work}/sink", "env string, order_id bigint, item_id bigint, created_at timestamp_ntz")


def stream_baskets(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                   lines_source: str | None = None, work_dir: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Per-order baskets kept as streaming state while order lines arrive."""
    work = work_dir or fresh_dir(spark, "stream-baskets")
    _same_windows(spark, work, as_of)
    resolved = _resolved_stream(spark, root, lines_source, as_of, None, files_per_batch)
    streams.stream_baskets(resolved, as_of, f"{work}/log", f"{work}/checkpoint", windows)
    return streams.current_baskets(spark, f"{work}/log")


def stream_pair_counts(spark: SparkSession, root: str, as_of=AS_OF, windows=config.WINDOWS,
                       lines_source: str | None = None, work_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Running counts of item pairs bought in the same order."""
    work = work_dir or fresh_dir(spark, "stream-pairs")
    _same_windows(spark, work, as_of)
    resolved = _resolved_stream(spark, root, lines_source, as_of, None, files_per_batch)
    streams.stream_baskets(resolved, as_of, f"{work}/log", f"{work}/checkpoint", windows)
    return streams.pair_counts(streams.current_baskets(spark, f"{work}/log"))
