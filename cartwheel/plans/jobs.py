"""The nightly jobs, from raw snapshots to a published serving slot.

Each job reads the outputs its predecessors stored for the run date, writes
its own through the run store and marks each (env[, window]) run complete
only after its files are written.  A job asked for a run whose inputs are not
complete runs the missing predecessor first, so any job can be started on its
own, and :func:`env_refresh` simply asks for every stage in order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import to_date
from cartwheel.operators import (attribution, baskets as basket_ops, catalogue, keywords as kw,
                                 mining, publish, ranking, resolve, support)
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.serving import ServingTables
from cartwheel.plans.store import RunStore
from cartwheel.sources import formats, parsers
from cartwheel.sources.tables import has_rows, union_sources


@dataclass
class JobContext:
    """One run date of the pipeline: its inputs, its store and its parameters."""

    inputs: Inputs
    store: RunStore
    level: int = 0
    min_count_floor: int = 2
    target: int = config.SIZE_TARGET
    trigger: int | None = None
    scope_tenant: bool = False
    use_policy: bool = True
    extra_item_sources: list[str] = field(default_factory=list)
    _serving: ServingTables | None = field(default=None, repr=False)

    def __post_init__(self):
        # Each stage depends on its own parameters and on those of the stages before it.
        orders = ["scope_tenant"]
        mined = orders + ["level", "min_count_floor", "use_policy"]
        sized = mined + ["target", "trigger"]
        needs = (dict.fromkeys(["order_items", "baskets"], orders) | dict.fromkeys(["itemsets", "rules", "tenant_rules"], mined)
                 | dict.fromkeys(["thresholds", "pruned", "item_groups", "item_groups_sharded"], sized))
        usual = {f.name: f.default for f in fields(self)}
        named = {stage: ",".join(f"{x}={getattr(self, x)}" for x in names if getattr(self, x) != usual[x]) for stage, names in needs.items()}
        self.store = RunStore(self.store.spark, self.store.root, named)

    @classmethod
    def open(cls, spark: SparkSession, tables_root: str, store_root: str,
             as_of=config.DEFAULT_AS_OF, run_date=None, **params) -> "JobContext":
        return cls(Inputs(spark, tables_root, as_of, run_date), RunStore(spark, store_root), **params)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @property
    def as_of(self):
        return self.inputs.as_of

    @property
    def run_date(self):
        """Date that labels the run's stored outputs (the date of as_of when the
        inputs are each env's newest snapshot)."""
        rd = self.inputs.run_date
        return to_date(self.as_of) if rd == parsers.LATEST else to_date(rd)

    @property
    def serving(self) -> ServingTables:
        if self._serving is None:
            self._serving = ServingTables(self.store, self.inputs.raw("served_groups"),
                                          self.inputs.raw("served_rules"),
                                          self.inputs.raw("slot_pointer"))
        return self._serving

    def envs(self, envs=None) -> list[str]:
        """The given envs, or all that the tables hold."""
        return list(envs) if envs else self.inputs.envs()


def _env_runs(envs) -> list[tuple]:
    return [(("env", e),) for e in envs]


def _window_runs(envs, windows) -> list[tuple]:
    return [(("env", e), ("window_days", int(w))) for e in envs for w in windows]


def _only_envs(df: DataFrame, envs) -> DataFrame:
    return df.where(F.col("env").isin(list(envs)))


# ---------------------------------------------------------------- orders

def order_item_job(ctx: JobContext, envs=None) -> DataFrame:
    """Resolve the run date's order snapshot to order items and store them.

    Malformed raw lines are stored beside them as a quarantine.  A rerun
    writes a fresh attempt that replaces the run date's output.  Without
    ``envs``, every env with rows in one of the four raw exports takes part.
    """
    inp = ctx.inputs
    envs = list(envs) if envs else inp.envs(("header_lines", "detail_lines", "sku_lines", "item_lines"))
    headers = _only_envs(inp.headers(), envs)
    lines = _only_envs(inp.lines(), envs)
    joined = resolve.join_order_lines(headers, lines, ctx.as_of)
    items = resolve.resolve_order_items(joined, _only_envs(inp.skus(), envs),
                                        _only_envs(inp.items(), envs), ctx.scope_tenant)
    bad = _only_envs(parsers.malformed_lines(
        parsers.snapshot_of(inp.raw("header_lines"), inp.run_date),
        parsers.snapshot_of(inp.raw("detail_lines"), inp.run_date),
        inp.raw("sku_lines"), inp.raw("item_lines")), envs)
    ctx.store.commit("malformed", ctx.run_date, _env_runs(envs),
                     lambda p: bad.write.partitionBy("env").parquet(p))
    return store_order_items(ctx, items, envs)


def store_order_items(ctx: JobContext, items: DataFrame, envs) -> DataFrame:
    """Make ``items`` the run date's order items of ``envs`` and read them back."""
    ctx.store.commit("order_items", ctx.run_date, _env_runs(envs),
                     lambda p: formats.write_order_items(items, p))
    return stored_order_items(ctx, envs)


def stored_order_items(ctx: JobContext, envs) -> DataFrame:
    """Order items committed for the run date, per env."""
    return ctx.store.read("order_items", ctx.run_date, _env_runs(envs),
                          lambda p: formats.read_order_items(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame([], formats.ORDER_ITEM_TEXT_SCHEMA)
                          .select("env", "order_id", "item_id", "created_at"))


def _ensure_order_items(ctx: JobContext, envs) -> None:
    missing = [e for e in envs if not ctx.store.is_complete("order_items", ctx.run_date, (("env", e),))]
    if missing:
        order_item_job(ctx, missing)


def basket_job(ctx: JobContext, envs=None, windows=config.WINDOWS) -> DataFrame:
    """Cut the stored order items to each window and store basket text."""
    envs = ctx.envs(envs)
    _ensure_order_items(ctx, envs)
    baskets = basket_ops.build_baskets(stored_order_items(ctx, envs), ctx.as_of, windows)
    ctx.store.commit("baskets", ctx.run_date, _window_runs(envs, windows),
                     lambda p: formats.write_baskets(baskets, p))
    return baskets


def _stored_baskets(ctx: JobContext, runs) -> DataFrame:
    missing = [r for r in runs if not ctx.store.is_complete("baskets", ctx.run_date, r)]
    if missing:
        envs = sorted({dict(r)["env"] for r in missing})
        windows = sorted({dict(r)["window_days"] for r in missing})
        basket_job(ctx, envs, windows)
    return ctx.store.read("baskets", ctx.run_date, runs, lambda p: formats.read_baskets(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame(
                              [], "env string, window_days int, items array<bigint>"))


# ---------------------------------------------------------------- mining

def mining_counts(ctx: JobContext, baskets: DataFrame, level: int | None = None) -> DataFrame:
    """(env, window_days, n_baskets, min_count) the mining job uses at ``level``."""
    level = ctx.level if level is None else level
    policy = support.support_policy(basket_ops.basket_counts(baskets), level)
    count = F.col("min_count") if ctx.use_policy else F.lit(0)
    return policy.select("env", "window_days", "n_baskets",
                         F.greatest(count, F.lit(int(ctx.min_count_floor))).cast("bigint").alias("min_count"))


def itemset_mining_job(ctx: JobContext, envs=None, windows=config.WINDOWS, runs=None) -> DataFrame:
    """Mine each (env, window) at its policy count and store itemset text.

    Runs already complete for the run date are not mined again.  ``runs``
    (a list of run keys) overrides the envs-by-windows grid.
    """
    runs = list(runs) if runs is not None else _window_runs(ctx.envs(envs), windows)
    todo = [r for r in runs if not ctx.store.is_complete("itemsets", ctx.run_date, r)]
    if todo:
        contents = mining.alike_baskets(_stored_baskets(ctx, todo))
        itemsets = mining.frequent_itemsets(contents, mining_counts(ctx, contents))
        ctx.store.commit("itemsets", ctx.run_date, todo, lambda p: formats.write_itemsets(itemsets, p))
    return stored_itemsets(ctx, runs)


def stored_itemsets(ctx: JobContext, runs, stage: str = "itemsets") -> DataFrame:
    """Itemsets committed for the runs (raw, or pruned with ``stage="pruned"``)."""
    return ctx.store.read(stage, ctx.run_date, runs, lambda p: formats.read_itemsets(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame([], mining.ITEMSET_SCHEMA))


def rule_mining_job(ctx: JobContext, envs=None) -> DataFrame:
    """Rules of the 180-day itemsets, stored as rule text per env."""
    envs = ctx.envs(envs)
    runs = _window_runs(envs, [config.RULE_WINDOW])
    todo = [r for r in runs if not ctx.store.is_complete("rules", ctx.run_date, r)]
    if todo:
        itemsets = itemset_mining_job(ctx, [dict(r)["env"] for r in todo], [config.RULE_WINDOW])
        rules = mining.copurchase_rules(itemsets, config.MIN_CONFIDENCE)
        ctx.store.commit("rules", ctx.run_date, todo, lambda p: formats.write_rules(rules, p))
    return ctx.store.read("rules", ctx.run_date, runs, lambda p: formats.read_rules(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame([], mining.RULE_SCHEMA))


def threshold_job(ctx: JobContext, envs=None, windows=config.WINDOWS) -> DataFrame:
    """Size threshold of each stored run, stored only for oversized runs."""
    envs = ctx.envs(envs)
    runs = _window_runs(envs, windows)
    todo = [r for r in runs if not ctx.store.is_complete("thresholds", ctx.run_date, r)]
    if todo:
        itemsets = itemset_mining_job(ctx, sorted({dict(r)["env"] for r in todo}),
                                      sorted({dict(r)["window_days"] for r in todo}))
        t = (support.size_threshold(itemsets, ctx.target, ctx.trigger).where(F.col("triggered"))
             .select("env", "window_days", "n_itemsets", "keep_quantile", "threshold"))
        ctx.store.commit("thresholds", ctx.run_date, todo, lambda p: formats.write_thresholds(t, p))
    return stored_thresholds(ctx, runs)


def stored_thresholds(ctx: JobContext, runs) -> DataFrame:
    """Thresholds stored for the runs; untriggered runs have none."""
    schema = "env string, window_days int, n_itemsets bigint, keep_quantile double, threshold double"
    return ctx.store.read("thresholds", ctx.run_date, runs,
                          lambda p: ctx.spark.read.schema(schema).parquet(p),
                          lambda: ctx.spark.createDataFrame([], schema)) \
        .select("env", "window_days", "n_itemsets", "keep_quantile", "threshold")


def prune_job(ctx: JobContext, envs=None, windows=config.WINDOWS) -> DataFrame:
    """Store pruned itemset text for the runs that have a stored threshold."""
    envs = ctx.envs(envs)
    runs = _window_runs(envs, windows)
    thresholds = threshold_job(ctx, envs, windows)
    oversized = {(r["env"], r["window_days"]) for r in thresholds.select("env", "window_days").collect()}
    pruned_runs = [r for r in runs if (dict(r)["env"], dict(r)["window_days"]) in oversized]
    todo = [r for r in pruned_runs if not ctx.store.is_complete("pruned", ctx.run_date, r)]
    if todo:
        pruned = support.prune_itemsets(stored_itemsets(ctx, todo),
                                        thresholds.join(ctx.spark.createDataFrame(
                                            [tuple(v for _, v in r) for r in todo],
                                            "env string, window_days int"), ["env", "window_days"]))
        ctx.store.commit("pruned", ctx.run_date, todo, lambda p: formats.write_itemsets(pruned, p))
    return stored_itemsets(ctx, pruned_runs, "pruned")


def serving_itemsets(ctx: JobContext, envs, windows) -> DataFrame:
    """Itemsets to publish: the pruned ones where a threshold was stored, else the raw ones."""
    runs = _window_runs(envs, windows)
    pruned = prune_job(ctx, envs, windows)
    pruned_runs = {tuple(v for _, v in r) for r in runs if ctx.store.is_complete("pruned", ctx.run_date, r)}
    raw_runs = [r for r in runs if tuple(v for _, v in r) not in pruned_runs]
    return pruned.unionByName(stored_itemsets(ctx, raw_runs))


# ---------------------------------------------------------------- keywords and attribution

def catalogue_for(ctx: JobContext, envs=None) -> DataFrame:
    """Catalogue items of every export, from the main and any extra sources; of all envs if none are given."""
    raw = union_sources(ctx.spark, [f"{ctx.inputs.root.rstrip('/')}/item_lines.parquet"]
                        + list(ctx.extra_item_sources))
    items = parsers.catalogue_items(raw)
    return _only_envs(items, envs) if envs else items.where("env is not null")


def keyword_job(ctx: JobContext, envs=None) -> DataFrame:
    """Cut catalogue names into keywords and store keyword text per env.

    Envs without catalogue rows store and return nothing; without ``envs``,
    every env of the catalogue takes part.
    """
    latest = catalogue.latest_catalogue_items(catalogue_for(ctx, envs)).persist()
    present = []
    if has_rows(latest):
        present = sorted(r["env"] for r in latest.select("env").distinct().collect())
    if present:
        tokens = kw.item_tokens(catalogue.display_names(latest), ctx.inputs.lexicon())
        words = kw.item_keywords(latest, tokens)
        ctx.store.commit("keywords", ctx.run_date, _env_runs(present),
                         lambda p: formats.write_keywords(words, p))
    latest.unpersist()
    return stored_keywords(ctx, envs or present)


def stored_keywords(ctx: JobContext, envs) -> DataFrame:
    """Item keywords committed for the run date, per env."""
    return ctx.store.read("keywords", ctx.run_date, _env_runs(envs),
                          lambda p: formats.read_keywords(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame(
                              [], "env string, item_id bigint, tenant_id bigint, keywords array<string>"))


def _keywords_for(ctx: JobContext, envs) -> DataFrame:
    if any(not ctx.store.is_complete("keywords", ctx.run_date, r) for r in _env_runs(envs)):
        keyword_job(ctx, envs)
    return stored_keywords(ctx, envs)


def routing_for(ctx: JobContext, envs) -> DataFrame:
    """Refresh cycle and slot table of each env at the run instant."""
    return publish.slot_routing(publish.env_frame(ctx.spark, envs), ctx.as_of)


def item_groups(ctx: JobContext, envs, windows, sharded: bool = False) -> DataFrame:
    """Owned, keyword-labelled item groups of the runs, stamped with the run time."""
    itemsets = serving_itemsets(ctx, envs, windows)
    latest = catalogue.latest_catalogue_items(catalogue_for(ctx, envs))
    lookup = attribution.member_lookup(latest, _keywords_for(ctx, envs))
    members = attribution.itemset_members(itemsets, lookup)
    if sharded:
        owned = attribution.attributed_itemsets_sharded(members)
    else:
        owned, _ = attribution.split_attributed(attribution.attributed_itemsets(members))
    return attribution.stamp_run(owned, ctx.as_of)


def item_group_job(ctx: JobContext, envs=None, windows=config.WINDOWS, sharded: bool = False) -> DataFrame:
    """Attribute the runs' itemsets, store item-group text and load the slot tables.

    Each (env, window) slice of the slot chosen by the refresh cycle is
    replaced outright, so a rerun leaves exactly one copy.  The run is marked
    complete after its slice is loaded.
    """
    envs = ctx.envs(envs)
    runs = _window_runs(envs, windows)
    groups = item_groups(ctx, envs, windows, sharded).persist()
    lines = groups.select("env", "window_days", formats.item_group_line(groups).alias("line"))
    stage = "item_groups_sharded" if sharded else "item_groups"
    routes = {r["env"]: r["table_name"] for r in routing_for(ctx, envs).collect()}

    def write(path: str) -> None:
        formats.write_item_group_lines(lines, f"{path}/lines")
        groups.write.partitionBy("env", "window_days").parquet(f"{path}/rows")
        if not sharded:
            table = F.create_map(*[x for e in envs for x in (F.lit(e), F.lit(routes[e]))])[F.col("env")]
            ctx.serving.replace_groups([(routes[e], e, int(w)) for e in envs for w in windows],
                                       publish.served_group_rows(groups, table))

    ctx.store.commit(stage, ctx.run_date, runs, write)
    groups.unpersist()
    return stored_item_groups(ctx, runs, stage)


def stored_item_groups(ctx: JobContext, runs, stage: str = "item_groups") -> DataFrame:
    """Item groups committed for the runs."""
    schema = ("items array<bigint>, freq bigint, tenant_id bigint, keywords array<string>, "
              "computed_at timestamp_ntz, env string, window_days int")
    return ctx.store.read(stage, ctx.run_date, runs,
                          lambda p: ctx.spark.read.schema(schema).parquet(f"{p}/rows"),
                          lambda: ctx.spark.createDataFrame([], schema)) \
        .select("env", "window_days", "items", "freq", "tenant_id", "keywords", "computed_at")


def tenant_rules(ctx: JobContext, envs) -> DataFrame:
    """Ranked, attributed 180-day rules stamped with the run time."""
    rules = rule_mining_job(ctx, envs)
    ranked = ranking.ranked_rules(rules)
    latest = catalogue.latest_catalogue_items(catalogue_for(ctx, envs))
    members = attribution.rule_members(ranked, attribution.member_lookup(latest))
    return attribution.stamp_run(attribution.attributed_rules(members), ctx.as_of)


def tenant_rule_job(ctx: JobContext, envs=None) -> DataFrame:
    """Store attributed rule records and replace each env's 180-day rule slice."""
    envs = ctx.envs(envs)
    runs = _window_runs(envs, [config.RULE_WINDOW])
    rows = tenant_rules(ctx, envs).persist()

    def write(path: str) -> None:
        formats.write_tenant_rules(rows, path)
        ctx.serving.replace_rules([(e, config.RULE_WINDOW) for e in envs], publish.served_rule_rows(rows))

    ctx.store.commit("tenant_rules", ctx.run_date, runs, write)
    rows.unpersist()
    return ctx.store.read("tenant_rules", ctx.run_date, runs,
                          lambda p: formats.read_tenant_rules(ctx.spark, p),
                          lambda: ctx.spark.createDataFrame([], formats.TENANT_RULE_SCHEMA)
                          .select("env", "window_days", "antecedent", "consequent", "confidence",
                                  "rank", "tenant_id", "same_tenant", "computed_at"))


# ---------------------------------------------------------------- publication

def publish_job(ctx: JobContext, envs=None) -> DataFrame:
    """Move each ready env's pointer to its fresh slot; write the pointer last.  By default all envs with served groups."""
    envs = list(envs) if envs else sorted(row.env for row in ctx.serving.groups().select("env").distinct().collect())
    gate = publish.freshness_gate(ctx.serving.groups(), routing_for(ctx, envs))
    ready = gate.where("ready").select("env", "table_name").collect()  # one row per env
    ctx.serving.move_pointers({f"item_group_{row.env}": row.table_name for row in ready})
    names = [f"item_group_{e}" for e in envs]
    return ctx.serving.pointer().where(F.col("tablename").isin(names))


def readers_groups(ctx: JobContext) -> DataFrame:
    """The item groups readers see, as the serving tables stand."""
    return publish.active_item_groups(ctx.serving.groups(), ctx.serving.pointer())


def env_refresh(ctx: JobContext, env: str, stop_after: str | None = None) -> DataFrame:
    """Refresh one env (see :func:`refresh`) and return its slot table."""
    refresh(ctx, [env], stop_after)
    table = {r["env"]: r["table_name"] for r in routing_for(ctx, [env]).collect()}[env]
    return ctx.serving.groups().where((F.col("table_name") == table) & (F.col("env") == env))


def refresh(ctx: JobContext, envs: list[str], stop_after: str | None = None) -> None:
    """Raw snapshot to published slots, each stage for all ``envs`` at once, skipping completed runs.

    ``stop_after`` names a stage after which the run stops, as a job cut
    short would; rerunning without it finishes from the completed stages.
    """
    if not envs:
        return
    windows = list(config.WINDOWS)
    stages = [
        ("order_items", lambda: _ensure_order_items(ctx, envs)),
        ("baskets", lambda: _stored_baskets(ctx, _window_runs(envs, windows))),
        ("itemsets", lambda: itemset_mining_job(ctx, envs, windows)),
        ("thresholds", lambda: threshold_job(ctx, envs, windows)),
        ("pruned", lambda: prune_job(ctx, envs, windows)),
        ("keywords", lambda: _keywords_for(ctx, envs)),
        ("item_groups", lambda: _unless_complete(ctx, "item_groups", _window_runs(envs, windows),
                                                 lambda: item_group_job(ctx, envs, windows))),
        ("tenant_rules", lambda: _unless_complete(ctx, "tenant_rules",
                                                  _window_runs(envs, [config.RULE_WINDOW]),
                                                  lambda: tenant_rule_job(ctx, envs))),
        ("publish", lambda: publish_job(ctx, envs)),
    ]
    for name, run in stages:
        run()
        if stop_after == name:
            raise StageStop(name)


class StageStop(RuntimeError):
    """Raised when a refresh is asked to stop after a given stage."""


def _unless_complete(ctx: JobContext, stage: str, runs, job) -> None:
    if any(not ctx.store.is_complete(stage, ctx.run_date, r) for r in runs):
        job()
