"""Itemset counts carried from one nightly run to the next.

A run stores how often each basket content occurs and the count of every frequent itemset.
The next run compares the contents.  Contents that became more or less frequent change the
counts of the sets they hold, and nothing else does: a stored count moves by that difference,
and a set that is not stored had its new count less the difference.  Sets can only have
become frequent among the items of contents that were added, so only those items are mined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import to_datetime
from cartwheel.operators import baskets as basket_ops, mining, resolve
from cartwheel.operators.containment import held_sets
from cartwheel.operators.joins import bounded_broadcast
from cartwheel.plans.jobs import JobContext
from cartwheel.session import materialize

RUN = ("env", "window_days")
COUNTED = "items array<bigint>, freq bigint, env string, window_days int"


def _baskets(ctx: JobContext, windows) -> DataFrame:
    inp = ctx.inputs
    joined = resolve.join_order_lines(inp.headers(), inp.lines(), ctx.as_of)
    return basket_ops.build_baskets(resolve.resolve_order_items(joined, inp.skus(), inp.items()), ctx.as_of, windows)


def _contents(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(*RUN, "items").agg(F.count(F.lit(1)).alias("freq"))


class CountStore:
    """Basket contents and itemset counts of each run instant, for one minimum count."""

    def __init__(self, ctx: JobContext, windows, min_count: int):
        self.ctx, self.windows = ctx, [int(w) for w in windows]
        # A run belongs to the instant that its windows end at, so runs of other instants or counts never mix.
        self.stage = f"set_counts/min_count={int(min_count)}/as_of={to_datetime(ctx.as_of):%Y%m%dT%H%M%S}"
        self.runs = [(("window_days", w),) for w in self.windows]

    def missing(self) -> list[int]:
        """Windows whose counts are not stored yet."""
        return [w for w, run in zip(self.windows, self.runs) if not self.ctx.store.is_complete(self.stage, self.ctx.run_date, run)]

    def save(self, contents: DataFrame, itemsets: DataFrame, windows: list[int]) -> None:
        """Store both for the given windows; they count once both are written."""
        def write(path: str) -> None:
            contents.write.partitionBy(*RUN).parquet(f"{path}/contents")
            itemsets.write.partitionBy(*RUN).parquet(f"{path}/itemsets")

        self.ctx.store.commit(self.stage, self.ctx.run_date, [(("window_days", w),) for w in windows], write)

    def read(self, what: str) -> DataFrame:
        """The stored ``contents`` or ``itemsets`` (env, window_days, items, freq)."""
        spark = self.ctx.spark
        rows = self.ctx.store.read(self.stage, self.ctx.run_date, self.runs, lambda path: spark.read.schema(COUNTED).parquet(f"{path}/{what}"),
                                   lambda: spark.createDataFrame([], COUNTED))
        return rows.select(*RUN, "items", "freq")


def count_changes(old_contents: DataFrame, old_sets: DataFrame, baskets: DataFrame, min_count: int) -> DataFrame:
    """(env, window_days, items, old_freq, freq) of the sets whose count changed and is or was at least ``min_count``."""
    moved = materialize(_contents(baskets).unionByName(old_contents.withColumn("freq", -F.col("freq")))
                        .groupBy(*RUN, "items").agg(F.sum("freq").alias("more")).where("more <> 0"), "moved-contents")
    touched = moved.where("more > 0").select(*RUN, F.explode("items").alias("item_id")).distinct()
    reduced = (baskets.select(*RUN, "order_id", F.explode("items").alias("item_id")).join(bounded_broadcast(touched), [*RUN, "item_id"], "left_semi")
               .groupBy(*RUN, "order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    now = mining.frequent_itemsets(reduced, min_count).withColumnRenamed("freq", "now")
    sets = materialize(old_sets.withColumnRenamed("freq", "before").join(now, [*RUN, "items"], "full"), "known-sets")
    change = (held_sets(moved, sets.select(*RUN, F.col("items").alias("members")), RUN)
              .groupBy(*RUN, F.col("members").alias("items")).agg(F.sum("more").alias("more")).where("more <> 0"))
    before = F.coalesce("before", F.col("now") - F.col("more"))
    return sets.join(change, [*RUN, "items"]).select(*RUN, "items", before.alias("old_freq"), (before + F.col("more")).alias("freq"))


def incremental_mining_job(ctx: JobContext, previous: JobContext, windows=config.WINDOWS, min_count: int = 2) -> DataFrame:
    """What changed in the itemset counts since the ``previous`` run, and the new counts stored for the next one.

    A previous run that is not in the store is mined in full first.  A repeated run starts
    from the previous run's counts again, so it finds the same changes and leaves its
    stored counts as they are.
    """
    old, new = CountStore(previous, windows, min_count), CountStore(ctx, windows, min_count)
    if todo := old.missing():
        baskets = materialize(_baskets(previous, todo), "previous-baskets")
        old.save(_contents(baskets), mining.frequent_itemsets(baskets, min_count), todo)
    baskets = materialize(_baskets(ctx, windows), "baskets")
    sets = old.read("itemsets")
    changes = materialize(count_changes(old.read("contents"), sets, baskets, min_count), "count-changes")
    if todo := new.missing():
        kept = sets.join(changes, [*RUN, "items"], "left_anti").unionByName(changes.where(F.col("freq") >= min_count).select(*RUN, "items", "freq"))
        among = F.col("window_days").isin(todo)
        new.save(_contents(baskets).where(among), kept.where(among), todo)
    change = (F.when(F.col("old_freq") < min_count, "added").when(F.col("freq") < min_count, "dropped").otherwise("recounted"))
    return (changes.where((F.col("freq") >= min_count) | (F.col("old_freq") >= min_count))
            .select(*RUN, "items", change.alias("change"), "old_freq", "freq"))
