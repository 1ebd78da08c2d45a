"""Item sets grown item by item, each only from the baskets that hold it.

A row says that ``n`` baskets of a run hold the set ``items`` and, after its last
item, the items ``rest``.  All that a set can grow into follows from its own rows.
Sets with few of them are finished where they stand, many sets to a task; those
with many grow by one item at a time, in a shuffle, until few rows are left of each.

The functions travel to the executors by value, so worker machines need no copy of this module.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = ("env", "window_days")

# Items left after a set, over all baskets that hold it, up to which one task finishes the set.
ROOM = 500_000

GROWN = "env string, window_days int, items array<bigint>, freq bigint"


def alike_baskets(baskets: DataFrame) -> DataFrame:
    """How many baskets ``n`` of each run have the same ``items``, in ascending order."""
    items = F.array_sort(F.col("items").cast("array<bigint>")).alias("items")
    return materialize(baskets.groupBy(*RUN, items).agg(F.count(F.lit(1)).alias("n")), "basket-contents")


def one_more(rows: DataFrame) -> DataFrame:
    """Each row once for every item of its rest, which moves into the set."""
    return (rows.select(*RUN, "least", "n", F.col("items").alias("held"), F.col("rest").alias("left"), F.posexplode("rest").alias("at", "item_id"))
            .select(*RUN, "least", "n", F.concat("held", F.array("item_id")).alias("items"),
                    F.slice("left", F.col("at") + 2, F.size("left")).alias("rest")))


def extend(held: tuple[int, ...], rows: list[tuple[list[int], int]], least: int, found: list[tuple[tuple[int, ...], int]]) -> None:
    """Append every set of ``least`` or more baskets that ``held`` grows into, with its count."""
    counts: dict[int, int] = defaultdict(int)
    for rest, n in rows:
        for item in rest:
            counts[item] += n
    after: dict[int, list] = {item: [] for item, count in counts.items() if count >= least}
    for rest, n in rows:
        rest = [item for item in rest if item in after]
        for at, item in enumerate(rest[:-1], 1):
            after[item].append((rest[at:], n))
    for item, further in after.items():
        found.append(((*held, item), counts[item]))
        if further:
            extend((*held, item), further, least, found)


def finish(rows: pd.DataFrame) -> pd.DataFrame:
    """All frequent sets that the sets of one part grow into."""
    held = defaultdict(list)
    for env, window, least, items, rest, n in zip(rows["env"], rows["window_days"], rows["least"], rows["items"], rows["rest"], rows["n"]):
        held[env, window, least, tuple(items.tolist())].append((rest.tolist(), n))
    out = []
    for (env, window, least, items), own in held.items():
        found: list[tuple[tuple[int, ...], int]] = []
        extend(items, own, least, found)
        out += [(env, window, more, freq) for more, freq in found]
    return pd.DataFrame(out, columns=["env", "window_days", "items", "freq"])


def grown_sets(contents: DataFrame, tasks: int, room: int = ROOM) -> list[DataFrame]:
    """Every set held by ``least`` or more baskets of its run (env, window_days, items, freq), in several tables.

    ``contents`` has the ascending ``items`` of baskets, how many ``n`` are alike, and ``least``.
    """
    rows = contents.select(*RUN, "least", "n", F.array().cast("array<bigint>").alias("items"), F.col("items").alias("rest"))
    out = []
    while True:
        rows = one_more(rows)
        sets = materialize(rows.groupBy(*RUN, "least", "items").agg(F.sum("n").alias("freq"), F.sum(F.size("rest")).alias("room"))
                           .where((F.col("freq") >= F.col("least")) | (F.col("room") > room)), "grown-sets")
        frequent = F.col("freq") >= F.col("least")
        out.append(sets.where(frequent).select(*RUN, "items", "freq"))
        large = sets.where(F.col("room") > room)
        further = rows.where(F.size("rest") > 0)
        many = not large.isEmpty()
        small = further.join(F.broadcast(large.select(*RUN, "items")), [*RUN, "items"], "left_anti") if many else further
        part = F.pmod(F.xxhash64(*RUN, "items"), F.lit(tasks))
        out.append(small.withColumn("part", part).repartition(tasks, "part").groupBy("part").applyInPandas(finish, GROWN))
        if not many:
            return out
        # At most one set in ``room`` items is large, so their list is short.
        rows = materialize(further.join(F.broadcast(large.where(frequent).select(*RUN, "items")), [*RUN, "items"], "left_semi"), "large-sets")
