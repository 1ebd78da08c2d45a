"""The serving tables as the pipeline maintains them.

The published tables (item groups, rules, pointer) are the starting point and
are never rewritten.  Each replaced slice -- one (slot table, env, window) of
item groups or one (env, window) of rules -- is stored as its own committed
attempt; the current table is the published rows outside the replaced slices
plus the replacements.  Each env's pointer row is a slice of its own, so that
several envs can be published at once; it is committed only after everything it
points at is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.publish import GROUP_COLS, RULE_COLS
from cartwheel.plans.store import RunStore

GROUP_SLICE_KEYS = ["table_name", "env", "timefield"]
RULE_SLICE_KEYS = ["env", "timefield"]
POINTER_KEYS = ["tablename"]


class ServingTables:
    """Slot tables, rule table and pointer, over a run store."""

    def __init__(self, store: RunStore, published_groups: DataFrame, published_rules: DataFrame,
                 published_pointer: DataFrame):
        self.store = store
        self.spark = store.spark
        self.published_groups = published_groups.select(*GROUP_COLS)
        self.published_rules = published_rules.select(*RULE_COLS)
        self.published_pointer = published_pointer.select("tablename", "sign")

    # ------------------------------------------------------------ slices
    def _overlay(self, stage: str, keys: list[str], published: DataFrame) -> DataFrame:
        runs = self.store.committed_runs(stage, None, keys)
        if not runs:
            return published
        replaced = self.spark.createDataFrame([tuple(r[k] for k in keys) for r in runs], keys)
        kept = published.join(F.broadcast(replaced), keys, "left_anti")
        slices = self.store.read(
            stage, None, [tuple((k, r[k]) for k in keys) for r in runs],
            lambda path: self.spark.read.schema(published.schema).parquet(path),
            lambda: self.spark.createDataFrame([], published.schema))
        return kept.unionByName(slices.select(*published.columns))

    def _replace(self, stage: str, key_names: list[str], slices: list[tuple], rows: DataFrame) -> None:
        """One partitioned write for every slice, then one completion marker per slice.

        A slice without rows still gets its marker, which empties it.
        """
        runs = [tuple(zip(key_names, (str(v) for v in sl))) for sl in slices]
        self.store.commit(stage, None, runs,
                          lambda path: rows.write.partitionBy(*key_names).parquet(path))

    def groups(self) -> DataFrame:
        """The slot tables as they stand: published rows outside replaced slices, plus the slices."""
        return self._overlay("serving_groups", GROUP_SLICE_KEYS, self.published_groups)

    def rules(self) -> DataFrame:
        """The served rule table as it stands."""
        return self._overlay("serving_rules", RULE_SLICE_KEYS, self.published_rules)

    def replace_groups(self, slices: list[tuple[str, str, int]], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of each (table, env, window) slice listed."""
        self._replace("serving_groups", GROUP_SLICE_KEYS, slices, rows.select(*GROUP_COLS))

    def replace_rules(self, slices: list[tuple[str, int]], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of each (env, window) rule slice listed."""
        self._replace("serving_rules", RULE_SLICE_KEYS, slices, rows.select(*RULE_COLS))

    # ------------------------------------------------------------ pointer
    def pointer(self) -> DataFrame:
        """The pointer table as it stands."""
        return self._overlay("serving_pointer", POINTER_KEYS, self.published_pointer)

    def move_pointers(self, signs: dict[str, str]) -> None:
        """Let the named pointer rows name other slots; rows that do not exist are not added.

        Readers of an env switch when its marker lands.
        """
        known = self.published_pointer.where(F.col("tablename").isin(list(signs))).select("tablename").distinct()
        rows = [(row.tablename, signs[row.tablename]) for row in known.collect()]
        if rows:
            moved = self.spark.createDataFrame(rows, self.published_pointer.schema)
            self._replace("serving_pointer", POINTER_KEYS, [(name,) for name, _ in rows], moved.coalesce(1))
