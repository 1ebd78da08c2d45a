"""Versions of the item groups that readers get, released whole.

The slot tables are refreshed window by window, so readers of a slot that is
being loaded would see new windows beside old ones.  A release avoids that: all
windows of an env are first stored as a version that nobody reads, and one
small record then moves the env's readers to it.  Layout under the run store::

    releases/versions/<version>/env=<e>/part-...
    releases/log/env=<e>/<number>               (record: the version's name)

The record with the highest number counts, and the one before it names the
former version, which stays readable.  Versions and records are never changed.
A record that was cut short while it was written lacks its final line break and
is ignored; two releases of one env at the same moment want the same number,
which only one of them gets.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.operators import publish
from cartwheel.plans import jobs
from cartwheel.plans.store import RunStore

ROW_COLS = ["env", "timefield", "item_list", "frequency", "tenant_id", "keywords", "time"]


class Releases:
    """The released versions of a store; envs without any are read from ``slots``, the rows that slot readers see."""

    def __init__(self, store: RunStore, slots: DataFrame):
        self.store = store
        self.slots = slots.select(*ROW_COLS)
        self.root = f"{store.root}/releases"

    def _records(self, env: str) -> list[str]:
        return sorted(self.store.glob(f"{self.root}/log/{quote(f'env={env}', safe='=')}/*"))

    def history(self, env: str) -> list[str]:
        """The env's released versions, oldest first."""
        texts = [self.store.read_text(path) or "" for path in self._records(env)]
        return [text.strip() for text in texts if text.endswith("\n")]

    def add(self, rows: DataFrame) -> str:
        """Store rows as a new version that nobody reads yet; what a failed write leaves is removed."""
        version = uuid.uuid4().hex
        folder = f"{self.root}/versions/{version}"
        try:
            rows.select(*ROW_COLS).write.partitionBy("env").parquet(folder)
        except Exception:
            self.store.remove_own(folder)
            raise
        return version

    def version(self, name: str) -> DataFrame:
        """All rows of a stored version."""
        return self.store.spark.read.schema(self.slots.schema).parquet(f"{self.root}/versions/{name}").select(*ROW_COLS)

    def release(self, env: str, version: str) -> None:
        """Move the env's readers to a version in one step."""
        records = self._records(env)
        number = int(records[-1].rsplit("/", 1)[1]) + 1 if records else 1
        self.store.write_text(f"{self.root}/log/{quote(f'env={env}', safe='=')}/{number:010d}", version + "\n", replace=False)

    def readers(self, envs: list[str], back: int = 0) -> DataFrame:
        """What readers of the envs get, or got ``back`` releases ago."""
        by_version: dict[str | None, list[str]] = {}
        for env in envs:
            names = self.history(env)
            by_version.setdefault(names[-1 - back] if len(names) > back else None, []).append(env)
        out = self.slots.where(F.col("env").isin(by_version.pop(None, [])))
        for name, members in by_version.items():
            out = out.unionByName(self.version(name).where(F.col("env").isin(members)))
        return out

    def out_of_use(self, days: float) -> list[str]:
        """Folders of versions older than ``days`` that are neither an env's present version nor its former one.

        Among them are those that interrupted runs left.  They are listed for the
        storage's own clean-up: a run removes nothing that another run has made.
        """
        envs = {path.rsplit("/env=", 1)[1] for path in self.store.glob(f"{self.root}/log/env=*")}
        used = {name for env in envs for name in self.history(unquote(env))[-2:]}
        limit = time.time() - days * 86400
        return sorted(path for path, changed in self.store.changed(f"{self.root}/versions/*")
                      if changed <= limit and path.rsplit("/", 1)[1] not in used)


def slot_release(ctx: jobs.JobContext, envs=None) -> DataFrame:
    """Release the refreshed windows of envs to their readers in one step.

    Returns the item groups that readers get in each ``state``: 'before' the
    run, 'loaded' (all windows stored, none released), 'released', and 'former',
    the earlier version after the release.  An env with an empty window keeps
    what it has.  By default all envs with a pointer row take part.  Slot tables
    and pointers stay as they are, so readers of other envs notice nothing.
    """
    serving, windows = ctx.serving, list(config.WINDOWS)
    envs = list(envs) if envs else sorted(r.env for r in publish.pointer_envs(serving.pointer()).distinct().collect())
    releases = Releases(ctx.store, jobs.readers_groups(ctx))
    states = {"before": releases.readers(envs)}

    # What the slot holds beside the refreshed windows goes along.
    routes = F.broadcast(jobs.routing_for(ctx, envs).select("env", "table_name"))
    others = serving.groups().where(~F.col("timefield").isin([str(w) for w in windows])).join(routes, ["env", "table_name"], "left_semi")
    fresh = publish.served_group_rows(jobs.item_groups(ctx, envs, windows), F.lit(None).cast("string"))
    version = releases.add(others.select(*ROW_COLS).unionByName(fresh.select(*ROW_COLS)))
    states["loaded"] = releases.readers(envs)

    filled = (releases.version(version).where(F.col("timefield").isin([str(w) for w in windows]))
              .groupBy("env").agg(F.count_distinct("timefield").alias("n")).where(F.col("n") == len(windows)))
    ready = sorted(r.env for r in filled.collect())  # one row per env
    first = [env for env in ready if not releases.history(env)]
    if first:
        # Later loads of the slot tables must not change the former version.
        kept = releases.add(releases.readers(first))
        for env in first:
            releases.release(env, kept)
    for env in ready:
        releases.release(env, version)
    states["released"] = releases.readers(envs)
    states["former"] = releases.readers(ready, back=1).unionByName(releases.readers([e for e in envs if e not in ready]))

    out = None
    for state, rows in states.items():
        rows = rows.select(F.lit(state).alias("state"), *ROW_COLS)
        out = rows if out is None else out.unionByName(rows)
    return out
