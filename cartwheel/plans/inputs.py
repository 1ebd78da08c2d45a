"""Typed views of one folder of input tables, shared by the query plans."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.columns import to_date
from cartwheel.sources import parsers
from cartwheel.sources.tables import read_table


@dataclass
class Inputs:
    """The raw tables of one folder and their parsed forms.

    ``root`` holds ``<table>.parquet`` for each table.  Nothing is read until a
    view is used, and every view is a lazy DataFrame, so Catalyst pushes the
    snapshot and window filters down to the Parquet scans.
    """

    spark: SparkSession
    root: str
    as_of: object = config.DEFAULT_AS_OF
    run_date: object = None
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        # None means the date of as_of; 'latest' reads each env's newest snapshot.
        if self.run_date is None:
            self.run_date = to_date(self.as_of)

    def raw(self, name: str) -> DataFrame:
        """One input table as stored."""
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def envs(self, tables: tuple[str, ...] = ("header_lines", "detail_lines", "served_groups")) -> list[str]:
        """Every env that has rows in one of the tables, by default orders or served item groups; one short name each."""
        named = [self.raw(name).select("env") for name in tables]
        return sorted(row.env for row in reduce(DataFrame.union, named).where("env is not null").distinct().collect())

    def snapshot_envs(self, run_date) -> list[str]:
        """Every env with order rows in the snapshot of a date."""
        rows = self.raw("header_lines").select("env", "cdate").union(self.raw("detail_lines").select("env", "cdate"))
        return sorted(row.env for row in rows.where(F.col("cdate") == F.lit(run_date)).select("env").distinct().collect())

    def headers(self) -> DataFrame:
        """Typed order headers of the run's snapshot."""
        return parsers.order_headers(self.raw("header_lines"), self.run_date)

    def lines(self) -> DataFrame:
        """Typed order lines of the run's snapshot."""
        return parsers.order_lines(self.raw("detail_lines"), self.run_date)

    def skus(self) -> DataFrame:
        """Typed SKU rows of every catalogue export."""
        return parsers.catalogue_skus(self.raw("sku_lines"))

    def items(self) -> DataFrame:
        """Typed item rows of every catalogue export."""
        return parsers.catalogue_items(self.raw("item_lines"))

    def lexicon(self) -> DataFrame:
        """The word-cutting dictionary."""
        return self.raw("lexicon")
