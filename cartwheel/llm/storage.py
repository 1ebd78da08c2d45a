"""Intermediate tables and size-checked joins of the text operators."""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_dir

# Largest number of rows of two or three plain numbers that a join may send to every task (16 to 24 MB).
SMALL_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a table of narrow rows for broadcast when it has at most ``rows`` rows.

    Beyond that it is returned as it is, and both sides of the join are shuffled.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def parts_for(df: DataFrame, column: str, bytes_each: int) -> int:
    """How many parts hold at most about ``bytes_each`` bytes of a text column."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-total // bytes_each))


class Sent:
    """An object of this package sent once to each executor; ``value()`` unpacks it there."""

    def __init__(self, spark: SparkSession, value: object):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def value(self):
        return pickle.loads(self.packed.value)
