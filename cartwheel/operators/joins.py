"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config


# Session setting that overrides the default row bound of every broadcast.
MAX_ROWS_SETTING = "cartwheel.broadcast.maxRows"


def bounded_broadcast(dim: DataFrame, max_rows: int | None = None,
                      proof: DataFrame | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast only when it is proven to be small.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    relation is returned as is: Spark then shuffles both sides and adaptive
    execution splits skewed partitions (a hot SKU) at run time.  The bound is
    ``max_rows``, else the session setting ``cartwheel.broadcast.maxRows``,
    else the configured default; 0 never broadcasts.  ``proof`` is a cheaper
    relation with at least as many rows as ``dim`` (the base a left join on a
    unique key keeps), counted instead of ``dim``.
    """
    if max_rows is None:
        max_rows = int(dim.sparkSession.conf.get(MAX_ROWS_SETTING, str(config.BROADCAST_MAX_ROWS)))
    if max_rows <= 0:
        return dim
    n = (proof if proof is not None else dim).limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
