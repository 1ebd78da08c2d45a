"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from each (``label``), for edges ``a``, ``b``.

    Each round moves every node to the smallest of its neighbours and itself,
    and from there one step further.  The ends of edges move along, and edges
    within one node leave, so that later rounds have less to do.  The number of
    rounds stays small if ids are random along a chain, as hashes are.
    """
    def between(rows: DataFrame) -> DataFrame:
        return stored(rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels, left = stored(nodes.select("node", F.col("node").alias("label")), "labels"), between(edges)
    while not left.isEmpty():
        lowest = (left.select(F.col("a").alias("node"), F.col("a").alias("near")).union(left.select("b", "a"))
                  .union(left.select("a", "b")).groupBy("node").agg(F.min("near").alias("near")))
        moves = stored(lowest.join(lowest.select(F.col("node").alias("near"), F.col("near").alias("to")), "near").select("node", "to"), "moves")
        labels = stored(labels.join(moves.withColumnRenamed("node", "label"), "label", "left")
                        .select("node", F.coalesce("to", "label").alias("label")), "labels")
        left = between(left.join(moves.withColumnsRenamed({"node": "a", "to": "x"}), "a")
                       .join(moves.withColumnsRenamed({"node": "b", "to": "y"}), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    return labels
