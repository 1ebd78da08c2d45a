"""Spark session set-up and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the pipeline wants: adaptive execution re-plans
# joins and shuffles from real sizes and splits skewed join partitions (one
# SKU alone carries about a tenth of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Streaming state (per-order baskets, seen items) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cartwheel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and the jobs' stored outputs live there.  When the
    session names no folder (a local test session), a fresh local one is
    registered as the context's checkpoint folder, so that everything works
    the same; on a cluster the setting is expected to name shared storage.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-shared-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Cut the lineage of ``df`` by writing it as a table in the shared folder.

    Used where a result feeds several later steps or is read back by a plan
    that also writes: it is computed once (one job, unlike an unpersisted
    ``checkpoint`` that computes twice), and a lost executor re-reads the
    files instead of recomputing from the raw snapshot.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"table-{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
