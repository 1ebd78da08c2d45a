"""Order lines as a stream: resolution, per-order baskets and pair counts.

Order lines arrive as files of raw snapshot rows (any order, any batching).
Headers and the catalogue are read as tables.  Each query keeps its progress
in a checkpoint folder, so a stopped query restarts where it left off; file
sinks and batch-id-keyed logs make the stored result exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.operators import baskets as basket_ops
from cartwheel.operators import resolve
from cartwheel.operators.joins import bounded_broadcast
from cartwheel.sources import parsers
from cartwheel.sources.tables import RAW_SCHEMA, scan_optional


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw order-line rows (env, cdate, line) read as a stream of Parquet files.

    ``source`` is a folder whose files arrive over time, or a single file (then
    its folder is watched for that file name only).
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(source)


def resolved_stream(lines_raw: DataFrame, headers: DataFrame, skus: DataFrame, items: DataFrame,
                    as_of, run_date, scope_tenant: bool = False) -> DataFrame:
    """Streamed lines resolved to order items against static headers and catalogue.

    The same operators as the batch path; every join is stream-static, so the
    only state is the source offsets.  Header and line times are cut at the
    history window; a line's resolution never depends on other lines.
    """
    lines = parsers.order_lines(lines_raw, run_date)
    h = bounded_broadcast(resolve.trailing_window(headers, as_of, config.HISTORY_DAYS)
                          .select("env", "order_id", "created_at"))
    joined = (resolve.trailing_window(lines, as_of, config.HISTORY_DAYS).drop("created_at")
              .join(h, ["env", "order_id"], "inner")
              .select("env", "order_id", "created_at", "tenant_id", "sku_id", "listed_name"))
    return resolve.resolve_order_items(joined, skus, items, scope_tenant)


def run_to_end(query_writer, checkpoint: str):
    """Start a streaming write, process everything available, and stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def stream_order_items(resolved: DataFrame, sink: str, checkpoint: str) -> None:
    """Append resolved order items to a Parquet sink (exactly-once with its checkpoint)."""
    run_to_end(resolved.writeStream.format("parquet").option("path", sink).outputMode("append"),
               checkpoint)


def stream_baskets(resolved: DataFrame, as_of, log: str, checkpoint: str,
                   windows=config.WINDOWS) -> None:
    """Keep each order's basket per window as streaming state.

    A streaming aggregate holds one row per order with its distinct items in
    each window; each micro-batch emits the baskets of the orders it changed,
    written under its batch id, so a replayed batch rewrites the same rows.
    """
    state = basket_ops.build_baskets(resolved, as_of, windows)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(log))

    run_to_end(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def current_baskets(spark: SparkSession, log: str) -> DataFrame:
    """The latest basket of every (env, window, order) in a basket log; none before the first lines arrive."""
    schema = "env string, window_days int, order_id bigint, items array<bigint>, batch_id bigint"
    return (scan_optional(spark, log, schema)
            .groupBy("env", "window_days", "order_id")
            .agg(F.max_by("items", "batch_id").alias("items")))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Number of baskets per (env, window, pair of items), items ascending.

    Counted from each order's latest basket, so a pair counts once however its lines arrived.
    """
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (baskets.where(F.size("items") > 1).select("env", "window_days", "items", F.posexplode("items").alias("at", "a"))
            .select("env", "window_days", "a", F.explode(later).alias("b"))
            .groupBy("env", "window_days", "a", "b").agg(F.count(F.lit(1)).alias("freq"))
            .select("env", "window_days", F.array("a", "b").alias("items"), "freq"))
