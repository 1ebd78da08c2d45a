"""Export of serving tables to an external database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.publish import pointer_name


def inactive_slot_rows(served_groups: DataFrame, pointer: DataFrame) -> DataFrame:
    """Item-group rows of every slot table that its env's pointer does not name.

    Envs without a pointer row have no active slot, so all their rows count.
    """
    p = F.broadcast(pointer.select(F.col("tablename").alias("_pt"), F.col("sign").alias("_sign")))
    active = (pointer_name(F.col("env")) == F.col("_pt")) & (F.col("table_name") == F.col("_sign"))
    return served_groups.join(p, active, "left_anti")


def group_export_frame(groups: DataFrame) -> DataFrame:
    """Item groups shaped as the serving database's item-group table."""
    return groups.select(F.col("item_list").alias("itemidList"), "frequency",
                         F.col("tenant_id").alias("tenantid"), "env", "timefield",
                         F.col("keywords").alias("itemname"), "time", "table_name")


def rule_export_frame(rules: DataFrame) -> DataFrame:
    """Served rules shaped as the serving database's rule table."""
    return rules.select("antecedent", "consequent", "confidence", "tenant", "same_tenant", "env",
                        "timefield", "time")


def write_jdbc(frame: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_rows: int = 1000, num_partitions: int | None = None) -> None:
    """Append ``frame`` to ``table`` in batches of ``batch_rows`` rows per insert.

    Each task opens one connection; ``num_partitions`` bounds how many
    connections the database sees at once.
    """
    out = frame.coalesce(num_partitions) if num_partitions else frame
    (out.write.mode("append").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
