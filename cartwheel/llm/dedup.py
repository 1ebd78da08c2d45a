"""Exact duplicates, found by length, then by a hash of the beginning, then by a hash of everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import if_small, stored

# Characters whose hash splits the groups of equal length.
PREFIX_CHARS = 64

# Groups of copies that a join may send to every task (a hash and two numbers each, about 20 MB).
SMALL_GROUPS = 200_000


def one_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty.  Single spaces are left untouched."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def first_row(id_col: str, row_col: str) -> Column:
    """What the row that stays has the smallest value of: the smallest id, null last, then the row's own key."""
    return F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row_col).alias("row"))


def with_row_keys(documents: DataFrame) -> DataFrame:
    """The documents stored with a number of its own for each row, ``_key``."""
    return stored(documents.withColumn("_key", F.monotonically_increasing_id()), "keyed-rows")


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Which documents have the same text up to white space, and which one of them stays.

    Returns the input's columns but the text, and ``keep_id`` (smallest id of the
    equal texts), ``group_size`` and ``kept``; input columns of these names are
    replaced.  A text is read in full only if another one shares its length and
    the hash of its beginning.  Null texts count as empty, so they equal each
    other; rows without an id never stay before one with an id.  One row of each
    group stays, also where rows repeat an id or have none.
    """
    text = one_space(F.col(text_col))
    mine = ["_length", "_start", "_shared", "_hash", "_row"]
    given = [c for c in documents.columns if c not in (text_col, "keep_id", "group_size", "kept")]
    sized = documents.withColumns({"_length": F.length(text), "_start": F.xxhash64(F.substring(text, 1, prefix_chars))})

    starts = stored(sized.groupBy("_length", "_start").agg(F.count(F.lit(1)).alias("_n")), "text-starts")
    lengths = starts.groupBy("_length").agg(F.sum("_n").alias("_same")).where("_same > 1")
    shared = (starts.where("_n > 1").join(lengths, "_length", "left_semi")
              .select("_length", "_start", F.lit(True).alias("_shared")))
    hashed = stored(sized.join(if_small(shared), ["_length", "_start"], "left")
                    .withColumn("_hash", F.when(F.col("_shared"), F.sha2(text, 256))).withColumn("_row", F.monotonically_increasing_id())
                    .select(*given, *mine), "text-hashes")

    groups = (hashed.where("_hash is not null").groupBy("_hash")
              .agg(F.min(first_row(id_col, "_row")).alias("_first"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select("_hash", "group_size", F.col("_first.id").alias("keep_id"), F.col("_first.row").alias("_keep")))
    # Rows without a hash have no copies; in the join they would all meet in one task.
    alone = hashed.where("_hash is null").withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("bigint"), "_keep": F.col("_row")})
    copied = hashed.where("_hash is not null").join(if_small(groups, SMALL_GROUPS), "_hash", "left")
    return (copied.unionByName(alone)
            .withColumns({"keep_id": F.coalesce("keep_id", id_col), "group_size": F.coalesce("group_size", F.lit(1))})
            .withColumn("kept", F.coalesce("_keep", "_row") == F.col("_row"))
            .select(*given, "keep_id", "group_size", "kept"))


def without_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of which no earlier copy exists, with all their columns."""
    keyed = with_row_keys(documents)
    dropped = exact_copies(keyed.select("_key", id_col, text_col), id_col, text_col).where("not kept").select("_key")
    return keyed.join(if_small(dropped), "_key", "left_anti").drop("_key")
