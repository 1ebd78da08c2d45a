"""Groups of near copies by one-permutation min-hashes of their word shingles.

One hash of every shingle serves a whole signature: its first bits choose a bin, and each
bin keeps its smallest hash.  Empty bins borrow from the first filled one in an order of
their own, the same for all sets.  Signatures are cut into bands, and sets that agree on a
band share a bucket.

Within a bucket only the set that agrees with most others anywhere is compared with the
rest, so a bucket gives fewer pairs than it has sets.  Pairs are confirmed on the full sets.
Sets that are linked by then need no comparison; where others are left, the bucket's next
set takes its turn, until a round brings no new link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.near_duplicates import document_sets, set_names
from cartwheel.llm.storage import if_small, stored
from cartwheel.llm.texts import mix, pieces, utf8, words

# Smallest Jaccard similarity of two linked sets, in percent.
LEAST_PERCENT = 85

# Two sets of that similarity agree on no band once in 26,000 pairs.
BIN_BITS = 8
BINS = 1 << BIN_BITS
BAND_BINS = 8

# The order in which each bin looks for a filled one.
BORROW = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def band_names(found: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """A number for each band of each set's signature, from the sets' distinct shingles in order (``owner``: the set of each)."""
    place = owner * BINS + (found >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    place, first = np.unique(place, return_index=True)  # shingles are in order, so the first one in a bin is its smallest
    least, filled = np.zeros(sets * BINS, np.uint64), np.zeros(sets * BINS, bool)
    least[place], filled[place] = found[first], True
    some = np.repeat(filled.reshape(-1, BINS).any(axis=1), BINS)
    empty, step = np.flatnonzero(~filled & some), 0
    while len(empty):
        lender = empty - empty % BINS + BORROW[empty % BINS, step]
        ready = filled[lender]
        least[empty[ready]] = least[lender[ready]]
        empty, step = empty[~ready], step + 1
    bands = least.reshape(sets, -1, BAND_BINS)
    names = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_BINS):
        names = mix(names * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return names.view(np.int64)


def signatures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and name of each text's set of shingles, and the names of its bands."""
    for column in columns:
        offsets, data = utf8(column)
        sizes, names, bands = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in pieces(offsets):
            found, owner, size = document_sets(*words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
            sizes.append(size)
            names.append(set_names(found, owner, size))
            bands.append(band_names(found, owner, j - i).ravel())
        edges = pa.array(np.arange(len(column) + 1, dtype=np.int32) * (BINS // BAND_BINS))
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names)),
                                          pa.ListArray.from_arrays(edges, pa.array(np.concatenate(bands)))], ["n", "name", "bands"])


def shingle_sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct shingles of each text in order, eight bytes each."""
    for column in columns:
        out = []
        offsets, data = utf8(column)
        for i, j in pieces(offsets):
            found, _, size = document_sets(*words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
            last = np.cumsum(size)
            out += [found[b - n:b].astype("<u8").tobytes() for b, n in zip(last.tolist(), size.tolist())]
        yield pa.array(out, pa.binary())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets (``name``, ``shingles``) are similar enough."""
    @F.arrow_udf("boolean")
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            out = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(z.as_buffer(), "<u8") for z in (x, y))
                common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.array(out, pa.bool_())

    return (sets.withColumnsRenamed({"name": "b", "shingles": "y"}).join(if_small(pairs), "b")
            .join(sets.withColumnsRenamed({"name": "a", "shingles": "x"}), "a").where(similar("x", "y")).select("a", "b"))


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The sets (``name``, ``fame``, ``label``) with one label for all groups that links join."""
    label = labels.select("name", "label")
    edges = (if_small(links).join(label.withColumnsRenamed({"name": "a", "label": "x"}), "a")
             .join(label.withColumnsRenamed({"name": "b", "label": "y"}), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    moved = components(stored(edges, "links")).where("node <> label").select(F.col("node").alias("label"), F.col("label").alias("to"))
    return stored(labels.join(if_small(moved), "label", "left").select("name", "fame", F.coalesce("to", "label").alias("label")), "labels")


def linked_sets(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The group (``label``) of each set ``name`` that shares a ``bucket`` of some ``size`` with others."""
    labels = stored(shared.groupBy("name").agg(F.sum("size").alias("fame")).withColumn("label", F.col("name")), "labels")
    while True:
        placed = shared.join(labels, "name")
        centre = F.max(F.struct("fame", "name", "label")).alias("centre")
        centres = placed.groupBy("bucket").agg(centre, F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        rays = stored(placed.join(centres.select("bucket", "centre"), "bucket").where("name <> centre.name")
                      .select("bucket", "name", F.col("centre.name").alias("a"), (F.col("label") != F.col("centre.label")).alias("apart")), "rays")
        pairs = stored(rays.where("apart").select("a", F.col("name").alias("b")).distinct(), "pairs")
        links = stored(confirmed(pairs, sets, percent), "links")
        if links.isEmpty():
            return labels.select("name", "label")
        labels = joined(labels, links)
        shared = rays.select("bucket", "name")  # centres have met all sets of their buckets


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = LEAST_PERCENT) -> DataFrame:
    """Per document its id, ``n_shingles``, ``component_id``, the smallest id reachable by links, and whether it is ``kept``.

    Documents are linked if the Jaccard similarity of their sets of distinct five-word
    shingles is at least ``percent``.  Words are runs without ASCII white space, A-Z in
    lower case; fewer than five words are one shingle.  Null texts and texts without
    words have none and are linked with nothing.  The document that gives a component its
    id is kept.  Rows with the same id are separate documents, all kept if that id is the
    smallest.  A component without any id has null and keeps all its rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sign = F.arrow_udf(signatures, "struct<n bigint, name bigint, bands array<bigint>>")
    shingle = F.arrow_udf(shingle_sets, "binary")
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    signed = stored(rows.select("id", "key", sign("text").alias("s")).select("id", "key", "s.*"), "signatures")
    buckets = signed.where("n > 0").dropDuplicates(["name"]).select("name", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "buckets")

    compared = signed.groupBy("name").agg(F.min("key").alias("key")).join(shared.select("name").distinct(), "name", "left_semi")
    sets = stored(rows.select("key", "text").join(if_small(compared), "key").dropDuplicates(["name"]).select("name", shingle("text").alias("shingles")), "sets")
    groups = linked_sets(shared, sets, percent).where("name <> label")

    member = signed.join(if_small(groups), "name", "left").select("id", "n", F.coalesce("label", "name").alias("label"))
    smallest = (member.where("n > 0").groupBy("label").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("rows"))
                .where("rows > 1").select("label", "smallest"))
    found = member.join(if_small(smallest), "label", "left").select("id", "n", F.when(F.col("n") > 0, F.col("smallest")).alias("smallest"))
    component = F.coalesce("smallest", "id")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
