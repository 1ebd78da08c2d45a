"""Documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

An exact similarity join in three steps.

1. A shingle that no other document has is one difference to any other set.
   Documents with too many of those have no partner and leave.
2. The rest are indexed by their rarest shingles.  Linked sets differ in at most a
   quarter of either, so if each is put in order from rare to common, they share
   one of the shingles up to there.  What stands in very many documents is hardly
   ever looked up.
3. Candidates are verified on the full sets, and links become components.

Near copies of one text form large groups that agree on most shingles.  Of those
that have a shingle, the set that agrees with most others anywhere is first compared
with the rest, over a part of the index and then all of it.  Only sets that share an
indexed shingle and are not connected by then are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.storage import if_small, parts_for, stored
from cartwheel.llm.texts import PIECE_BYTES, mix, pieces, repeated, shingles, utf8, words

SHINGLE_WORDS = 5

# Text whose shingles one task compares (bytes).
PART_BYTES = 16 << 20

# Sets whose shingles are listed at once.
SETS_AT_ONCE = 1000

# Near copies are linked over one of so many shares of the index before all of it is compared.
SHARES = 8

# Another round of stars follows while at least one compared pair in so many was a link.
RARE_LINKS = 10

# Shingles in more sets than this count as equally common.
MOST_SETS = 2**15 - 1

NO_ID = -2**63


def linked(common: int, a: int, b: int) -> bool:
    return 100 * common >= 75 * (a + b - common)


def document_sets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document in order, the document of each, and how many each has."""
    found, size = shingles(hashes, counts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new], np.bincount(owner[new], minlength=len(size))


def set_names(found: np.ndarray, owner: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    edges = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
    last = np.cumsum(size)
    return mix(edges[last] - edges[last - size] + size.astype(np.uint64)).view(np.int64)


def shared_shingles(documents: DataFrame) -> DataFrame:
    """Per row of ``id``, ``key``, ``text``: set size ``n``, the set's name, and how many of its shingles others have.

    Shingles travel as 24 bits each, so a few count as shared that are not.
    """
    parts = parts_for(documents, "text", PART_BYTES)
    columns = "part int, source bigint, shingles binary, counts binary, ids array<bigint>, keys array<bigint>, sizes array<bigint>, names array<bigint>"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, keys, (offsets, data) = batch.column(0).to_numpy(), batch.column(1).to_numpy(), utf8(batch.column(2))
            for i, j in pieces(offsets, PIECE_BYTES):
                found, owner, size = document_sets(*words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
                part = (found >> np.uint64(32)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                short = found[order].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                chosen = np.flatnonzero(np.diff(edges)) if len(found) else np.zeros(1, np.int64)
                ledger = [ids[i:j], keys[i:j], size, set_names(found, owner, size)]
                carrier = (source + (source >> 32)) % len(chosen)  # no part may get the ledgers of all sources
                rows = [pa.array([x if k == carrier else None for k in range(len(chosen))], pa.list_(pa.int64())) for x in ledger]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen, pa.int32()), pa.array([source] * len(chosen), pa.int64()),
                     pa.array([short[edges[p]:edges[p + 1]].tobytes() for p in chosen], pa.binary()),
                     pa.array([np.bincount(owner[order[edges[p]:edges[p + 1]]], minlength=j - i).astype("<u4").tobytes() for p in chosen], pa.binary()),
                     *rows], names=["part", "source", "shingles", "counts", "ids", "keys", "sizes", "names"])
                source += 1

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        size = [len(x) // 3 for x in rows["shingles"]]
        wide = np.zeros((sum(size), 4), np.uint8)
        wide[:, :3] = np.frombuffer(b"".join(rows["shingles"]), np.uint8).reshape(-1, 3)
        values = wide.view("<u4").ravel()
        shared = np.concatenate([[0], np.cumsum(repeated(values))])
        out, at = [], 0
        for packed in rows["counts"]:
            edges = at + np.concatenate([[0], np.cumsum(np.frombuffer(packed, "<u4").astype(np.int64))])
            out.append(np.diff(shared[edges]).astype("<u4").tobytes())
            at = edges[-1]
        return rows.drop(columns=["part", "shingles", "counts"]).assign(shared=out)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        shared = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in rows["shared"])
        return pd.DataFrame({"id": head["ids"], "key": head["keys"], "n": head["sizes"], "name": head["names"], "shared": shared})

    return (documents.mapInArrow(send, columns)
            .groupBy("part").applyInPandas(count, "source bigint, ids array<bigint>, keys array<bigint>, sizes array<bigint>, names array<bigint>, shared binary")
            .groupBy("source").applyInPandas(total, "id bigint, key bigint, n bigint, name bigint, shared bigint"))


def listed(sets: DataFrame) -> DataFrame:
    """A row for each ``shingle`` of each set ``id``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(i, SETS_AT_ONCE) for some in batches for i in range(0, some.num_rows, SETS_AT_ONCE)):
            tokens = [np.frombuffer(x.as_buffer(), "<i8") for x in batch.column(1)]
            owner = np.repeat(batch.column(0).to_numpy(), [len(x) for x in tokens])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(tokens))], names=["id", "shingle"])

    return sets.select("id", "tokens").mapInArrow(each, "id bigint, shingle bigint")


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """The index: for each set ``id`` the ``name`` of every shingle that can be the rarest one shared with a linked set.

    Linked sets share three quarters of each, so at most a quarter of a set is rarer than that.  ``rest`` is how many
    shingles of the set are at least as common.  A name starts with the number of sets that have the shingle, so names
    are in the same order everywhere; shingles of one set alone come first and need no row.
    """
    rows = listed(sets)
    common = stored(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
                    .select("shingle", F.least("sets", F.lit(MOST_SETS)).alias("sets")), "shared-shingles")
    name = F.shiftleft("sets", 48).bitwiseOR(F.shiftrightunsigned("shingle", 16))
    shared = rows.join(if_small(common), "shingle").groupBy("id").agg(F.sort_array(F.collect_list(name)).alias("names"))
    return (shared.join(sets.select("id", "n"), "id").withColumn("most", F.expr("n div 4 + 1 - (n - size(names))")).where("most > 0")
            .select("id", F.size("names").alias("size"), F.posexplode(F.expr("slice(names, 1, cast(most as int))")).alias("at", "name"))
            .select("name", "id", (F.col("size") - F.col("at")).alias("rest")))


def parities(tokens: np.ndarray) -> bytes:
    """A bit for each of at least twice as many bins as there are shingles: whether an odd number of them falls into it."""
    bins = 64 << max(0, (2 * len(tokens) - 1) // 64).bit_length()
    return np.packbits(np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins).astype(np.uint8) & 1).tobytes()


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """How many shingles two sets differ in at least: one for each bin with unlike parities."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def possible_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that parities do not rule out, so that few pairs need their full sets side by side."""
    @F.arrow_udf("boolean")
    def possible(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for left, right, a, b in columns:
            unlike = [least_difference(*(np.frombuffer(z.as_buffer(), np.uint8) for z in pair)) for pair in zip(left, right)]
            yield pa.array([linked(min(m, n, (m + n - d) // 2), m, n) for m, n, d in zip(a.to_pylist(), b.to_pylist(), unlike)], pa.bool_())

    own = sets.select("id", "n", "parities")
    return (pairs.join(own.withColumnsRenamed({"id": "b", "n": "n_b", "parities": "y"}), "b")
            .join(own.withColumnsRenamed({"id": "a", "n": "n_a", "parities": "x"}), "a")
            .where(possible("x", "y", "n_a", "n_b")).select("a", "b"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            out = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(z.as_buffer(), "<u8") for z in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                out.append(linked(int((x[at] == y).sum()), len(x), len(y)))
            yield pa.array(out, pa.bool_())

    own = sets.select("id", "tokens")
    used = if_small(pairs.select(F.col("a").alias("id")).distinct())
    return (pairs.join(own.withColumnsRenamed({"id": "b", "tokens": "y"}), "b")
            .join(own.join(used, "id", "left_semi").withColumnsRenamed({"id": "a", "tokens": "x"}), "a")
            .where(similar("x", "y")).select("a", "b"))


def connected(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The sets (``id``, ``label``, ...) with one label for all groups that links join."""
    label = labels.select("id", "label")
    between = stored(if_small(links).join(label.withColumnsRenamed({"id": "a", "label": "x"}), "a")
                     .join(label.withColumnsRenamed({"id": "b", "label": "y"}), "b")
                     .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    groups = components(between).where("node <> label").select(F.col("node").alias("label"), F.col("label").alias("to"))
    return stored(labels.join(if_small(groups), "label", "left").withColumn("label", F.coalesce("to", "label")).drop("to"), "labels")


def contested(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the index that can bring a link between sets of different labels."""
    spread = (index.join(if_small(labels.select("id", "label")), "id").groupBy("name")
              .agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("name"))
    return stored(index.join(if_small(stored(spread, "names")), "name"), "index")


def fits(n: str, n_: str, rest: str, rest_: str) -> Column:
    """Whether sets can be linked by their sizes and by what each has from the rarest shingle on that both share."""
    return F.expr(f"175 * least({rest}, {rest_}) >= 75 * ({n} + {n_})")


def star_round(index: DataFrame, labels: DataFrame, sets: DataFrame, centre: str) -> tuple[DataFrame, DataFrame, bool]:
    """Compare one set of each name, that with the highest value of ``centre``, with all others that have it.

    Gives what is left of the index without these sets, which have met all others there, the labels after joining
    linked groups, and whether links were so frequent that another round saves more comparisons than it costs.
    """
    placed = index.join(if_small(labels), "id")
    centres = placed.groupBy("name").agg(F.max(F.struct(centre, "id", "label", "n", F.col("rest").alias("behind"))).alias("centre"))
    rays = stored(placed.join(centres, "name").where("id <> centre.id"), "rays")
    pairs = (rays.where("label <> centre.label").where(fits("n", "centre.n", "rest", "centre.behind"))
             .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())
    pairs = stored(pairs, "pairs")
    links = stored(verified(pairs, sets), "links")
    found = links.count()
    if found:
        labels = connected(labels, links)
    return contested(rays.select("name", "id", "rest"), labels), labels, found * RARE_LINKS > pairs.count()


def open_pairs(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of sets with different labels that share a name and can be linked."""
    placed = index.join(if_small(labels.select("id", "label", "n")), "id")
    other = placed.select("name", *(F.col(c).alias(f"{c}_") for c in ("id", "label", "n", "rest")))
    return (placed.join(other, "name").where("id < id_ and label <> label_").where(fits("n", "n_", "rest", "rest_"))
            .select(F.col("id").alias("a"), F.col("id_").alias("b")).distinct())


def linked_groups(sets: DataFrame) -> DataFrame:
    """The group (``label``) of each set ``id``.

    Stars around famous sets join near copies first; what the index still
    leaves open is compared pair by pair.
    """
    index = stored(rarest_shingles(sets), "index")
    labels = sets.select("id", "n", F.col("id").alias("label"))
    part = index.where(F.pmod("name", F.lit(SHARES)) == 0)
    sizes = part.groupBy("name").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    fame = part.join(sizes, "name").groupBy("id").agg(F.sum("size").alias("fame"))
    labels = stored(labels.join(if_small(fame), "id", "left").fillna(0, ["fame"]), "labels")
    # At last the set with most in common behind a name is picked: one at the edge of a group may be near to that alone.
    for rows, centre in ((part, "fame"), (index, "fame"), (None, "rest")):
        left, many = left if rows is None else contested(rows, labels), True
        while many:
            left, labels, many = star_round(left, labels, sets, centre)
    pairs = stored(open_pairs(left, labels), "pairs")
    links = stored(verified(stored(possible_links(pairs, sets), "pairs"), sets), "links")
    return connected(labels, links).select("id", "label")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs without ASCII white space, A-Z in lower case; a document of
    fewer than five words has its whole sequence as its only shingle; null texts
    and texts without words have none and are linked with nothing.  Rows with
    the same id are separate documents.  A component without any id has null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    counted = stored(shared_shingles(rows), "document-sets")

    possible = counted.where("n > 0 and 100 * shared >= 75 * n").groupBy("name").agg(F.min("key").alias("key"), F.first("n").alias("n"))
    texts = rows.select("key", "text").join(if_small(possible), "key").dropDuplicates(["name"]).select("name", "n", "text")

    @F.arrow_udf("struct<tokens binary, parities binary>")
    def packed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            offsets, data = utf8(column)
            found, _, size = document_sets(*words(data, offsets))
            last = np.cumsum(size)
            each = [found[b - n:b] for b, n in zip(last.tolist(), size.tolist())]
            yield pa.StructArray.from_arrays([pa.array([x.astype("<u8").tobytes() for x in each], pa.binary()),
                                              pa.array([parities(x) for x in each], pa.binary())], ["tokens", "parities"])

    sets = stored(texts.select(F.col("name").alias("id"), "n", packed("text").alias("set")).select("id", "n", "set.*"), "shingle-sets")
    groups = linked_groups(sets).where("id <> label").select(F.col("id").alias("name"), "label")

    alone = counted.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    member = (counted.where("n > 0").join(if_small(groups), "name", "left")
              .select("id", "n", F.coalesce("label", "name").alias("group")))
    smallest = (member.groupBy("group").agg(F.min(F.nullif("id", F.lit(NO_ID))).alias("smallest"), F.count(F.lit(1)).alias("rows"))
                .where("rows > 1").select("group", "smallest"))
    found = (member.join(if_small(smallest), "group", "left")
             .select("id", "n", F.coalesce("smallest", "id").alias("component_id"))).unionByName(alone)
    return found.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("n").alias("n_shingles"),
                        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))
