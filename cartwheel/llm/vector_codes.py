"""Vectors compressed to a few bytes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are learned on all vectors, in whole numbers, so that results do not depend on how
rows are spread.  Vectors are first laid out in blocks along a Hilbert curve, which keeps near
ones together, and each block knows the box around its vectors and their sum.  In each round
the distances of the box to the entries leave a short list of entries that can be nearest to
any vector inside.  With one entry on the list the block's sum is all that is needed; else its
vectors are compared with the entries on the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import Sent, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Components are compared in steps of 1/SCALE; whole numbers from LIMIT on would overflow distances.
SCALE = 1024
LIMIT = 2**24

BLOCK = 64


class Codebooks(NamedTuple):
    """Length of the vectors they are for, and entries (part, entry, component) in steps of 1/SCALE."""

    length: int
    entries: np.ndarray


class Blocks(NamedTuple):
    """Vectors (rows of whole numbers) in curve order, with the edges, boxes and sums of their blocks."""

    values: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def curve_order(values: np.ndarray) -> np.ndarray:
    """Order of the rows along a Hilbert curve through a grid of cells, by Skilling's transposed form of the curve."""
    values = values[:, :62]
    width = values.shape[1]
    bits = max(1, min(16, 62 // width))
    low = values.min(axis=0)
    axes = ((values - low) << bits) // (values.max(axis=0) - low + 1)
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for k in range(width):
            flip = (axes[:, k] >> bit & 1) == 1
            swap = np.where(flip, 0, (axes[:, 0] ^ axes[:, k]) & rest)
            axes[:, 0] ^= np.where(flip, rest, swap)
            axes[:, k] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=1)
    turn = np.zeros(len(axes), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn[:, None]
    key = np.zeros(len(axes), np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(width):
            key = key << 1 | axes[:, k] >> bit & 1
    return np.argsort(key, kind="stable")


def blocks_of(values: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """The blocks of some vectors, and which row each place of them holds."""
    order = curve_order(values)
    values = values[order]
    first = np.arange(0, len(values), BLOCK)
    return order, Blocks(values, np.append(first, len(values)), np.minimum.reduceat(values, first),
                         np.maximum.reduceat(values, first), np.add.reduceat(values, first))


def shortlists(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Per block and entry, whether the entry can be nearest to a vector in the block's box."""
    below, above = blocks.low[:, None] - entries, entries - blocks.high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all entries."""
    peak = max(np.abs(values).max(), np.abs(entries).max())
    kind = np.float64 if 4 * values.shape[1] * int(peak) ** 2 < 2**53 else np.int64  # whole numbers up to 2^53 are exact in both
    values, entries = values.astype(kind), entries.astype(kind)
    return ((values**2).sum(axis=1)[:, None] - 2 * (values @ entries.T) + (entries**2).sum(axis=1)).astype(np.int64)


def assign(blocks: Blocks, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray | None]]:
    """Per block its edges, the entries on its list and, if there are several, the distances to them."""
    for possible, start, end in zip(shortlists(blocks, entries), blocks.edges[:-1].tolist(), blocks.edges[1:].tolist()):
        listed = np.flatnonzero(possible)
        yield start, end, listed, distances(blocks.values[start:end], entries[listed]) if len(listed) > 1 else None


def entry_sums(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Number and sum of the vectors nearest to each entry; of equally near entries the first counts."""
    out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
    for k, (start, end, listed, apart) in enumerate(assign(blocks, entries)):
        if apart is None:
            out[listed[0]] += np.append(end - start, blocks.sums[k])
        else:
            nearest = listed[apart.argmin(axis=1)]
            np.add.at(out[:, 0], nearest, 1)
            np.add.at(out[:, 1:], nearest, blocks.values[start:end])
    return out


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each vector and its squared distance."""
    order, blocks = blocks_of(values)
    which, error = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for start, end, listed, apart in assign(blocks, entries):
        if apart is None:
            apart = distances(blocks.values[start:end], entries[listed])
        which[order[start:end]], error[order[start:end]] = listed[apart.argmin(axis=1)], apart.min(axis=1)
    return which, error


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, smaller than LIMIT / SCALE (16,384) in size."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT // SCALE, F.lit(False)))  # NaN is larger than any number
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers in equal parts (part, vector, component); zeros fill up the last part."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    flat = flat.reshape(len(column), -1)
    flat = np.pad(flat, ((0, 0), (0, -flat.shape[1] % parts)))
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def first_vectors(vectors: DataFrame, n: int) -> list[list[float]]:
    """The vectors of the ``n`` smallest ids, null ids last; rows of one id come by their vectors."""
    by_id = F.col("id").asc_nulls_last()
    ids = vectors.select("id").orderBy(by_id).limit(n)
    last = ids.agg(F.max("id"), F.count_if(F.col("id").isNull())).first()
    reached = F.lit(True) if last[1] else F.col("id") <= last[0]
    return [row.vector for row in vectors.where(reached).orderBy(by_id, "vector").limit(n).collect()]


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the vectors of a table.

    They start as the vectors with the smallest ids, of which there can be fewer than
    ``entries`` (256 at most).  Each round moves every entry to the mean of its vectors, rounded down;
    entries without vectors stay.  Only vectors that are ``usable`` and as long as the
    first one count; without any there are no codebooks.
    """
    kept = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    seeds = first_vectors(kept, entries)
    if not seeds:
        return None
    kept, seeds = kept.where(F.size("vector") == len(seeds[0])), [x for x in seeds if len(x) == len(seeds[0])]
    books = whole_numbers(pa.array(seeds), parts)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for part, values in enumerate(whole_numbers(batch.column(0), parts)):
                    packed = [pa.array([x.astype("<i8").tobytes()], pa.binary()) for x in blocks_of(values)[1]]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *packed], names=["part", *Blocks._fields])

    laid = stored(kept.select("vector").mapInArrow(lay_out, "part int, " + ", ".join(f"{x} binary" for x in Blocks._fields)), "vector-blocks")
    for _ in range(rounds):
        sent = Sent(vectors.sparkSession, books)

        def total(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            books = sent.value()
            out = np.zeros((parts, books.shape[1], 1 + books.shape[2]), np.int64)
            for batch in batches:
                for part, *packed in zip(*(x.to_pylist() for x in batch.columns)):
                    values, edges, low, high, sums = (np.frombuffer(x, "<i8") for x in packed)
                    rows = [x.reshape(-1, books.shape[2]) for x in (values, low, high, sums)]
                    out[part] += entry_sums(Blocks(rows[0], edges, *rows[1:]), books[part])
            place = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(out.ravel()[place])], names=["place", "total"])

        found = laid.mapInArrow(total, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros((parts, books.shape[1], 1 + books.shape[2]), np.int64)  # as many numbers as the codebooks have
        sums.ravel()[found["place"]] = found["total"]
        count = sums[:, :, :1]
        books = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return Codebooks(len(seeds[0]), books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks | None, into: str = "codes", vector_col: str = "embedding") -> DataFrame:
    """Add a struct column with each vector's ``code``, two hex digits a part, and its squared ``error``.

    It is null for vectors that are not ``usable`` or not of the codebooks' length, and for all
    without codebooks.  A column named ``into`` is replaced.
    """
    kind = "struct<code string, error bigint>"
    if codebooks is None:
        return vectors.withColumn(into, F.lit(None).cast(kind))
    sent = Sent(vectors.sparkSession, codebooks.entries)

    @F.arrow_udf(kind)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        books = sent.value()
        for column in columns:
            given = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            codes, error = np.zeros((len(column), len(books)), np.uint8), np.zeros(len(column), np.int64)
            if len(given):
                for part, values in enumerate(whole_numbers(column.take(pa.array(given)), len(books))):
                    codes[given, part], apart = nearest_entries(values, books[part])
                    error[given] += apart
            text = pa.array([x.tobytes().hex() for x in codes], pa.string())
            yield pa.StructArray.from_arrays([text, pa.array(error)], ["code", "error"], mask=column.is_null())

    vector = F.when(usable(F.col(vector_col)) & (F.size(vector_col) == codebooks.length), F.col(vector_col))
    return vectors.withColumn(into, encode(vector))


def decode_vector(code: str, codebooks: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    found = np.concatenate([book[k] for book, k in zip(codebooks.entries, bytes.fromhex(code))])
    return found[:codebooks.length] / SCALE
