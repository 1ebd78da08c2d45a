"""Removal of byte strings that occur more than once in a collection of texts.

Strings are named as in difference-cover suffix sorting: the name of a long
string combines the names of three shorter ones, level by level, and positions
picked by their names stand for the others.  Names are 64-bit fingerprints
instead of ranks, so they need no global sort per level; only the sampled
names, and then the few strings these leave open, are dealt out by value,
sorted, and compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import parts_for, stored
from cartwheel.llm.texts import merged, mix, pieces, repeated, utf8, without_ranges

# Length of a string that must not occur twice, and of the sampled strings inside it (bytes).
LENGTH = 200
SAMPLE = 72
REACH = LENGTH - SAMPLE

# One string in so many is sampled.
SPARSITY = 24

# Text named at once, and text whose names one task compares (bytes).
PIECE_BYTES = 1 << 20
PART_BYTES = 16 << 20

# Bytes of ranges that a join may send to every task.
SMALL_BYTES = 24 << 20

MESSAGE = "part int, source bigint, samples binary, strings binary, ledger binary"


def triple(names: np.ndarray, step: int) -> np.ndarray:
    """Names of strings made of the strings at three places ``step`` apart."""
    n = max(len(names) - 2 * step, 0)
    out = names[:n] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += names[step:step + n]
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(29)
    out += names[2 * step:2 * step + n]
    out *= np.uint64(0x165667B19E3779F9)
    out ^= out >> np.uint64(32)
    return out


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of ``SAMPLE`` and of ``LENGTH`` bytes at each position."""
    if len(data) < 8:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    short = triple(triple(eight, 8), 24)
    return short, triple(short, REACH // 2)


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers of the given inclusive ranges."""
    size = np.maximum(high - low + 1, 0)
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def first_of(at: np.ndarray, text: np.ndarray, start: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sample before each one in its text, and the inclusive range of strings of which each is the first sample."""
    before = np.concatenate([[-1], at])[:-1]
    before = np.where(np.concatenate([[-1], text])[:-1] == text, before, start[text] - 1)
    return before, np.maximum(before + 1, at - REACH), np.minimum(at, last[text])


def sampled(short: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sampled positions; the strings of which each is the first sample, and those without any, as inclusive ranges."""
    at = np.flatnonzero(short < np.uint64(2**64 // SPARSITY))
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + SAMPLE <= offsets[text + 1]
    at, text = at[inside], text[inside]
    start, last = offsets[:-1], offsets[1:] - LENGTH
    before, low, high = first_of(at, text, start, last)
    final = start - 1
    final[text] = at  # the last sample of each text stays
    free_low = np.concatenate([before + 1, final + 1])
    free_high = np.concatenate([np.minimum(at - REACH - 1, last[text]), last])
    return at, low, high, free_low, free_high


def first_messages(parts: int):
    """What each piece of text says about its sampled strings, by part, and a ledger of where they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, (offsets, data) = batch.column(0).to_numpy(), utf8(batch.column(1))
            for i, j in pieces(offsets, PIECE_BYTES):
                own, text = offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
                short, long = names(text)
                at, low, high, free_low, free_high = sampled(short, own)
                runs = np.zeros(len(at), np.uint64)
                full = high >= low
                runs[full] = mix(long[low[full]] + mix(long[high[full]] + (high - low)[full].astype(np.uint64))) | np.uint64(1)
                free = np.sort(ranges(free_low, free_high))
                word = np.uint64(2**32 - 1)
                samples = (short[at] & word) << np.uint64(32) | (runs & word)
                sample_part = (short[at] >> np.uint64(32)) % np.uint64(parts)
                free_part = (long[free] >> np.uint64(32)) % np.uint64(parts)
                a, b = np.argsort(sample_part, kind="stable"), np.argsort(free_part, kind="stable")
                ledger = [keys[i:j], own, at[a], free[b]]
                yield messages(source, parts, sample_part[a], samples[a], free_part[b], long[free][b], ledger)
                source += 1

    return run


def messages(source: int, parts: int, sample_part, samples, string_part, strings, ledger: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each part that gets names; one of them carries the ledger, another part for each source."""
    edges = np.arange(parts + 1)
    a, b = np.searchsorted(sample_part, edges), np.searchsorted(string_part, edges)
    chosen = np.flatnonzero((np.diff(a) > 0) | (np.diff(b) > 0))
    chosen = chosen if len(chosen) else edges[:1]
    carrier = (source + (source >> 32)) % len(chosen)  # ledgers are as large as the names, so no part may get them all
    head = b"".join([np.array([len(ledger), *map(len, ledger)], "<i8").tobytes(), *(x.astype("<i8").tobytes() if k < 2 else x.astype("<i4").tobytes()
                                                                                   for k, x in enumerate(ledger))])
    return pa.RecordBatch.from_arrays(
        [pa.array(chosen, pa.int32()), pa.array([source] * len(chosen), pa.int64()),
         pa.array([samples[a[p]:a[p + 1]].tobytes() for p in chosen], pa.binary()),
         pa.array([strings[b[p]:b[p + 1]].tobytes() for p in chosen], pa.binary()),
         pa.array([head if k == carrier else None for k in range(len(chosen))], pa.binary())],
        names=["part", "source", "samples", "strings", "ledger"])


def read_ledger(head: bytes) -> list[np.ndarray]:
    count = int.from_bytes(head[:8], "little")
    at, out = 8 * (count + 1), []
    for k, size in enumerate(np.frombuffer(head, "<i8", count, 8).tolist()):
        kind = "<i8" if k < 2 else "<i4"
        out.append(np.frombuffer(head, kind, size, at).astype(np.int64))
        at += size * int(kind[-1])
    return out


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Judge the names of one part.

    Samples: 0 if no other has the name, 1 if all with the name stand in the
    same run of strings, 2 if the runs differ.  Strings: 1 if another has the name.
    """
    rows = rows.sort_values("source")
    samples, strings = (np.frombuffer(b"".join(rows[c]), "<u8") for c in ("samples", "strings"))
    judged = np.zeros(len(samples), np.uint8)
    order = np.argsort(samples)
    ordered = samples[order]
    name = ordered >> np.uint64(32)
    if len(order):
        first = np.append(True, name[1:] != name[:-1])
        group = np.cumsum(first) - 1
        begin = np.flatnonzero(first)
        end = np.append(begin[1:], len(order)) - 1
        judged[order] = np.where(begin == end, 0, np.where(ordered[begin] == ordered[end], 1, 2))[group]
    twice = repeated(strings).astype(np.uint8)
    a, b = (np.cumsum([0, *(len(x) // 8 for x in rows[c])]) for c in ("samples", "strings"))
    return pd.DataFrame({"source": rows["source"], "part": rows["part"], "ledger": rows["ledger"],
                         "samples": [judged[i:j].tobytes() for i, j in zip(a, a[1:])],
                         "strings": [twice[i:j].tobytes() for i, j in zip(b, b[1:])]})


def by_text(keys: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, kind: str) -> pd.DataFrame:
    """Inclusive ranges within a piece as ranges within each text, packed per text."""
    text = np.searchsorted(offsets, low, side="right") - 1
    order = np.lexsort((low, text))
    text, low, high = text[order], low[order] - offsets[text[order]], high[order] - offsets[text[order]]
    edges = np.searchsorted(text, np.arange(len(keys) + 1))
    chosen = np.flatnonzero(np.diff(edges))
    packed = [np.stack([low[a:b], high[a:b]]).astype("<i4").tobytes() for a, b in zip(edges[chosen], edges[chosen + 1])]
    return pd.DataFrame({"key": keys[chosen], "kind": kind, "ranges": packed})


def first_verdict(rows: pd.DataFrame) -> pd.DataFrame:
    """Per text of a piece the ranges of strings known to be repeated, and those still open."""
    rows = rows.sort_values("part")
    keys, offsets, at, free = read_ledger(next(x for x in rows["ledger"] if x is not None))
    judged = np.frombuffer(b"".join(rows["samples"]), np.uint8)[np.argsort(at)]
    twice = free[np.frombuffer(b"".join(rows["strings"]), np.uint8) == 1]
    at = np.sort(at)
    text = np.searchsorted(offsets, at, side="right") - 1
    start, last = offsets[:-1], offsets[1:] - LENGTH
    _, low, high = first_of(at, text, start, last)
    known, open_ = (judged == 1) & (high >= low), judged == 2
    single = np.append(at[judged == 0], np.iinfo(np.int64).max)
    high[open_] = np.minimum(high, single[np.searchsorted(single, at)] - REACH - 1)[open_]  # a string with a single sample is single
    open_ &= high >= low
    return pd.concat([by_text(keys, offsets, np.append(low[known], twice), np.append(high[known], twice), "repeated"),
                      by_text(keys, offsets, low[open_], high[open_], "open")])


def second_messages(parts: int):
    """The names of all strings that are still open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, (offsets, data), packed = batch.column(0).to_numpy(), utf8(batch.column(1)), batch.column(2)
            for i, j in pieces(offsets, PIECE_BYTES):
                own = offsets[i:j + 1] - offsets[i]
                _, long = names(data[offsets[i]:offsets[j]])
                low, high = np.concatenate([np.frombuffer(packed[k].as_py(), "<i4").reshape(2, -1) + own[k - i] for k in range(i, j)], axis=1)
                at = ranges(low, high)
                part = (long[at] >> np.uint64(32)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                yield messages(source, parts, np.zeros(0), np.zeros(0, np.uint64), part[order], long[at][order],
                               [keys[i:j], own, at[order]])
                source += 1

    return run


def second_verdict(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    keys, offsets, at = read_ledger(next(x for x in rows["ledger"] if x is not None))
    at = at[np.frombuffer(b"".join(rows["strings"]), np.uint8) == 1]
    low, high = merged(at, at + 1)  # strings end inside their text, so those of two texts never touch
    return by_text(keys, offsets, low, high - 1, "repeated")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Ranges of start positions of repeated strings (``key``, ``ranges``), for rows of ``key`` and ``text``."""
    parts = parts_for(texts, "text", PART_BYTES)
    judged = "source bigint, part int, ledger binary, samples binary, strings binary"
    found = "key bigint, kind string, ranges binary"

    def verdicts(sent: DataFrame, judge) -> DataFrame:
        return (sent.groupBy("part").applyInPandas(compare, judged)
                .groupBy("source").applyInPandas(judge, found))

    first = stored(verdicts(texts.mapInArrow(first_messages(parts), MESSAGE), first_verdict), "repeated-strings")
    open_ = first.where("kind = 'open'").dropDuplicates(["key"]).select("key", "ranges")
    left = texts.join(small_ranges(open_), "key").select("key", "text", "ranges")
    second = stored(verdicts(left.mapInArrow(second_messages(parts), MESSAGE), second_verdict), "repeated-strings")
    return first.unionByName(second).where("kind = 'repeated'").dropDuplicates(["key", "ranges"]).select("key", "ranges")


def small_ranges(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its ranges and keys take at most ``SMALL_BYTES``."""
    size = df.agg(F.sum(F.octet_length("ranges") + 32)).first()[0] or 0
    return F.broadcast(df) if size <= SMALL_BYTES else df


def without_repeats(documents: DataFrame, into: str = "unique", text_col: str = "text") -> DataFrame:
    """Add a struct column with each text less every byte that a repeated string covers.

    A string of ``LENGTH`` bytes is repeated if it also starts anywhere else, in
    the same text or another; overlaps count.  All copies go.  ``kept`` holds the
    remaining bytes (a cut can fall inside a character), ``n_removed`` the bytes
    removed and ``n_spans`` the runs they form.  Null texts count as empty.  A
    column named ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.withColumn("_key", F.xxhash64(text))
    found = repeated_strings(keyed.select(F.col("_key").alias("key"), text.alias("text")))
    ranges_ = stored(found.groupBy("key").agg(F.array_join(F.collect_set(F.hex("ranges")), ",").alias("ranges")), "repeated-ranges")

    @F.arrow_udf("struct<n_bytes bigint, n_removed bigint, n_spans bigint, kept binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, packed in columns:
            out = []
            for text, hexes in zip(texts, packed):
                text, hexes = (text.as_py() or "").encode(), hexes.as_py()
                low = high = np.zeros(0, np.int64)
                if hexes:
                    low, high = np.concatenate([np.frombuffer(bytes.fromhex(x), "<i4").reshape(2, -1) for x in hexes.split(",")], axis=1)
                    low, high = merged(low, high + LENGTH)
                out.append((len(text), int((high - low).sum()), len(low), without_ranges(text, low.tolist(), high.tolist())))
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in out], pa.binary() if k == 3 else pa.int64()) for k in range(4)],
                                             ["n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(small_ranges(ranges_.withColumnRenamed("key", "_key")), "_key", "left")
            .withColumn(into, cut(F.col(text_col), F.col("ranges"))).select(*[c for c in documents.columns if c != into], into))
