"""Runs: stretches of a text that say the same few words over and over.

A word inside a run comes back in each of its repetitions.  So words that are too rare
within a segment of the text split it, which makes other words rare in what is left, and
so on until nothing changes.  Most text is gone by then.  What survives is scanned for the
lag at which the next words come again; a run is a stretch in which this lag stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.texts import find_words, pieces, span_hashes, utf8

# A run repeats its period at least so many times and has at least so many words.
REPEATS = 4
LEAST_WORDS = 6

# Words are runs of anything but white space, and differ if their letters differ in case.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0

RESULT = "struct<n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>"


def dense(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's rank among the distinct ones, and how often the value occurs."""
    _, rank, count = np.unique(values, return_inverse=True, return_counts=True)
    return rank.astype(np.int64), count[rank]


def surviving(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that rare ones leave together, and the first place of the segment of each."""
    names, _ = dense(hashes)
    at, segment = np.arange(len(names)), owner.astype(np.int64)
    settled = []
    while len(at):
        _, often = dense(segment * len(names) + names[at])
        whole = np.ones(len(at), bool)
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        size = np.diff(np.append(first, len(at)))
        if (often < REPEATS).any():
            whole = np.repeat(np.minimum.reduceat(often, first) >= REPEATS, size)
        long = np.repeat(size >= LEAST_WORDS, size)
        settled.append((at[whole & long], np.repeat(at[first], size)[whole & long]))
        # Segments that lost words are cut there and looked at again.
        left = ~whole & long & (often >= REPEATS)
        at, segment = at[left], segment[left]
        if len(at):
            segment = np.cumsum(np.append(True, (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])))
    at, segment = (np.concatenate([x[k] for x in settled]) if settled else at for k in range(2))
    order = np.argsort(at)
    return at[order], segment[order]


def scan(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, for segments laid end to end (``ends``: where each place's segment ends).

    Periods are found by powers of two.  In a run of period q any ``n`` words with
    q / 2 < n / 2 < q <= n come again after q words, and never sooner, as long as
    both copies lie inside the run.
    """
    found = [np.zeros((3, 0), np.int64)]
    at, n = np.arange(len(names)), 1
    names = names.copy()
    while len(at):
        order = at[np.lexsort((at, names[at]))]
        near = (names[order[1:]] == names[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
        lag, again = np.zeros(len(names) + 1, np.int64), np.zeros(len(names) + 1, bool)
        lag[order[:-1][near]] = (order[1:] - order[:-1])[near]
        again[order[:-1][near]] = again[order[1:][near]] = True
        lag[(2 * lag <= n) | (lag > n)] = 0
        edge = np.flatnonzero(np.append(lag[0] > 0, lag[1:] != lag[:-1]))
        first, last = edge[lag[edge] > 0], np.append(edge[1:], len(lag))[lag[edge] > 0]
        period = lag[first]
        length = last - first - 1 + period + n
        enough = length >= np.maximum(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([first, length, period])[:, enough])
        # Twice as many words come again only if both halves do.
        at = at[again[at] & (at + 2 * n <= ends[at])]
        at = at[again[at + n]]
        both = names[at] * (len(names) + 1) + names[at + n]
        names[at], _ = dense(both)
        n *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def runs_of(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run in texts laid end to end (``owner``: the text of each word)."""
    at, segment = surviving(hashes, owner)
    if not len(at):
        return at, at, at
    names, _ = dense(hashes[at])
    last = np.append(np.flatnonzero(segment[1:] != segment[:-1]) + 1, len(at))
    ends = np.repeat(last, np.diff(np.append(0, last)))
    start, length, period = scan(names, ends)
    return at[start], length, period


def collapse(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """For texts laid end to end: first word and number of words of each, all runs, and the collapsed texts as offsets and bytes."""
    low, starts, ends, counts = find_words(data, offsets, WORD_BYTES)
    owner, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    runs = runs_of(span_hashes(low, starts, ends), owner)
    start, length, period = runs
    change = np.bincount(start + period, minlength=len(starts) + 1) - np.bincount(start + length, minlength=len(starts) + 1)
    kept = np.flatnonzero(np.cumsum(change)[:len(starts)] == 0)
    # Words keep one separator before them, but for the first one of each text.
    follows = np.append(False, owner[kept][1:] == owner[kept][:-1])[:len(kept)]
    data = data.copy()
    data[starts[kept[follows]] - 1] = 0x20
    change = np.bincount(starts[kept] - follows, minlength=len(data) + 1) - np.bincount(ends[kept], minlength=len(data) + 1)
    inside = np.cumsum(change)[:len(data)] > 0
    return first, counts, runs, np.append(0, np.cumsum(inside))[offsets], data[inside]


def periodic_runs(documents: DataFrame, into: str = "periodic", text_col: str = "text") -> DataFrame:
    """Add a struct column with the runs of each text, and the text without their repetitions.

    A run is a stretch of consecutive words whose smallest period is q, that has at
    least six words and four periods, and that no neighbouring word extends.  Words are
    runs of anything but ASCII white space, numbered from 0.  ``runs`` come by start,
    then period; ``collapsed`` are the words, joined by one space, that no run holds
    after its first q words.  Null texts and texts without words have no runs and
    collapse to an empty text.  A column named ``into`` is replaced.
    """
    @F.arrow_udf(RESULT)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            offsets, data = utf8(column)
            n_words, n_runs, fields, texts = [], [np.zeros(1, np.int64)], [], []
            for i, j in pieces(offsets):
                first, counts, (start, length, period), edges, kept = collapse(offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
                owner = np.searchsorted(first + counts, start, side="right")
                n_words.append(counts)
                n_runs.append(np.bincount(owner, minlength=j - i))
                fields.append((start - first[owner], length, period))
                texts.append(pa.Array.from_buffers(pa.large_string(), j - i, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(kept)]))
            if not len(column):
                yield pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
                                              ("collapsed", pa.string())]))
                continue
            start, length, period = (pa.array(np.concatenate([x[k] for x in fields])) for k in range(3))
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n_runs)), pa.int32()),
                                            pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), runs, pa.concat_arrays(texts).cast(pa.string())],
                                             ["n_words", "runs", "collapsed"])

    return documents.withColumn(into, find(F.col(text_col))).select(*[c for c in documents.columns if c != into], into)



def strongest(runs: Column) -> Column:
    """Of the runs found in a text, the one with the most repetitions of its period; of equal ones the first."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
