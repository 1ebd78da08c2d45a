"""Benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.fm_index import FMIndex
from cartwheel.llm.storage import Sent, parts_for
from cartwheel.llm.texts import ALPHANUMERIC, find_words, merged, pieces, span_hashes, utf8, words

# Words of a benchmark item that must occur together.
WINDOW = 10

# Benchmark text searched for in one pass over the documents (bytes); larger benchmarks take several passes.
PASS_BYTES = 16 << 20

# Document text that one index covers (bytes).
SHARD_BYTES = 8 << 20

RESULT = "struct<n_words bigint, spans array<struct<start int, end int, words int>>, items array<string>>"


class Passages:
    """The windows of some benchmark items, as numbers of the items' distinct words."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        offsets, data = utf8(pa.array(texts, pa.string()))
        hashes, counts = words(data, offsets, ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        symbols, first = symbols + 1, np.cumsum(counts) - counts
        self.windows: dict[int, tuple[np.ndarray, list[list[str]]]] = {}  # by length: distinct windows, items of each
        found: dict[tuple[int, ...], set[str]] = {}
        for item, at, count in zip(item_ids, first.tolist(), counts.tolist()):
            own = symbols[at:at + count].tolist()
            for i in range(max(count - window + 1, min(count, 1))):
                found.setdefault(tuple(own[i:i + window]), set()).add(item)
        for size in sorted({len(x) for x in found}):
            same = [x for x in found if len(x) == size]
            self.windows[size] = np.array(same), [sorted(found[x]) for x in same]
        pairs = [x[:, i] * (len(self.vocabulary) + 1) + x[:, i + 1] for x, _ in self.windows.values() for i in range(x.shape[1] - 1)]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each document word, 0 if no item has it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def occurrences(self, hashes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[list[str]]]]:
        """Word positions where windows of one length occur, that length, which windows, and the items of all windows.

        The index covers only the runs of words in which each neighbouring pair
        also stands in some window: nothing else can hold a window.
        """
        if not self.windows or not len(hashes):
            return
        symbols = self.symbols(hashes)
        joined = np.zeros(len(symbols) + 1, bool)  # whether a word continues the run of the one before
        pair = symbols[:-1] * (len(self.vocabulary) + 1) + symbols[1:]
        near = np.flatnonzero((symbols[:-1] > 0) & (symbols[1:] > 0) & (owner[:-1] == owner[1:]))
        joined[near + 1] = np.isin(pair[near], self.pairs)
        starts = np.flatnonzero((symbols > 0) & ~joined[:-1])
        ends = np.flatnonzero((symbols > 0) & ~joined[1:]) + 1
        long = ends - starts >= min(self.windows)
        starts, length = starts[long], (ends - starts)[long] + 1
        if not len(starts):
            return
        place = np.arange(length.sum()) + np.repeat(starts - np.cumsum(length) + length, length)
        text = np.append(symbols, 0)[place]
        text[np.cumsum(length) - 1] = 0
        index = FMIndex(text)
        for size, (windows, items) in self.windows.items():
            low, high = index.search(windows)
            count = high - low
            rows = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            yield place[index.locate(rows)], size, np.repeat(np.arange(len(windows)), count), items


def find_passages(documents: DataFrame, benchmark: DataFrame, into: str = "passages", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add a struct column with the benchmark passages in each document.

    A passage is any ``window`` consecutive words of an item, or all words of a
    shorter one; words are runs of letters, digits and non-ASCII characters, A-Z
    in lower case.  ``spans`` are the merged byte ranges (of the UTF-8 text)
    from first to last word with the number of words in each, ``items`` the
    distinct ids of the items found, ``n_words`` the document's words.  Null
    texts have no words and items without id or words are never found.  A column
    named ``into`` is replaced.  A benchmark of over ``pass_bytes`` is searched
    for in several passes over the documents.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
    passes = parts_for(items, "text", pass_bytes)
    earlier = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect()  # about pass_bytes of text
        sought = Sent(documents.sparkSession, Passages([x.id for x in rows], [x.text for x in rows], window))
        documents = documents.withColumn(into, searched(sought)(F.col(text_col), F.col(into) if earlier else F.lit(None).cast(RESULT)))
        earlier = into
    return documents


def searched(sent: Sent):
    """The search for one part of the benchmark, which also takes what earlier passes found."""
    @F.arrow_udf(RESULT)
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())])))])
        kind = pa.struct([kind.field("n_words"), kind.field("spans"), kind.field("items")])
        sought = sent.value()
        for texts, earlier in columns:
            offsets, data = utf8(texts)
            before = earlier.to_pylist() if earlier.null_count < len(earlier) else [None] * len(texts)
            out: list[dict] = []
            for i, j in pieces(offsets, SHARD_BYTES):
                out += shard(sought, offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]], before[i:j])
            yield pa.array(out, kind)

    return search


def shard(sought: Passages, offsets: np.ndarray, data: np.ndarray, before: list[dict | None]) -> list[dict]:
    """Results for the documents of one index."""
    low, starts, ends, counts = find_words(data, offsets, ALPHANUMERIC)
    owner, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    items: list[set[str]] = [set(x["items"]) if x else set() for x in before]
    from_word, to_word = [], []
    for at, size, which, named in sought.occurrences(span_hashes(low, starts, ends), owner):
        from_word.append(at)
        to_word.append(at + size)
        for doc, window in np.unique(np.stack([owner[at], which]), axis=1).T.tolist():
            items[doc].update(named[window])
    for doc, x in enumerate(before):
        if x and x["spans"]:
            edges = np.array([(s["start"], s["end"]) for s in x["spans"]]) + offsets[doc]
            from_word.append(np.searchsorted(starts, edges[:, 0]))
            to_word.append(np.searchsorted(ends, edges[:, 1]) + 1)
    out = [{"n_words": n, "spans": [], "items": sorted(x)} for n, x in zip(counts.tolist(), items)]
    if from_word:
        # Passages of neighbouring documents can touch, so each document's words get a gap after them.
        a, b = np.concatenate(from_word), np.concatenate(to_word)
        doc = owner[a]
        a, b = merged(a + doc, b + doc)
        doc = np.searchsorted(first + np.arange(len(first)), a, side="right") - 1
        while (empty := counts[doc] == 0).any():
            doc = doc - empty
        a, b = a - doc, b - doc
        for d, s, e, n in zip(doc.tolist(), (starts[a] - offsets[doc]).tolist(), (ends[b - 1] - offsets[doc]).tolist(), (b - a).tolist()):
            out[d]["spans"].append({"start": s, "end": e, "words": n})
    return out
