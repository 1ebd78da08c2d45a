"""Vectorised access to columns of text: bytes, words and shingles as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once (bytes); larger batches are cut at document borders.
PIECE_BYTES = 2 << 20

# Words longer than this are hashed one by one instead of in eight-byte steps.
LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most ``limit`` bytes each, or a single longer document."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    """Lookup table of 256 bytes: 0 for separators (inclusive ranges), else the byte with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for low, high in separators:
        table[low:high + 1] = 0
    return table


# Words as runs of anything but white space, and as runs of letters, digits and non-ASCII text.
SPACED = word_bytes([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def find_words(data: np.ndarray, offsets: np.ndarray,
               table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes as words are compared, first byte and end of each word, and the number of words in each document."""
    low = table[data]
    if table[0] == 0 and table[1] == 1:  # NUL is a word character here: keep it apart from separators
        low = np.where(data == 0, np.uint8(255), low)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = low != 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | border))
    ends = np.flatnonzero(before & (~inside | border))
    return low, starts, ends, np.diff(np.searchsorted(starts, offsets))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words in each document."""
    low, starts, ends, counts = find_words(data, offsets, table)
    return span_hashes(low, starts, ends), counts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a time over all ranges at once."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    keep = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
    out = mix(eight[starts] & keep[np.minimum(length, 8)]) + length.astype(np.uint64)
    rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    at = 8
    while len(rest):
        left = length[rest] - at
        out[rest] = mix(out[rest] * np.uint64(0x9E3779B97F4A7C15) + (eight[starts[rest] + at] & keep[np.minimum(left, 8)]))
        at += 8
        rest = rest[left > 8]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def shingles(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and how many each document has.

    A document of fewer words, but not none, has its whole sequence as the only one.
    """
    total = len(hashes)
    size = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
    at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    last = np.repeat(first + counts, size)
    out = np.zeros(len(at), np.uint64)
    for step in range(n):
        there = at + step < last
        word = hashes[np.minimum(at + step, max(total - 1, 0))] if total else out
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + np.where(there, word, np.uint64(step + 1)))
    return out, size


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching ranges joined; the input is in any order, the output ascending."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > reach[:-1])
    return starts[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(starts) - 1)]


def without_ranges(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """A text without the given ascending byte ranges."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order] = np.append(same, False) | np.append(False, same) if len(values) else out
    return out
