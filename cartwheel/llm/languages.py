"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import Sent
from cartwheel.llm.texts import pieces, utf8

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

# Labelled rows the network learns from; one window of each.
TRAINING_ROWS = 6000
EPOCHS = 12

UNKNOWN = "und"

# A-Z in lower case, control characters as spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[:32] = 32

# Convolution sums are whole numbers in units of this when texts are classified.
UNIT = 1 / 256


def windows(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (one per column, padded with spaces), and the text of each window."""
    size = np.diff(offsets)
    count = -(-size // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(count)), count)
    start = offsets[owner] + WINDOW_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    at = start + np.arange(WINDOW_BYTES)[:, None]
    out = FOLD[data][np.minimum(at, max(len(data) - 1, 0))]
    out[at >= offsets[owner + 1]] = 32
    return out, owner


class ByteNetwork:
    """Filters of several widths over bytes, the largest response of each in a window, and a softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        self.languages, draw = languages, np.random.default_rng(seed)
        hidden = FILTERS * len(WIDTHS)
        self.weights = [draw.normal(0, 0.3, (width, 256, FILTERS)) for width in WIDTHS]
        self.weights += [np.zeros(hidden), draw.normal(0, 0.3, (hidden, len(languages))), np.zeros(len(languages))]

    def step(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the cross-entropy on one batch (one window per column)."""
        *filters, bias, dense, offset = self.weights
        rows, peaks, best = np.arange(batch.shape[1])[:, None], [], []
        for width, table in zip(WIDTHS, filters):
            reach = WINDOW_BYTES - width + 1
            response = sum(table[k][batch[k:k + reach]] for k in range(width))
            best.append(response.argmax(axis=0))
            peaks.append(response.max(axis=0))
        hidden = np.maximum(np.concatenate(peaks, axis=1) + bias, 0)
        error = softmax(hidden @ dense + offset)
        error[rows[:, 0], labels] -= 1
        error /= len(labels)
        back = (error @ dense.T) * (hidden > 0)
        slopes = []
        for i, (width, table) in enumerate(zip(WIDTHS, filters)):
            slope, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(width):
                np.add.at(slope[k], (batch[best[i] + k, rows], np.arange(FILTERS)), part)
            slopes.append(slope)
        return [*slopes, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]

    def fit(self, columns: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Adam over shuffled batches that hold every language equally often."""
        draw = np.random.default_rng(seed)
        speed, power, rounds = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        share = (1 / np.bincount(labels, minlength=len(self.languages)).clip(1))[labels]
        for epoch in range(epochs):
            rate = 0.02 * (1 - epoch / epochs)
            for chosen in np.array_split(draw.choice(len(labels), len(labels), p=share / share.sum()), -(-len(labels) // 64)):
                rounds += 1
                for w, v, p, g in zip(self.weights, speed, power, self.step(columns[:, chosen], labels[chosen])):
                    v += 0.1 * (g - v)
                    p += 0.01 * (g * g - p)
                    w -= rate * (v / (1 - 0.9**rounds)) / (np.sqrt(p / (1 - 0.99**rounds)) + 1e-8)

    def tables(self) -> list[list[np.ndarray]]:
        """Sums over two neighbouring bytes for every pair of bytes, so that a filter takes one or two look-ups."""
        whole = [np.clip(np.round(w / UNIT), -8000, 8000).astype(np.int16) for w in self.weights[:len(WIDTHS)]]
        return [[(w[k][:, None] + w[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(w) else np.repeat(w[k], 256, axis=0)
                 for k in range(0, len(w), 2)] for w in whole]

    def scores(self, columns: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Log-probability of each language for each window."""
        padded = np.concatenate([columns, np.full((1, columns.shape[1]), 32, np.uint8)])
        pairs = padded[:-1].astype(np.uint16) << 8 | padded[1:]
        peaks = []
        for width, parts in zip(WIDTHS, tables):
            best = None
            for low in range(0, WINDOW_BYTES - width + 1, 32):  # in steps that stay in the processor's cache
                high = min(low + 32, WINDOW_BYTES - width + 1)
                response = parts[0][pairs[low:high]]
                for k, part in enumerate(parts[1:], 1):
                    response += part[pairs[low + 2 * k:high + 2 * k]]
                top = response.max(axis=0)
                best = top if best is None else np.maximum(best, top)
            peaks.append(best)
        _, bias, dense, offset = self.weights[len(WIDTHS) - 1:]
        return np.log(softmax(np.maximum(np.concatenate(peaks, axis=1) * UNIT + bias, 0) @ dense + offset) + 1e-9)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network fitted to at most ``rows`` labelled texts, picked by a hash of the text; None without any.

    Each text gives one window from a place that the same hash picks.
    """
    chars = 2 * WINDOW_BYTES
    text, pick = F.col(text_col), F.xxhash64(text_col)
    start = F.pmod(pick, F.greatest(F.length(text) - chars // 2, F.lit(1))) + 1
    sample = (labelled.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
              .select(F.col(lang_col).alias("lang"), F.substring(text, start, F.lit(chars)).alias("text"), pick.alias("pick"))
              .orderBy("pick", "lang").limit(rows).collect())
    if not sample:
        return None
    languages = sorted({x.lang for x in sample})
    offsets, data = utf8(pa.array([x.text.encode()[:WINDOW_BYTES].decode(errors="ignore") for x in sample], pa.string()))
    columns, owner = windows(offsets, data)
    network = ByteNetwork(languages)
    network.fit(columns, np.array([languages.index(x.lang) for x in sample])[owner])
    return network


def detect_language(documents: DataFrame, network: ByteNetwork | None, into: str = "language", text_col: str = "text") -> DataFrame:
    """Add a struct column with the language of each text (``lang``) and its probability (``score``).

    Every window of a text counts; a text that is null or has no letter, and any
    text if ``network`` is None, is ``und`` with score 0.  A column named ``into``
    is replaced.
    """
    sent = Sent(documents.sparkSession, network)

    @F.arrow_udf("struct<lang string, score double>")
    def detect(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = sent.value()
        tables = network.tables() if network else None
        for column in columns:
            known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            lang, score = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            offsets, data = utf8(column)
            for i, j in pieces(offsets, 1 << 20) if network else ():
                sums = np.zeros((j - i, len(network.languages)))
                for low in range(int(offsets[i]), int(offsets[j]), 1 << 22):  # a very long text in parts of whole windows
                    part = np.clip(offsets[i:j + 1], low, low + (1 << 22)) - low
                    cut, owner = windows(part, data[low:min(low + (1 << 22), offsets[j])])
                    if len(owner):
                        found = network.scores(cut, tables)
                        for k in range(found.shape[1]):
                            sums[:, k] += np.bincount(owner, found[:, k], j - i)
                mean = softmax(sums / np.maximum(np.diff(offsets[i:j + 1]) / WINDOW_BYTES, 1)[:, None])
                lang[i:j], score[i:j] = np.array(network.languages, object)[mean.argmax(axis=1)], mean.max(axis=1)
            lang[~known], score[~known] = UNKNOWN, 0
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return documents.withColumn(into, detect(F.col(text_col)))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0
