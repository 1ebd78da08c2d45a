"""Token-id files that give any single token without decoding a block.

Ids are stored as directly addressable codes: level 0 holds the lowest eight
bits of every id, and a bitmap says which ids continue; level 1 holds the next
eight bits of those, and so on.  A directory with the number of set bits before
every 512th bit leads from a position in one level to its position in the next.

A token folder has ``shards`` (Parquet, one row per run of documents in
ascending id order) and ``bases`` (tokens before each range of documents).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.llm.chunks import ChunkEncoder
from cartwheel.llm.storage import parts_for
from cartwheel.llm.texts import pieces, utf8

LEVEL_BITS = 8
RANK_STEP = 512

# Text that one range of documents holds (bytes), and that one shard row holds.
RANGE_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

LEVELS = "array<struct<chunks binary, more binary, ranks binary>>"
SHARD = f"part int, shard int, doc_ids array<bigint>, n_tokens array<bigint>, levels {LEVELS}"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        high = rest >> LEVEL_BITS
        more = high > 0
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else more
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": (np.cumsum(steps) - steps).astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = high[more]


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a shard."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low)).astype(bool)
        low[more] |= ids << LEVEL_BITS
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position, from one byte per level and one directory step."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (LEVEL_BITS * depth)
        if not level["more"][position >> 3] >> (7 - (position & 7)) & 1:
            return value
        step = position // RANK_STEP
        before = int.from_bytes(level["ranks"][4 * step:4 * step + 4], "little")
        bits = int.from_bytes(level["more"][step * RANK_STEP // 8:position // 8 + 1], "big") >> (8 - (position & 7))
        position = before + bits.bit_count()
    return value


def borders(data: np.ndarray) -> np.ndarray:
    """Bytes before which a byte-level BPE with the usual word pattern always starts a new word.

    That is white space after a printable character, and ASCII punctuation other
    than an apostrophe, or a digit, after a Latin letter.
    """
    lower = data | 32
    letter = (lower >= 97) & (lower <= 122)
    latin = np.zeros(len(data), bool)  # last bytes of two-byte Latin letters
    latin[1:] = ((data[:-1] >= 0xC4) & (data[:-1] <= 0xC8)) | ((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    space = (data == 32) | (data == 10)
    mark = (data > 32) & (data < 127) & ~letter & (data != 39)
    out = np.zeros(len(data), bool)
    out[1:] = (space[1:] & (((data[:-1] > 32) & (data[:-1] < 127)) | latin[:-1])) | (mark[1:] & (letter | latin)[:-1])
    return out


def byte_level_encoder(tokenizer_json: str) -> ChunkEncoder:
    """An encoder for a byte-level BPE of the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return ChunkEncoder(lambda chunks: [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)],
                        borders)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and store the ids in ascending order of document id.

    Null texts count as empty; documents without an id come first; other columns
    are ignored; an empty table gives an empty folder that reads as no documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = byte_level_encoder(model.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, (offsets, data) = batch.column(0).to_pylist(), utf8(batch.column(1))
            for i, j in pieces(offsets, SHARD_BYTES):
                tokens, counts = encoder(offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
                tokens = np.insert(tokens, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "doc_ids": ids[i:j],
                                                   "n_tokens": (counts + 1).tolist(), "levels": pack(tokens)}], schema)
                shard += 1

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("levels", pa.list_(level))])
    (rows.repartitionByRange(parts_for(rows, "text", RANGE_BYTES), "id").sortWithinPartitions("id")
     .mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(f"{path}/shards"))
    sizes = (spark.read.schema(SHARD).parquet(f"{path}/shards")
             .groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n")))
    before = F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))  # one row per range of documents
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("base")).write.parquet(f"{path}/bases")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document its id, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, count = unpack(row["levels"]).astype("<u4"), np.array(row["n_tokens"], np.int64)
                last = np.cumsum(count)
                crc = [zlib.crc32(ids[b - n:b]) for b, n in zip(last.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(count), pa.int32()), pa.array([row["shard"]] * len(count), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(last - count), pa.array(count), pa.array(crc, pa.int64())],
                    names=["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD).parquet(f"{path}/shards")
    total = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
    earlier = F.sum("n").over(W.partitionBy("part").orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    starts = (shards.select("part", "shard", total.alias("n"))
              .select("part", "shard", F.coalesce(earlier, F.lit(0)).alias("shard_base"))
              .join(spark.read.schema("part int, base bigint").parquet(f"{path}/bases"), "part"))
    return (shards.mapInArrow(decode, "part int, shard int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
            .join(starts, ["part", "shard"])
            .select("doc_id", (F.col("base") + F.col("shard_base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
