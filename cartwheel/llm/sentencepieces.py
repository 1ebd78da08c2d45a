"""SentencePiece models run by the tokenizers library."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.chunks import ChunkEncoder
from cartwheel.llm.texts import utf8

SPACE = "▁"

# Numbers from the model's public protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message, in order."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


def parse_model(model: bytes) -> dict:
    """Pieces with score and kind, the model type, and how text is normalised."""
    out: dict = {"pieces": [], "type": UNIGRAM, "charsmap": b"", "dummy_prefix": True, "one_space": True}
    for field, value in fields(model):
        if field == 1:
            piece = dict(fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            out["pieces"].append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif field == 2:
            out["type"] = dict(fields(value)).get(3, UNIGRAM)
        elif field == 3:
            spec = dict(fields(value))
            out |= {"charsmap": spec.get(2, b""), "dummy_prefix": bool(spec.get(3, 1)), "one_space": bool(spec.get(4, 1))}
    return out


def build_tokenizer(model: bytes):
    """The same tokenizer for the tokenizers library: normaliser, marker for spaces, model and decoder.

    Texts get a space in front where the model asks for one; the chunks that
    ``encode_pieces`` passes in have theirs already.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    spec = parse_model(model)
    kinds = {kind for _, _, kind in spec["pieces"]}
    unknown = next((i for i, x in enumerate(spec["pieces"]) if x[2] == UNKNOWN), None)
    if spec["type"] == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in spec["pieces"]], unknown, BYTE in kinds)
    elif spec["type"] == BPE:
        usable = {text: i for i, (text, _, kind) in enumerate(spec["pieces"]) if kind in (NORMAL, USER_DEFINED)}
        score = [x[1] for x in spec["pieces"]]
        merges = [(-score[i], i, text[:k], text[k:]) for text, i in usable.items() for k in range(1, len(text))
                  if text[:k] in usable and text[k:] in usable]
        core = models.BPE({text: i for i, (text, _, _) in enumerate(spec["pieces"])}, [x[2:] for x in sorted(merges)],
                          unk_token=None if unknown is None else spec["pieces"][unknown][0],
                          fuse_unk=True, byte_fallback=BYTE in kinds)
    else:
        raise ValueError(f"SentencePiece models of type {spec['type']} are not supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec["charsmap"])] if spec["charsmap"] else []
    steps += [normalizers.Replace(Regex(" {2,}"), " ")] if spec["one_space"] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + ([decoders.Strip(" ", 1, 0)] if spec["dummy_prefix"] else []))
    return tokenizer


def borders(data: np.ndarray) -> np.ndarray:
    """Spaces after anything but a space or a literal marker: pieces hold spaces only at their start."""
    out = np.zeros(len(data), bool)
    out[1:] = (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
    return out


def encode_pieces(documents: DataFrame, model: bytes, into: str = "pieces", text_col: str = "text",
                  verify: bool = False, threads: int = 1) -> DataFrame:
    """Add a struct column with the piece ids of each text and two checks of them.

    ``ids`` and ``n_tokens``: the model's piece ids; ``round_trip``: decoding
    gives every chunk of the text back (false where the model's normaliser
    changed it); ``parity``: the sentencepiece library encodes every chunk alike
    (null unless ``verify``).  Null texts count as empty and have no ids.  A
    column named ``into`` is replaced.  ``threads`` is what one task may use to
    encode a batch; give tasks as many cores in ``spark.task.cpus``.
    """
    spec = parse_model(model)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    prefix = int(spec["dummy_prefix"])
    across = any(SPACE in text.lstrip(SPACE) for text, _, kind in spec["pieces"] if kind in (NORMAL, USER_DEFINED))
    whole = across or not prefix or spec["one_space"] or bool(spec["charsmap"])  # then a text is one chunk
    changed, differs = len(spec["pieces"]), len(spec["pieces"]) + 1  # marks after the ids of a chunk

    @F.arrow_udf("struct<ids array<int>, n_tokens bigint, round_trip boolean, parity boolean>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ |= {"TOKENIZERS_PARALLELISM": str(threads > 1).lower(), "RAYON_NUM_THREADS": str(threads)}
        tokenizer, other = build_tokenizer(shared.value), None
        if verify:
            import sentencepiece
            other = sentencepiece.SentencePieceProcessor(model_proto=shared.value)

        def run(chunks: list[str]) -> list[list[int]]:
            found = [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
            texts = [x[prefix:] for x in chunks]
            decoded = tokenizer.decode_batch(found, skip_special_tokens=False)
            theirs = other.encode(texts, num_threads=threads) if other else found
            # The marker alone is a chunk of its own only before further text, where sentencepiece has no such input.
            return [ids + [changed] * (back != text) + [differs] * (ids != same and text != "")
                    for ids, back, text, same in zip(found, decoded, texts, theirs)]

        encoder = ChunkEncoder(run, (lambda data: np.zeros(len(data), bool)) if whole else borders)
        for column in columns:
            offsets, data = utf8(column)
            if prefix:
                filled = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][filled], 32)
                offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            ids, counts = encoder(offsets, data)
            owner = np.repeat(np.arange(len(counts)), counts)
            wrong = [np.bincount(owner[ids == mark], minlength=len(counts)) > 0 for mark in (changed, differs)]
            counts = np.bincount(owner[ids < changed], minlength=len(counts))
            ids = ids[ids < changed].astype(np.int32)
            edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(edges, ids), pa.array(counts), pa.array(~wrong[0]),
                 pa.array(~wrong[1], mask=np.full(len(counts), not verify))], ["ids", "n_tokens", "round_trip", "parity"])

    return documents.withColumn(into, encode(F.col(text_col)))


def decode_pieces(documents: DataFrame, model: bytes, ids: str = "pieces.ids", into: str = "text") -> DataFrame:
    """Add the text that piece ids stand for; no ids or null give an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = build_tokenizer(shared.value)
        for column in columns:
            yield pa.array(tokenizer.decode_batch([x or [] for x in column.to_pylist()], skip_special_tokens=False), pa.string())

    return documents.withColumn(into, decode(F.col(ids)))
