"""Vector codes against plain nearest-entry rounds over all vectors.  All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from cartwheel.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, entries, rounds, parts=4):
    """Codes and errors by id, and the codebooks, with all distances computed."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    cut = np.array([v for _, v in kept], object).reshape(len(kept), parts, -1)
    books = [[cut[k, p] for k in range(min(entries, len(kept)))] for p in range(parts)]
    for step in range(rounds + 1):
        which = [[min(range(len(books[p])), key=lambda e: (((v[p] - books[p][e]) ** 2).sum(), e)) for v in cut] for p in range(parts)]
        if step < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = [v[p] for v, w in zip(cut, which[p]) if w == e]
                    books[p][e] = sum(own) // len(own) if own else books[p][e]
    error = [sum(((v[p] - books[p][which[p][k]]) ** 2).sum() for p in range(parts)) for k, v in enumerate(cut)]
    codes = ["".join(f"{which[p][k]:02x}" for p in range(parts)) for k in range(len(cut))]
    return sorted((i is None, i or 0, c, e) for (i, _), c, e in zip(kept, codes, error)), books


@pytest.mark.parametrize("width, spread, entries", [(8, 0.5, 20), (4, 0.002, 7), (64, 3.0, 256), (8, 3000.0, 12)])
def test_equals_plain_rounds(spark, rng, width, spread, entries):
    centres = [[rng.gauss(0, spread) for _ in range(width)] for _ in range(6)]
    rows = [(i // 2 if i < 40 else i, [float(np.float32(x + rng.gauss(0, spread / 20))) for x in rng.choice(centres)], 1, "given") for i in range(400)]
    rows += [(900 + i, list(rows[i][1]), 2, None) for i in range(50)] + [(None, [0.0] * width, None, None), (None, [1.5] * width, None, None)]
    rows += [(5000, None, 1, None), (5001, [None] * width, 1, None), (-5, [math.nan] * width, 1, None), (-6, [math.inf] * width, 1, None)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books = vector_codes.train_codebooks(frame, entries=entries, rounds=3)
    found = vector_codes.encode_vectors(frame, books).collect()
    want, want_books = plain(rows, entries, 3)
    assert books.entries.tolist() == [[e.tolist() for e in book] for book in want_books]
    assert sorted((r.vec_id is None, r.vec_id or 0, r.codes.code, r.codes.error) for r in found if r.codes) == want
    for row in found[:50]:
        if row.codes and spread < 100:
            apart = np.floor(np.array(row.embedding) * 1024) / 1024 - vector_codes.decode_vector(row.codes.code, books)
            assert round((apart**2).sum() * 1024**2) == row.codes.error


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    # The grid's cells take up the first bits of each axis; a step of the curve moves along one axis.
    walk = cells[vector_codes.curve_order(cells)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_tables_without_vectors(spark, work_dir):
    spark.createDataFrame([(1, None, 3, None)], SCHEMA).write.parquet(f"{work_dir}/embeddings.parquet")
    assert queries.vector_code_errors(spark, work_dir).isEmpty()


def test_errors_add_up_by_label(spark, rng, work_dir):
    rows = [(i, [rng.random() for _ in range(8)], rng.choice([1, 2, None]), None) for i in range(300)]
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.parquet(f"{work_dir}/embeddings.parquet")
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label, _ in rows]
    found, (want, books) = queries.vector_code_errors(spark, work_dir).collect(), plain(rows, 256, 4)
    label = {i: x for i, _, x in rows}
    assert sorted((False, r.vec_id, r.code, r.error) for r in found) == want
    assert all(r.label_error == sum(x.error for x in found if label[x.vec_id] == label[r.vec_id]) for r in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(text.encode()).hexdigest()}
