"""Runs of repeated words against a search of all stretches.  All texts are made up."""

import hashlib
import re

from cartwheel.llm import periodic_runs, queries


def plain(words):
    """Every run, by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            n = 0
            while i + q + n < len(words) and words[i + n] == words[i + q + n]:
                n += 1
            if n + q >= max(6, 4 * q) and not any(words[i:i + n + q - d] == words[i + d:i + n + q] for d in range(1, q)):
                found.append((i, n + q, q))
            i += n + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def frame(spark, texts):
    return spark.createDataFrame([(i, x, 7, 8) for i, x in enumerate(texts)], "doc_id long, text string, runs int, periodic int")


def check(spark, texts):
    rows = sorted(periodic_runs.periodic_runs(frame(spark, texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.periodic.n_words == len(words) and row.runs == 7
        assert [tuple(x) for x in row.periodic.runs] == runs, text
        assert row.periodic.collapsed == " ".join(x for k, x in enumerate(words) if k not in dropped)


def test_random_texts_of_few_words(spark, rng):
    texts = []
    for _ in range(600):
        parts = []
        for _ in range(rng.randrange(5)):
            unit = [rng.choice(["a", "b", "A", "é", "\0", "中"]) for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 12]))]
            parts += (unit * 9)[:rng.randrange(6 * len(unit) + 3)] + [rng.choice("abcxyz") for _ in range(rng.randrange(4))]
        texts.append("".join(x + rng.choice([" ", "\n", " \t ", "  "]) for x in parts))
    check(spark, texts)


def test_odd_texts(spark):
    check(spark, [None, "", " ", "a", "a a a a a", "a a a a a a", " a a a a a a\n", "a a a a a a", "a b " * 3, "a b " * 3 + "a", "a b " * 4,
                  "a b " * 4 + "b a " * 4, "a a " * 9, "a b a b b " * 5 + "a", ("x y " * 5 + "z ") * 6])
    assert periodic_runs.periodic_runs(frame(spark, ["a"]).limit(0)).isEmpty()


def test_very_long_texts(spark):
    unit = " ".join(f"w{i}" for i in range(70_000))
    texts = ["a " * 500_000, "a b c " * 300_000, " ".join([unit] * 5), unit + " b" * 7]
    rows = sorted(periodic_runs.periodic_runs(frame(spark, texts)).collect())
    assert [[tuple(x) for x in r.periodic.runs] for r in rows] == [
        [(0, 500_000, 1)], [(0, 900_000, 3)], [(0, 350_000, 70_000)], [(70_000, 7, 1)]]
    assert [r.periodic.collapsed for r in rows] == ["a", "a b c", unit, unit + " b"]


def test_digests_of_runs(spark):
    texts = ["a b a b a b a b c c c c c c", "x x x x x x y y y y y y", "a b", None]
    rows = sorted(queries.run_digests(frame(spark, texts)).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == [
        (0, 2, 8, 6, 1, 6000, digest("0,8,2\n8,6,1\n"), digest("a b c")), (1, 2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("x y")),
        (2, 0, None, None, None, None, digest(""), digest("a b")), (3, 0, None, None, None, None, digest(""), digest(""))]
