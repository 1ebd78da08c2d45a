"""Min-hash groups against all pairs of small tables.  All texts are made up."""

import re

import numpy as np
import pytest

from cartwheel.llm import min_hashes

SCHEMA = "doc_id long, text string, component_id string, kept int, n string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def groups(texts, percent=85):
    sets, group = [shingle_set(x) for x in texts], list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def found(spark, texts, percent=85):
    rows = spark.createDataFrame([(i, x, "given", 3, "") for i, x in enumerate(texts)], SCHEMA)
    return [(r.n_shingles, r.component_id, r.kept) for r in sorted(min_hashes.near_copies(rows, percent=percent).collect())]


@pytest.mark.parametrize("percent", [85, 95])
def test_equals_all_pairs(spark, rng, percent):
    vocabulary, texts = [f"w{i}" for i in range(400)], [None, "", " \n", "a b", "A  b", "a b c", "x"]
    for copies in [1] * 15 + [2, 3, 4, 60] * 4:
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 9, 12, 40, 150, 600]))]
        for _ in range(copies):  # copies of the text, and of its last copy
            words = list(base)
            for _ in range(rng.randrange(max(2, len(words) // 40))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
            base = words if rng.random() < 0.2 else base
    assert found(spark, texts, percent) == groups(texts, percent)


def test_rows_without_ids_and_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (4, text + " x"), (None, text), (9, "other"), (9, text), (None, "alone"), (None, None)]
    out = min_hashes.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, [
        (4, 46, 4, True), (4, 47, 4, True), (None, 46, 4, False), (9, 1, 9, True), (9, 46, 4, False), (None, 1, None, True), (None, 0, None, True)]))


def test_empty_tables_and_a_very_long_text(spark):
    assert min_hashes.near_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    long = " ".join(str(i) for i in range(400_000))
    half = long[:len(long) // 2]
    assert found(spark, [long, long + " end", half]) == [(399_996, 0, True), (399_997, 0, False), (len(half.split()) - 4, 2, True)]


def test_signatures_agree_like_sets_do():
    draw = np.random.default_rng(1)
    shared = draw.integers(0, 2**63, 1900, dtype=np.uint64)
    rate = []
    for size in (20, 200, 1900):
        sets = [np.sort(np.concatenate([shared[:size * 9 // 10], draw.integers(0, 2**63, size // 10, dtype=np.uint64)])) * np.uint64(2) for _ in range(60)]
        owner = np.repeat(np.arange(60), [len(x) for x in sets])
        names = min_hashes.band_names(np.concatenate([np.sort(x) for x in sets]), owner, 60)
        same = np.mean([(names[a] == names[b]).mean() for a in range(60) for b in range(a)])
        rate.append(same)
    assert all(abs(x - (0.9 / 1.1) ** min_hashes.BAND_BINS) < 0.08 for x in rate), rate  # the sets' similarity to the power of a band's bins
