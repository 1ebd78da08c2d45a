"""Connected components against a plain search."""

import random

from cartwheel.llm.components import components


def plain(edges):
    label = {node: node for edge in edges for node in edge}
    while True:
        lower = [(x, min(label[a], label[b])) for a, b in edges for x in (a, b) if label[x] > min(label[a], label[b])]
        if not lower:
            return label
        for node, value in lower:
            label[node] = min(label[node], value)


def test_chains_stars_loops_and_repeats(spark):
    draw = random.Random(3)
    ids = draw.sample(range(-10**9, 10**9), 400)
    edges = list(zip(ids[:60], ids[1:61])) + [(ids[70], x) for x in ids[71:150]] + [(ids[160], ids[160])]
    edges += [tuple(draw.sample(ids[170:], 2)) for _ in range(110)]
    edges += edges[:20] + [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
    found = components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {row.node: row.label for row in found.collect()} == plain(edges)
    assert found.count() == len(plain(edges))


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()
