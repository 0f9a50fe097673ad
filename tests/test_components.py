import random

import pytest

from pubsignal.operators.components import connected_components


def expected(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


@pytest.mark.parametrize("edges", [
    [], [(1, 1), (None, 2), (3, None)], [(k, k + 1) for k in range(60)], [(9, k) for k in range(9)] + [(50, 40), (40, 50)],
    [tuple(random.Random(k).sample(range(400), 2)) for k in range(260)],
])
def test_components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(rows) == len(expected(edges)) and {r.id: r.component for r in rows} == expected(edges)
