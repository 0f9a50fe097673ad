import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubsignal.llm import mixing


def targets(sizes, weights=(3, 1, 2)):
    """Share 150% by weight; give what is above twice a source's size to the others, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    fixed = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        unit = left / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * unit > 2 * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * unit for s in open_}
        fixed |= {s: 2 * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 1000, None: 5, "é": 70, "z": 0}, {None: 7}, {"a": 0},
    {f"s{k}": k * k for k in range(23)},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(targets(sizes))


def test_mix_of_the_tables(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = mixing.document_mix(spark, sf001).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    assert len(rows) == len(docs)
    for r in rows:
        source = docs[r.doc_id].source
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", docs[r.doc_id].text or ""))
        assert r.taken in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r.taken
        largest[source] = max(largest[source], r["size"])
    want = targets(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert abs(taken[source] - r.target) <= largest[source]
    assert sorted(map(tuple, mixing.document_mix(spark, sf001).collect())) == sorted(map(tuple, rows))


def test_documents_without_words(spark, tmp_path):
    # Many rows without words, so that some draws have nothing but these near them.
    rows = [(k, None if k % 3 else "", s) for k in range(300) for s in ("a", "b", None)]
    rows += [(k, "two words", s) for k in range(300, 340) for s in ("a", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for size in (80, 0):
        own = [r for r in got if r.source_size == size]
        assert len({r.target for r in own}) <= 2 and all(r.taken <= 2 * r["size"] for r in own)
    assert sum(r.taken for r in got) == pytest.approx(240, abs=4)


def test_mixed_rows_keep_their_columns(spark, texts):
    rows = [(i, t, s, "x") for i, t in enumerate(texts) for s in ("a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema
    assert max(Counter(map(tuple, mixed.collect())).values()) <= 2
    assert mixed.subtract(docs).count() == 0
    assert mixing.mix_sources(docs.where(F.lit(False))).count() == 0


def test_only_built_in_expressions_run(spark, sf001):
    plan = mixing.document_mix(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
