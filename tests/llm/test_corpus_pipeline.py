from collections import Counter

import corpus_pipeline


def test_each_stage_takes_effect(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept, schema = {"documents": Counter(r.doc_id for r in docs.collect())}, docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == schema
        kept[name] = Counter(r.doc_id for r in docs.collect())
    names = list(kept)
    for before, after in zip(names, names[1:]):
        assert kept[after].keys() < kept[before].keys()
    assert set(kept["decontamination"].values()) == {1} and set(kept["source_mix"].values()) <= {1, 2}
    good = [i for i in kept["documents"] if labels.get(i) == 1]
    assert sum(i in kept["quality_rules"] for i in good) > 0.9 * len(good)
    layout = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert Counter(r.doc_id for r in layout) == kept["source_mix"]


def test_run_returns_the_last_stage(spark, sf001):
    rows = sorted(corpus_pipeline.run(spark, sf001).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
