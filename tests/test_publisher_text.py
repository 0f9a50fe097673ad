from pyspark.sql import functions as F

from compare import assert_matches
from pubsignal.functions.text import word_tokens
from pubsignal.plans import publisher_text as pt


def test_tokens_match_sql(spark, sf001, duck):
    assert_matches(pt.publisher_tokens(spark, sf001), duck, pt.PUBLISHER_TOKENS_SQL)


def test_token_rule(spark):
    df = spark.createDataFrame([("it's café abc123 x_y WORD one-stop straße",)], "t string")
    got = df.select(word_tokens(F.col("t")).alias("k")).first().k
    assert got == ["it", "s", "café", "WORD", "one", "stop", "straße"]


def test_vocabulary_and_counts(spark, sf001, duck):
    vocab = pt.publisher_vocabulary(spark, sf001)
    assert_matches(vocab, duck, pt.PUBLISHER_VOCABULARY_SQL)
    assert_matches(pt.term_occurrences(spark, sf001), duck, pt.TERM_OCCURRENCES_SQL)


def test_tf_idf_tfidf(spark, sf001, duck):
    tf = pt.document_term_frequency(spark, sf001)
    assert_matches(tf, duck, pt.DOCUMENT_TERM_FREQUENCY_SQL, digits=9)
    sums = tf.groupBy("source", "publisher_id").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    assert_matches(pt.document_idf(spark, sf001), duck, pt.DOCUMENT_IDF_SQL, digits=9)
    assert_matches(pt.document_tfidf(spark, sf001), duck, pt.DOCUMENT_TFIDF_SQL, digits=9)
    assert_matches(pt.publisher_tfidf(spark, sf001), duck, pt.PUBLISHER_TFIDF_SQL, digits=9)


def _expand(rows):
    """All pairs of documents that a result stands for."""
    members = {}
    for r in rows:
        members.setdefault(r[1] if r[3] == "copy" else r[0], {r[1] if r[3] == "copy" else r[0]})
        members.setdefault(r[1], {r[1]})
        if r[3] == "copy":
            members[r[1]].add(r[0])
    pairs = {frozenset((x, y)) for own in members.values() for x in own for y in own if x != y}
    return pairs | {frozenset((x, y)) for r in rows if r[3] == "similar" for x in members[r[0]] for y in members[r[1]]}


def test_publisher_similarity_equals_all_pairs(spark, sf001):
    vectors = {}
    for r in pt.publisher_tfidf(spark, sf001).collect():
        vectors.setdefault(r.publisher_id, {})[r.term] = r.tfidf
    norm = {i: sum(w * w for w in v.values()) ** 0.5 for i, v in vectors.items()}
    want = set()
    for i, v in vectors.items():
        for j, x in vectors.items():
            if i < j and sum(w * x.get(t, 0) for t, w in v.items()) >= 0.5 * norm[i] * norm[j]:
                want.add(frozenset((i, j)))
    rows = [tuple(r) for r in pt.publisher_similarity(spark, sf001).collect()]
    assert _expand(rows) == want and want


def test_similar_pairs_store_vectors_and_not_their_shared_terms(spark):
    import numpy as np
    from pubsignal.operators.sparse_pairs import similar_pairs
    rng = np.random.default_rng(5)
    vectors = np.where(rng.random((90, 40)) < 0.3, rng.random((90, 40)), 0)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    unit = spark.createDataFrame([(i, f"t{t}", float(w)) for i, v in enumerate(vectors) for t, w in enumerate(v) if w],
                                 "id long, term string, w double")
    products = vectors @ vectors.T
    for part_rows in (1000, 20):
        found = similar_pairs(unit, 0.4, part_rows)
        # A join by term would have a row for every term that two vectors share.
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
        got = {(r.a, r.b): r.cosine for r in found.collect()}
        assert got.keys() == {(a, b) for a in range(90) for b in range(a + 1, 90) if products[a, b] >= 0.4} and got
        assert all(abs(c - products[p]) < 1e-9 for p, c in got.items())
    assert similar_pairs(unit.limit(0), 0.4).count() == 0
