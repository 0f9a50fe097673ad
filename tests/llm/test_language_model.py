import math
import random
import re
import zlib
from collections import Counter

import pytest

from pubsignal.llm import language_model

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def expected(docs, training):
    counts = Counter(w for t in training for w in tokens(t))
    total = sum(counts.values())
    bottom = total + 0.1 * (len(counts) + 1)
    for i, t in docs:
        w = tokens(t)
        yield i, (len(w), sum(x in counts for x in w), total, pytest.approx(sum(math.log10((counts[x] + 0.1) / bottom) for x in w)))


@pytest.mark.parametrize("frequent", [400_000, 3])
def test_base_scores_of_odd_texts(spark, texts, frequent):
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double")
    rows = language_model.score_texts(frame, frame.where("doc_id % 2 = 0"), frequent=frequent).collect()
    assert {r.doc.doc_id: tuple(r)[1:5] for r in rows} == dict(expected(docs, texts[::2]))
    assert language_model.score_texts(frame.limit(0), frame.limit(0)).count() == 0


def test_context_improves_held_out_text(spark):
    rng = random.Random(2)
    after = {w: rng.sample(range(40), 3) for w in range(40)}

    def text(n=120):
        w, out = 0, []
        for _ in range(n):
            out.append(f"w{w}")
            w = rng.choice(after[w])
        return " ".join(out)

    frame = spark.createDataFrame([(k, text()) for k in range(400)], "doc_id long, text string")
    scores = language_model.score_texts(frame.where("doc_id >= 300"), frame.where("doc_id < 300"), rounds=4).collect()
    gain = sum(r.score - r.base_score for r in scores) / sum(r.n_tokens for r in scores)
    # Three words can follow each, so at best log10(40 / 3) = 1.12 are gained per token.
    assert 0.4 < gain < 1.13


def test_probabilities_add_up_to_one(spark):
    frame = spark.createDataFrame([(k, f"a b{k % 3} c") for k in range(30)], "doc_id long, text string")
    tries = spark.createDataFrame([(w, f"a {w}".strip()) for w in ("", "a", "b0", "b1", "b2", "c")], "doc_id string, text string")
    rows = {r.doc.doc_id: r.score for r in language_model.score_texts(tries.union(
        spark.createDataFrame([("only", "")], tries.schema)), frame).collect()}
    # The first token is the same for all, and what follows the second one has little to add.
    assert sum(10 ** s for s in rows.values()) <= 1


def test_scores_of_the_tables(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    out = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 10 == 0}
    rows = language_model.document_scores(spark, sf001).collect()
    assert {r.doc_id for r in rows if r.held_out} == out
    assert {r.doc_id: tuple(r)[2:6] for r in rows} == dict(expected(docs, [t for i, t in docs if i not in out]))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
