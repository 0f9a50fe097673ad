import random
import re
from collections import defaultdict

from pubsignal.llm import repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
SIZE = 50


def expected(docs):
    """Per document, the words inside any 50 words that another document has too."""
    words = {i: WORD.findall(t or "") for i, t in docs}
    holders = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - SIZE + 1):
            holders[tuple(w[k:k + SIZE])].add(i)
    covered = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - SIZE + 1):
            if len(holders[tuple(w[k:k + SIZE])]) > 1:
                covered[i].update(range(k, k + SIZE))
    return dict(covered)


def found(frame):
    covered = defaultdict(set)
    for r in frame.collect():
        assert r.n_words == r.end_word - r.start_word >= SIZE and r.other_doc_id != r.doc_id
        assert not covered[r.doc_id] & set(range(r.start_word, r.end_word))
        covered[r.doc_id].update(range(r.start_word, r.end_word))
    return dict(covered)


def test_passages_equal_brute_force(spark, texts):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    made_up = [prose(rng.randrange(400)) for _ in range(60)]
    for length in (49, 50, 51, 75, 200):
        passage = prose(length)
        for k in rng.sample(range(60), 2 + length % 7):
            at = rng.randrange(len(made_up[k]) + 1)
            made_up[k][at:at] = passage
    docs = list(enumerate(texts + [" ".join(w) for w in made_up + made_up[:4]]))
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id int, text string, at int")
    assert found(repeated_passages.repeated_passages(frame)) == expected(docs)
    assert repeated_passages.repeated_passages(frame.limit(0)).count() == 0


def test_passage_among_many_shorter_matches(spark):
    rng = random.Random(8)
    # Made-up words: two documents share 50, and many others have 49 of the first one's words around them.
    run = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    docs = []
    for _ in range(5):
        passage = run(SIZE)
        whole = run(40) + passage + run(40)
        docs += [whole, run(40) + passage + run(40)]
        docs += [run(40) + whole[k:k + SIZE - 1] + run(40) for k in range(20, 60) for _ in range(4)]
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    want = expected(rows)
    assert len(want) == 10
    assert found(repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == want


def test_every_place_in_a_document_is_found(spark):
    word = lambda name, n: [f"{name}{k}" for k in range(n)]
    passage = word("p", 60)
    # The passage stands twice in the first document, and its parts stand alone before it.
    docs = [passage[:40] + word("a", 5) + passage[20:] + word("b", 5) + passage + word("c", 70) + passage, word("d", 9) + passage]
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    want = expected(rows)
    assert len(want[0]) == 120
    assert found(repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == want


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(None, text), (1, text), (1, text), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_passages.repeated_passages(frame).count() == 0
    both = frame.union(spark.createDataFrame([(2, text + " end")], frame.schema))
    assert found(repeated_passages.repeated_passages(both)) == {1: set(range(80)), 2: set(range(80))}


def test_passages_of_the_tables(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert found(repeated_passages.document_repeats(spark, sf001)) == expected(docs)
