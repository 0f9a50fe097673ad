import hashlib
import re

import pytest

from pubsignal.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(len(w) - size + 1, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + size]), set()).add("" if i is None else str(i))
    for doc_id, t in docs:
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= own
        yield doc_id, len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_matches_equal_brute_force(spark, texts, block_bytes):
    docs = list(enumerate(texts)) + [(None, texts[4]), (4, texts[4])]
    items = [(1, "unrelated words that nobody else ever wrote in any of these documents at all"),
             (2, "fox jumps over the lazy dog, while seven wizards quietly mix potent"),
             (2, "fox jumps over the lazy dog, while seven wizards quietly mix potent"),
             (3, "東京"), (4, "Lazy dog!"), (5, None), (6, "..."), (None, "word word word"),
             (10, "jumps over the lazy dog while seven wizards quietly mix potent jade")]
    found = decontaminate.benchmark_matches(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = [(r.doc.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=key) == sorted(expected(docs, items), key=key)


def longest(text, items, size=10):
    """Length, place and item of the longest verbatim match, word by word."""
    w, found = words(text), []
    for i, t in items:
        own = words(t)
        for a in range(len(w)):
            for b in range(len(own)):
                n = 0
                while a + n < len(w) and b + n < len(own) and w[a + n] == own[b + n]:
                    n += 1
                if n and n >= min(size, len(own)):
                    found.append((-n, a, str(i)))
    best = min(found, default=(0, None, None))
    return -best[0], best[1], best[2]


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_longest_match_is_verbatim_in_one_item(spark, block_bytes):
    line = [f"w{k}" for k in range(40)]
    items = [(1, " ".join(line[:14])), (2, " ".join(line[4:16])), (3, "x"), (4, "x"), (5, " ".join(line[20:31] * 2)),
             (6, " ".join(line[:14]))]
    docs = [" ".join(line), " ".join(line[2:18]), "a x x b", " ".join(line[20:31] * 3), " ".join(line[4:13]), None,
            " ".join(line[5:15] + line[:12])]
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc.doc_id: (r.longest_match, r.longest_at, r.longest_item) for r in found} == {
        i: longest(t, items) for i, t in enumerate(docs)}


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text", "x")], "doc_id long, text string, doc string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_contaminated(docs, none).collect() == docs.collect()
    assert decontaminate.remove_contaminated(docs.limit(0), none).count() == 0


def test_contamination_of_the_tables(spark, sf001):
    rows = decontaminate.benchmark_contamination(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    want = {(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
            for d, n, h, i in expected(docs, items)}
    assert {tuple(r)[:6] for r in rows} == want and len(rows) == len(docs)
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
