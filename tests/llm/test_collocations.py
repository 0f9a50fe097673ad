"""Collocations compared with a count of every phrase in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from pubsignal.llm.collocations import Summary, collocations, frequent_phrases, pack, unpack


def _counts(rows, words):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            counts.update((lang or "und", tuple(own[i:i + n])) for n in range(1, words + 1) for i in range(len(own) - n + 1))
    return counts, total


def _expected(rows, least, words, top):
    counts, total = _counts(rows, words)
    phrases = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    found = {}
    for (lang, phrase), a in phrases.items():
        if any(other == lang and len(longer) > len(phrase) and f >= a
               and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
               for (other, longer), f in phrases.items()):
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("least, top", [(3, 1000), (2, 7)])
def test_equals_a_plain_count(spark, texts, least, top):
    generator = np.random.default_rng(3)
    some = ["New York", "new  york\tcity", "of the", "é", "of", "a a a a", "New", "x.", "y\n", "of the city, the"]
    rows = [(lang, " ".join(generator.choice(some, 40))) for lang in ("en", "de", None, "und") for _ in range(10)]
    rows += [("en", t) for t in texts if len(t or "") < 2000] + [(None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = {tuple(r) for r in collocations(docs, least=least, top=top).collect()}
    assert found == _expected(rows, least, 5, top)


def test_long_and_missing_texts(spark, texts):
    rows = [("en", t) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts, total = _counts(rows, 3)
    found = {(r.lang, tuple(r.phrase.split(" ")) if r.n_words else ()): r.n for r in frequent_phrases(docs, 3, 3).collect()}
    assert found == {p: n for p, n in counts.items() if n >= 3} | {("en", ()): total["en"]}
    assert collocations(docs.where("false")).count() == 0


def test_frequent_keys_survive_in_a_small_summary():
    generator = np.random.default_rng(5)
    stream = np.concatenate([generator.integers(0, 2**32, 400_000), np.repeat(generator.integers(0, 2**32, 50), 100),
                             np.full(50_000, 7)]).astype(np.uint32)
    generator.shuffle(stream)
    summary, most = Summary(100, room=2), 0
    for block in np.array_split(stream, 60):
        summary.add(*unpack(*pack(*np.unique(block, return_counts=True))))
        most = max(most, len(summary.keys))
    found = summary.frequent()
    keys, counts = np.unique(stream, return_counts=True)
    assert set(keys[counts >= 100]) <= set(found)
    assert 0 < summary.taken < 100 and len(found) < 1000 and most < len(keys) / 4
