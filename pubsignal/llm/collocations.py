"""Phrases whose words stand together more often than chance would have it.

A phrase counts from ``least`` occurrences on.  Most n-grams of a collection
are far rarer, and all of them don't fit anywhere.  So a first pass only finds
candidates: every hash partition keeps a Misra-Gries summary, which has room for
more n-grams than can be frequent, and in which every frequent one survives.
A second pass counts the candidates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pubsignal.llm.words import Spans, Texts, mix, ngrams, slices
from pubsignal.session import load_table, run_dir

WORDS = 5
LEAST = 100
TOP = 2000

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_WORD = ~(_BREAK | np.isin(_BYTES, np.frombuffer(b" \t", np.uint8)))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
# Text whose n-grams are sorted at once.
_SLICE_BYTES = 2 << 20
# N-grams that a hash partition of the summaries gets on average.
_PART_MASS = 1 << 22
# A summary holds this many times the n-grams that could be frequent, so that few others survive.
_ROOM = 8
# Candidates are marked in a bitmap of fixed size (16 MB).
_SLOT_BITS = 27
_PACKED = "part int, keys binary, counts binary"


class Phrases:
    """The n-grams of some texts of known languages, by the position of their first word.

    No n-gram reaches over the end of a piece, which punctuation and line breaks
    end.  Equal n-grams of different languages have different hashes.
    """

    def __init__(self, texts: Texts, language: np.ndarray):
        self.words = Spans(texts, _WORD)
        self.document = self.words.documents()
        breaks = np.concatenate([[0], np.cumsum(_BREAK[texts.data])])
        self.piece = breaks[self.words.begin] + self.document
        self.language = mix(language.view(np.uint64))[self.document]
        self.hashes = self.words.hashes(lower=True)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every position with ``n - 1`` words after it, and whether they are of one piece."""
        found = ngrams(self.hashes, n)
        return mix(found + self.language[:len(found)]), self.piece[:len(found)] == self.piece[n - 1:]

    def written(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each position in ``at``, lower-cased, with single spaces between them."""
        word = (at[:, None] + np.arange(n)).reshape(-1)
        begin, size = self.words.begin[word], self.words.end[word] - self.words.begin[word]
        # Each word takes the byte behind it along, which becomes the space.
        ends = np.cumsum(size + 1)
        place = np.repeat(begin - (ends - size - 1), size + 1) + np.arange(ends[-1] if len(ends) else 0)
        data = _LOWER[self.words.data[np.minimum(place, len(self.words.data) - 1)]]
        data[ends - 1] = 0x20
        last = ends[n - 1::n] - 1
        offsets = np.concatenate([[0], last + 1 - np.arange(1, len(last) + 1)])
        return pa.Array.from_buffers(pa.large_string(), len(at), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, last))]).cast(pa.string())


def _by_language(docs: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch in batches:
        for rows, texts in slices(batch, batch.column("text"), _SLICE_BYTES):
            yield rows, Phrases(texts, rows.column("language").to_numpy())


def pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted 32-bit keys as differences, byte by byte, which Spark's compression makes small; counts likewise."""
    gaps = np.diff(keys, prepend=np.uint32(0)).astype("<u4")
    return tuple(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 4).T).tobytes() for x in (gaps, counts.astype("<u4")))


def unpack(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, counts = (np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1) for x in (keys, counts))
    return np.cumsum(gaps, dtype=np.uint32), counts


class Summary:
    """A Misra-Gries summary: every key that occurs ``least`` times or more stays in it.

    Summaries of parts of the input are merged by adding them up.  When there
    are more keys than room, the count of the first one too many is taken from
    all, and keys without any count left go.  ``taken`` is the most that a count
    can be too low; it never reaches ``least``, as room grows with the input.
    """

    def __init__(self, least: int, room: int = _ROOM):
        self.least, self.room = least, room
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.taken, self.mass, self.held = 0, 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.mass += int(counts.sum())
        self.held += len(keys)
        if self.held > max(1 << 16, self.capacity()):
            self.merge()

    def capacity(self) -> int:
        return self.room * (self.mass // self.least + 1)

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c.astype(np.int64) for _, c in self.waiting)])
        self.waiting, self.held = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        capacity = self.capacity()
        if len(self.keys) > capacity:
            least = int(np.partition(self.counts, -capacity - 1)[-capacity - 1])
            if self.taken + least < self.least:
                left = self.counts > least
                self.keys, self.counts, self.taken = self.keys[left], self.counts[left] - least, self.taken + least

    def frequent(self) -> np.ndarray:
        """The keys that may occur ``least`` times, and so all that do."""
        self.merge()
        return self.keys[self.counts + self.taken >= self.least]


def _candidates(texts: DataFrame, least: int, words: int) -> np.ndarray:
    """A bitmap with the slots of all n-grams of up to ``words`` words that occur ``least`` times, and of few others."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // 2 // _PART_MASS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _phrases(batches):
            found = [g[whole] for g, whole in map(phrases.ngrams, range(1, words + 1))]
            # The first bits are the partition, the next 32 the key in it.
            key = np.sort(np.concatenate(found) >> np.uint64(32 - bits))
            new = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]]))
            counts, key = np.diff(np.append(new, len(key))), key[new]
            edge = np.searchsorted(key, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            edge[-1] = len(key)
            rows = [(part, *pack(key[i:j].astype(np.uint32), counts[i:j]))
                    for part, (i, j) in enumerate(zip(edge.tolist(), edge[1:].tolist())) if j > i]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 3, (pa.int32(), pa.binary(), pa.binary()))], names=["part", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(least)

        def slots() -> pa.RecordBatch:
            key = summary.frequent().astype(np.int64) | (part or 0) << 32
            shift = 32 + bits - _SLOT_BITS
            return pa.RecordBatch.from_arrays([pa.array(key >> shift)], names=["slot"])

        for batch in batches:
            for own, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if own != part:
                    yield slots()
                    part, summary = own, Summary(least)
                summary.add(*unpack(keys, counts))
        yield slots()

    packed = texts.mapInArrow(count, _PACKED).repartition("part").sortWithinPartitions("part")
    slot = F.col("slot") + 1
    parts = packed.mapInArrow(summarise, "slot long").groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros(((1 << _SLOT_BITS) // (8 * 4096), 4096), np.uint8)
    for part, own in parts.toLocalIterator():
        marked[part - 1] = np.frombuffer(own, np.uint8)
    return marked.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int = LEAST, words: int = WORDS) -> DataFrame:
    """(lang, n_words, phrase, n): all phrases of ``docs`` (lang, text) with ``least`` occurrences or more.

    Words are runs of anything but spaces and tabs, with A-Z lower-cased, and
    phrases are up to ``words`` words of one piece of text; overlapping
    occurrences count.  The phrase without words, one per language, occurs once
    for each word.  A null language is ``und``; a null text has no words.
    """
    texts = _by_language(docs)
    candidates = docs.sparkSession.sparkContext.broadcast(_candidates(texts, least, words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "n_words", "phrase", "n"]
        for rows, phrases in _phrases(batches):
            lang, total = rows.column("lang"), phrases.words.counts()
            yield pa.RecordBatch.from_arrays([lang, pa.array(np.zeros(len(total), np.int32)),
                                              pa.array([""] * len(total)), pa.array(total, pa.int64())], names=names)
            before = None
            for n in range(1, words + 1):
                found, possible = phrases.ngrams(n)
                slot = (found >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                possible &= (candidates.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                if before is not None:  # a phrase is no more frequent than its parts
                    possible &= before[:len(found)] & before[1:len(found) + 1]
                before, at = possible, np.flatnonzero(possible)
                at = at[np.argsort(found[at])]
                new = np.flatnonzero(np.diff(found[at].view(np.int64), prepend=~found[at[:1]].view(np.int64)))
                first = at[new]
                yield pa.RecordBatch.from_arrays([
                    lang.take(pa.array(phrases.document[first])), pa.array(np.full(len(first), n, np.int32)),
                    phrases.written(first, n), pa.array(np.diff(np.append(new, len(at))), pa.int64())], names=names)

    counted = texts.mapInArrow(count, "lang string, n_words int, phrase string, n long")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(docs: DataFrame, least: int = LEAST, words: int = WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) whose words attract each other most.

    A phrase of two words or more, found ``a`` times among ``n`` words, is cut
    in two parts, found ``l`` and ``r`` times, so that ``1000 * a * n / (l * r)``
    is lowest; this is its ``score``.  A phrase that only occurs inside a longer
    one is left out.  Equal scores are ordered by ``a``, then by the phrase.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "phrases")
    frequent_phrases(docs, least, words).write.parquet(path)
    counts = spark.read.parquet(path)

    def part(first: Column, size: Column) -> Column:
        """``size`` words of a phrase."""
        return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")

    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    inner = F.col("n_words") - 1
    longer = counts.where("n_words > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), inner), part(F.lit(2), inner))).alias("phrase"), F.col("n").alias("a"))
    whole = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), inner)).alias("k"), "n_words").select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.where("n_words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    cuts = cuts.join(counts.where("n_words = 0").select("lang", "n"), "lang")
    # Products of two counts pass 64 bits.
    a, n, l, r = (f"cast({x} as decimal(19, 0))" for x in ("1000 * a", "n", "l", "r"))
    score = F.expr(f"({a} * {n}) div ({l} * {r})")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the collection."""
    return collocations(load_table(spark, data_dir, "documents"))
