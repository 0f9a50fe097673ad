"""Score texts with a hashed maximum-entropy language model learned from the collection.

The model predicts each token's class from the two tokens before it; within a
class, tokens follow their smoothed frequencies.  The most frequent tokens are
classes of their own, the others share classes by hash.  Features (the last
token, the one before it, and both together) are hashed into a table of fixed
size.  Tasks improve the weights by gradient steps on their own documents, and
the changes are averaged.

Counts of frequent tokens are held by every task, in a table of fixed size;
those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.columns import map_texts
from pubsignal.llm.words import NOT_SPACE, Spans, Texts, mix, slices
from pubsignal.session import load_table, run_dir

SMOOTHING = 0.1
# One document in this many is held out of training, by a checksum of its id.
HOLD_OUT = 10
# Tokens whose counts every task holds, at most.
FREQUENT = 400_000
SINGLE_CLASSES, SHARED_BITS = 31, 4
CLASSES = SINGLE_CLASSES + 1 + (1 << SHARED_BITS)
SLOT_BITS = 16
_BLOCK = 1 << 10
BATCH, RATE = 1024, 0.3

END, _START = np.uint64(0xE4D0F7EC5), np.uint64(0x57A47)


def held_out(doc_id: Column) -> Column:
    """Whether a document is only scored; those without an id are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and each document's first one: its lower-cased words, then its end."""
    words = Spans(texts, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes(lower=True), words.first[1:], END), first


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, count) over all of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, batch.column(0)):
                token, n = np.unique(tokens_of(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], names=["token", "count"])

    return docs.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


class Vocabulary(NamedTuple):
    """What every task knows of the counts."""

    total: int
    distinct: int
    tokens: np.ndarray  # frequent ones, sorted
    logs: np.ndarray  # of their smoothed counts, to the base 10
    single: np.ndarray  # tokens that are classes of their own, sorted
    mass: np.ndarray  # smoothed counts by class

    def classes(self, token: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.single, token), len(self.single) - 1)
        shared = SINGLE_CLASSES + 1 + (token >> np.uint64(64 - SHARED_BITS)).astype(np.int64)
        return np.where(self.single[at] == token, at, shared)


def summarize_counts(counts: DataFrame, frequent: int = FREQUENT) -> tuple[Vocabulary, int]:
    """The vocabulary for the tasks, and the count from which tokens are in it."""
    by_count = counts.groupBy("count").agg(F.count("*").alias("n"))
    # Few counts are high: the rows fetched here number at most the square root of all tokens, or so.
    least, known = 1, 0
    for count, n in by_count.orderBy(F.desc("count")).limit(frequent).toLocalIterator():
        if known + n > frequent:
            least = count + 1
            break
        known += n
    rows = counts.where(F.col("count") >= least).toArrow()
    token = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    token, count = token[order], rows["count"].to_numpy()[order]
    top = token[np.lexsort((token, -count))][:SINGLE_CLASSES]
    single = np.unique(np.append(top[top != END], END))
    smooth = F.col("count") + SMOOTHING
    apart = F.col("token").isin([int(t) for t in single.view(np.int64)])
    mass = np.full(CLASSES, SMOOTHING)
    for group, total in counts.where(~apart).groupBy(
            F.shiftrightunsigned("token", 64 - SHARED_BITS).alias("group")).agg(F.sum(smooth)).collect():
        mass[SINGLE_CLASSES + 1 + group] += total
    found = np.isin(single, token)
    mass[:len(single)][found] = count[np.searchsorted(token, single[found])] + SMOOTHING
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return Vocabulary(total or 0, distinct, token, np.log10(count + SMOOTHING), single, mass), least


def _features(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weight slots of every token's three features."""
    last = np.roll(token, 1)
    last[first[:-1]] = _START
    before = np.roll(last, 1)
    before[first[:-1]] = _START
    mixed = (mix(last), mix(before + np.uint64(1)), mix(last * np.uint64(0x9E3779B97F4A7C15) + before))
    return np.stack([m >> np.uint64(64 - SLOT_BITS) for m in mixed], 1).astype(np.int64)


def _log_softmax(weights: np.ndarray, bias: np.ndarray, slots: np.ndarray) -> np.ndarray:
    scores = bias + weights[slots[:, 0]] + weights[slots[:, 1]] + weights[slots[:, 2]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _bias(vocabulary: Vocabulary) -> np.ndarray:
    return np.log(vocabulary.mass / vocabulary.mass.sum()).astype(np.float32)


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 1, rate: float = RATE) -> np.ndarray:
    """Weights by slot and class, from all of ``docs`` (text) in every round."""
    weights = np.zeros((1 << SLOT_BITS, CLASSES), np.float32)
    bias = _bias(vocabulary)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary._replace(tokens=None, logs=None), weights))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, start = shared.value
            own = start.copy()
            square = np.full(len(own), 1e-4, np.float32)
            for batch in batches:
                for _, texts in slices(batch, batch.column(0)):
                    token, first = tokens_of(texts)
                    slots, target = _features(token, first), known.classes(token)
                    for k in range(0, len(token), BATCH):
                        part, goal = slots[k:k + BATCH], target[k:k + BATCH]
                        error = np.exp(_log_softmax(own, bias, part))
                        error[np.arange(len(goal)), goal] -= 1
                        flat = part.reshape(-1)
                        order = np.argsort(flat)
                        begins = np.flatnonzero(np.diff(flat[order], prepend=-1))
                        slot = flat[order][begins]
                        step = np.add.reduceat(error[order // 3], begins, axis=0)
                        square[slot] += (step * step).sum(axis=1)
                        own[slot] -= rate * step / np.sqrt(square[slot])[:, None]
            own -= start
            touched = square > 1e-4
            for k in range(0, len(own), _BLOCK):
                if touched[k:k + _BLOCK].any():
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([k // _BLOCK]), "change": pa.array([own[k:k + _BLOCK].tobytes()], pa.binary()),
                        "tasks": pa.array([touched[k:k + _BLOCK].astype(np.int32).tobytes()], pa.binary())})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for block, change, tasks in zip(*batch.columns):
                    total = sums.setdefault(block.as_py(), [np.zeros(_BLOCK * CLASSES), np.zeros(_BLOCK, np.int64)])
                    total[0] += np.frombuffer(change.as_buffer(), np.float32)
                    total[1] += np.frombuffer(tasks.as_buffer(), np.int32)
            for block, (change, tasks) in sums.items():
                mean = change.reshape(_BLOCK, CLASSES) / np.maximum(tasks, 1)[:, None]
                yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "change": pa.array(
                    [mean.astype(np.float32).tobytes()], pa.binary())})

        changes = docs.select("text").mapInArrow(learn, "block long, change binary, tasks binary")
        weights = weights.copy()
        for row in changes.repartition("block").mapInArrow(add, "block long, change binary").collect():
            weights[row.block * _BLOCK:(row.block + 1) * _BLOCK] += np.frombuffer(row.change, np.float32).reshape(-1, CLASSES)
        shared.unpersist()
    return weights


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str] | None = None, rounds: int = 1,
                frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``docs``, the log10 probability of its text under a model learned from ``training``.

    ``base_score`` comes from smoothed token frequencies alone, ``score`` from
    the model.  ``n_known`` tokens occur in training, which has ``train_tokens``
    in all.  A null text is empty and has only its end as a token.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "counts")
    count_tokens(training).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary, least = summarize_counts(counts, frequent)
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary, rounds)))

    def measure():
        known, weights = shared.value
        bias, log_mass = _bias(known), np.log10(known.mass)

        def compute(texts: Texts):
            token, first = tokens_of(texts)
            slots, target = _features(token, first), known.classes(token)
            gain = np.empty(len(token))
            for k in range(0, len(token), BATCH):
                part, goal = slots[k:k + BATCH], target[k:k + BATCH]
                gain[k:k + BATCH] = _log_softmax(weights, bias, part)[np.arange(len(goal)), goal]
            gain = gain / np.log(10) - log_mass[target]
            at = np.minimum(np.searchsorted(known.tokens, token), max(len(known.tokens) - 1, 0))
            here = known.tokens[at] == token if len(known.tokens) else np.zeros(len(token), bool)
            logs = np.where(here, known.logs[at], 0.0) if len(known.tokens) else np.zeros(len(token))
            rare = np.concatenate([[0], np.cumsum(~here)])[first].astype(np.int32)
            return [pa.array(np.diff(first)), pa.array(np.add.reduceat(here.astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(logs, first[:-1])), pa.array(np.add.reduceat(gain, first[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(token[~here].view(np.int64)))]
        return compute

    path = run_dir(spark, "scores")
    map_texts(docs, measure, "n_tokens long, n_here long, logs double, gain double, rare array<long>", keep).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    found = rows.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("count") < least), "token")
    found = found.groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("count") + SMOOTHING)).alias("more"))
    known = F.col("n_here") + F.coalesce("n", F.lit(0))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(SMOOTHING))
    size = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return rows.join(found, "row", "left").select(
        "doc", "n_tokens", known.alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * size).alias("base_score"), (logs + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those that aren't held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return score_texts(docs, docs.where("not held_out"), keep=["doc_id", "held_out"]).select(
        "doc.doc_id", "doc.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
