"""Find long passages that stand in several documents, with sparse suffix arrays.

Of all suffixes (the texts from each word on) only some are kept: where the
hash of the next few words is the least among its neighbours.  The choice
depends on the words alone, so a shared passage keeps the same suffixes in each
document.  Sorting brings equal beginnings together.  Around those that occur
again, every run of words of the least length is looked up among all others, so
a passage is found however many texts share a part of it.

Beginnings that occur once, nearly all of them, are dropped before any text is
looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pubsignal.llm.words import NOT_SPACE, Spans, Texts, ngram_starts, ngrams, slices
from pubsignal.session import load_table

# Shortest passage that is reported, in words.
LEAST_WORDS = 50
# A suffix is kept if its first words have the least hash among this many neighbours.
_WINDOW, _WORDS = 25, 6
# Of a passage of LEAST_WORDS, at least so many words follow the first suffix kept in it.
_HEAD = LEAST_WORDS - _WINDOW + 1


def _kept_suffixes(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, the starts of all runs of LEAST_WORDS, and the suffix kept in each run."""
    words = Spans(texts, NOT_SPACE)
    hashes = words.hashes()
    starts = ngram_starts(words.first, LEAST_WORDS)
    if not len(starts):
        return words, hashes, starts, starts
    near = np.lib.stride_tricks.sliding_window_view(ngrams(hashes, _WORDS), _WINDOW)
    return words, hashes, starts, starts + near.argmin(axis=1)[starts]


def suffix_heads(docs: DataFrame) -> DataFrame:
    """The kept suffixes of all documents: (head, doc_id, at)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, batch.column(1)):
                words, hashes, _, kept = _kept_suffixes(texts)
                at = np.unique(kept)
                head = ngrams(hashes, _HEAD)[at]
                document = np.searchsorted(words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head.view(np.int64)), rows.column(0).take(pa.array(document)),
                     pa.array(at - words.first[document], pa.int32())], names=["head", "doc_id", "at"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "head long, doc_id long, at int")


def repeated_heads(heads: DataFrame) -> DataFrame:
    """The suffixes whose first words occur in another one too: (doc_id, at)."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            head = batch.column(0).to_numpy()
            same = np.append(head[1:] == head[:-1], False)
            same[1:] |= head[1:] == head[:-1]
            # The last row is looked at again with the next ones; two copies of a row do no harm.
            yield batch.filter(pa.array(same)).select([1, 2])
            last = batch.slice(len(head) - 1) if len(head) else None

    return heads.repartition("head").sortWithinPartitions("head").mapInArrow(repeated, "doc_id long, at int")


def runs_around(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All runs of LEAST_WORDS in which a wanted suffix was kept: (run, doc_id, start), ``run`` being a hash."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted.groupBy("doc_id").agg(F.collect_set("at").alias("wanted")), "doc_id").select("doc_id", "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, batch.column(1)):
                words, hashes, starts, kept = _kept_suffixes(texts)
                document = np.searchsorted(words.first, starts, "right") - 1
                wanted_at = part.column(2)
                key = np.repeat(np.arange(len(texts)), np.diff(wanted_at.offsets.to_numpy())) << 32 | wanted_at.flatten().to_numpy()
                chosen = np.isin(document << 32 | (kept - words.first[document]), key)
                starts, document = starts[chosen], document[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngrams(hashes, LEAST_WORDS)[starts].view(np.int64)), part.column(0).take(pa.array(document)),
                     pa.array(starts - words.first[document], pa.int32())], names=["run", "doc_id", "start"])

    return rows.mapInArrow(cut, "run long, doc_id long, start int")


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs that another document has too, with the smallest id of one: (doc_id, start, end, other)."""
    places = runs.repartition("run").groupBy("run", "doc_id").agg(F.collect_set("start").alias("starts"))
    holders = W.partitionBy("run").orderBy("doc_id")
    least = F.first("doc_id").over(holders.rowsBetween(W.unboundedPreceding, W.currentRow))
    # The document with the smallest id has the next one as its other.
    found = places.select("doc_id", "starts", least.alias("least"), F.lead("doc_id").over(holders).alias("next"))
    other = F.when(F.col("least") < F.col("doc_id"), F.col("least")).otherwise(F.col("next"))
    return found.select("doc_id", "starts", other.alias("other")).where("other is not null").select(
        "doc_id", F.explode("starts").alias("start"), "other").withColumn("end", F.col("start") + LEAST_WORDS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of LEAST_WORDS words or more that also stand in another document.

    One row per passage of a document (doc_id, text): its first word and the
    word after its last one, counted from 0, its length, and the smallest id
    among the other documents that have LEAST_WORDS words or more of it.  Overlapping passages are one.
    Words are runs of anything but ASCII white space.  A passage that occurs
    several times in one document is reported at each place.  Null texts and
    rows without an id have no passages, and rows that share an id count as one
    document.
    """
    docs = docs.where("doc_id is not null")
    spans = shared_runs(runs_around(docs, repeated_heads(suffix_heads(docs))))
    # Spans that overlap an earlier one of their document continue its passage.
    ordered = W.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(W.unboundedPreceding, -1))
    begins = spans.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(0)))
    return begins.withColumn("passage", F.sum("new").over(ordered)).groupBy("doc_id", "passage").agg(
        F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other_doc_id")).select(
        "doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages that a document shares with another one."""
    return repeated_passages(load_table(spark, data_dir, "documents"))
