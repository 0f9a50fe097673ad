"""Find benchmark passages in training documents with suffix arrays, and remove what they touch.

Every half megabyte of documents forms a shard with its own suffix array: the
word positions sorted by the words that follow them.  Each benchmark suffix is
looked up there by binary search, which gives all places of its verbatim
matches.  A position whose first words begin no benchmark suffix can't match
and is left out of the array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.columns import map_texts
from pubsignal.llm.words import ALPHANUMERIC, Spans, Texts, ngrams
from pubsignal.session import load_table

WINDOW = 10
# Words by which positions are chosen for the suffix array.
_HEAD = 3
_HEAD_BITS = 22
# Benchmark text held by an executor at once; more is searched block by block.
BLOCK_BYTES = 16 << 20


def _keys(hashes: np.ndarray, at: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` words from each position as one sortable byte string.

    Positions past ``end`` (the end of the document or item) count as zero.
    """
    padded = np.concatenate([hashes | np.uint64(1), np.zeros(depth, np.uint64)])
    wide = np.zeros((len(at), depth), ">u8")
    for k in range(depth):
        wide[:, k] = np.where(at + k < end, padded[at + k], 0)
    return wide.reshape(-1).view(f"S{8 * depth}") if len(at) else np.empty(0, f"S{8 * depth}")


class BenchmarkIndex:
    """The suffixes of one block of benchmark items that begin a window.

    A window is ``window`` consecutive words of an item; a shorter item with at
    least one word is a window of its own.
    """

    def __init__(self, ids: list[str], texts: pa.Array, window: int = WINDOW):
        self.ids, self.window = np.array(ids, dtype=object), window
        words = Spans(Texts(texts), ALPHANUMERIC)
        hashes, count = words.hashes(lower=True), words.counts()
        starts = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
        item = np.repeat(np.arange(len(count)), starts)
        at = words.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
        length = np.minimum(count[item], window)
        keys = _keys(hashes, at, at + length, window)
        # Equal windows are searched once; their items are listed behind them.
        self.keys, first, same = np.unique(keys, return_index=True, return_inverse=True)
        self.length = length[first]
        order = np.argsort(same, kind="stable")
        self.items, self.places = item[order], at[order]
        self.offset = np.searchsorted(same[order], np.arange(len(self.keys) + 1))
        self.heads = {}
        for size in np.unique(np.minimum(self.length, _HEAD)):
            chosen = at[first][np.minimum(self.length, _HEAD) == size]
            seen = np.zeros(1 << _HEAD_BITS, bool)
            seen[ngrams(hashes, int(size))[chosen] >> np.uint64(64 - _HEAD_BITS)] = True
            self.heads[int(size)] = np.packbits(seen)

    def search(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """All matches: word positions and the windows found there."""
        hashes = words.hashes(lower=True)
        possible = np.zeros(len(hashes), bool)
        for size, packed in self.heads.items():
            grams = ngrams(hashes, size)
            possible[:len(grams)] |= np.unpackbits(packed).view(bool)[grams >> np.uint64(64 - _HEAD_BITS)]
        at = np.flatnonzero(possible)
        end = words.first[np.searchsorted(words.first, at, "right")]
        keys = _keys(hashes, at, end, self.window)
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        low = np.searchsorted(keys, self.keys, "left")
        after = np.frombuffer(self.keys.tobytes(), np.uint8).reshape(len(self.keys), 8 * self.window).copy()
        after[np.arange(after.shape[1]) >= 8 * self.length[:, None]] = 0xFF
        high = np.searchsorted(keys, after.reshape(-1).view(self.keys.dtype), "right")
        found = high - low
        window = np.repeat(np.arange(len(found)), found)
        return at[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(window))], window

    def verbatim(self, words: Spans, at: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, ...]:
        """Matches in one piece of one item: document, length in words, first word and item of each.

        Windows that follow each other in a document and in an item are one match.
        """
        count = self.offset[window + 1] - self.offset[window]
        place = np.repeat(self.offset[window] - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, size = np.repeat(at, count), np.repeat(self.length[window], count)
        item, shift = self.items[place], self.places[place] - at
        document = np.searchsorted(words.first, at, "right") - 1
        order = np.lexsort((at, shift, item, document))
        at, size, item, shift, document = (x[order] for x in (at, size, item, shift, document))
        goes_on = (np.diff(at) == 1) & (np.diff(shift) == 0) & (np.diff(item) == 0) & (np.diff(document) == 0)
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), ~goes_on]))
        last = np.append(first[1:], len(at))[:len(first)] - 1
        return document[first], at[last] + size[last] - at[first], at[first] - words.first[document[first]], item[first]


def _blocks(benchmark: DataFrame, block_bytes: int, window: int):
    """Benchmark indexes of bounded size that together cover every item once."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        if len(block):
            yield BenchmarkIndex(block["item_id"].to_pylist(), pa.concat_arrays(block["text"].chunks), window)


MATCHES = ("n_words long, n_hit long, items array<string>, longest_match long, longest_at long, "
           "longest_item string, covered binary")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                      window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document, what of it also stands in ``benchmark`` (item_id, text).

    Adds to ``doc`` (see :func:`~pubsignal.llm.columns.map_texts`): its words,
    the words inside matches, the items matched, the longest verbatim match with
    its first word's position and its item (of equal ones the first, then the
    smallest item), and a bitmap of the matched words.
    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters.  A null text has no words, an item without id goes by the empty
    string, and repeated items count once.  Without items nothing matches.
    """
    keep = docs.columns if keep is None else keep
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(benchmark, block_bytes, window)]

    def measure():
        def compute(texts: Texts):
            words = Spans(texts, ALPHANUMERIC)
            n = len(texts)
            hit = np.zeros(len(words) + 1, np.int32)
            pairs = []
            best: dict[int, tuple[int, int, str]] = {}
            for block in blocks:
                index = block.value
                at, found = index.search(words)
                np.add.at(hit, at, 1)
                np.add.at(hit, at + index.length[found], -1)
                document = np.searchsorted(words.first, at, "right") - 1
                once = np.unique(document * len(index.keys) + found) if len(at) else np.empty(0, np.int64)
                for pair in once:
                    d, w = divmod(int(pair), len(index.keys))
                    pairs.extend((d, i) for i in index.ids[index.items[index.offset[w]:index.offset[w + 1]]])
                for d, size, first, item in zip(*(x.tolist() for x in index.verbatim(words, at, found))):
                    best[d] = min(best.get(d, (0, 0, "")), (-size, first, index.ids[item]))
                if len(blocks) > 1:  # read again from the executor's disk for the next texts
                    del block._value
            covered = np.cumsum(hit[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(covered)])
            items: list[list[str]] = [[] for _ in range(n)]
            for d, i in sorted(set(pairs)):
                items[d].append(i)
            n_hit = total[words.first[1:]] - total[words.first[:-1]]
            bitmap = [None] * n
            for d in np.flatnonzero(n_hit):
                own = covered[words.first[d]:words.first[d + 1]]
                bitmap[d] = np.packbits(own).tobytes()
            return [pa.array(words.counts(), pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(items, pa.list_(pa.string())),
                    pa.array([-best[d][0] if d in best else 0 for d in range(n)], pa.int64()),
                    *(pa.array([best[d][k] if d in best else None for d in range(n)], kind)
                      for k, kind in ((1, pa.int64()), (2, pa.string()))), pa.array(bitmap, pa.binary())]
        return compute

    return map_texts(docs, measure, MATCHES, keep)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that share no window with the benchmark."""
    found = benchmark_matches(docs, benchmark)
    return found.where("n_hit = 0").select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it stands in the benchmark and in which items."""
    found = benchmark_matches(load_table(spark, data_dir, "documents"),
                              load_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_at", "longest_item")
