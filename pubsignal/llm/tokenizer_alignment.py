"""Align the tokens of two vocabularies over the same texts, and count which ids stand for each other.

Both vocabularies cut the bytes of a text into tokens.  Where tokens of both
end, a group ends.  Most groups are one token of either kind with the same
bytes, so a map from each id to the other vocabulary's id of the same bytes
describes them, and one number per id counts them.  Only the pairs of other
groups are counted as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.columns import map_texts
from pubsignal.llm.vocabulary import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    ByteLevelPieces,
    PieceTokens,
    byte_level_encoder,
    read_vocabulary,
    sentence_piece_encoder,
    vocabulary_path,
)
from pubsignal.llm.words import Spans, Texts
from pubsignal.session import load_table, run_dir

_SPACE = 0x20


def byte_level_tokens(vocabulary: bytes) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizers`` file.

    Such files write visible Latin-1 characters as themselves and the other
    bytes, in order, as the characters from U+0100 on.
    """
    from tokenizers import Tokenizer

    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    entries = Tokenizer.from_str(vocabulary.decode()).get_vocab()
    tokens = [b""] * (max(entries.values()) + 1)
    for token, i in entries.items():
        tokens[i] = bytes(byte[c] for c in token)
    return tokens


def sentence_piece_tokens(vocabulary: bytes) -> list[bytes]:
    """The bytes of every id of a ``sentencepiece`` model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def same_bytes(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For every id of ``a`` the id of ``b`` with the same bytes, or -1; of several the last."""
    known = {token: i for i, token in enumerate(b)}
    return np.array([known.get(token, -1) for token in a], np.int64)


class SpacedPieces(Spans):
    """Whole texts cut before every space that follows another character.

    No piece of a ``sentencepiece`` vocabulary has a space after another
    character, so tokens never reach over such a cut.
    """

    def __init__(self, texts: Texts):
        self.data, at = texts.data, texts.starts
        cut = np.zeros(len(self.data) + 1, bool)
        cut[1:-1] = (self.data[1:] == _SPACE) & (self.data[:-1] != _SPACE)
        cut[at] = True
        self.begin = np.flatnonzero(cut[:-1])
        self.end = np.append(self.begin[1:], len(self.data))[:len(self.begin)]
        self.first = np.searchsorted(self.begin, at)


def _after_a_space(texts: Texts) -> Texts:
    """Every text but empty ones with a space before it."""
    size = np.diff(texts.starts)
    data = np.insert(texts.data, texts.starts[:-1][size > 0], _SPACE)
    starts = np.concatenate([[0], np.cumsum(size + (size > 0))])
    return Texts(pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(starts), pa.py_buffer(data)]))


class _Side:
    """One vocabulary: its tokens over texts that begin with a space."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], adds_space: bool):
        alone = [i for i, token in enumerate(tokens) if token == b" "][-1:]  # the piece, not the single byte

        def exact(pieces: list[str]) -> list[list[int]]:
            # An encoder that adds the space finds nothing in a piece that is only that.
            found = [ids or alone for ids in encode([p[1:] for p in pieces])] if adds_space else encode(pieces)
            return [ids if b"".join([tokens[i] for i in ids]) == p.encode() else [-1] for p, ids in zip(pieces, found)]

        self.cut = SpacedPieces if adds_space else ByteLevelPieces
        self.known = PieceTokens(exact)
        self.size = np.array([len(t) for t in tokens], np.int64)

    def tokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the document of each; -1 stands for text that the tokens don't give back."""
        pieces = self.cut(texts)
        ids, size = self.known.ids(pieces)
        return ids.astype(np.int64), np.repeat(pieces.documents(), size)


@lru_cache(maxsize=1)
def _sides(byte_level: bytes, sentence_piece: bytes) -> tuple[_Side, _Side, np.ndarray]:
    a, b = byte_level_tokens(byte_level), sentence_piece_tokens(sentence_piece)
    return (_Side(byte_level_encoder(byte_level), a, False),
            _Side(sentence_piece_encoder(sentence_piece), b, True), same_bytes(a, b))


class Alignment:
    """Groups and links of two token sequences over the same bytes.

    ``link_a`` and ``link_b`` are the tokens of each link, by position: two
    tokens are linked if they have a byte in common.  As every stretch between
    two neighbouring ends lies in one token of either side, it is one link.
    """

    def __init__(self, size_a: np.ndarray, size_b: np.ndarray):
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        ends = np.zeros(int(end_a[-1]) + 1 if len(end_a) else 1, np.uint8)
        ends[end_a] |= 1
        ends[end_b] |= 2
        kind = ends[ends > 0]
        a, b, both = kind & 1 > 0, kind & 2 > 0, kind == 3
        self.link_a, self.link_b = np.cumsum(a) - a, np.cumsum(b) - b
        group = np.cumsum(both) - both
        self.group_a, self.group_b = group[a], group[b]
        self.closes = both


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to size - 1, each with room for a separator behind, and how long each is."""
    text = np.char.ljust(np.arange(size).astype("S"), len(str(size)) + 1, b" ")
    table = np.frombuffer(text.astype(f"S{len(str(size)) + 1}").tobytes(), np.uint8).reshape(size, -1).copy()
    return table, (table != _SPACE).sum(1)


def _written_groups(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, digits: np.ndarray,
                    length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where the text of each A token begins."""
    groups = found.closes.sum()
    in_a = np.bincount(found.group_a, minlength=groups)
    in_b = np.bincount(found.group_b, minlength=groups)
    at_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[found.group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(in_a)[found.group_b]
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[at_a], ids[at_b] = ids_a, ids_b
    after = np.full(len(ids), ord(","), np.uint8)
    after[np.cumsum(in_a + in_b) - in_b - 1] = ord("|")
    after[np.cumsum(in_a + in_b) - 1] = ord(";")
    rows, size = digits[ids], length[ids]
    rows[np.arange(len(ids)), size] = after
    begin = np.cumsum(size + 1) - size - 1
    return rows[np.arange(digits.shape[1]) <= size[:, None]], begin[at_a]


_LINKS = "array<struct<a:int,b:int,n:int>>"
ALIGNED = f"n_a long, n_b long, n_groups long, n_links long, groups string, same {_LINKS}, other {_LINKS}"


def align_texts(docs: DataFrame, byte_level: str | None = None, sentence_piece: str | None = None,
                keep: list[str] | None = None, hashed: bool = False) -> DataFrame:
    """Per row of ``docs``, how the tokens of two vocabularies lie over a space and its ``text``.

    ``byte_level`` (A) is a file of the ``tokenizers`` library, ``sentence_piece``
    (B) one of ``sentencepiece`` whose tokens begin with that space.  Special
    tokens are ordinary text.  Adds to ``doc`` the numbers of A and B tokens, of
    groups and of links, the groups as text (``a1,a2|b1;a3|b2,b3``), or with
    ``hashed`` its SHA-256, and every pair of linked ids with its number of
    links: ``same`` has pairs by the identity map, ``other`` the rest.  A text
    that is null or empty, or that either side's tokens don't give back, has no
    tokens.
    """
    sources = (read_vocabulary(byte_level or vocabulary_path(BYTE_LEVEL_FILE)),
               read_vocabulary(sentence_piece or vocabulary_path(PIECE_FILE)))

    def measure():
        a, b, same = _sides(*sources)
        digits, length = _digits(max(len(a.size), len(b.size)))

        def compute(texts: Texts):
            n, spaced = len(texts), _after_a_space(texts)
            (ids_a, in_a), (ids_b, in_b) = a.tokens(spaced), b.tokens(spaced)
            lost = np.zeros(n, bool)
            lost[in_a[ids_a < 0]] = lost[in_b[ids_b < 0]] = True
            ids_a, in_a, ids_b, in_b = ids_a[~lost[in_a]], in_a[~lost[in_a]], ids_b[~lost[in_b]], in_b[~lost[in_b]]
            found = Alignment(a.size[ids_a], b.size[ids_b])
            document = in_a[found.link_a]

            written, begin = _written_groups(ids_a, ids_b, found, digits, length)
            first = np.searchsorted(in_a, np.arange(n + 1))
            at = np.append(begin, len(written))[first].tolist()
            data = written.tobytes()
            groups = [data[x:max(x, y - 1)] for x, y in zip(at, at[1:])]
            groups = [hashlib.sha256(g).hexdigest() if g and hashed else g.decode() for g in groups]

            pairs = len(a.size) * len(b.size)
            key = np.sort(document * pairs + ids_a[found.link_a] * len(b.size) + ids_b[found.link_b])
            new = np.flatnonzero(np.diff(key, prepend=-1))
            count, (owner, pair) = np.diff(np.append(new, len(key))), np.divmod(key[new], pairs)
            id_a, id_b = np.divmod(pair, len(b.size))
            mapped = same[id_a] == id_b
            lists = [pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner[own], np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(x[own], pa.int32()) for x in (id_a, id_b, count)], names=["a", "b", "n"]))
                for own in (mapped, ~mapped)]
            return [*(pa.array(np.bincount(d, minlength=n), pa.int64())
                      for d in (in_a, in_b, document[found.closes], document)), pa.array(groups, pa.string()), *lists]
        return compute

    return map_texts(docs, measure, ALIGNED, keep)


def _by_id(rows: DataFrame, size: int) -> np.ndarray:
    """A vector from rows (id, value), of which a vocabulary has at most ``size``."""
    vector, found = np.zeros(size, np.int64), rows.toArrow()
    vector[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return vector


def _identity_counts(aligned: DataFrame) -> DataFrame:
    """(a, n): how many rows link each id to the one of the same bytes; a task adds them up in one vector."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column(0).flatten().field("a").to_numpy()
            own = np.bincount(ids, minlength=len(total))
            own[:len(total)] += total
            total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], names=["a", "n"])

    return aligned.select("same").mapInArrow(count, "a int, n long").groupBy("a").agg(F.sum("n").alias("n"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_texts` with how common their links are among all rows.

    The count of a pair of ids is the number of rows that link them.  Adds
    ``n_best``, the links whose pair has the highest count of all pairs of its A
    id, and ``count_sum``, the sum of the counts of all links.  ``aligned`` is
    read several times, so it should be stored, with a column ``row`` that tells
    its rows apart.
    """
    spark = aligned.sparkSession
    pairs = aligned.select(F.inline("other")).groupBy("a", "b").agg(F.count("*").alias("count"))
    path = run_dir(spark, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)

    # One value per id of a vocabulary, whatever the number of rows.
    identity = _identity_counts(aligned)
    size = (identity.select("a").union(pairs.select("a")).agg(F.max("a")).first()[0] or 0) + 1
    same = _by_id(identity, size)
    best = np.maximum(same, _by_id(pairs.groupBy("a").agg(F.max("count")), size))
    vectors = spark.sparkContext.broadcast((same, best))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, highest = vectors.value
        for batch in batches:
            links = batch.column("same")
            ids, n = (links.flatten().field(x).to_numpy().astype(np.int64) for x in ("a", "n"))
            first = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(x))[first]) for x in (n * (count[ids] == highest[ids]), n * count[ids])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    mapped = aligned.select("row", "same").mapInArrow(add_up, "row long, n_best long, count_sum long")
    tops = spark.createDataFrame(pa.table({"a": np.arange(size, dtype=np.int32), "highest": best}))
    judged = pairs.join(F.broadcast(tops), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    others = aligned.select("row", F.inline("other")).join(judged, ["a", "b"]).select(
        "row", F.when(F.col("is_best"), F.col("n")).otherwise(0).cast("long").alias("n_best"),
        (F.col("n") * F.col("count")).alias("count_sum"))
    sums = mapped.union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "other").join(sums, "row")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how two public vocabularies' tokens lie over it and how common its links are."""
    aligned = align_texts(load_table(spark, data_dir, "documents"), keep=["doc_id"], hashed=True)
    path = run_dir(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return count_links(spark.read.parquet(path)).select(
        "doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
