"""Quality rules from tokeniser fertility: text that public vocabularies split oddly is no clean prose.

Every document gets its characters per token, its share of tokens that stand
for single bytes and the entropy of its tokens, for each vocabulary.  Documents
of one language are alike in these, so each language's own quartiles give the
bands outside which a document is rejected.  Plain rules on length and
repetition come first.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.columns import map_texts
from pubsignal.llm.vocabulary import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    ByteLevelPieces,
    PieceTokens,
    byte_level_encoder,
    encoder,
    read_vocabulary,
    sentence_piece_encoder,
    vocabulary_path,
)
from pubsignal.llm.words import CHARACTER_START, NOT_NEWLINE, NOT_SPACE, Spans, Texts, mix, ngram_starts, ngrams
from pubsignal.session import load_table, run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A band reaches this many interquartile ranges beyond the quartiles ...
BAND_WIDTH = 3.0
# ... and at least this share of the median, so that few or like documents don't make it too narrow.
LEAST_WIDTH = 0.05

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = ("chars_per_token", "byte_share", "token_entropy")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each document's first position and the next one's."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[first])


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per document, lines with a word that equal an earlier line."""
    lines = Spans(texts, NOT_NEWLINE)
    words = np.concatenate([[0], np.cumsum(NOT_SPACE[texts.data], dtype=np.int64)])
    full = words[lines.end] > words[lines.begin]
    document = lines.documents()[full]
    _, first = np.unique(lines.hashes()[full] ^ mix(document.astype(np.uint64)), return_index=True)
    n = len(texts)
    return np.bincount(document, minlength=n) - np.bincount(document[first], minlength=n)


def _repeated_words(hashes: np.ndarray, words: Spans, size: int = 3) -> np.ndarray:
    """Per document, words inside ``size``-word windows that occur in it more than once."""
    at = ngram_starts(words.first, size)
    document = np.searchsorted(words.first, at, "right") - 1
    windows = ngrams(hashes, size)[at] ^ mix(document.astype(np.uint64))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes), bool)
    if len(again):
        near = np.minimum(np.searchsorted(again, windows), len(again) - 1)
        for k in range(size):
            covered[at[again[near] == windows] + k] = True
    return _per_document(covered, words.first)


def _entropy(ids: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Entropy of each document's tokens as a share of the most that its length allows."""
    ordered = np.sort(document << 32 | ids)
    edge = np.flatnonzero(np.diff(ordered, prepend=-1))
    count = np.diff(np.append(edge, len(ordered)))
    total = np.bincount(document, minlength=n)
    spread = np.bincount(ordered[edge] >> 32, weights=count * np.log2(count), minlength=n)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total > 1, 1 - spread / (total * np.log2(total)), 1.0)


def measure_texts(docs: DataFrame, vocabularies: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Per row, plain counts and ``fertility``: one struct of measures per vocabulary.

    Words are runs of anything but ASCII white space.  A null text has none;
    without words, the measures are null.  ``vocabularies`` are files of the
    ``tokenizers`` (.json) or ``sentencepiece`` (.model) libraries.
    """
    paths = vocabularies or [vocabulary_path(PIECE_FILE), vocabulary_path(BYTE_LEVEL_FILE)]
    sources = [(sentence_piece_encoder if os.path.splitext(p)[1] == ".model" else byte_level_encoder,
                read_vocabulary(p)) for p in paths]
    kind = pa.list_(pa.struct([(m, pa.float64()) for m in MEASURES]))

    def measure():
        known = [(PieceTokens(encoder(make, source)), _byte_tokens(make, source), make is byte_level_encoder)
                 for make, source in sources]

        def compute(texts: Texts):
            words = Spans(texts, NOT_SPACE)
            n, count = len(texts), words.counts()
            inside = (CHARACTER_START & NOT_SPACE)[texts.data]
            chars = _per_document(inside, texts.starts)
            measures = []
            for tokens, single, byte_level in known:
                # Byte-level vocabularies have tokens for white space and for words with the space before them.
                pieces = ByteLevelPieces(texts) if byte_level else words
                ids, size = tokens.ids(pieces)
                document = np.repeat(pieces.documents(), size)
                total = np.maximum(np.bincount(document, minlength=n), 1)
                measures.append((chars / total, np.bincount(document, single[ids], n) / total,
                                 _entropy(ids.astype(np.int64), document, n)))
            flat = [pa.array(np.stack(m, 1).reshape(-1)) for m in zip(*measures)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(known)),
                                             pa.StructArray.from_arrays(flat, fields=list(kind.value_type)))
            nothing = pa.nulls(n, kind)
            return [pa.array(x, pa.int64()) for x in (
                count, chars, _per_document(_SYMBOLS[texts.data], texts.starts), _repeated_lines(texts),
                _repeated_words(words.hashes(), words))] + [pc.if_else(pa.array(count > 0), lists, nothing)]
        return compute

    fields = ",".join(f"{m}:double" for m in MEASURES)
    return map_texts(docs, measure, f"{COUNTS}, fertility array<struct<{fields}>>", keep)


@lru_cache(maxsize=4)
def _byte_tokens(make, source: bytes) -> np.ndarray:
    """By id: 1.0 for tokens that stand for a single byte of a character of several bytes."""
    if make is sentence_piece_encoder:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=source)
        return np.array([model.is_byte(i) for i in range(model.get_piece_size())], float)
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(source.decode()).get_vocab()
    single = np.zeros(max(vocabulary.values()) + 1)
    # Byte-level vocabularies write the bytes from 0x80 on as single characters above "~",
    # and among these, white space and control characters as U+0100 to U+0121.
    single[[i for token, i in vocabulary.items()
            if len(token) == 1 and token > "~" and not "\u0100" <= token <= "\u0121"]] = 1
    return single


def failed_plain_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(measured: DataFrame, language: Column) -> DataFrame:
    """Add ``base_failed`` (the plain rules) and ``kept`` to measured rows.

    ``measured`` is read twice, so it should be stored.  Documents without a
    language form a group of their own.
    """
    rows = measured.withColumn("base_failed", failed_plain_rules()).withColumn("_group", F.coalesce(language, F.lit("")))
    each = rows.where("not base_failed").select("_group", "n_words", F.posexplode("fertility").alias("_v", "m"))
    quartiles = each.groupBy("_group", "_v").agg(
        F.percentile_approx("n_words", 0.5, 1000).alias("words"),
        *[F.percentile_approx(f"m.{m}", [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES])
    bands = quartiles.groupBy("_group").agg(
        F.array_sort(F.collect_list(F.struct("_v", "words", *MEASURES))).alias("_bands"))

    def inside(m: Column, band: Column) -> Column:
        shortness = F.sqrt(F.greatest(band["words"] / F.col("n_words"), F.lit(1.0)))
        fits = F.lit(True)
        for x in MEASURES:
            low, middle, high = (band[x][k] for k in range(3))
            room = shortness * F.greatest(BAND_WIDTH * (high - low), LEAST_WIDTH * middle)
            # A measure that is zero for most documents has no band of its own below this.
            fits &= m[x].between(low - room, high + F.greatest(room, F.lit(0.02)))
        return fits

    fits = F.forall(F.zip_with("fertility", "_bands", inside), lambda x: x)
    return (rows.join(bands, "_group", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
            .drop("_group", "_bands"))


def _stored(measured: DataFrame) -> DataFrame:
    path = run_dir(measured.sparkSession, "fertility")
    measured.write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang and any others) that pass all rules, unchanged.

    A verdict depends on text and language alone, so only hashes of these go
    with the measures; texts stay in place unless very many are rejected.
    """
    text, language = F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(""))
    hashes = [F.xxhash64(text, language), F.xxhash64(F.lit(1), text, language)]
    measured = measure_texts(docs.select("text", language.alias("lang"), *[
        h.alias(f"hash_{k}") for k, h in enumerate(hashes)]), keep=["lang", "hash_0", "hash_1"])
    rejected = judge(_stored(measured), F.col("doc.lang")).where("not kept").select("doc.hash_0", "doc.hash_1").distinct()
    return docs.join(rejected, (hashes[0] == rejected["hash_0"]) & (hashes[1] == rejected["hash_1"]), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, fertility and the verdict of the quality rules for every document."""
    measured = measure_texts(load_table(spark, data_dir, "documents"), keep=["doc_id", "lang"])
    return judge(_stored(measured), F.col("doc.lang")).select(
        "doc.doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "base_failed", "kept", "fertility")
