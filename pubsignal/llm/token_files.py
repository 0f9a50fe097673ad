"""Token ids of a text collection in files that give access to any single token.

The ids of all documents, in ascending order of doc_id, are one long sequence.
It is stored in segments, one row each of a Parquet table, as directly
addressable codes: the lowest eight bits of every id form the first level; a
bitmap marks the ids that have more bits, and those continue in the next level.
A directory of ranks tells where.  So a token is read with one look-up per
level, without decoding what stands before it.

Layout below the given folder: ``segments`` (part, segment, before, n_tokens,
doc_ids, doc_tokens, levels) and ``parts`` (part, start), the position of each
part's first token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.columns import return_memory
from pubsignal.llm.vocabulary import (
    BYTE_LEVEL_FILE,
    ByteLevelPieces,
    byte_level_encoder,
    read_vocabulary,
    remembered,
    special_token_encoder,
    vocabulary_path,
)
from pubsignal.llm.words import slices
from pubsignal.session import load_table, run_dir

END_ID = 2
# Bits of a continuation bitmap per entry of its rank directory.
RANK_BITS = 512

LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"
SEGMENTS = ("part int, segment int, before long, n_tokens long, doc_ids array<long>, "
            f"doc_tokens array<long>, levels {LEVELS}")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        padded = np.pad(more, (0, -len(more) % RANK_BITS)).reshape(-1, RANK_BITS)
        ones = padded.sum(axis=1, dtype=np.uint32)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.empty(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks)).view(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id of a segment, from one byte of each level that it reaches."""
    value = 0
    for shift, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * shift)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> (7 - bit) & 1:
            break
        block = position // RANK_BITS
        rank = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        between = int.from_bytes(level["more"][block * RANK_BITS // 8:byte + 1], "big") >> (8 - bit)
        position = rank + between.bit_count()
    return value


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      plain: bool = False) -> None:
    """Tokenise ``docs`` (doc_id, text) into ``folder``; every document ends with ``end_id``.

    ``vocabulary`` is a byte-level ``tokenizers`` file.  A special token that is
    written in a text gets its own id, as the library does it, or with ``plain``
    the ids of ordinary text.  Ids of documents are whole numbers.  A null text
    is empty.  Documents without an id come first; those that share one are ordered by a
    hash of their text.
    """
    source = read_vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, before, segment = remembered(byte_level_encoder if plain else special_token_encoder, source), 0, 0
        for batch in batches:
            for rows, texts in slices(batch, batch.column(1)):
                pieces = ByteLevelPieces(texts)
                ids, size = tokens.ids(pieces)
                ends = np.concatenate([[0], np.cumsum(size)])[pieces.first[1:]]
                ids = np.insert(ids, ends, end_id).astype(np.uint32)
                count = np.diff(ends, prepend=0) + 1
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "segment": segment, "before": before,
                    "n_tokens": len(ids), "doc_ids": rows.column(0).to_pylist(), "doc_tokens": count.tolist(),
                    "levels": encode_levels(ids)}], schema)
                before, segment = before + len(ids), segment + 1
        return_memory()

    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])))])
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, SEGMENTS).write.parquet(os.path.join(folder, "segments")))
    # One row per part: bounded by the number of partitions written.
    spark, start, parts = docs.sparkSession, 0, []
    sizes = spark.read.parquet(os.path.join(folder, "segments")).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    for part, n in sorted(map(tuple, sizes.collect())):
        parts.append((part, start))
        start += n
    spark.createDataFrame(parts, "part int, start long").coalesce(1).write.parquet(os.path.join(folder, "parts"))


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments with the position of their first token in the whole sequence."""
    parts = spark.read.parquet(os.path.join(folder, "parts"))
    return (spark.read.parquet(os.path.join(folder, "segments")).join(F.broadcast(parts), "part")
            .withColumn("start", F.col("start") + F.col("before")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens and ids (unsigned, 32 bits, little-endian)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, doc_ids, count, levels = (c[k].as_py() for c in batch.columns)
                ids, ends = decode_levels(levels).astype("<u4"), np.cumsum(count)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(start + ends - count), pa.array(count, pa.int64()),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, count)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (_segments(spark, folder).select("start", "doc_ids", "doc_tokens", "levels")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def read_tokens(spark: SparkSession, folder: str, positions: list[int]) -> dict[int, int]:
    """The ids at some positions of the whole sequence, without decoding their segments."""
    within = F.expr("filter(wanted, p -> p >= start and p < start + n_tokens)")
    rows = (_segments(spark, folder).withColumn("wanted", F.lit(positions).cast("array<long>"))
            .withColumn("wanted", within).where("size(wanted) > 0").select("start", "wanted", "levels"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, wanted, levels in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array(wanted, pa.int64()),
                    "id": pa.array([token_at(levels, p - start) for p in wanted], pa.int64())})

    return dict(map(tuple, rows.mapInArrow(look_up, "position long, id long").collect()))


def token_layout(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and describe each document as read back from them."""
    folder = run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, vocabulary or vocabulary_path(BYTE_LEVEL_FILE))
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the collection's token files."""
    return token_layout(load_table(spark, data_dir, "documents"))
