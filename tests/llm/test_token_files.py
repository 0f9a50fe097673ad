import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from pubsignal.llm import token_files
from pubsignal.llm.vocabulary import BYTE_LEVEL_FILE, vocabulary_path


def expected(docs, plain=False):
    tokenizer, start = Tokenizer.from_file(vocabulary_path(BYTE_LEVEL_FILE)), 0
    tokenizer.encode_special_tokens = plain
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        yield (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), ids
        start += len(ids)


def test_levels_keep_every_id():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [255, 256, 2**32 - 1], rng.integers(0, 2**rng.integers(1, 32, 5000))):
        ids = np.array(ids, np.uint32)
        levels = token_files.encode_levels(ids)
        assert (token_files.decode_levels(levels) == ids).all()
        assert [token_files.token_at(levels, p) for p in range(len(ids))] == ids.tolist()


def test_round_trip_of_odd_texts(spark, texts, tmp_path):
    # Made-up texts in which white space other than single spaces meets words.
    odd = ["a  b  c", "é  x  y", "　 z", "a \x1c b", "<|endoftext|> it's  12 %% ",
           "see <|endoftext|> here", "a <|endoftext|><|endoftext|>b", "<|endof text|>", " ", "a b\u0085 c ß ñ"]
    docs = [(i * 3 - 4, t) for i, t in enumerate(texts + odd)]
    frame = spark.createDataFrame(docs[::-1], "doc_id long, text string").repartition(3)
    folder = os.path.join(str(tmp_path), "tokens")
    token_files.write_token_files(frame, folder, vocabulary_path(BYTE_LEVEL_FILE))
    want = list(expected(docs))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids) for r in token_files.read_token_files(spark, folder).collect()}
    assert got == {w[0]: (w[1], w[2], np.array(ids, "<u4").tobytes()) for w, ids in want}
    plain = os.path.join(str(tmp_path), "plain")
    token_files.write_token_files(frame, plain, vocabulary_path(BYTE_LEVEL_FILE), plain=True)
    rows = token_files.read_token_files(spark, plain).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {w[0]: w[2] for w, _ in expected(docs, plain=True)}
    flat = [i for _, ids in want for i in ids]
    some = [0, 1, len(flat) // 2, len(flat) - 1]
    assert token_files.read_tokens(spark, folder, some) == {p: flat[p] for p in some}


def test_missing_and_repeated_ids(spark):
    frame = spark.createDataFrame([(1, "b"), (None, "c"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, token_files.token_layout(frame).collect()), key=lambda r: r[1])
    assert [r[0] for r in rows] == [None, None, 1, 1] and rows[-1][1] + rows[-1][2] == 7
    assert token_files.token_layout(frame.limit(0)).count() == 0


def test_layout_of_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = token_files.document_token_layout(spark, sf001).collect()
    assert sorted(map(tuple, got)) == [w for w, _ in expected(docs)]
