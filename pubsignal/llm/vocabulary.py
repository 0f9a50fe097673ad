"""Public tokenizers, applied once to each distinct piece of text.

Text repeats its words, so a task tokenises every distinct piece once and
copies the ids to the other places.  The vocabulary file travels with the job;
executors need no copy of it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from pubsignal.llm.words import Spans, Texts

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Distinct pieces remembered at once, at about 40 bytes each.
MEMORY = 1_000_000
# Pieces encoded in one call.
_CALL = 2000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _byte_level_tokenizer(vocabulary: bytes):
    """The tokenizer that all byte-level encoders of a Python worker share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary.decode())


def byte_level_encoder(vocabulary: bytes, plain: bool = True) -> Callable[[list[str]], list[list[int]]]:
    """Encode with a ``tokenizers`` JSON file; its special tokens are ordinary text if ``plain``."""
    tokenizer = _byte_level_tokenizer(vocabulary)

    def encode(pieces: list[str]) -> list[list[int]]:
        tokenizer.encode_special_tokens = plain
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return encode


def special_token_encoder(vocabulary: bytes) -> Callable[[list[str]], list[list[int]]]:
    """Like :func:`byte_level_encoder`, but a special token written in a text becomes its own id."""
    return byte_level_encoder(vocabulary, plain=False)


def sentence_piece_encoder(vocabulary: bytes) -> Callable[[list[str]], list[list[int]]]:
    """Encode with a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    return lambda pieces: model.encode(pieces, num_threads=1)


class PieceTokens:
    """Token ids by the hash of a piece."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], memory: int = MEMORY):
        self.encode, self.memory = encode, memory
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start = np.empty(0, np.int64)
        self.size = np.empty(0, np.int32)
        self.pool = np.empty(0, np.int32)

    def ids(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of all pieces in order, and the number of tokens of each piece."""
        distinct, first, same = np.unique(spans.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.memory:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            data, begin, end = spans.data.tobytes(), spans.begin[first[new]], spans.end[first[new]]
            pieces = [data[b:e].decode() for b, e in zip(begin.tolist(), end.tolist())]
            tokens = [t for k in range(0, len(pieces), _CALL) for t in self.encode(pieces[k:k + _CALL])]
            size = np.fromiter(map(len, tokens), np.int32, len(tokens))
            start = len(self.pool) + np.cumsum(size, dtype=np.int64) - size
            self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(tokens), np.int32))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.start = np.insert(self.start, at[new], start)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][same]
        before = np.cumsum(size, dtype=np.int64) - size
        return self.pool[np.repeat(self.start[at][same] - before, size) + np.arange(size.sum())], size


@lru_cache(maxsize=4)
def encoder(make: Callable[[bytes], Callable], vocabulary: bytes) -> Callable[[list[str]], list[list[int]]]:
    """An encoder that a Python worker loads once."""
    return make(vocabulary)


@lru_cache(maxsize=1)
def remembered(make: Callable[[bytes], Callable], vocabulary: bytes) -> PieceTokens:
    """Tokens that a Python worker keeps from task to task, and so all later jobs have less memory."""
    return PieceTokens(encoder(make, vocabulary))


class ByteLevelPieces(Spans):
    """Whole texts cut where a byte-level vocabulary always begins a new piece.

    Its split pattern starts a piece at a single space between two characters
    that are no white space.  A cut is made there if the bytes around show that
    no other white space, such as a no-break space, is involved.  Tokens of the
    pieces, one after the other, are then those of the whole text.
    """

    def __init__(self, texts: Texts):
        self.data, at = texts.data, texts.starts
        data = self.data
        plain = (data > 0x20) & (data < 0x7F)
        two_bytes = (data >= 0xC3) & (data <= 0xDF)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            before = plain[:-2].copy()
            before[1:] |= two_bytes[:-3]
            cut[1:-2] = (data[1:-1] == 0x20) & before & (plain[2:] | two_bytes[2:])
        cut[at] = True
        self.begin = np.flatnonzero(cut[:-1])
        self.end = np.append(self.begin[1:], len(data))[:len(self.begin)]
        self.first = np.searchsorted(self.begin, at)
