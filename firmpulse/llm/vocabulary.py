"""Encoding many texts by encoding each distinct piece once.

Corpora repeat words far more often than they invent them, while tokenizer
libraries spend their time per occurrence. Texts are cut at places where the
tokenizer cuts too, distinct pieces go to the library once, and the ids of a
text are put together from its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from firmpulse.llm.text import _SPACE, Texts, gather, span_hashes


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """A ``tokenizers`` tokenizer that leaves parallel work to Spark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def safe_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before each white space that follows a visible character.

    No pattern of the byte-level tokenizers matches across such a place and
    none looks back, so the pieces' ids, put together, are the text's ids.
    After a character that may itself be white space outside ASCII (those
    start with bytes C2, E1, E2 or E3) the text stays whole.
    Returns the pieces' starts and each document's first piece.
    """
    data, offsets = texts.data, texts.offsets
    space = _SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        cut[1:] = space[1:] & ~space[:-1]
        at = np.flatnonzero(cut & np.concatenate([[False], data[:-1] >= 0x80]))
        two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        cut[at[(two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))]] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


class PieceCache:
    """Ids of pieces seen so far, by the pieces' 64-bit hashes.

    ``encode`` maps a list of strings to a list of id lists. At most
    ``limit`` pieces are remembered; beyond that the memory starts afresh,
    which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``ids`` and number of ids of each span of ``data``; ``hashes`` are the spans' ``span_hashes`` if known."""
        if len(self.keys) > self.limit:
            self.clear()
        distinct, first, back = np.unique(span_hashes(data, starts, ends) if hashes is None else hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = self.encode(pieces)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
            where = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, flat])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], where)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            at = np.searchsorted(self.keys, distinct)
        at = at[back]
        return self.starts[at], self.lengths[at]

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in one array, and where each document's ids start (one entry more than documents)."""
        starts, first = safe_pieces(texts)
        at, lengths = self.lookup(texts.data, starts, np.append(starts[1:], len(texts.data)))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.ids, at, lengths), ends[first]
