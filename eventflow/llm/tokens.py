"""Token ids of a batch of texts, encoding each distinct word once.

The split patterns of the tokenizers used here never join a character that is not white
space with white space that follows it.  A text may therefore be cut before any white
space that follows a word, and the ids of the parts, joined, are the ids of the text.
Words repeat, so each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventflow.llm.words import TextChunk, span_hashes, text_chunks

# Known words per worker; beyond that the memory starts anew.
KNOWN_WORDS = 1_000_000
# New words encoded at a time; the library's own records of a word take far more room than its ids.
NEW_WORDS = 4096
# Texts are split into words about this many bytes at a time.
PART_BYTES = 1 << 20
# White space outside ASCII, as UTF-8.
WIDE_SPACES = ["\u0085", " ", " ", *map(chr, range(0x2000, 0x200B)),
               " ", " ", " ", " ", "　"]


class TokenChunk(NamedTuple):
    """Ids of texts ``first .. first + n`` of a batch; text i has ids offsets[i]:offsets[i + 1]."""

    first: int
    ids: np.ndarray
    offsets: np.ndarray


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, else the environment's TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class WordIds:
    """Ids of text parts, remembered by the hash of their bytes."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = KNOWN_WORDS):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.places = np.zeros(0, np.int64)   # which of the borders belongs to a hash
        self.pool = np.zeros(1 << 20, np.uint32)
        self.borders = np.zeros(1 << 18, np.int64)

    def learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = []
        for at in range(0, len(parts), NEW_WORDS):
            encoded = self.encode(parts[at:at + NEW_WORDS])
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            found.append((sizes, np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))))
        lengths, flat = (np.concatenate(column) for column in zip(*found))
        known = len(self.places)
        used = int(self.borders[known])
        self.pool = _with_room(self.pool, used + len(flat))
        self.borders = _with_room(self.borders, known + len(parts) + 1)
        self.pool[used:used + len(flat)] = flat
        self.borders[known + 1:known + 1 + len(parts)] = used + np.cumsum(lengths)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, np.arange(known, known + len(parts)))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.hashes) == 0:
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans, joined, and the number of ids of each span."""
        spans = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
        order = np.argsort(spans.dictionary.to_numpy())
        hashes, rank = spans.dictionary.to_numpy()[order], np.empty_like(order)
        rank[order] = np.arange(len(order))
        which = rank[spans.indices.to_numpy()]
        if len(self.places) + len(hashes) > self.most:
            self.clear()
        new = self.missing(hashes)
        if len(new):
            firsts = np.empty(len(hashes), np.int64)
            firsts[which] = np.arange(len(which))  # any place of a word will do
            text = data.tobytes()
            self.learn(hashes[new], [text[starts[f]:ends[f]].decode() for f in firsts[new].tolist()])
        places = self.places[np.searchsorted(self.hashes, hashes)][which]
        begin = self.borders[places]
        lengths = self.borders[places + 1] - begin
        before = np.cumsum(lengths) - lengths
        return self.pool[np.arange(int(lengths.sum())) + np.repeat(begin - before, lengths)], lengths


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    if size < len(array):
        return array
    wider = np.zeros(max(size + 1, 2 * len(array)), array.dtype)
    wider[:len(array)] = array
    return wider


def cut_points(chunk: TextChunk) -> np.ndarray:
    """Ends of the parts of a chunk: before white space that follows a word, and at text ends."""
    wide = np.flatnonzero(chunk.data[chunk.ends - 1] >= 0x80)
    ends = chunk.ends[wide]
    after_space = np.zeros(len(ends), bool)
    for space in WIDE_SPACES:
        code = space.encode()
        here = ends >= len(code)
        for k, byte in enumerate(reversed(code), 1):
            here[here] = chunk.data[ends[here] - k] == byte
        after_space |= here
    cut = np.zeros(len(chunk.data) + 1, bool)
    cut[chunk.ends] = True
    cut[ends[after_space]] = False
    cut[chunk.offsets] = True
    cut[0] = False
    return np.flatnonzero(cut)


def token_chunks(texts: pa.Array, words: WordIds) -> Iterator[TokenChunk]:
    """Ids of every whole text of an Arrow array; a null text has none."""
    for chunk in text_chunks(texts, lower=False, size=PART_BYTES):
        ends = cut_points(chunk)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        ids, lengths = words.ids(chunk.data, starts, ends) if len(ends) else (np.zeros(0, np.uint32), ends)
        borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        yield TokenChunk(chunk.first, ids, borders[np.searchsorted(ends, chunk.offsets, side="right")])


@functools.cache
def library_words(path: str, most: int = KNOWN_WORDS) -> WordIds:
    """Remembered ids of the ``tokenizers`` vocabulary at ``path``, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordIds(lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], most)


def with_end(chunk: TokenChunk, end_id: int) -> TokenChunk:
    """The same texts with ``end_id`` after the last id of each."""
    ids = np.insert(chunk.ids, chunk.offsets[1:], np.uint32(end_id))
    return TokenChunk(chunk.first, ids, chunk.offsets + np.arange(len(chunk.offsets)))
