"""Words of a batch of texts as NumPy arrays.

A word is a maximal run of characters other than space and the five ASCII control
characters from tab to carriage return.  Those separators are single bytes that never
occur inside a longer UTF-8 character, so a whole Arrow batch is split on its bytes at
once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)], dtype=np.uint64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class TextChunk(NamedTuple):
    """Texts ``first .. first + n`` of a batch; offsets and word spans count its bytes."""

    first: int
    data: np.ndarray          # uint8, the texts joined
    offsets: np.ndarray       # int64, n + 1 text borders
    starts: np.ndarray        # int64, first byte of each word
    ends: np.ndarray          # int64, byte after each word
    word_offsets: np.ndarray  # int64, n + 1: the words of text i are word_offsets[i:i + 2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a well-known public hash)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, lower: bool = True, size: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Split the texts of an Arrow array, about ``size`` bytes at a time.

    A null text counts as empty.  One text is never cut, however long it is.
    ``lower`` turns the letters A-Z into lower case first.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first]:offsets[last]]
        part = _LOWER[part] if lower else part
        borders = offsets[first:last + 1] - offsets[first]
        yield TextChunk(first, part, borders, *_spans(part, borders))
        first = last


def _spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_SEPARATOR[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[borders[:-1][borders[:-1] < len(data)]] = False  # a word ends with its text
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    inner = borders[1:-1]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, borders)


def word_hashes(chunk: TextChunk) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(chunk.data, chunk.starts, chunk.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, taken eight bytes at a time for all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64)
    live = np.arange(len(starts))
    place = starts
    while len(live):
        block = blocks[place]
        short = left < 8
        block[short] &= _LOW_BYTES[left[short]]
        hashes[live] = mix(hashes[live] * _MULTIPLIER + block)
        more = left > 8
        live, place, left = live[more], place[more] + 8, left[more] - 8
    return hashes


def join_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of every run of ``words`` neighbours, the first run starting at place 0."""
    runs = len(hashes) - words + 1
    if runs <= 0:
        return np.zeros(0, np.uint64)
    joined = hashes[:runs]
    for k in range(1, words):
        joined = mix(joined * _MULTIPLIER + hashes[k:k + runs])
    return joined
