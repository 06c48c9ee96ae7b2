"""Byte-level BPE by tree reduction.

Encodings form a monoid: two neighbouring encoded texts can be joined.  A text is halved
until the parts are short, the parts are encoded, and neighbours are joined by encoding a
window around their border anew.  Ids outside the window are final once the window begins
and ends where the split pattern always ends a match: before white space that follows
another character.  Without such a place near by, the window grows.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tokens import tokenizer_folder
from eventflow.sources.tables import table_path

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARACTERS = 512
WINDOW_CHARACTERS = 64


class Encoded(NamedTuple):
    """A text and its ids."""

    text: str
    ids: list[int]


class TreeCodec:
    """Encodes and decodes whole texts with the ranks in a file."""

    def __init__(self, path: str, leaf: int = LEAF_CHARACTERS, window: int = WINDOW_CHARACTERS):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf, self.window = leaf, window
        self.names = {rank: str(rank) for rank in ranks.values()}

    def encode(self, text: str) -> list[int]:
        return self._encode(text).ids

    def _encode(self, text: str) -> Encoded:
        if len(text) <= self.leaf:
            return Encoded(text, self.encoding.encode_ordinary(text))
        middle = len(text) // 2
        return self.join(self._encode(text[:middle]), self._encode(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts together."""
        if not left.text or not right.text:
            return left if left.text else right
        begin = _stable_before(left.text, self.window)
        end = _stable_after(right.text, self.window)
        kept_left = self._cut(left.ids, left.text[begin:], from_end=True)
        kept_right = self._cut(right.ids, right.text[:end], from_end=False)
        window = self.encoding.encode_ordinary(left.text[begin:] + right.text[:end])
        return Encoded(left.text + right.text, kept_left + window + kept_right)

    def _cut(self, ids: list[int], text: str, from_end: bool) -> list[int]:
        """Ids without those of ``text`` at one end; the cut is at an end of a match, so whole ids go."""
        left, count = len(text.encode()), 0
        while left > 0:
            count += 1
            left -= len(self.encoding.decode_single_token_bytes(ids[-count if from_end else count - 1]))
        return ids[:len(ids) - count] if from_end else ids[count:]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of ids, halves joined up the tree."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _ends_match(text: str, place: int) -> bool:
    """White space after another character; the pattern takes the separators 1C-1F for symbols."""
    return text[place].isspace() and not "\x1c" <= text[place] <= "\x1f" and not text[place - 1].isspace()


def _stable_before(text: str, window: int) -> int:
    """The last place, at least a window from the end, where a match always ends; else 0."""
    place = len(text) - window
    while place > 0 and not _ends_match(text, place):
        place -= 1
    return max(place, 0)


def _stable_after(text: str, window: int) -> int:
    """The first such place at least a window from the start; else the end."""
    place = window
    while place < len(text) and not _ends_match(text, place):
        place += 1
    return min(place, len(text))


@functools.cache
def tree_codec(path: str) -> TreeCodec:
    return TreeCodec(path)


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the ids of every whole text; a null text counts as empty and has none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [codec.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the bytes that the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks)
        for batch in batches:
            decoded = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(decoded, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, bytes binary")


DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encoding_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text, decode the ids, and return digests of both.

    The two digests of a text are taken where it is encoded, so that no ids travel.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_bytes, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, DIGEST_SCHEMA)


def document_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and the decoded bytes of all documents."""
    return encoding_digests(spark.read.parquet(table_path(folder, "documents")),
                            os.path.join(tokenizer_folder(), "byte_bpe_multi_50k.tiktoken"))
