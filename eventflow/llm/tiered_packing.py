"""Pack tokenised documents into training windows of several lengths.

A document goes to the shortest context size that holds it; one longer than the longest size is
cut into full windows and a rest.  Sizes are packed from the longest down: each window starts with
a document of its own size, and its gap is filled with documents of shorter sizes.  Only where
none fits is one cut, so every window is full.  The windows of a size are then dealt to
training steps of about equal token counts and equal attention cost.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import written
from eventflow.llm.tokens import library_words, token_chunks, tokenizer_folder, with_end
from eventflow.sources.tables import table_path

CONTEXTS = (2048, 1024, 512, 256)
# What one task packs at a time.
GROUP_TOKENS = 4_000_000
GROUP_PIECES = 20_000
# Tokens of a training step.
STEP_TOKENS = 32 * 2048
# Lengths tried as the first of two documents that fill a gap together.
PAIR_TRIES = 48

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, ids binary"


def document_pieces(documents: DataFrame, vocabulary: str, end_id: int, longest: int) -> DataFrame:
    """Ids of whole texts with ``end_id`` after each, in pieces of at most ``longest`` ids.

    A null or empty text is the end id alone.  ``copy`` tells rows with equal doc_id apart.
    ``ids`` holds little-endian numbers of two bytes, or of four where an id needs them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = library_words(vocabulary)
        for batch in batches:
            for chunk in token_chunks(batch.column(2), words):
                chunk = with_end(chunk, end_id)
                sizes = np.diff(chunk.offsets)
                counts = -(-sizes // longest)
                text = np.repeat(np.arange(len(sizes)), counts)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * longest
                length = np.minimum(longest, sizes[text] - start)
                begin = chunk.offsets[text] + start
                ids = chunk.ids.astype("<u4" if chunk.ids.max(initial=0) >> 16 else "<u2")
                rows = pa.array(text + chunk.first)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start), pa.array(length), pa.array(sizes[text]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + length).tolist())], pa.binary())],
                    ["doc_id", "copy", "start", "length", "doc_tokens", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("copy"), "text")
            .mapInArrow(cut, PIECE_SCHEMA))


class Part(NamedTuple):
    """Some neighbouring ids of a piece."""

    piece: int
    begin: int
    length: int


class _Shelf:
    """Parts waiting for a window, found by length."""

    def __init__(self, lengths: list[int]):
        self.parts, self.mask = defaultdict(list), 0  # bit n is set if a part of n ids waits
        for piece in range(len(lengths) - 1, -1, -1):
            self.put(Part(piece, 0, lengths[piece]))

    def put(self, part: Part) -> None:
        self.parts[part.length].append(part)
        self.mask |= 1 << part.length

    def take(self, length: int) -> Part:
        part = self.parts[length].pop()
        if not self.parts[length]:
            self.mask ^= 1 << length
        return part

    def longest(self, most: int) -> int:
        """The greatest waiting length up to ``most``, 0 if there is none."""
        return max((self.mask & ((2 << most) - 1)).bit_length() - 1, 0)

    def next_for(self, gap: int) -> int:
        """The length to put into a gap: the whole of it, one of two that fill it, or the longest that fits."""
        first = self.longest(gap)
        length = first
        for _ in range(PAIR_TRIES):
            other = gap - length
            if length < other or length == 0:
                break
            if other == 0 or (self.mask >> other & 1 and (other != length or len(self.parts[length]) > 1)):
                return length
            length = self.longest(length - 1)
        return first

    def cut(self, length: int) -> Part | None:
        """The first ``length`` ids of the shortest part that is longer; what is left of it waits on."""
        longer = self.mask >> (length + 1)
        if not longer:
            return None
        part = self.take(length + (longer & -longer).bit_length())
        self.put(Part(part.piece, part.begin + length, part.length - length))
        return Part(part.piece, part.begin, length)


def pack_contexts(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> tuple[list[tuple[int, list[Part]]], list[Part]]:
    """Full windows as (context size, parts), and the parts that fill no window."""
    shelf, windows = _Shelf(lengths), []
    for size, shorter in zip(contexts, (*contexts[1:], 0)):
        while (own := shelf.longest(size)) > shorter:
            window = [shelf.take(own)]
            gap = size - own
            while gap:
                length = shelf.next_for(gap)
                part = shelf.take(length) if length else shelf.cut(gap)
                if part is None:
                    return windows, window
                window.append(part)
                gap -= part.length
            windows.append((size, window))
    return windows, []


def last_windows(parts: list[Part]) -> list[tuple[int, list[Part]]]:
    """Ever shorter windows, each a power of two, that hold the last parts without padding."""
    windows, waiting = [], parts[::-1]
    left = sum(part.length for part in parts)
    while left:
        size = 1 << left.bit_length() - 1
        window, gap = [], size
        while gap:
            part = waiting.pop()
            if part.length > gap:
                waiting.append(Part(part.piece, part.begin + gap, part.length - gap))
                part = Part(part.piece, part.begin, gap)
            window.append(part)
            gap -= part.length
        windows.append((size, window))
        left -= size
    return windows


def balanced_steps(windows: list[tuple[int, list[Part]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: steps hold one context size, near equal counts and near equal attention cost."""
    by_size, steps, first = defaultdict(list), [0] * len(windows), 0
    for number, (size, _) in enumerate(windows):
        by_size[size].append(number)
    for size, numbers in by_size.items():
        count = max(1, round(len(numbers) * size / step_tokens))
        numbers.sort(key=lambda number: -sum(part.length ** 2 for part in windows[number][1]))
        for place, number in enumerate(numbers):  # dealt there and back
            turn, seat = divmod(place, count)
            steps[number] = first + (count - 1 - seat if turn % 2 else seat)
        first += count
    return steps


PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long, context int, step long"


def _packed_groups(pieces: DataFrame, groups: int, turn: int, contexts: tuple[int, ...]) -> DataFrame:
    """Deal pieces to groups and pack each; parts without a window have no sequence_id, but for a single group."""
    def pack(group: pa.Table) -> pa.Table:
        windows, rest = pack_contexts(group["length"].to_pylist(), contexts)
        if groups == 1:
            windows, rest = windows + last_windows(rest), []
        name = (turn << 56) + (group["packing_group"][0].as_py() << 24)
        placed = [(part, name + number, size, name + step)
                  for number, ((size, parts), step) in enumerate(zip(windows, balanced_steps(windows))) for part in parts]
        placed += [(part, None, None, None) for part in rest]
        parts = [part for part, *_ in placed]
        piece, begin, length = (np.array(column, np.int64) for column in zip(*parts))
        numbers, before = np.array([-1 if row[1] is None else row[1] for row in placed]), np.cumsum(length) - length
        first = np.concatenate([[True], numbers[1:] != numbers[:-1]])
        offset = before - np.maximum.accumulate(np.where(first, before, 0))
        taken, ids = group.take(pa.array(piece)), group["ids"].to_pylist()
        width = [len(ids[part.piece]) // size for part, size in zip(parts, taken["length"].to_pylist())]
        return pa.table({
            "doc_id": taken["doc_id"], "copy": taken["copy"], "start": pa.array(taken["start"].to_numpy() + begin),
            "length": pa.array(length), "doc_tokens": taken["doc_tokens"],
            "ids": pa.array([ids[p][w * a:w * (a + n)] for (p, a, n), w in zip(parts, width)], pa.binary()),
            "sequence_id": pa.array([row[1] for row in placed], pa.int64()), "offset": pa.array(offset),
            "context": pa.array([row[2] for row in placed], pa.int32()), "step": pa.array([row[3] for row in placed], pa.int64())})

    dealt = F.pmod(F.xxhash64("doc_id", "copy", "start", F.lit(turn)), F.lit(groups))
    return pieces.withColumn("packing_group", dealt).groupBy("packing_group").applyInArrow(pack, PACKED_SCHEMA)


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 1, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Pack whole documents into full windows of the given context sizes, from the longest to the shortest.

    Each context size is half of the one before.  Returns one row per part of a document: its
    place and ids, its window (``sequence_id``, ``offset``, ``context``) and training ``step``.
    Tasks pack groups of pieces; what fills no window goes to fewer groups, at last to a single
    one, whose last ids fill ever shorter windows.  Nothing is padded.  An empty table gives no rows.
    """
    waiting = written(document_pieces(documents, vocabulary, end_id, contexts[0]), "document_pieces")
    done, turn = None, 0
    while True:
        size = waiting.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        groups = max(1, -(-size[0] // GROUP_PIECES), -(-size[1] // GROUP_TOKENS))
        packed = written(_packed_groups(waiting, groups, turn, contexts), "packed_windows")
        full = packed.where("sequence_id is not null")
        done = full if done is None else done.unionByName(full)
        if groups == 1:
            return done
        waiting, turn = packed.where("sequence_id is null").select(*waiting.columns), turn + 1


def with_checksums(packed: DataFrame) -> DataFrame:
    """The crc32 of each part's ids as little-endian 32-bit numbers, in place of the ids."""
    names = [name for name in packed.columns if name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            crc = [zlib.crc32(np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4"))
                   for ids, n in zip(batch.column("ids").to_pylist(), lengths)]
            yield pa.record_batch([*(batch.column(name) for name in names), pa.array(crc, pa.int64())], [*names, "ids_crc32"])

    columns = ", ".join(f"{name} {packed.schema[name].dataType.simpleString()}" for name in names)
    return packed.mapInArrow(check, f"{columns}, ids_crc32 long")


def windows_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in full windows of 256 to 2048 ids."""
    vocabulary = os.path.join(tokenizer_folder(), "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(table_path(folder, "documents")), vocabulary)
    return with_checksums(packed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                                         "context", "step")
