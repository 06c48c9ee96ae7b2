"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut.
Groups of pieces are packed best fit, longest first.  A local search then exchanges pieces
between sequences that are not full: a piece moves, or one or two pieces change places with
one, whenever that makes the fuller sequence fuller.  The sum of squared fills rises with
every exchange and the emptiest sequences run dry.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import written
from eventflow.llm.tokens import library_words, token_chunks, tokenizer_folder, with_end
from eventflow.sources.tables import table_path

SEQUENCE = 2048
# Pieces packed together in one task: enough for near full sequences, little memory.
GROUP_PIECES = 20_000

PIECE_SCHEMA = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts and list their pieces of at most ``capacity`` ids.

    A null or empty text is the end id alone.  ``copy`` tells rows with equal doc_id apart.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = library_words(vocabulary)
        for batch in batches:
            for chunk in token_chunks(batch.column(2), words):
                chunk = with_end(chunk, end_id)
                sizes = np.diff(chunk.offsets)
                counts = -(-sizes // capacity)
                text = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(capacity, sizes[text] - start)
                begin = chunk.offsets[text] + start
                ids = chunk.ids.astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                rows = pa.array(text + chunk.first)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(piece.astype(np.int32)),
                    pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "copy", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("copy"), "text")
            .mapInArrow(cut, PIECE_SCHEMA))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fitting = rooms >> lengths[item] << lengths[item]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = room - lengths[item]
        by_room[left].append(chosen)
        rooms |= 1 << left
    return bins


class _Donors:
    """Items of the emptier bins, found by length."""

    def __init__(self, bins: dict[int, set[int]], lengths: list[int]):
        self.lengths, self.items, self.mask = lengths, defaultdict(dict), 0
        for name, items in bins.items():
            for item in items:
                self.add(item, name)

    def add(self, item: int, name: int) -> None:
        self.items[self.lengths[item]][item] = name
        self.mask |= 1 << self.lengths[item]

    def remove(self, item: int) -> int:
        length = self.lengths[item]
        name = self.items[length].pop(item)
        if not self.items[length]:
            self.mask ^= 1 << length
        return name

    def longest(self, most: int) -> int | None:
        """An item of the greatest length up to ``most``."""
        below = self.mask & ((1 << (most + 1)) - 1) if most > 0 else 0
        return next(iter(self.items[below.bit_length() - 1])) if below else None

    def best_pair(self, least: int, most: int) -> tuple[int, int] | None:
        """Two items whose lengths add up to the most, over ``least`` and up to ``most``."""
        best, found, mask = least, None, self.mask & ((1 << max(most, 0)) - 1)
        while mask and best < most:
            length = mask.bit_length() - 1
            if 2 * length <= best:
                break
            mask ^= 1 << length
            first = next(iter(self.items[length]))
            rest = self.mask & ((1 << (min(length, most - length) + 1)) - 1)
            other = rest.bit_length() - 1
            if other == length and len(self.items[length]) == 1:
                other = (rest ^ (1 << length)).bit_length() - 1
            if other > 0 and length + other > best:
                second = next(k for k in self.items[other] if k != first)
                best, found = length + other, (first, second)
        return found


def exchange(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and swap items between bins that are not full until no exchange fills one further.

    Bins are filled up from the fullest to the emptiest, each from the emptier ones.
    Passes end when the bins are as few as the total length allows or a pass changes nothing.
    """
    fewest = -(-sum(lengths) // capacity)
    contents = {name: set(items) for name, items in enumerate(bins)}
    fill = {name: sum(lengths[k] for k in items) for name, items in contents.items()}
    changed = True
    while changed and len(contents) > fewest:
        changed = False
        order = sorted((name for name in contents if fill[name] < capacity), key=lambda name: -fill[name])
        donors = _Donors({name: contents[name] for name in order}, lengths)
        for name in order:
            for item in contents[name]:
                donors.remove(item)
            while fill[name] < capacity:
                swap = _best_exchange(name, contents[name], fill, capacity, donors, lengths)
                if swap is None:
                    break
                given, taken = swap
                source = name
                for item in taken:
                    source = donors.remove(item)
                    contents[source].remove(item)
                    contents[name].add(item)
                    fill[source] -= lengths[item]
                    fill[name] += lengths[item]
                if given is not None:
                    contents[name].remove(given)
                    contents[source].add(given)
                    donors.add(given, source)
                    fill[source] += lengths[given]
                    fill[name] -= lengths[given]
                changed = True
        contents = {name: items for name, items in contents.items() if items}
    return [sorted(items) for items in contents.values()]


def _ordered_pair(name: int, given: int, pair: tuple[int, int], fill: dict[int, int], capacity: int, donors: _Donors,
                  lengths: list[int]) -> tuple[int, int] | None:
    """The pair with an item last whose bin can hold ``given`` once both have left, if that raises the squared fills."""
    for taken in (pair, pair[::-1]):
        homes = [donors.items[lengths[item]][item] for item in taken]
        after = {bin_name: fill[bin_name] for bin_name in (name, *homes)}
        before = sum(size * size for size in after.values())
        for item, home in zip(taken, homes):
            after[home] -= lengths[item]
            after[name] += lengths[item]
        after[name] -= lengths[given]
        after[homes[1]] += lengths[given]
        if after[homes[1]] <= capacity and sum(size * size for size in after.values()) > before:
            return taken
    return None


def _best_exchange(name: int, held: set[int], fill: dict[int, int], capacity: int, donors: _Donors,
                   lengths: list[int]) -> tuple[int | None, tuple[int, ...]] | None:
    """The move, swap or two-for-one swap that uses most of a bin's room: (item given, items taken)."""
    best, found, room = 0, None, capacity - fill[name]
    item = donors.longest(room)
    if item is not None:
        best, found = lengths[item], (None, (item,))
    by_length = {lengths[k]: k for k in held}
    for length, given in by_length.items():
        if best == room:
            break
        item = donors.longest(length + room)
        if item is not None and lengths[item] - length > best:
            best, found = lengths[item] - length, (given, (item,))
    for length, given in by_length.items():
        if best == room:
            break
        pair = donors.best_pair(length + best, length + room)
        # The item given goes to the bin of the second item.
        pair = pair and _ordered_pair(name, given, pair, fill, capacity, donors, lengths)
        if pair:
            best, found = lengths[pair[0]] + lengths[pair[1]] - length, (given, pair)
    return found


def pack_group(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, place in the bin and fill of that bin for each item."""
    bins = exchange(best_fit(lengths, capacity), lengths, capacity)
    name, offset, filled = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for number, items in enumerate(bins):
        at = 0
        for item in items:
            name[item], offset[item] = number, at
            at += lengths[item]
        filled[items] = at
    return name, offset, filled


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Pieces are dealt evenly to groups of about ``group_pieces``.  Those left in sequences that
    are not full are dealt out again, to fewer groups each time, until one group is left or
    their number no longer falls.  An empty table stays empty.
    """
    names = pieces.columns
    done, waiting, count, turn = [], pieces, pieces.count(), 0
    while True:
        groups = max(1, -(-count // group_pieces))
        packed = written(_packed_groups(waiting, groups, turn, capacity), "packed_pieces")
        left = packed.where(F.col("filled") < capacity)
        left_count = left.count() if groups > 1 else 0
        if groups == 1 or left_count > 0.8 * count:
            done.append(packed)
            break
        done.append(packed.where(F.col("filled") == capacity))
        waiting, count, turn = left.select(*names), left_count, turn + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("filled")


def _packed_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal pieces to groups and pack each; sequence ids name the turn, the group and the bin."""
    names = pieces.columns

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        name, offset, filled = pack_group(group["length"].tolist(), capacity)
        return group[names].assign(sequence_id=(turn << 56) + (int(key[0]) << 24) + name, offset=offset, filled=filled)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_group", F.pmod(F.xxhash64(*names, F.lit(turn)), F.lit(groups)))
            .groupBy("packing_group").applyInPandas(pack, f"{columns}, sequence_id long, offset long, filled long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents"))).drop("copy")


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack documents; ``vocabulary`` defaults to the word vocabulary of TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(tokenizer_folder(), "word_bpe_49k.json")
    pieces = written(document_pieces(documents, vocabulary), "document_pieces")
    full = pieces.where(F.col("length") == SEQUENCE).select(
        "*", (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pack_pieces(pieces.where(F.col("length") < SEQUENCE)).unionByName(full)
