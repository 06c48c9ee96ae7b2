"""Token ids in a compact block format: static range asymmetric numeral systems.

One frequency table, counted over the whole corpus, serves every block.  A block holds the
ids of neighbouring documents and needs nothing else to be read.  Its ids are dealt in turn
to many interleaved coder states, which NumPy advances together.  Every ``CHECKPOINT``
steps the block records the states and its place in the byte stream, so that long blocks
can be decoded from several points at once; each such section has its own checksum.

Block layout, little-endian: magic, ids, lanes, sections (4 x uint32); then for each section
the first word, the words and the CRC-32 of its states and words (3 x uint32) and ``lanes`` states
(uint64); then the 32-bit words of all sections.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import new_folder, task_count, written
from eventflow.llm.tokens import library_words, token_chunks, tokenizer_folder, with_end
from eventflow.sources.tables import table_path

MAGIC = 0x31534E52
SCALE_BITS = 20
# Known words per worker.
MOST_WORDS = 4_000_000
LANES = 1024
CHECKPOINT = 256
BLOCK_IDS = 1 << 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_SLOT = np.uint64((1 << SCALE_BITS) - 1)

ID_SCHEMA = "doc_id long, n_tokens long, ids_crc32 long, ids binary"
BLOCK_SCHEMA = "part int, first long, doc_ids array<long>, lengths array<int>, payload binary"
DOCUMENT_SCHEMA = "part int, doc_id long, first long, n_tokens long, ids binary"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of 2**20, leaving at least 1 to every id that occurs."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if total == 0:
        return np.concatenate([[size], np.zeros(len(counts) - 1)]).astype(np.uint64)
    if np.count_nonzero(counts) > size:
        raise ValueError("more distinct ids than the frequency table has slots")
    scaled = np.where(counts > 0, np.maximum(1, (counts / total * size).astype(np.int64)), 0)
    excess = int(scaled.sum()) - size
    for k in np.argsort(-scaled, kind="stable"):  # the most frequent ids take the rounding
        if excess == 0:
            break
        change = max(-excess, 1 - int(scaled[k])) if excess > 0 else -excess
        scaled[k] += change
        excess += change
    return scaled.astype(np.uint64)


class BlockCoder:
    """Encodes and decodes blocks of ids with one shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies
        self.start = np.cumsum(frequencies) - frequencies
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def _encode_section(self, ids: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        states = np.full(lanes, _LOW)
        words = []
        for first in reversed(range(0, len(ids), lanes)):
            row = ids[first:first + lanes]
            part = states[:len(row)]
            frequency, start = self.frequency[row], self.start[row]
            full = (part >> np.uint64(63 - SCALE_BITS)) >= frequency
            words.append((part[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            part[full] >>= _WORD
            quotient = part // frequency
            part[:] = (quotient << _SCALE) + (part - quotient * frequency) + start
        return states, np.concatenate(words[::-1])

    def _decode_section(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        states, lanes, place = states.copy(), len(states), 0
        ids = np.empty(count, np.uint32)
        for first in range(0, count, lanes):
            part = states[:min(lanes, count - first)]
            slot = part & _SLOT
            row = self.symbol[slot]
            ids[first:first + len(part)] = row
            part[:] = self.frequency[row] * (part >> _SCALE) + slot - self.start[row]
            empty = part < _LOW
            taken = int(np.count_nonzero(empty))
            part[empty] = (part[empty] << _WORD) | words[place:place + taken]
            place += taken
        return ids

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(LANES, len(ids) // 64))
        step = lanes * CHECKPOINT
        heads, streams, first_word = [], [], 0
        for first in range(0, len(ids), step):
            section = ids[first:first + step]
            states, words = self._encode_section(section, lanes)
            crc = zlib.crc32(words.tobytes(), zlib.crc32(states.tobytes()))
            heads.append(np.array([first_word, len(words), crc], "<u4").tobytes() + states.astype("<u8").tobytes())
            streams.append(words.tobytes())
            first_word += len(words)
        return b"".join([np.array([MAGIC, len(ids), lanes, len(heads)], "<u4").tobytes(), *heads, *streams])

    def decode_section(self, block: bytes, section: int) -> np.ndarray:
        """Ids of one section, read from its checkpoint alone."""
        magic, count, lanes, sections = np.frombuffer(block, "<u4", 4).tolist()
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        head = 12 + 8 * lanes
        at = 16 + section * head
        first_word, n_words, crc = np.frombuffer(block, "<u4", 3, at).tolist()
        states = np.frombuffer(block, "<u8", lanes, at + 12)
        words = np.frombuffer(block, "<u4", n_words, 16 + sections * head + 4 * first_word)
        if zlib.crc32(words.tobytes(), zlib.crc32(states.tobytes())) != crc:
            raise ValueError(f"section {section} of a block of token ids is damaged")
        step = lanes * CHECKPOINT
        return self._decode_section(states, words, min(step, count - section * step))

    def decode(self, block: bytes) -> np.ndarray:
        sections = int(np.frombuffer(block, "<u4", 1, 12)[0])
        return np.concatenate([np.zeros(0, np.uint32), *(self.decode_section(block, k) for k in range(sections))])


def token_ids(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Ids of every whole text with ``end_id`` after them, as little-endian uint16 or uint32.

    A null text counts as empty and has the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = library_words(vocabulary, MOST_WORDS)
        for batch in batches:
            for chunk in token_chunks(batch.column(1), words):
                chunk = with_end(chunk, end_id)
                borders = chunk.offsets.tolist()
                parts = [chunk.ids[a:b] for a, b in zip(borders, borders[1:])]
                yield pa.record_batch([
                    batch.column(0).slice(chunk.first, len(parts)), pa.array(np.diff(chunk.offsets)),
                    pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                    pa.array([_packed(p) for p in parts], pa.binary())], ["doc_id", "n_tokens", "ids_crc32", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ID_SCHEMA)


def _packed(ids: np.ndarray) -> bytes:
    """One leading byte tells the width: 2 or 4 bytes an id."""
    width = 2 if len(ids) == 0 or int(ids.max()) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)


def id_counts(ids: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole table; as long as the vocabulary, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                part = np.bincount(_unpacked(packed))
                total, part = (total, part) if len(total) >= len(part) else (part.astype(np.int64), total)
                total[:len(part)] += part
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def write_token_files(ids: DataFrame, folder: str) -> None:
    """Write ids as blocks in ascending ``doc_id`` order, with the frequency table beside them.

    ``folder/blocks`` has one file per range of ids and ``folder/frequencies`` the shared
    table.  Spark commits each file whole, so a lost executor leaves no half blocks.
    """
    spark = ids.sparkSession
    frequencies = scaled_frequencies(id_counts(ids))
    spark.createDataFrame([(frequencies.astype("<u8").tobytes(),)], "frequencies binary").coalesce(1) \
        .write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)  # as long as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, coder, first = TaskContext.get().partitionId(), BlockCoder(shared.value), 0
        doc_ids, parts, waiting = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(p) for p in parts]
            columns = ([part], [first], [doc_ids], [lengths], [coder.encode(np.concatenate(parts))])
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                   ["part", "first", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(_unpacked(packed))
                waiting += len(parts[-1])
                if waiting >= BLOCK_IDS:
                    yield block()
                    first += waiting
                    doc_ids, parts, waiting = [], [], 0
        if parts:
            yield block()

    (ids.repartitionByRange(task_count(spark), "doc_id", "ids_crc32").sortWithinPartitions("doc_id", "ids_crc32")
     .select("doc_id", "ids").mapInArrow(encode, BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of blocks: doc_id, start (ids of all documents before), n_tokens, ids (uint32)."""
    table = np.frombuffer(spark.read.parquet(f"{folder}/frequencies").first()[0], "<u8")
    shared = spark.sparkContext.broadcast(table)  # as long as the vocabulary

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(row["payload"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.record_batch([
                    pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first"] + ends - lengths), pa.array(lengths),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist())],
                             pa.binary())], ["part", "doc_id", "first", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row per file, added up in order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (blocks.mapInArrow(decode, DOCUMENT_SCHEMA).join(F.broadcast(files), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them as token files, and list what the files hold."""
    vocabulary = os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
    documents = spark.read.parquet(table_path(folder, "documents"))
    target = new_folder(spark, "token_files")
    write_token_files(written(token_ids(documents, vocabulary, end_id=2), "token_ids"), target)
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
