"""Shards of near equal bytes through fixed virtual slots.

Every record hashes to one of a few thousand slots, for good.  A small versioned map says
which shard holds each slot.  Rebalancing edits the map, moving whole slots; records never
hash anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import new_folder, written
from eventflow.sources.tables import table_path

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, bytes long, shard int"


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its key.  A null key hashes like any other value."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes per slot of records with the columns ``virtual_slot`` and ``size``; ``slots`` entries at most."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {slot: 0 for slot in range(slots)} | {row.virtual_slot: row.bytes for row in sums}


def assign_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        filled, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (filled + sizes[slot], shard))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new sizes or another shard count, moving few slots.

    Slots of shards that no longer exist go to the emptiest ones.  Then the fullest shard
    gives the emptiest its largest slot below their difference, while that brings the two
    closer.
    """
    placed = dict(placed)
    filled = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        if shard in filled:
            filled[shard] += sizes[slot]
    for slot in sorted((s for s, shard in placed.items() if shard not in filled), key=lambda s: (-sizes[s], s)):
        placed[slot] = min(filled, key=lambda shard: (filled[shard], shard))
        filled[placed[slot]] += sizes[slot]
    held = {shard: {s for s in placed if placed[s] == shard} for shard in filled}
    while True:
        full = max(filled, key=lambda shard: (filled[shard], shard))
        empty = min(filled, key=lambda shard: (filled[shard], shard))
        gap = filled[full] - filled[empty]
        movable = [(sizes[s], s) for s in held[full] if 0 < sizes[s] < gap]
        if not movable:
            return placed
        size, slot = min(movable, key=lambda x: (abs(2 * x[0] - gap), x[1]))
        placed[slot] = empty
        held[full].remove(slot)
        held[empty].add(slot)
        filled[full] -= size
        filled[empty] += size


def store_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int], sizes: dict[int, int]) -> DataFrame:
    """Add a version to the map table in ``folder`` and return that version."""
    rows = [(version, slot, sizes[slot], shard) for slot, shard in placed.items()]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_map(spark, folder, version)


def edit_map(spark: SparkSession, folder: str, records: DataFrame, shards: int) -> DataFrame:
    """Rebalance the newest map in ``folder`` for the records and shard count of today; store and return it as the next version."""
    newest = spark.read.schema(MAP_SCHEMA).parquet(folder).agg(F.max("version")).first()[0]
    placed = {row.slot: row.shard for row in read_map(spark, folder, newest).collect()}  # one row per slot
    sizes = slot_bytes(records, len(placed))
    return store_map(spark, folder, newest + 1, rebalance(placed, sizes, shards), sizes)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(folder).where(F.col("version") == version)


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add to each record its ``shard`` and its place there, ``slot``, counted from 0 without gaps.

    Only thousands of slot counts are added up in one place; records are numbered inside
    their virtual slot.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    shards = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.join(counts, "virtual_slot")
              .withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .select("virtual_slot", "shard", "first"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("nth", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot
            .withColumn("slot", F.col("first") + F.col("nth")))


def shard_documents(documents: DataFrame, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  The size of a
    document is its UTF-8 bytes and one more, so null and empty texts count as 1.  Copies
    and rows with the same ``doc_id`` each keep a place of their own.
    Returns doc_id, size, text_crc32, virtual_slot, shard, slot.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    records = written(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), slots).alias("virtual_slot")), "document_sizes")
    sizes = slot_bytes(records, slots)
    slot_map = store_map(spark, new_folder(spark, "slot_map"), 1, assign_slots(sizes, shards), sizes)
    return place_records(records, slot_map).select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot")


def write_shards(documents: DataFrame, slot_map: DataFrame, folder: str, slots: int = SLOTS) -> None:
    """Write whole documents under ``folder``, one subfolder per shard of the map."""
    shards = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    (documents.withColumn("virtual_slot", virtual_slot(F.col("doc_id"), slots))
     .join(F.broadcast(shards), "virtual_slot")  # one row per slot
     .drop("virtual_slot").write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(table_path(folder, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
