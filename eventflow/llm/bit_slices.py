"""Exact top-k inner products through a bit-sliced index.

The index keeps, for every vector component, one bitmap over all rows of a block per
leading bit.  The score of a query is a weighted sum of components, so it is added up
with bitmap arithmetic for all rows of a block together and comes out as bitmaps too, one per binary
digit.  The best rows are read off from the most significant digit downward.  The bits left
out of the index bound how far such a score can be off; rows within that bound of the k-th
best are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import task_count, written
from eventflow.sources.tables import table_path

INDEX_BITS = 8
BLOCK_ROWS = 32_768
# Every group of queries gets a copy of the index, so groups are large; few queries make smaller ones, for enough tasks.
SMALLEST_GROUP, LARGEST_GROUP = 64, 4096


class SlicedBlock(NamedTuple):
    """Rows of a block and the leading bits of their components as bitmaps.

    A component is ``lowest + (quantised << shift)`` and a rest below ``1 << shift``.
    """

    ids: np.ndarray
    vectors: np.ndarray  # rows x components
    slices: np.ndarray   # uint64, components x INDEX_BITS x words, lowest bit first
    rows: np.ndarray     # uint64, a set bit for every row
    lowest: int
    shift: int

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> SlicedBlock:
        lowest = int(vectors.min())
        shift = max(0, (int(vectors.max()) - lowest).bit_length() - INDEX_BITS)
        quantised = (vectors - lowest) >> shift
        slices = np.stack([[_bitmap(column >> bit & 1) for bit in range(INDEX_BITS)] for column in quantised.T])
        return cls(ids, vectors, slices, _bitmap(np.ones(len(ids), np.int64)), lowest, shift)


def _bitmap(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits.astype(np.uint8), bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def weighted_sum(block: SlicedBlock, query: np.ndarray) -> list[np.ndarray]:
    """Digits of the sum of |weight| times component, lowest first.

    For a negative weight the complement of the component counts, which differs by a constant.
    Three bitmaps of one digit become one of that digit and a carry.
    """
    digits: list[list[np.ndarray]] = []

    def put(place: int, bitmap: np.ndarray) -> None:
        while len(digits) <= place:
            digits.append([])
        digits[place].append(bitmap)

    for component, weight in enumerate(query.tolist()):
        for bit in range(INDEX_BITS):
            bitmap = block.slices[component, bit]
            bitmap = bitmap if weight >= 0 else ~bitmap
            for place in range(abs(weight).bit_length()):
                if abs(weight) >> place & 1:
                    put(place + bit, bitmap)
    total, place = [], 0
    while place < len(digits):
        waiting = digits[place]
        while len(waiting) > 1:
            a, b = waiting.pop(), waiting.pop()
            either = a ^ b
            carry = a & b
            if waiting:
                c = waiting.pop()
                carry |= either & c
                either = either ^ c
            waiting.append(either)
            put(place + 1, carry)
        total.append(waiting[0] if waiting else np.zeros_like(block.rows))
        place += 1
    return total


def kth_value(digits: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest value among ``rows``, found from the most significant digit downward."""
    above, equal, value = 0, rows, 0
    for place in reversed(range(len(digits))):
        ones = equal & digits[place]
        count = int(np.bitwise_count(ones).sum())
        if above + count >= k:
            equal, value = ones, value | 1 << place
        else:
            above, equal = above + count, equal & ~digits[place]
    return value


def at_least(digits: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """A bitmap of the rows whose value is ``value`` or more."""
    above, equal = np.zeros_like(rows), rows
    for place in reversed(range(len(digits))):
        if value >> place & 1:
            equal = equal & digits[place]
        else:
            above |= equal & digits[place]
            equal = equal & ~digits[place]
    return above | equal


def best_rows(block: SlicedBlock, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of a block; ties go to smaller ids, the query's own id is left out."""
    rows = block.rows & ~_bitmap(block.ids == query_id)
    if int(np.bitwise_count(rows).sum()) > k:
        digits = weighted_sum(block, query)
        rest = (1 << block.shift) - 1
        slack = sum(map(abs, query.tolist())) * rest >> block.shift
        rows = at_least(digits, rows, max(0, kth_value(digits, rows, k) - slack))
    chosen = _places(rows)
    scores = block.vectors[chosen] @ query
    # A sum that left the range of a long is off by a multiple of 2^64.
    if (np.abs(block.vectors[chosen].astype(float) @ query.astype(float) - scores) > 2.0 ** 62).any():
        raise OverflowError(f"an inner product of vector {query_id} does not fit a long")
    order = np.lexsort([block.ids[chosen], -scores])[:k]
    return block.ids[chosen][order], scores[order]


INDEX_SCHEMA = "dims int, block int, ids binary, vectors binary, slices binary, lowest long, shift int"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(1024 * x) of each component; rows with a null or non-finite component are left out.

    A finite component of 2^52 or more is an error.
    """
    value = lambda x: x.cast("double")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < F.lit(float("inf"))))
    whole = lambda x: F.when(F.abs(value(x)) < F.lit(float(1 << 52)), F.floor(value(x) * 1024)).otherwise(
        F.raise_error(F.lit("a vector component is too large for scores that fit a long")).cast("long"))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
            .select(F.col("vec_id").cast("long"), F.size("embedding").alias("dims"),
                    F.transform("embedding", whole).alias("vector")))


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _narrow(vectors: np.ndarray) -> np.ndarray:
    """The vectors in the smallest integers that hold them."""
    fits = lambda kind: np.iinfo(kind).min <= vectors.min() and vectors.max() <= np.iinfo(kind).max
    return vectors.astype(next(filter(fits, (np.int8, np.int16, np.int32, np.int64))))


def query_groups(queries: int, blocks: int, tasks: int) -> int:
    """How many groups the queries form: enough for two searches a task, if there are that many queries."""
    wanted = min(-(-queries // SMALLEST_GROUP), -(-2 * tasks // blocks))
    return max(1, wanted, -(-queries // LARGEST_GROUP))


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block of about BLOCK_ROWS vectors of equal length."""
    def build(group: pa.Table) -> pa.Table:
        dims = group["dims"][0].as_py()
        built = SlicedBlock.build(group["vec_id"].to_numpy().astype(np.int64), _matrix(group["vector"], dims))
        return pa.table({
            "dims": pa.array([dims], pa.int32()), "block": group["block"].slice(0, 1),
            "ids": pa.array([built.ids.tobytes()], pa.binary()), "vectors": pa.array([_narrow(built.vectors).tobytes()], pa.binary()),
            "slices": pa.array([built.slices.tobytes()], pa.binary()), "lowest": [built.lowest],
            "shift": pa.array([built.shift], pa.int32())})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("dims", "block").applyInArrow(build, INDEX_SCHEMA))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors with the highest inner products.

    Both frames come from ``usable_vectors``.  Every group of queries meets every block of
    the index once.  Vectors of another length than the query's are no candidates.  Of
    queries with the same vec_id the smallest vector asks.  Returns query_id, rank (from 1), vec_id, score; no queries give no rows.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("dims", "vector")).alias("q")).select("vec_id", "q.*")
    groups = query_groups(queries.count(), blocks, vectors.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int"))
             .groupBy("dims", "group").agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries"))
             .withColumn("block", every(blocks)))
    index = written(build_index(vectors, blocks), "sliced_index").withColumn("group", every(groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(cell["ids"], np.int64)
                width = len(cell["vectors"]) // (len(ids) * cell["dims"])
                block = SlicedBlock(ids, np.frombuffer(cell["vectors"], f"i{width}").reshape(len(ids), -1),
                                    np.frombuffer(cell["slices"], np.uint64).reshape(cell["dims"], INDEX_BITS, -1),
                                    _bitmap(np.ones(len(ids), np.int64)), cell["lowest"], cell["shift"])
                for query_id, query in zip(cell["query_ids"], cell["queries"]):
                    found, scores = best_rows(block, query_id, np.array(query, np.int64), k)
                    yield pa.record_batch([np.full(len(found), query_id), found, scores], ["query_id", "vec_id", "score"])

    found = (index.join(asked, ["dims", "block", "group"])
             .repartition(max(task_count(vectors.sparkSession), blocks * groups), "dims", "block", "group")
             .select("dims", "ids", "vectors", "slices", "lowest", "shift", "query_ids", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every embedding whose id is divisible by 100."""
    vectors = usable_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
