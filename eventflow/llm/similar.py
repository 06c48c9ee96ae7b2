"""Documents whose sets of word runs are nearly equal, by an exact Jaccard join.

Texts with equal sets count as one.  Each set lists its rarest word runs in an index; two
sets as similar as asked share several of these.  Index lists are cut into blocks by
set size, and a set enters the block of larger sets only from positions that leave enough
of it to overlap: all other blocks are skipped.

Pairs that share enough entries, and all sets of long lists, are compared in groups.  There the
overlaps of a set are derived from those of a highly similar set already compared, by
looking up only the word runs in which the two differ.  Large groups are dealt out as pairs
of blocks.  Only as many links leave a group as are needed to keep it connected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import component_labels
from eventflow.llm.scratch import task_count, written
from eventflow.llm.words import TextChunk, join_hashes, mix, text_chunks, word_hashes
from eventflow.sources.tables import table_path

# Word runs that are moved to the end of every set because many texts hold them.  Which
# ones are moved changes only the amount of work, not the links.
FREQUENT_RUNS = 500_000
# Sets compared in one step; larger groups are dealt out in pairs of blocks of this size.
BLOCK_SETS = 256
# Up to this many ids are sent to every task instead of dealing out all texts by id.
SENT_IDS = 1_000_000
# Linked sets share this many listed runs, or as many as small sets can.
SHARED_KEYS = 3
# Index lists up to this length name their pairs; longer ones are compared as groups.
SHORT_LIST = 16
COUNTED_TOGETHER = 3_000_000
_TOP = np.uint64(1 << 63)


class Similarity(NamedTuple):
    """Runs of ``words`` words; sets are linked from a Jaccard similarity of ``percent``."""

    words: int = 5
    percent: int = 80


def word_runs(chunk: TextChunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words and the text of each.

    A text with fewer words has all of them as its single run; one without words has none.
    """
    hashes = word_hashes(chunk)
    counts = np.diff(chunk.word_offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    runs = join_hashes(hashes, words)
    whole = np.flatnonzero(text[:len(runs)] == text[words - 1:words - 1 + len(runs)])
    short = np.flatnonzero((counts > 0) & (counts < words))
    single = np.array([_short_run(hashes[chunk.word_offsets[k]:chunk.word_offsets[k + 1]]) for k in short], np.uint64)
    found, owner = np.concatenate([runs[whole], single]), np.concatenate([text[whole], short])
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def _short_run(hashes: np.ndarray) -> np.uint64:
    return mix(join_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))[0]


def frequent_runs(documents: DataFrame, words: int) -> np.ndarray:
    """Hashes of the word runs that most texts share, the rarest first; at most FREQUENT_RUNS."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def common() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            many = counts > 2
            return pa.record_batch([pa.array(found[many].view(np.int64)), pa.array(counts[many])], ["run", "n"])

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                parts.append(word_runs(chunk, words)[0])
                size += len(parts[-1])
                if size > COUNTED_TOGETHER:
                    yield common()
                    parts, size = [], 0
        if parts:
            yield common()

    rows = (documents.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "run").limit(FREQUENT_RUNS).toArrow())
    return rows["run"].to_numpy().astype(np.int64).view(np.uint64)[::-1]


class Order(NamedTuple):
    """One order of word runs for all sets: by hash, then the frequent ones, the most frequent last."""

    hashes: np.ndarray  # of the frequent runs, ascending
    ranks: np.ndarray

    @classmethod
    def of(cls, rarest_first: np.ndarray) -> Order:
        place = np.argsort(rarest_first)
        return cls(rarest_first[place], place.astype(np.uint64))

    def codes(self, runs: np.ndarray) -> np.ndarray:
        """Numbers that name the runs and sort in this order."""
        codes = runs >> np.uint64(1)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
            found = self.hashes[place] == runs
            codes[found] = _TOP | self.ranks[place[found]]
        return codes


def text_sets(texts: pa.Array, words: int, order: Order) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ascending set of codes of each text."""
    for chunk in text_chunks(texts):
        runs, owner = word_runs(chunk, words)
        codes = order.codes(runs)
        borders = np.searchsorted(owner, np.arange(len(chunk.offsets))).tolist()
        for k, (a, b) in enumerate(zip(borders, borders[1:])):
            ordered = np.sort(codes[a:b])
            yield chunk.first + k, ordered[np.append(True, ordered[1:] != ordered[:-1])[:b - a]]


def index_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """The index blocks that a set enters.

    A block holds sets whose sizes are close enough to be linked.  Of n runs, the first
    n - ceil(share * n) + k are listed; two linked sets then share k of these or more.  From
    position i at most n - i + k - 1 runs can be shared, which bounds the size of a partner;
    if that reaches the next block, the set is listed there too.  The last two bits of a key
    are the k of its block.
    """
    n = len(codes)
    if n == 0:
        return codes
    block, start, following = size_block(n, percent)
    first = n + (-percent * n // 100)
    own, other = shared_keys(start, percent), shared_keys(following, percent)
    listed = codes[:first + other]
    # shared >= percent / (100 + percent) * (n + m), so m <= (100 + percent) / percent * shared - n
    partner = (100 + percent) * (n - np.arange(len(listed)) + other - 1) // percent - n
    above = listed[partner >= following]
    return np.concatenate([_key(codes[:first + own], block, own), _key(above, block + 1, other)])


def _key(codes: np.ndarray, block: int, shared: int) -> np.ndarray:
    return (mix(codes + np.uint64(block)) & ~np.uint64(3)) | np.uint64(shared)


def shared_keys(start: int, percent: int) -> int:
    """How many keys two linked sets share in the block whose smallest size is ``start``."""
    return min(SHARED_KEYS, -(-percent * start // 100))


@functools.cache
def size_block(size: int, percent: int) -> tuple[int, int, int]:
    """The block of a set size, its smallest size, and the smallest size of the next block.

    The largest partner of any set in a block lies in the next block at most.
    """
    block, start, following = 0, 1, 100 // percent + 1
    while size >= following:
        block, start, following = block + 1, following, 100 * following // percent + 1
    return block, start, following


SET_SCHEMA = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"


def indexed_sets(documents: DataFrame, kind: Similarity, order: Order) -> DataFrame:
    """Per document the size of its set, two fingerprints of it, and its index blocks."""
    shared = documents.sparkSession.sparkContext.broadcast(order)  # FREQUENT_RUNS entries

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for _, codes in text_sets(batch.column(1), kind.words, shared.value):
                sizes.append(len(codes))
                prints.append([mix(codes + np.uint64(3)).sum(), mix(codes ^ np.uint64(5)).sum()])
                keys.append(index_keys(codes, kind.percent).view(np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            borders = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *keys])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0].copy()),
                                   pa.array(prints[:, 1].copy()), pa.ListArray.from_arrays(borders, flat)],
                                  ["doc_id", "n_shingles", "print_a", "print_b", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SET_SCHEMA)


def candidate_groups(firsts: DataFrame) -> DataFrame:
    """(leader, member): sets to be compared with all others of the same leader.

    Short index lists name their pairs, and those that share too few keys are dropped.  All
    sets of a long list are compared; a set that leads one such list leads most others that
    it is in, so that few groups come of many alike lists.
    """
    entries = firsts.select("doc_id", F.explode("keys").alias("key"))
    chance = F.struct(F.xxhash64("doc_id"), F.col("doc_id").alias("leader"))
    lists = (entries.groupBy("key").agg(F.min(chance).alias("first"), F.count(F.lit(1)).alias("sets"))
             .where("sets > 1").select("key", "first.leader", "sets"))
    listed = written(entries.join(lists, "key"), "index_lists")
    groups = listed.where(F.col("sets") > SHORT_LIST).select("leader", F.col("doc_id").alias("member"))
    ids = F.array_sort(F.collect_set("doc_id"))  # SHORT_LIST at most
    pairs = (listed.where(F.col("sets") <= SHORT_LIST).groupBy("key").agg(ids.alias("ids"))
             .select("key", "ids", F.posexplode("ids").alias("place", "leader"))
             .select("key", "leader", F.explode(F.slice("ids", F.col("place") + 2, F.lit(SHORT_LIST))).alias("member"))
             .groupBy("leader", "member").agg(F.count(F.lit(1)).alias("shared"), F.min(F.col("key").bitwiseAND(3)).alias("least"))
             .where("shared >= least").select("leader", "member"))
    return (groups.unionByName(pairs).unionByName(pairs.select("leader", F.col("leader").alias("member"))).distinct())


def comparison_cells(groups: DataFrame) -> DataFrame:
    """Deal each group out to cells: whole if small, else one cell for each pair of its blocks."""
    sizes = groups.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("member", "leader"), F.col("blocks")).cast("int")
    return (groups.join(sizes, "leader").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("leader", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "member"))


def compare_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is connected to through links among these sets."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    codes, which = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(which, kind="stable")]
    borders = np.searchsorted(np.sort(which), np.arange(len(codes) + 1))
    first = np.cumsum(sizes) - sizes
    ids = [which[a:a + n] for a, n in zip(first, sizes)]

    def held(runs: np.ndarray) -> np.ndarray:
        """How many of these runs each set holds."""
        begin, lengths = borders[runs], borders[runs + 1] - borders[runs]
        before = np.cumsum(lengths) - lengths
        return np.bincount(holders[np.arange(int(lengths.sum())) + np.repeat(begin - before, lengths)], minlength=count)

    shared = np.zeros((count, count), np.int64)
    shared[0] = held(ids[0])
    for k in range(1, count):
        near = int(np.argmax(shared[:k, k] / np.maximum(sizes[:k], sizes[k])))
        if 2 * shared[near, k] > sizes[near]:
            gained = np.setdiff1d(ids[k], ids[near], assume_unique=True)
            lost = np.setdiff1d(ids[near], ids[k], assume_unique=True)
            shared[k] = shared[near] + held(gained) - held(lost)
        else:
            shared[k] = held(ids[k])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    label = np.arange(count)
    while True:
        least = np.where(linked, label[None, :], count).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def cell_links(cells: DataFrame, texts: DataFrame, kind: Similarity, order: Order) -> DataFrame:
    """Compare the sets of each cell and return the links that connect them."""
    shared = texts.sparkSession.sparkContext.broadcast(order)  # FREQUENT_RUNS entries

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [codes.tobytes() for _, codes in text_sets(batch.column(1), kind.words, shared.value)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["member", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members, sets = None, [], []

        def links() -> pa.RecordBatch:
            label = compare_sets(sets, kind.percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            ids = np.array(members, np.int64)
            tied = label != np.arange(len(label))
            return pa.record_batch([pa.array(ids[label[tied]]), pa.array(ids[tied])], ["a", "b"])

        for batch in batches:
            for leader, row, column, member, codes in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if (leader, row, column) != cell:
                    yield links()
                    cell, members, sets = (leader, row, column), [], []
                members.append(member)
                sets.append(np.frombuffer(codes, np.uint64))
        yield links()

    sets = texts.mapInArrow(build, "member long, codes binary")
    return (cells.join(sets, "member").select("leader", "row", "column", "member", "codes")
            .repartition(task_count(texts.sparkSession), "leader", "row", "column")
            .sortWithinPartitions("leader", "row", "column", "member")
            .mapInArrow(compare, "a long, b long"))


def similar_documents(documents: DataFrame, kind: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked directly or through others.

    ``documents`` needs doc_id and text.  Null and empty texts have an empty set and stay
    alone.  Rows with the same doc_id count as one document; rows without doc_id stay alone
    and have no component.  Returns per row doc_id, n_shingles and component_id, the
    smallest doc_id of the group.
    """
    order = Order.of(frequent_runs(documents, kind.words))
    sets = written(indexed_sets(documents, kind, order), "text_sets")
    prints = ["n_shingles", "print_a", "print_b"]
    equal = written(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*prints)
                    .agg(F.min("doc_id").alias("first")), "equal_sets")
    firsts = sets.join(equal.select(F.col("first").alias("doc_id"), *prints), ["doc_id", *prints], "left_semi")
    groups = written(candidate_groups(firsts), "set_groups")
    members = groups.select(F.col("member").alias("doc_id")).distinct()
    if groups.count() <= SENT_IDS:
        members = F.broadcast(members)
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id", "left_semi")
    labels = component_labels(cell_links(comparison_cells(groups), texts, kind, order))
    classes = (equal.join(labels, equal["first"] == labels["node"], "left")
               .select(*prints, F.coalesce("component", "first").alias("component_id")))
    return (sets.drop("keys").join(classes, prints, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def documents_by_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents by runs of three words and a similarity of 0.9."""
    return similar_documents(spark.read.parquet(table_path(folder, "documents")), Similarity(3, 90))


def keep_one_of_each(documents: DataFrame, kind: Similarity = Similarity()) -> DataFrame:
    """The documents without those that have a similar one with a smaller doc_id; all columns stay.

    Of rows with the same doc_id one stays.  Rows without doc_id all stay.
    """
    groups = written(similar_documents(documents, kind), "similar_documents").where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    # Only these rows need a look; most documents have no near duplicate.
    special = written(ids.where("component_id != doc_id or rows > 1"), "repeated_documents")
    repeated = special.where("component_id = doc_id").select("doc_id")
    marked = special.select("doc_id")
    if special.count() <= SENT_IDS:
        repeated, marked = F.broadcast(repeated), F.broadcast(marked)
    return (documents.join(marked, "doc_id", "left_anti")
            .unionByName(documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .select(*documents.columns))
