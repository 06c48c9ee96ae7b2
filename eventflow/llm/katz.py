"""Katz backoff language model of words, counted over a corpus and scored per document.

A text is its lower-cased words and one end mark, which also stands before its first word.
The model keeps Good-Turing discounted counts of all words and of all word pairs, and gives
the mass that discounting frees back through weights that make every distribution sum to
exactly one.  All words that training never saw share one place in the vocabulary.

The score of a text is a sum: each word adds its own probability and its weight as the word
before the next one, and each known pair adds what it is better or worse than that.  So words
and pairs are keys of one table, which grows with the corpus and is dealt into buckets; texts
ask the buckets for their keys.  Only keys that make up a fixed share of all tokens, and whose
number that share bounds, are sent to every task: they would crowd a bucket.

Word pairs take far more room than the texts.  So they are stored once, as counts; their scores
are worked out when texts ask for them, for one part of the buckets after another, and tables
and shuffle files go as soon as the next step is written.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import StepTables, task_count
from eventflow.llm.words import TextChunk, mix, text_chunks, word_hashes
from eventflow.sources.tables import table_path

# Keys with at least this share of all tokens are sent to every task: a million words and pairs each at most.
SENT_SHARE = 1e-6
# Counts above this are reliable and not discounted.
DISCOUNTED = 5
# Tokens counted together before they are sent on.
CHUNK_TOKENS = 1_000_000
# Text split into words at once, which takes about twenty times as much memory.
SPLIT_BYTES = 1 << 20
# Buckets for each task; one at a time is held in memory.
TASK_BUCKETS = 4
# Texts ask for their keys in so many turns; the disk holds the shuffles of one turn at a time.
TURNS = 3
BLOCK = 1 << 14
END = mix(np.array([1], np.uint64))[0]
FOLDS, HELD_OUT = 7, 2


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where equal ones start in it, with the end."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.concatenate([np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1])), [len(keys)]])


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64(before, word)`` gives, so that tables of pairs need no column for it."""
    hashes = np.empty(len(tokens), np.uint64)
    for first in range(0, len(tokens), BLOCK):  # in blocks that stay in the processor's cache
        block = slice(first, first + BLOCK)
        hashes[block] = _xxhash64(tokens[block], _xxhash64(before[block], np.uint64(42)))
    return hashes


def _xxhash64(values: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """The public XXH64 hash of single 64-bit values."""
    first, second, third, fourth, fifth = (np.uint64(prime) for prime in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    values = values * second
    hashes = (seed + (fifth + np.uint64(8))) ^ ((values << np.uint64(31) | values >> np.uint64(33)) * first)
    hashes = (hashes << np.uint64(27) | hashes >> np.uint64(37)) * first + fourth
    hashes = (hashes ^ hashes >> np.uint64(33)) * second
    hashes = (hashes ^ hashes >> np.uint64(29)) * third
    return hashes ^ hashes >> np.uint64(32)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of the last column, the tokens before them, and tokens per text, about CHUNK_TOKENS at a time."""
    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, lengths = map(np.concatenate, zip(*parts))
        parts.clear()
        return tokens, np.append(END, tokens[:-1]), lengths

    parts, size = [], 0
    for batch in batches:
        for chunk in text_chunks(batch.column(batch.num_columns - 1), size=SPLIT_BYTES):
            # Each text ends with a mark.
            parts.append((np.insert(word_hashes(chunk), chunk.word_offsets[1:], END), np.diff(chunk.word_offsets) + 1))
            size += len(parts[-1][0])
            if size >= CHUNK_TOKENS:
                size = 0
                yield joined()
    if parts:
        yield joined()


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key; it never falls as keys rise."""
    return ((keys >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)


def packed(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The bytes of the values between neighbouring borders."""
    return pa.array([values[a:b].tobytes() for a, b in zip(borders.tolist(), borders[1:].tolist())], pa.binary())


PAIR_SCHEMA = "before long, word long, n long"


def pair_counts(documents: DataFrame) -> DataFrame:
    """Every distinct word pair and its count, and how many pairs occur 1, 2, ... times.

    The latter are rows with a null ``before`` and the number of occurrences in ``word``.
    """
    buckets = TASK_BUCKETS * task_count(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, before, _ in gathered(batches):
            keys = pair_hashes(before, tokens)
            order, starts = runs(keys)
            first, counts = order[starts[:-1]], np.diff(starts).astype(np.uint32)
            borders = np.searchsorted(buckets_of(keys[first], buckets), np.arange(buckets + 1))
            before, tokens = before[first], tokens[first]
            del keys, order, starts, first
            for a, b in zip(borders, borders[1:]):  # equal first words side by side take little room
                order = a + np.argsort(before[a:b])
                before[a:b], tokens[a:b], counts[a:b] = before[order], tokens[order], counts[order]
            columns = [packed(values, borders) for values in (before, tokens, counts)]
            del before, tokens, counts
            yield pa.record_batch([pa.array(range(buckets), pa.int32()), *columns], ["bucket", "before", "word", "n"])

    def merge(group: pa.Table) -> pa.Table:
        before, word, n = (np.frombuffer(b"".join(group[name].to_pylist()), kind)
                           for name, kind in (("before", np.uint64), ("word", np.uint64), ("n", np.uint32)))
        order, starts = runs(pair_hashes(before, word))
        first, total = order[starts[:-1]], np.diff(np.append(0, np.cumsum(n[order], dtype=np.int64))[starts])
        order = np.argsort(before[first])
        first, total = first[order], total[order]
        rare = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
        return pa.table({
            "before": pa.concat_arrays([pa.nulls(len(rare), pa.int64()), pa.array(before[first].view(np.int64))]),
            "word": np.concatenate([np.arange(1, len(rare) + 1), word[first].view(np.int64)]),
            "n": np.concatenate([rare, total])})

    return (documents.select("text").mapInArrow(count, "bucket int, before binary, word binary, n binary")
            .groupBy("bucket").applyInArrow(merge, PAIR_SCHEMA))


def good_turing(numbers: np.ndarray) -> np.ndarray:
    """Discount factors of the counts 0 .. DISCOUNTED from how many items occur 1, 2, ... times.

    Where the Good-Turing formula gives no factor between 0 and 1, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 1)
    first = max(float(numbers[0]), 1.0)
    shared = (DISCOUNTED + 1) * numbers[DISCOUNTED] / first
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * numbers[r] / (r * numbers[r - 1]) if numbers[r - 1] else 0.0
        factor = (ratio - shared) / (1 - shared) if shared < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def discounted(n: Column, factors: np.ndarray) -> Column:
    factor = F.element_at(F.lit(factors.tolist()), F.least(n, F.lit(DISCOUNTED)).cast("int") + 1)
    return n * F.when(n > DISCOUNTED, 1.0).otherwise(factor)


class KatzModel(NamedTuple):
    """``scores`` has a row for every known word and pair: key, n, score, sent.

    ``n`` is the count of a word and 0 for a pair.  A word's ``score`` is the log10 of its
    probability over that of an unknown word, plus its weight as the word before; a pair's is
    what it adds to those of its words.
    """

    tokens: int
    vocabulary: int
    unknown: float  # probability of all words that training never saw
    scores: DataFrame


def _numbers(rows: list) -> np.ndarray:
    """How many items occur 1, 2, ... DISCOUNTED + 1 times."""
    numbers = np.zeros(DISCOUNTED + 1)
    for times, items in rows:
        numbers[times - 1] = items
    return numbers


def with_word(pairs: DataFrame, words: DataFrame, column: str, frequent: float) -> DataFrame:
    """Add to each pair what ``words`` says of its word in ``column``.

    Words counted ``frequent`` times or more are sent to every task, so only pairs of rare words are shuffled.
    """
    sent = F.broadcast(words.where(F.col(f"{column}_n") >= frequent))
    rare = words.where(F.col(f"{column}_n") < frequent)
    return pairs.join(sent, column).unionByName(
        pairs.join(sent.select(column), column, "left_anti").join(rare.hint("merge"), column))


def train(documents: DataFrame, tables: StepTables | None = None) -> KatzModel:
    """Count the words and pairs of the texts and weigh them.

    The model reads its counts from ``tables``, which the caller may remove after use.
    """
    tables = tables or StepTables(documents.sparkSession)
    counted = tables.write(pair_counts(documents), "pair_counts")
    # Every token is the second one of just one pair.
    words = tables.write(counted.where("before is not null").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    rare = _numbers(words.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())
    factors = good_turing(rare)
    freed = sum((1 - factors[r]) * r * rare[r - 1] for r in range(1, DISCOUNTED + 1)) / max(tokens, 1)
    unknown = max(freed, 1 / (tokens + 1))
    scale = (1 - unknown) / max(1 - freed, 1e-300) / max(tokens, 1)
    alone = lambda n: scale * discounted(F.col(n), factors)

    pair_factors = good_turing(_numbers(counted.where("before is null").groupBy("word").agg(F.sum("n")).collect()))
    weight = discounted(F.col("n"), pair_factors)
    frequent = SENT_SHARE * tokens
    # Probabilities and weights follow from the counts, which take less room.
    pairs = tables.write(with_word(counted.where("before is not null"), words.withColumnRenamed("n", "word_n"),
                                   "word", frequent), "pairs")
    tables.remove("pair_counts")
    taken = pairs.groupBy("before").agg(F.sum(weight).alias("taken"), F.sum(alone("word_n")).alias("others"))
    # Something is always left for other words.
    shrink = F.least(F.lit(1.0), (F.col("n") - 0.5) / F.col("taken"))
    weighed = tables.write(
        words.join(taken.withColumnRenamed("before", "word"), "word", "left").withColumn("shrink", shrink / F.col("n"))
        .select("word", "n", "shrink", F.coalesce(
            F.log10((1 - F.col("taken") * F.col("shrink")) / (1 - F.col("others"))), F.lit(0.0)).alias("backoff")),
        "word_weights")
    tables.remove("word_counts")
    sent = (F.col("n") >= frequent).alias("sent")
    word_scores = weighed.select(F.col("word").alias("key"), "n",
                                 (F.log10(alone("n")) - float(np.log10(unknown)) + F.col("backoff")).alias("score"), sent)
    before = weighed.select(F.col("word").alias("before"), F.col("n").alias("before_n"), "shrink", "backoff")
    pair_scores = with_word(pairs, before, "before", frequent).select(
        F.xxhash64("before", "word").alias("key"), F.lit(0).cast("long").alias("n"),
        (F.log10(weight * F.col("shrink") / alone("word_n")) - F.col("backoff")).alias("score"), sent)
    return KatzModel(tokens, vocabulary, unknown, word_scores.unionByName(pair_scores))


class KeyScores(NamedTuple):
    """Keys in ascending order with what each adds to the sums of a text."""

    keys: np.ndarray
    sums: np.ndarray  # known words, log10 of count + 1, score

    @classmethod
    def of(cls, table: pa.Table) -> KeyScores:
        keys = table["key"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(keys)
        n = table["n"].to_numpy()[order]
        return cls(keys[order], np.stack([n > 0, np.log10(n + 1.0), table["score"].to_numpy()[order]]))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the sums of those."""
        if len(self.keys) == 0:
            return np.zeros(len(wanted), bool), self.sums
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[place] == wanted
        return known, self.sums[:, place[known]]


def text_sums(found: np.ndarray, sizes: np.ndarray, texts: np.ndarray, count: int) -> list[np.ndarray]:
    """Add up found sums per text; key k belongs to the next ``sizes[k]`` of ``texts``."""
    return [np.bincount(texts, np.repeat(values, sizes), count) for values in found]


IDS = ["doc_id", "text_hash"]
SUMS = ["n_known", "base_score", "score"]
TEXT_SCHEMA = "doc_id long, text_hash long, n_tokens long, n_known double, base_score double, score double"
ASKED_SCHEMA = ("bucket int, first long, keys binary, sizes binary, texts binary, "
                f"documents array<struct<{TEXT_SCHEMA}>>")
ANSWER_SCHEMA = f"first long, texts binary, sums binary, documents array<struct<{TEXT_SCHEMA}>>"


def asked_keys(documents: DataFrame, sent: Broadcast, buckets: int, turn: range) -> DataFrame:
    """Per bucket of a turn the keys that texts need from it; one of the rows has the texts themselves."""
    def in_turn(keys: np.ndarray) -> np.ndarray:
        bucket = buckets_of(keys, buckets)
        return (bucket >= turn.start) & (bucket < turn.stop)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def kept_ids() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids.append(pa.table(batch.select(["row", *IDS]).columns, ["row", *IDS]))
                yield batch

        for tokens, before, lengths in gathered(kept_ids()):
            count = len(lengths)
            owner = np.repeat(np.arange(count, dtype=np.min_scalar_type(count)), lengths)
            pairs = pair_hashes(before, tokens)
            del before
            word_due, pair_due = in_turn(tokens), in_turn(pairs)
            keys = np.concatenate([tokens[word_due], pairs[pair_due]])
            texts = np.concatenate([owner[word_due], owner[pair_due]])
            del tokens, pairs, owner, word_due, pair_due
            order, starts = runs(keys)
            keys, sizes, texts = keys[order[starts[:-1]]], np.diff(starts), texts[order]
            del order, starts
            known, found = sent.value.find(keys)
            answered = np.repeat(known, sizes)
            n_known, base_score, score = text_sums(found, sizes[known], texts[answered], count)

            waiting = pa.concat_tables(ids)
            rows = waiting.slice(0, count)
            ids[:] = [waiting.slice(count)]
            columns = [*(rows[name].combine_chunks() for name in IDS), *map(pa.array, (lengths, n_known, base_score, score))]
            scored = pa.StructArray.from_arrays(columns, [*IDS, "n_tokens", *SUMS])

            keys, sizes, texts = keys[~known], sizes[~known], texts[~answered]
            borders = np.searchsorted(buckets_of(keys, buckets), np.arange(turn.start, turn.stop + 1))
            ends = np.append(0, np.cumsum(sizes))[borders]
            # The texts travel with one of the buckets, another one for each chunk.
            first = rows["row"][0].as_py()
            holder = first % len(turn)
            lists = pa.ListArray.from_arrays(pa.array([0] * (holder + 1) + [count] * (len(turn) - holder), pa.int32()), scored)
            yield pa.record_batch([pa.array(turn, pa.int32()), pa.array([first] * len(turn), pa.int64()),
                                   packed(keys, borders), packed(sizes.astype(np.uint32), borders), packed(texts, ends), lists],
                                  ["bucket", "first", "keys", "sizes", "texts", "documents"])

    return (documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                             F.xxhash64("text").alias("text_hash"), "text").mapInArrow(ask, ASKED_SCHEMA))


def answer(asked: pa.Table, scores: pa.Table) -> pa.Table:
    """What the keys of a bucket add to the sums of texts, one row for each chunk that asked."""
    table, texts_found, sums_found = KeyScores.of(scores), [], []
    for columns in zip(*(asked[name].to_pylist() for name in ("keys", "sizes", "texts"))):
        keys, sizes = np.frombuffer(columns[0], np.uint64), np.frombuffer(columns[1], np.uint32)
        texts = np.frombuffer(columns[2], f"u{len(columns[2]) // max(int(sizes.sum()), 1) or 1}")
        known, found = table.find(keys)
        texts = texts[np.repeat(known, sizes)]
        some = np.unique(texts)
        sums = text_sums(found, sizes[known], texts, int(texts.max(initial=0)) + 1)
        texts_found.append(some.astype(np.uint32).tobytes())
        sums_found.append(np.stack(sums)[:, some].tobytes())
    return pa.table({"first": asked["first"], "texts": pa.array(texts_found, pa.binary()),
                     "sums": pa.array(sums_found, pa.binary()), "documents": asked["documents"]})


def text_totals(answers: pa.Table) -> pa.Table:
    """The texts of a chunk with their sums over all buckets."""
    texts = pa.concat_tables(pa.Table.from_struct_array(part.flatten()) for part in answers["documents"].chunks)
    sums = np.stack([texts[name].to_numpy() for name in SUMS])
    for places, found in zip(answers["texts"].to_pylist(), answers["sums"].to_pylist()):
        sums[:, np.frombuffer(places, np.uint32)] += np.frombuffer(found).reshape(len(SUMS), -1)
    return pa.table([*(texts[name] for name in [*IDS, "n_tokens"]), *sums], [*IDS, "n_tokens", *SUMS])


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Log10 probability of every whole text; a null text counts as empty, its end mark alone.

    Returns doc_id, n_tokens, n_known, base_score and score.  Rows with equal doc_id stay apart.
    """
    spark = documents.sparkSession
    tables, buckets = StepTables(spark), TASK_BUCKETS * task_count(spark)
    sent = spark.sparkContext.broadcast(  # at most 2 / SENT_SHARE keys
        KeyScores.of(model.scores.where("sent").select("key", "n", "score").toArrow()))
    bucket = F.shiftright(F.shiftrightunsigned("key", 40) * buckets, 24).cast("int")
    scores = model.scores.where("not sent").select(bucket.alias("bucket"), "key", "n", "score")
    borders = [buckets * k // TURNS for k in range(TURNS + 1)]
    parts = []
    for turn in (range(*ends) for ends in zip(borders, borders[1:]) if ends[0] < ends[1]):
        answers = (asked_keys(documents, sent, buckets, turn).groupBy("bucket")
                   .cogroup(scores.where(F.col("bucket").between(turn.start, turn.stop - 1)).groupBy("bucket"))
                   .applyInArrow(answer, ANSWER_SCHEMA))
        parts.append(tables.write(answers.groupBy("first").applyInArrow(text_totals, TEXT_SCHEMA), f"text_sums_{turn.start}"))
    # Row numbers hold within a turn only.  Equal texts with equal doc_id have equal sums, which are shared out again.
    copies = F.count(F.lit(1)) / len(parts)
    base, unknown = -float(np.log10(model.tokens + model.vocabulary + 1)), float(np.log10(model.unknown))
    sums = functools.reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_hash", "n_tokens").agg(
        copies.cast("int").alias("copies"), *((F.sum(name) / copies).alias(name) for name in SUMS))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_tokens", F.round("n_known").cast("long").alias("n_known"),
        (F.col("base_score") + F.col("n_tokens") * base).alias("base_score"),
        (F.col("score") + F.col("n_tokens") * unknown).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    tables = StepTables(spark)
    model = train(documents.where(~held_out()), tables)
    scored = score_documents(documents, model)
    tables.remove()
    return scored.select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
