"""Audit how text filters interact: what each removes in every order they can run in.

A filter's removals depend on which filters ran before it.  Documents are first counted by the
set of filters they fail; each coalition of filters then removes the documents failing any of
its members.  The potential of a coalition is (its removals + the potentials of the
coalitions with one member less) / its size.  A filter's Shapley share is the potential of
all filters minus the potential without it.  Differences between coalitions give every step
of every order, so no order is run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import written
from eventflow.sources.tables import table_path

# One letter for each filter; the bit of a filter is its place here.
FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
PART_BYTES = 1 << 20

_SEPARATOR = re.compile(rb"[ \t-\r]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def failed_text_filters(text: bytes) -> int:
    """A bit for each of the filters A to D that a text fails: few words, few distinct words, many capitals, a symbol."""
    words, distinct, at = 0, set(), 0
    while at < len(text):  # a part at a time, so that a long text needs room for its distinct words only
        cut = _SEPARATOR.search(text, at + PART_BYTES)
        end = cut.start() if cut else len(text)
        found = text[at:end].split()
        words, at = words + len(found), end
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return ((words < 50) | (100 * len(distinct) < 65 * words) << 1 | (100 * capitals > 5 * characters) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its source as ``part``, a bit for each filter it fails, and its labels.

    A null text counts as empty, a null source as the empty string.  Filter E fails a text that
    a smaller doc_id has too; a null doc_id counts as larger than all others, and rows that
    repeat a text's smallest doc_id all pass.  A document is ``good`` or ``toxic`` if any of its
    labels says so.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in batch.column(2).cast(pa.large_binary()):
                data = text.as_py() or b""
                masks.append(failed_text_filters(data))
                digests.append(hashlib.sha256(data).digest())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                                  ["id", "part", "mask", "digest"])

    read = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")), "text")
    rows = written(read.mapInArrow(look, "id long, part string, mask int, digest binary"), "failed_text_filters")
    # The join holds one row per distinct text and is dealt by text and id, so copies spread over all tasks.
    firsts = rows.groupBy(F.col("digest").alias("text")).agg(F.min("id").alias("first_id"))
    same = (F.col("digest") == F.col("text")) & F.col("id").eqNullSafe(F.col("first_id"))
    marked = rows.join(firsts, same, "left").select(
        "id", "part", (F.col("mask") + F.when(F.col("text").isNull(), DUPLICATE).otherwise(0)).alias("mask"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    return marked.join(known, "id", "left").fillna(False, ["good", "toxic"])


def removals(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from counts by the exact set of failed filters."""
    coalitions = np.arange(len(counts))
    return ((coalitions[:, None] & coalitions[None, :]) > 0).astype(np.int64) @ counts


def scaled_potentials(removed: np.ndarray, filters: int) -> list[int]:
    """The potential of each coalition times the number of orders, which makes it whole."""
    orders, potential = factorial(filters), [0]
    for coalition in range(1, 1 << filters):
        smaller = sum(potential[coalition ^ 1 << bit] for bit in range(filters) if coalition >> bit & 1)
        potential.append((orders * int(removed[coalition]) + smaller) // coalition.bit_count())
    return potential


def audit(counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """All steps of all orders, from documents, good and toxic ones by failed filters (3 columns)."""
    removed, everything = removals(counts), (1 << len(filters)) - 1
    potential = scaled_potentials(removed[:, 0], len(filters))
    total, rows = int(counts[:, 0].sum()), []
    for order in permutations(range(len(filters))):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            here = removed[after] - removed[before]
            rows.append(("".join(filters[k] for k in order), step, total - removed[after, 0], here[0],
                         removed[1 << bit, 0] - here[0], removed[everything, 0] - removed[everything ^ 1 << bit, 0],
                         here[1], here[2], potential[everything] - potential[everything ^ 1 << bit]))
            before = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


REPORT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                 "good_lost long, toxic_lost long, shapley long")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters A to E and step: what is kept, removed and lost there.

    ``redundant`` documents fail the step's filter but were removed before, ``unique_fails`` fail
    no other filter.  ``shapley`` is the filter's removals summed over all orders.  An empty
    table gives no rows.
    """
    counted = failed_filters(documents, labels).groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic"))
    # At most one entry for each set of filters.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, entries in zip(batch["part"], batch["counts"]):
                counts = np.zeros((1 << len(FILTERS), 3), np.int64)
                for entry in entries:
                    counts[entry["mask"]] = entry["n"], entry["good"], entry["toxic"]
                steps = audit(counts)
                steps.insert(0, "part", part)
                yield steps

    return parts.mapInPandas(report, REPORT_SCHEMA)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of five text filters over all documents of a folder."""
    return filter_interactions(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels")))
