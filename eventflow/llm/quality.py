"""Quality rules: plain counts, and a classifier of hashed n-grams trained on labelled rows.

The classifier is a logistic regression on the shares of hashed words, word pairs and
three-byte character runs in a text.  Scores are calibrated on labelled rows kept out of
training and held against a fixed threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.words import TextChunk, join_hashes, mix, text_chunks, word_hashes
from eventflow.sources.tables import table_path

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Buckets for each of the three kinds of n-grams.
BUCKETS = 2048
# Most labelled rows that the classifier learns from; with BUCKETS this bounds the driver's memory.
TRAINING_ROWS = 4000
# Documents less likely than this to be good are rejected.
THRESHOLD = 0.5

# Texts are worked through about this many bytes at a time.
PART_BYTES = 1 << 20
# Weights count as whole multiples of 1 / WEIGHT_UNIT.
WEIGHT_UNIT = 1 << 24

_SEPARATORS = re.compile(rb"[ \t-\r]")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
# The first byte of every character that is no separator.
_WORD_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_WORD_CHARACTER[[0x20, *range(0x09, 0x0E)]] = False


class Classifier(NamedTuple):
    """Weights of the three kinds of n-grams (3 x BUCKETS), bias, and calibration slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, sums: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality from weighted shares of n-grams."""
        return _logistic(self.slope * (sums + self.bias) + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_parts(texts: pa.Array, size: int = PART_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts with those over ``size`` bytes cut before a separator, and the text of each part.

    A null text counts as empty.  Cuts depend on the text alone.  A longer word stays whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    counts, borders = np.ones(len(texts), np.int64), [offsets[:1]]
    done = 0
    for row in np.flatnonzero(np.diff(offsets) > size).tolist():
        cuts, data = [], memoryview(data_buffer)[offsets[row]:offsets[row + 1]]
        while (found := _SEPARATORS.search(data, (cuts[-1] if cuts else 0) + size)):
            cuts.append(found.start())
        borders += [offsets[done + 1:row + 1], offsets[row] + np.array(cuts, np.int64)]
        counts[row] += len(cuts)
        done = row
    ends = np.concatenate([*borders, offsets[done + 1:]]).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), data_buffer or pa.py_buffer(b""))
    return parts, np.repeat(np.arange(len(texts)), counts)


def repeated_lines(text: bytes) -> int:
    """The lines holding a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, word_offsets: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside runs of ``window`` words that the text holds twice or more."""
    texts = len(word_offsets) - 1
    text = np.repeat(np.arange(texts, dtype=np.int32), np.diff(word_offsets))
    runs = join_hashes(hashes, window)
    inside = text[:len(runs)] == text[window - 1:window - 1 + len(runs)]
    if texts > 1:
        runs = mix(runs + (text[:len(runs)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(runs[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice) == 0:
        return np.zeros(texts, np.int64)
    at = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    found = np.flatnonzero((twice[at] == runs) & inside)
    covered = np.zeros(len(hashes), bool)
    for k in range(window):
        covered[found + k] = True
    return np.bincount(text[covered], minlength=texts)


def gram_buckets(chunk: TextChunk, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: their buckets, and where those of each text begin and end.

    N-grams that reach into the next text lie outside these ranges.
    """
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    begins, ends = chunk.word_offsets[:-1], chunk.word_offsets[1:]
    yield (hashes >> shift).astype(np.int32), begins, ends
    pairs = (join_hashes(hashes, 2) >> shift).astype(np.int32)
    pairs[hashes[1:] == hashes[:-1]] = 0  # a word said twice counts alike for all words
    begins = np.minimum(begins, len(pairs))
    yield pairs, begins, np.maximum(begins, ends - 1)
    padded = np.concatenate([chunk.data, np.zeros(4, np.uint8)])
    runs = np.ndarray(len(chunk.data), dtype="<u4", buffer=padded.data, strides=(1,)) & np.uint32(0xFFFFFF)
    yield ((runs * np.uint32(2654435769)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32), \
        chunk.offsets[:-1], np.maximum(chunk.offsets[:-1], chunk.offsets[1:] - 2)


def gram_shares(texts: pa.Array) -> np.ndarray:
    """The classifier's input: per text the share of each bucket among its n-grams of each kind."""
    parts, owner = text_parts(texts)
    found = np.zeros((len(texts), 3, BUCKETS), np.float32)
    for chunk in text_chunks(parts, lower=False, size=PART_BYTES):
        for kind, (buckets, begins, ends) in enumerate(gram_buckets(chunk, word_hashes(chunk))):
            for part in np.flatnonzero(ends > begins).tolist():
                found[owner[chunk.first + part], kind] += np.bincount(buckets[begins[part]:ends[part]], minlength=BUCKETS)
    return (found / np.maximum(found.sum(axis=2, keepdims=True), 1)).reshape(len(texts), 3 * BUCKETS)


def _fit(shares: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    scale = (1 / np.sqrt(shares.mean(axis=0) + 1e-4)).astype(shares.dtype)
    x = shares * scale
    rate = 4 / (float((x * x).sum(axis=1).max()) + 1)
    w = ahead = np.zeros(x.shape[1], x.dtype)  # one type throughout, or each step would copy x
    b = b_ahead = 0.0
    for step in range(steps):
        error = (weight * (_logistic(x @ ahead + b_ahead) - good)).astype(x.dtype)
        new_w = ahead - rate * (error @ x + penalty * ahead)
        new_b = b_ahead - rate * error.sum()
        momentum = step / (step + 3)
        ahead, b_ahead = new_w + momentum * (new_w - w), new_b + momentum * (new_b - b)
        w, b = new_w, new_b
    return w * scale, b


def _calibrate(scores: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities, by Newton steps towards smoothed labels."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = _logistic(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return max(float(line[0]), 1e-3), float(line[1])


def train_classifier(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` needs doc_id and quality (1 good, 0 bad).  Rows without a label or a text are
    left out.  With no rows of one class every document counts as good.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", (F.col("quality") > 0).alias("good")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                yield pa.record_batch([part.column(0), part.column(2), pa.array(
                    [x.astype(np.float16).tobytes() for x in gram_shares(part.column(1))], pa.binary())],
                    ["doc_id", "good", "shares"])

    found = texts.select("doc_id", "text", "good").mapInArrow(shares, "doc_id long, good boolean, shares binary").toArrow()
    found = found.sort_by("doc_id")
    good = np.array(found["good"].to_pylist(), bool)
    if good.all() or not good.any():
        return Classifier(np.zeros((3, BUCKETS)), 10.0, 1.0, 0.0)
    x = np.stack([np.frombuffer(row.as_py(), np.float16) for row in found["shares"]]).astype(np.float32)
    held = np.zeros(len(good), bool)
    for kind in (good, ~good):  # a quarter of each class calibrates
        held[np.flatnonzero(kind)[3::4]] = True
    weights, bias = _fit(x[~held], good[~held])
    check = held if held.any() else ~held
    slope, shift = _calibrate(x[check] @ weights + bias, good[check])
    return Classifier(weights.reshape(3, BUCKETS), bias, slope, shift)


REPORT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, good_probability double, kept boolean")


def _between(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of whole numbers between places, so that neighbours leave no rounding behind."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[begins]


def _report(texts: pa.Array, classifier: Classifier, threshold: float) -> dict[str, np.ndarray]:
    """Columns of the report for all texts of a batch, about PART_BYTES at a time."""
    parts, owner = text_parts(texts)
    size, weights = len(texts), np.rint(classifier.weights * WEIGHT_UNIT).astype(np.int64)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counts = {name: np.zeros(size, np.int64) for name in names}
    sums, grams = np.zeros((3, size), np.int64), np.zeros((3, size), np.int64)
    pieces, waiting = np.bincount(owner, minlength=size), []
    for chunk in text_chunks(parts, lower=False, size=PART_BYTES):
        text = owner[chunk.first:chunk.first + len(chunk.offsets) - 1]
        begins, ends, hashes = chunk.offsets[:-1], chunk.offsets[1:], word_hashes(chunk)
        np.add.at(counts["n_words"], text, np.diff(chunk.word_offsets))
        np.add.at(counts["n_symbols"], text, _between(_SYMBOL[chunk.data], begins, ends))
        np.add.at(counts["word_chars"], text, _between(_WORD_CHARACTER[chunk.data], begins, ends))
        for kind, (buckets, first, last) in enumerate(gram_buckets(chunk, hashes)):
            np.add.at(sums[kind], text, _between(weights[kind][buckets], first, last))
            np.add.at(grams[kind], text, last - first)
        whole = pieces[text] == 1
        if whole.all():
            counts["n_repeat_words"][text] = repeated_words(hashes, chunk.word_offsets)
            continue
        for part, row in enumerate(text.tolist()):  # a long text is looked through when its last part is there
            waiting.append(hashes[chunk.word_offsets[part]:chunk.word_offsets[part + 1]])
            if len(waiting) == pieces[row]:
                joined, waiting = np.concatenate(waiting), []
                counts["n_repeat_words"][row] = repeated_words(joined, np.array([0, len(joined)]))[0]
    data, offsets = parts.buffers()[2], np.frombuffer(parts.buffers()[1], np.int64)
    lines = memoryview(data)
    firsts = np.concatenate([[0], np.cumsum(pieces)])
    borders = offsets[firsts].tolist()
    counts["n_dup_lines"][:] = [repeated_lines(bytes(lines[a:b])) for a, b in zip(borders, borders[1:])]
    failed = ((counts["n_words"] < MIN_WORDS)
              | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
    probability = classifier.probability((sums / np.maximum(grams, 1)).sum(axis=0) / WEIGHT_UNIT)
    return counts | {"base_failed": failed, "good_probability": probability, "kept": ~failed & (probability >= threshold)}


def quality_report(documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and verdict for every whole text; a null text has no words and fails."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)  # 3 x BUCKETS weights

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _report(batch.column(1), shared.value, threshold)
            yield pa.record_batch([batch.column(0), *map(pa.array, columns.values())], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(report, REPORT_SCHEMA)


def keep_good(documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the rules keep, with all their columns; only texts go to Python workers."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)  # 3 x BUCKETS weights

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(_report(texts, shared.value, threshold)["kept"])

    return documents.where(good("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents, learning from all labelled rows up to the limit."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    classifier = train_classifier(documents, spark.read.parquet(table_path(folder, "labels")))
    return quality_report(documents, classifier)
