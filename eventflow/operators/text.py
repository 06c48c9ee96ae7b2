"""Word counts over text lines: totals, per file, running, windowed, top-k and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.text import java_split, words
from eventflow.functions.time import window_end
from eventflow.operators.ordered import add_order_buckets, running_aggregate
from eventflow.session import reuse_point, shuffle_partitions


def word_occurrences(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per word occurrence: the kept columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(words(F.col(text))).alias("pos", "word"))


def token_occurrences(lines: DataFrame, separator: str, text: str = "value",
                      keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per raw token of a Java-style split on a one-character separator."""
    return lines.select(*keep, F.posexplode(java_split(F.col(text), separator)).alias("pos", "word"))


def word_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Final count of every word (map-side partial counts, then one shuffle)."""
    return word_occurrences(lines, text, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_by(lines: DataFrame, group: str, text: str = "value") -> DataFrame:
    return word_occurrences(lines, text, keep=(group,)).groupBy(group, "word") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def running_count_bag(lines: DataFrame, text: str = "value", order: str = "seq") -> DataFrame:
    """The running counts of a word count, as a bag: ``(word, 1..n)`` for n occurrences.

    The bag does not depend on arrival order, so no sort is needed.  Occurrences are
    counted per (word, hash slice), slices get offsets from a small per-word running
    sum, and each slice expands its own range, so a very common word is expanded by
    many tasks.
    """
    # Empty slices produce no rows, so many slices cost little for rare words and
    # spread a very common word's expansion over many tasks.
    slices = max(256, 4 * shuffle_partitions(lines.sparkSession))
    occ = word_occurrences(lines, text, keep=(order,))
    per_slice = occ.groupBy("word", F.pmod(F.xxhash64(order, "pos"), F.lit(slices)).alias("_slice")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("word").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return per_slice.select(
        "word", F.explode(F.sequence(F.col("_offset") + 1, F.col("_offset") + F.col("_n"))).alias("cnt"))


def running_word_count(lines: DataFrame, text: str = "value", order: str = "seq") -> DataFrame:
    """For each word occurrence in (seq, pos) order, the count of that word so far."""
    occ = word_occurrences(lines, text, keep=(order,))
    bucketed, _ = add_order_buckets(occ, order, keys=["word"])
    counted = running_aggregate(bucketed, [order, "pos"], F.lit(1), "count", "cnt", keys=["word"])
    return counted.select(order, F.col("pos").cast("int").alias("pos"), "word",
                          F.col("cnt").cast("bigint").alias("cnt"))


def windowed_token_counts(lines: DataFrame, separator: str, time_col: str = "arrival_ms",
                          size_ms: int = 5000, text: str = "value") -> DataFrame:
    """Counts of raw tokens per tumbling window of ``time_col`` (the empty token included)."""
    occ = token_occurrences(lines, separator, text, keep=(time_col,))
    return occ.groupBy(window_end(F.col(time_col), size_ms).alias("window_end_ms"), "word") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def windowed_word_counts(lines: DataFrame, time_col: str = "arrival_ms", size_ms: int = 5000,
                         text: str = "value") -> DataFrame:
    occ = word_occurrences(lines, text, keep=(time_col,))
    return occ.groupBy(window_end(F.col(time_col), size_ms).alias("window_end_ms"), "word") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 10, group: str = "window_end_ms") -> DataFrame:
    """The ``k`` most frequent words per group: count descending, then word by code point.

    Spark plans the rank filter as a window group limit, so each task keeps only its
    top ``k`` per group before the final ranking.
    """
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(F.col("cnt").desc(), "word")))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int").alias("rank"),
                                                   "word", "cnt")


def approx_distinct_words(lines: DataFrame, time_col: str = "arrival_ms", size_ms: int = 60_000,
                          text: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per tumbling window."""
    occ = word_occurrences(lines, text, keep=(time_col,))
    return occ.groupBy(window_end(F.col(time_col), size_ms).alias("window_end_ms")).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitters(lines: DataFrame, support: float = 0.001, text: str = "value") -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with their counts.

    Counts are exact: partial counts per task, one shuffle by word, and a threshold
    against the total, a single number counted first.  Exact counts sit inside any error
    bound a sketch would be allowed, and the shuffle carries one row per distinct word
    per task, no more than a mergeable frequency sketch of the same precision would.
    """
    occ = word_occurrences(lines, text, keep=())
    total = occ.count()
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") >= F.lit(support * total)) \
        .select("word", F.col("cnt").cast("double").alias("est_cnt"))


def file_words(lines: DataFrame, text: str = "value", file: str = "file_name") -> DataFrame:
    """Occurrences of each word per file.  A null word stands for lines without any, so every file has a row."""
    return lines.select(file, F.explode_outer(words(F.col(text))).alias("word")).groupBy(file, "word").agg(F.count(F.lit(1)).alias("cnt"))


# Words in at least this share of all (file, word) rows' number are sent to every task: at most 100,000 words.
COMMON_SHARE = 1e-5


def keyword_index(counts: DataFrame, file: str = "file_name") -> DataFrame:
    """How well each word characterises each file: ``cnt * ln(N / files)`` over the ``N`` files.

    ``counts`` comes from :func:`file_words`.  A word that most files share would crowd one task of a
    join by word, so the most common ones are broadcast.
    """
    counts = reuse_point(counts)
    every = counts.select(file).distinct().count()
    found = counts.where(F.col("word").isNotNull())
    spread = reuse_point(found.groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    rows = spread.agg(F.sum("files")).first()[0] or 0
    common = F.col("files") >= max(COMMON_SHARE * rows, 2)
    joined = found.join(F.broadcast(spread.where(common)), "word", "left")
    rare = joined.where(F.col("files").isNull()).drop("files").join(spread.where(~common), "word")
    indexed = joined.where(F.col("files").isNotNull()).unionByName(rare)
    return indexed.select(file, "word", "cnt", "files", (F.col("cnt") * F.log(F.lit(float(every)) / F.col("files"))).alias("score"))
