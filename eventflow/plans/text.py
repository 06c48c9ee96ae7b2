"""Word-count jobs over text lines.

Words: the line lower-cased (full Unicode), split at every character outside ASCII
letters, digits and underscore, empty pieces dropped.  Raw tokens (the socket jobs):
a Java-style split on one whitespace character or one space, case kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import SPACE_CHAR, WHITESPACE_CHAR
from eventflow.operators import text as X
from eventflow.sources.tables import read_table
from eventflow.sources.text import render_pair, write_lines


def lines(spark: SparkSession, base: str) -> DataFrame:
    """The text lines table."""
    return read_table(spark, base, "text_lines")


# Words of each line in DuckDB: the same lower-casing and ASCII word rule.  DuckDB's
# lower() uses simple case mapping, so the one unconditional special case of full
# Unicode lower-casing, U+0130 (capital I with dot) -> "i" + U+0307, is spelled out.
_WORDS_SQL = """
SELECT seq, arrival_ms, file_name, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
FROM (SELECT *, list_filter(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))),
                                                  '[^a-z0-9_]+'), lambda x: x <> '') AS w
      FROM text_lines)
"""


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final count of every word over all lines."""
    return X.word_totals(lines(spark, base))


WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM ({_WORDS_SQL}) GROUP BY word"


def word_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per input file."""
    return X.word_counts_by(lines(spark, base), "file_name")


WORD_COUNT_BY_FILE_SQL = f"SELECT file_name, word, count(*) AS cnt FROM ({_WORDS_SQL}) GROUP BY ALL"


def file_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over all lines of all files, as a bag of (word, cnt)."""
    return X.running_count_bag(lines(spark, base))


FILE_WORD_COUNT_JOB_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS cnt FROM ({_WORDS_SQL})
"""


def write_file_word_count(spark: SparkSession, paths: list[str], out: str,
                          single_file: bool = False) -> None:
    """Word-count text files and write ``(word,cnt)`` lines, overwriting ``out``."""
    from eventflow.sources.text import read_lines
    text = read_lines(spark, paths)
    counts = X.running_count_bag(text, text="value", order="seq")
    write_lines(counts.select(render_pair(F.col("word"), F.col("cnt")).alias("value")), out,
                single_file=single_file)


def running_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Recorded form of the streaming running word count: (seq, pos, word, count so far)."""
    return X.running_word_count(lines(spark, base))


RUNNING_WORD_COUNT_STREAM_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({_WORDS_SQL})
"""


def _java_split_sql(sep_class: str) -> str:
    return f"""
SELECT arrival_ms, unnest(CASE WHEN value = '' THEN ['']
                         WHEN regexp_replace(value, '{sep_class}+$', '') = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(regexp_replace(value, '{sep_class}+$', ''),
                                                    '{sep_class}') END) AS word
FROM text_lines"""


def socket_window_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw whitespace tokens per 5-second arrival window, rendered 'word : count'."""
    counts = X.windowed_token_counts(lines(spark, base), WHITESPACE_CHAR, size_ms=5000)
    return counts.select("window_end_ms", "word", "cnt",
                         F.concat(F.col("word"), F.lit(" : "), F.col("cnt")).alias("line"))


SOCKET_WINDOW_WORD_COUNT_JOB_SQL = f"""
SELECT arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, word,
       count(*) AS cnt, word || ' : ' || count(*) AS line
FROM ({_java_split_sql('[ \\t\\n\\x0B\\f\\r]')}) GROUP BY 1, 2
"""


def socket_window_word_count_space_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw space-separated tokens per 5-second arrival window."""
    return X.windowed_token_counts(lines(spark, base), SPACE_CHAR, size_ms=5000) \
        .select("window_end_ms", "word", "cnt")


SOCKET_WINDOW_WORD_COUNT_SPACE_JOB_SQL = f"""
SELECT arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, word,
       count(*) AS cnt
FROM ({_java_split_sql('[ ]')}) GROUP BY 1, 2
"""


def windowed_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent words in each 5-second arrival window."""
    return X.top_words(X.windowed_word_counts(lines(spark, base), size_ms=5000), k=10)


WINDOWED_TOP_WORDS_SQL = f"""
WITH c AS (
  SELECT arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, word,
         count(*) AS cnt
  FROM ({_WORDS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, word) AS rank
      FROM c)
SELECT window_end_ms, rank::INTEGER AS rank, word, cnt FROM r WHERE rank <= 10
"""


def approx_distinct_words_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct words per one-minute arrival window."""
    return X.approx_distinct_words(lines(spark, base), size_ms=60_000)


def approx_word_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Words making up at least 0.1 % of all word occurrences, with counts."""
    return X.heavy_hitters(lines(spark, base), support=0.001)


def text_stream_landing(spark: SparkSession, base: str) -> DataFrame:
    """Recorded form of the landing job: the line table, every row once, unchanged."""
    return lines(spark, base).select("seq", "arrival_ms", "file_name", "value")


TEXT_STREAM_LANDING_SQL = "SELECT seq, arrival_ms, file_name, value FROM text_lines"


def file_keyword_index_job(spark: SparkSession, base: str) -> DataFrame:
    """The words that characterise each text file, by tf-idf score."""
    return X.keyword_index(X.file_words(lines(spark, base)))


FILE_KEYWORD_INDEX_JOB_SQL = f"""
WITH c AS (SELECT file_name, word, count(*) AS cnt FROM ({_WORDS_SQL}) GROUP BY ALL),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT file_name, word, cnt, files, cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score
FROM c JOIN f USING (word)
"""
