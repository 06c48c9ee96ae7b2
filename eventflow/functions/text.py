"""Tokenizers for text lines, as column expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: every character outside ASCII letters, digits and underscore.
# Non-ASCII letters therefore split words ("größe" gives "gr" and "e").
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"

# One whitespace character, as in Java's \s: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CHAR = r"[ \t\n\x0B\f\r]"
SPACE_CHAR = " "
UNDERSCORE_CHAR = "_"


def words(line: Column) -> Column:
    """Lower-case the line (full Unicode) and split it into non-empty words."""
    parts = F.split(F.lower(line), WORD_SEPARATORS, -1)
    return F.filter(parts, lambda w: F.length(w) > 0)


def java_split(value: Column, separator: str) -> Column:
    """Split like Java's ``String.split`` on a one-character separator pattern.

    An empty string gives one empty token; otherwise a trailing run of separators
    is dropped (no token at all if nothing is left) and the rest is split at every
    single separator, keeping leading and inner empty tokens.
    """
    stripped = F.regexp_replace(value, f"(?:{separator})+\\z", "")
    return (F.when(value == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))
