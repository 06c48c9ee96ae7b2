"""Epoch-millisecond time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTC wall-clock text format of the event feeds and reports.
UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
_UTC_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
FIRST_PRINTABLE_MS, LAST_PRINTABLE_MS = -62_135_596_800_000, 253_402_300_799_999
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms`` (floor, also below 0)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def window_end(ms: Column, size_ms: int) -> Column:
    return window_start(ms, size_ms) + F.lit(size_ms)


def printable_ms(ms: Column) -> Column:
    """``ms`` if it lies in the years 1 to 9999, which the text format can show, else null."""
    return F.when(ms.between(FIRST_PRINTABLE_MS, LAST_PRINTABLE_MS), ms)


def ms_to_utc_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    wall = F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))
    return F.date_format(wall, UTC_TEXT_FORMAT)


def utc_text_to_ms(text: Column) -> Column:
    """Strict parse of ``yyyy-MM-dd HH:mm:ss`` (UTC) to epoch ms; null if not exactly that.

    The offset is spelled out in the parsed text, so the result does not depend on
    the session time zone; impossible dates such as February 30 give null.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                                 F.lit(UTC_TEXT_FORMAT + "XXX"))
    return F.when(text.rlike(_UTC_TEXT_REGEX), F.unix_millis(instant))


def timestamp_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
