"""Recorded rows replayed as a folder of files, one file per micro-batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_files(folder: str, table: pa.Table, chunk: int, start: int = 0) -> int:
    """Write ``table`` in files of ``chunk`` rows with rising modification times.

    Returns the number of files written; file names continue from ``start``.
    """
    os.makedirs(folder, exist_ok=True)
    n = 0
    for i in range(0, table.num_rows, chunk):
        path = os.path.join(folder, f"part-{start + n:05d}.parquet")
        pq.write_table(table.slice(i, chunk), path)
        stamp = 1_700_000_000 + start + n
        os.utime(path, (stamp, stamp))
        n += 1
    return n


def head(path: str, rows: int, sort_by: str = "seq") -> pa.Table:
    """The first ``rows`` rows of a recorded table in ``sort_by`` order."""
    table = pq.read_table(path)
    return table.sort_by(sort_by).slice(0, rows)


def finished(query, seconds: int = 300) -> None:
    """Wait for an available-now query; stop it and fail if it does not end in time."""
    if not query.awaitTermination(seconds):
        query.stop()
        raise AssertionError("streaming query did not finish")
    if query.exception() is not None:
        raise AssertionError(str(query.exception()))
