"""Whiten embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  Every pass multiplies the
centred vectors, and their transpose, with a narrow block of directions; a polynomial recurrence
over such passes damps the part of the spectrum below the wanted components.  The block is then
made orthonormal, rotated to its best directions inside the covariance (Rayleigh-Ritz), and
certified by the residual of every wanted component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import written
from eventflow.sources.tables import table_path

COMPONENTS = 32
# Directions carried beyond the wanted ones; they set the border of the damped spectrum.
SPARE = 12
# Passes of one polynomial.
DEGREE = 8
MAX_ROUNDS = 60
# A component is certified when its residual is at most this share of the largest eigenvalue.
TOLERANCE = 2e-14
# Variances below this share of the largest are rounding, not components.
RANK_SHARE = 1e-12
# Numbers that one step of a task works on.
BLOCK_CELLS = 1 << 19
SCALE = 64
SHIFT = 1_000_000


class Moments(NamedTuple):
    """Number of vectors and exact sum of each dimension."""

    rows: int
    sums: np.ndarray  # int64


class Components(NamedTuple):
    """Unit directions (dimensions x components), their variances, and the variance of all dimensions."""

    directions: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(embeddings: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """vec_id and ``floor(scale * c) + shift`` of each component c.

    Rows without a vec_id keep a null one.  Null and empty vectors and those with a null or
    non-finite component are left out.  A component of 2^40 or more, or vectors of
    unequal lengths, raise an error.
    """
    value: Column = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = lambda c: F.when(F.abs(c) < F.lit(float(1 << 40)), F.floor(c * scale) + shift).otherwise(
        F.raise_error(F.lit("a vector component is too large to be whitened")).cast("long"))
    return (embeddings.where((F.size("embedding") > 0) & fine)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(value, whole).alias("vector")))


def _blocks(batches: Iterator[pa.RecordBatch], name: str = "vector") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to about BLOCK_CELLS numbers, with their vectors as a matrix."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            dims = len(batch.column(name)[at])
            part = batch.slice(at, max(1, BLOCK_CELLS // dims))
            values = part.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield part, values.reshape(part.num_rows, dims)
            at += part.num_rows


def exact_moments(vectors: DataFrame) -> Moments | None:
    """Number and sums of all vectors; None if there are none."""
    sizes = vectors.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] == 0:
        return None
    if sizes[1] != sizes[2]:
        raise ValueError("vectors of unequal lengths have no common covariance")
    return Moments(sizes[0], _summed(vectors, sizes[1], lambda values: values.sum(axis=0), "long"))


def _centred(values: np.ndarray, moments: Moments) -> np.ndarray:
    """Distances from the mean times the number of vectors: whole numbers, so nothing is lost."""
    if moments.rows * float(np.abs(values).max(initial=0)) > 2.0 ** 62:
        raise OverflowError("too many or too large vectors for exact sums")
    return moments.rows * values - moments.sums


def _summed(vectors: DataFrame, cells: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up ``cells`` numbers that ``of_block`` makes of every block of vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64 if kind == "long" else np.float64)
        for _, values in _blocks(batches):
            total += of_block(values).ravel()
        yield pa.record_batch([pa.array(np.arange(cells, dtype=np.int32)), pa.array(total)], ["cell", "value"])

    found = vectors.select("vector").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return found.toArrow().sort_by("cell")["value"].to_numpy()


def covariance_times(vectors: DataFrame, moments: Moments, block: np.ndarray) -> np.ndarray:
    """The covariance of all vectors times a block of directions, in one pass over the vectors."""
    def product(values: np.ndarray) -> np.ndarray:
        centred = _centred(values, moments) / moments.rows
        return centred.T @ (centred @ block)

    return _summed(vectors, block.size, product).reshape(block.shape) / moments.rows


def total_variance(vectors: DataFrame, moments: Moments) -> float:
    return float(_summed(vectors, 1, lambda values: np.square(_centred(values, moments) / moments.rows).sum())[0]) / moments.rows


def leading_components(vectors: DataFrame, moments: Moments, wanted: int = COMPONENTS, spare: int = SPARE,
                       degree: int = DEGREE) -> Components:
    """The ``wanted`` directions of greatest variance, certified to double precision.

    Fewer are returned if the vectors vary in fewer directions.
    """
    dims = len(moments.sums)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, min(dims, wanted + spare))))[0]
    total = total_variance(vectors, moments)
    for _ in range(MAX_ROUNDS):
        image = covariance_times(vectors, moments, block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wide = min(wanted, int((values > RANK_SHARE * max(values[0], 0)).sum()))
        residuals = np.linalg.norm(image - block * values, axis=0)[:wide]
        if (residuals <= TOLERANCE * dims * max(values[0], 0)).all():
            largest = np.abs(block).argmax(axis=0)
            block = block * np.sign(block[largest, np.arange(block.shape[1])])
            return Components(block[:, :wide], values[:wide], total)
        block = np.linalg.qr(_damped(vectors, moments, block, image, float(values[-1]), float(values[0]), degree))[0]
    raise ArithmeticError(f"the components were not certified after {MAX_ROUNDS} rounds")


def _damped(vectors: DataFrame, moments: Moments, block: np.ndarray, image: np.ndarray, border: float, top: float,
            degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small on [0, border], times the block.

    ``image`` is the covariance times the block.  Every term is divided by its size at ``top``.
    """
    half = max(border, RANK_SHARE * top) / 2
    growth = half / (top - half)  # of neighbouring polynomials at the top, for a start
    scale = growth
    before, now = block, (image - half * block) * (growth / half)
    for _ in range(degree - 1):
        new_scale = 1 / (2 / growth - scale)
        image = covariance_times(vectors, moments, now)
        before, now = now, (image - half * now) * (2 * new_scale / half) - (scale * new_scale) * before
        scale = new_scale
    return now


def whiten(embeddings: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    ``deviation`` is the exact sum of (n * x - S)^2, with n vectors and their sums S.
    ``explained`` is the component's share of the variance and ``identity_error`` how far the
    covariance of all whitened vectors is from the identity.  Directions in which the vectors do
    not vary have no component; equal vectors, a single one or none give no rows.
    """
    spark = embeddings.sparkSession
    vectors = written(usable_vectors(embeddings), "whole_vectors")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    moments = exact_moments(vectors)
    found = leading_components(vectors, moments, wanted) if moments else None
    if found is None or found.total == 0 or len(found.variances) == 0:
        return spark.createDataFrame([], schema)
    width = len(found.variances)
    projection = found.directions / np.sqrt(found.variances)

    def project(centred: np.ndarray) -> np.ndarray:
        return (centred / moments.rows) @ projection

    def products(values: np.ndarray) -> np.ndarray:
        rows = project(_centred(values, moments))
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    sums = _summed(vectors, (width + 1) * width, products).reshape(width + 1, width) / moments.rows
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(width)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _blocks(batches):
            centred = _centred(values, moments)
            if (np.square(centred.astype(float)).sum(axis=1) > 2.0 ** 62).any():
                raise OverflowError("a deviation does not fit a long")
            size, each = part.num_rows, np.arange(1, width + 1, dtype=np.int32)
            yield pa.record_batch([
                part.column(0).take(pa.array(np.repeat(np.arange(size), width))), pa.array(np.tile(each, size)),
                pa.array(np.full(size * width, moments.rows)), pa.array(np.repeat(np.square(centred).sum(axis=1), width)),
                pa.array(project(centred).ravel()), pa.array(np.tile(found.variances / found.total, size)),
                pa.array(np.full(size * width, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder along their 32 leading components."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
