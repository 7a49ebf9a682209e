"""Whitening vectors: centred, turned to their principal components and scaled so that the components are uncorrelated.

Components become whole numbers first, so that all sums over the table are exact whatever the order of its rows.  The
cross-products come from bit planes.  In a block of rows, each place of the vectors is shifted to start at zero, and its
n-th bits across all rows are packed into 64-bit words.  The number of ones that two planes have in common, weighted by
their powers of two and added over all pairs of planes, is the sum of products of the two places.  Tasks return one
matrix each, and only the sum of these, whose size depends on the length of the vectors alone, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.vectors import is_whole, matrix

#: Scaled components beyond this are taken for non-finite: doubles no longer tell whole numbers apart there.
LARGEST = 2.0**52


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Bits of the columns of ``x`` (whole numbers from 0) across its rows: columns x bits x 64-bit words."""
    bits = max(int(x.max()).bit_length(), 1)
    rows = -(-len(x) // 64) * 64
    planes = np.zeros((x.shape[1], bits, rows // 64), np.uint64)
    for b in range(bits):
        bit = np.zeros((rows, x.shape[1]), np.uint8)
        bit[: len(x)] = (x >> b) & 1
        planes[:, b] = np.ascontiguousarray(np.packbits(bit, axis=0).T).view(np.uint64)
    return planes


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact ``x.T @ x`` of a matrix of whole numbers, as Python integers, by counting common bits."""
    low = x.min(axis=0)
    planes = bit_planes(x - low)
    places, bits, _ = planes.shape
    powers = np.array([1 << b for b in range(bits)], object)
    found = np.zeros((places, places), object)
    for i in range(places):
        common = np.array([np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64) for b in range(bits)])
        found[i, i:] = (common.astype(object) * powers[:, None, None] * powers).sum(axis=(0, 2))
        found[i:, i] = found[i, i:]
    sums, low = (x - low).sum(axis=0).astype(object), low.astype(object)
    return found + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _whole_numbers(
    batches: Iterator[pa.RecordBatch], scale: float, shift: int, entries: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows whose vectors have one length, with their components as whole numbers."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes).to_pylist():
            rows = batch.filter(pc.equal(sizes, size))
            step = max(64, entries // size)
            for at in range(0, rows.num_rows, step):
                part = rows.slice(at, step)
                yield part, np.floor(scale * matrix(part.column("vector"))).astype(np.int64) + shift


def _table_sums(rows: DataFrame, scale: float, shift: int) -> dict[int, np.ndarray]:
    """For each vector length the cross-products of all rows, with a place that always holds 1 in front."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _whole_numbers(batches, scale, shift):
            size = x.shape[1]
            sums[size] = sums.get(size, 0) + cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
        for size, found in sums.items():
            i, j = np.triu_indices(size + 1)
            columns = [np.full(len(i), size), i, j, [str(s) for s in found[i, j]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "i", "j", "total"])

    parts = rows.mapInArrow(add_up, "size long, i long, j long, total string")
    totals = parts.groupBy("size", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found: dict[int, np.ndarray] = {}
    for size, i, j, total in totals.collect():
        table = found.setdefault(size, np.zeros((size + 1, size + 1), object))
        table[i, j] = table[j, i] = int(total)
    return found


class Whitening:
    """Centre and leading components of a table's vectors of one length, from their exact sums."""

    def __init__(self, sums: np.ndarray, components: int):
        self.n, self.totals = sums[0, 0], sums[0, 1:]
        spread = self.n * sums[1:, 1:] - np.outer(self.totals, self.totals)
        square = self.n * self.n
        covariance = np.array([[value / square for value in row] for row in spread], float)
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        trace = math.fsum(np.diag(covariance))
        # Directions without variance come out as rounding errors around zero.
        self.live = values > 1e-13 * trace
        self.explained = np.where(self.live, values, 0) / trace if trace else np.zeros(len(values))
        self.axes = np.where(self.live, axes / np.sqrt(np.where(self.live, values, 1)), 0)

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact squared distance of each row from the centre, times n squared, and its whitened components."""
        off = self.n * x.astype(object) - self.totals
        return (off * off).sum(axis=1), (off / self.n).astype(float) @ self.axes


def whiten(
    vectors: DataFrame, components: int = 8, scale: float = 1024.0, shift: int = 0
) -> DataFrame:
    """Whiten ``embedding`` of ``vectors`` (``vec_id, embedding``): one row for each vector and component.

    A component x counts as the whole number ``floor(scale * x) + shift``.  Columns: ``vec_id``; ``component``, from 1 by
    falling variance; ``n``, the number of vectors; ``deviation decimal``, the squared distance of ``n`` times the vector
    from the sum of all; ``whitened``; ``explained``, the component's share of the variance; and ``identity_error``, the
    largest entry by which the covariance of the whitened vectors differs from the identity.

    Vectors that are null, empty, or hold components that are null, non-finite or beyond 2**52 after scaling are left
    out.  Repeated rows count each time.  Vectors of different lengths are whitened apart, and ``n`` counts those of the
    same length.  A direction without variance gives 0 everywhere and does not enter ``identity_error``.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(is_whole(F.col("vector")) & F.forall("vector", lambda x: F.abs(x * scale) < LARGEST))
    models = {size: Whitening(sums, components) for size, sums in _table_sums(rows, scale, shift).items()}

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _whole_numbers(batches, scale, shift):
            white = np.column_stack([np.ones(len(x)), models[x.shape[1]].apply(x)[1]])
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + white.T @ white
        for size, found in sums.items():
            i, j = np.indices(found.shape).reshape(2, -1)
            columns = [np.full(len(i), size), i, j, found.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "i", "j", "total"])

    parts = rows.mapInArrow(moments, "size long, i long, j long, total double")
    errors = {size: 0.0 for size in models}
    found = {size: np.zeros((len(m.live) + 1,) * 2) for size, m in models.items()}
    for size, i, j, total in parts.groupBy("size", "i", "j").agg(F.sum("total")).collect():
        found[size][i, j] = total / models[size].n
    for size, mean in found.items():
        covariance = mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:])
        errors[size] = float(np.abs(covariance - np.diag(models[size].live)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _whole_numbers(batches, scale, shift):
            model = models[x.shape[1]]
            deviation, white = model.apply(x)
            rows, parts = white.shape
            each = np.repeat(np.arange(rows), parts)
            columns = {
                "vec_id": part.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), rows)),
                "n": pa.array(np.full(len(each), int(model.n))),
                "deviation": pa.array([str(d) for d in deviation]).take(pa.array(each)),
                "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(model.explained, rows)),
                "identity_error": pa.array(np.full(len(each), errors[x.shape[1]])),
            }
            yield pa.RecordBatch.from_pydict(columns)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    made = rows.mapInArrow(
        project,
        f"vec_id {id_type}, component int, n long, deviation string, whitened double, explained double, "
        "identity_error double",
    )
    return made.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
