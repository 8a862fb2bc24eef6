"""Whitening of vectors: their leading principal components, scaled to unit variance.

Entries are rounded down to steps of ``1 / SCALE``, so sums over any number of rows are exact. The
covariance is never built: its eigenvectors come from products with it, each one pass over the
distinct vectors in which every task returns one small block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.llm.eigen import leading
from poststream.session import stored

SCALE = 256
COMPONENTS = 4
# Partial sums that one task, or the caller, adds up at once.
FAN_IN = 256
PARTIAL = "high binary, low binary"


@dataclass
class Whitening:
    """A fit on ``n`` distinct vectors with the exact ``sums`` of their entries.

    ``directions`` are unit columns with the variances ``values``, largest first; ``variance`` is that of
    all dimensions together. ``identity_error`` is how far the whitened fit is from unit covariance.
    """

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    variance: float
    identity_error: float | None

    @property
    def scaled(self) -> np.ndarray:
        """Directions over their standard deviation; NaN where there is no variance to scale."""
        spread = np.where(self.values > 0, self.values, np.nan)
        return self.directions / np.sqrt(spread)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: the rows whose vector has only finite entries, each entry as a whole number of steps."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return vectors.where(finite).select("vec_id", steps.alias("x"))


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(x: DataFrame) -> DataFrame:
    """``x`` with many rows in one binary value, so that a pass over them costs little but arithmetic."""

    def pack(parts):
        for part in parts:
            if part.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([rows_of(part["x"]).astype("<i8").tobytes()], pa.binary())], ["data"])

    return x.mapInArrow(pack, "data binary")


def _partial(total: np.ndarray) -> pa.RecordBatch:
    high = total.astype(np.float64)
    low = (total - high).astype(np.float64)
    return pa.RecordBatch.from_arrays([pa.array([high.tobytes()], pa.binary()), pa.array([low.tobytes()], pa.binary())], ["high", "low"])


def _added(highs: list[bytes], lows: list[bytes]) -> np.ndarray:
    return sum(np.frombuffer(value).astype(np.longdouble) for value in [*highs, *lows])


def summed(blocks: DataFrame, size: int, count: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(rows)`` over all ``count`` blocks of ``size``-dimensional rows, with more digits than a double.

    Each task returns one partial sum; where there are many, tasks add them up in turns.
    """

    def fold(parts):
        total = 0
        for block in parts:
            for data in block["data"].to_pylist():
                total = total + part(np.frombuffer(data, "<i8").reshape(-1, size)).astype(np.longdouble).ravel()
        if not np.isscalar(total):
            yield _partial(total)

    def add(parts):
        sums = [_added(part["high"].to_pylist(), part["low"].to_pylist()) for part in parts if part.num_rows]
        if sums:
            yield _partial(sum(sums))

    partials = blocks.mapInArrow(fold, PARTIAL)
    while count > FAN_IN:
        count = ceil(count / FAN_IN)
        partials = partials.repartition(count).mapInArrow(add, PARTIAL)
    found = partials.toArrow()
    return _added(found["high"].to_pylist(), found["low"].to_pylist())


def fit(x: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The leading components of the distinct vectors in ``x`` (arrays of ``size`` whole numbers)."""
    blocks = stored(packed(x.select("x").distinct()), "distinct-vectors")
    count = blocks.count()
    # Halves of each number are added apart, so that no sum of 64-bit numbers overflows.
    halves = summed(blocks, size, count, lambda rows: np.concatenate([[len(rows)], (rows >> 32).sum(axis=0), (rows & 0xFFFFFFFF).sum(axis=0)]))
    n, *halves = map(int, halves)
    sums = [(high << 32) + low for high, low in zip(halves[:size], halves[size:], strict=True)]
    mean = np.array([s / n for s in sums])

    def product(block):
        def part(rows):
            centred = rows - mean
            return centred.T @ (centred @ block)

        return (summed(blocks, size, count, part) / n).astype(np.float64).reshape(block.shape)

    variance = float(summed(blocks, size, count, lambda rows: np.square(rows - mean).sum(axis=0)).sum() / n)
    values, directions = leading(product, size, components)
    values = np.where(values > size * np.finfo(np.float64).eps * variance, values, 0.0)
    found = Whitening(n, sums, values, directions, variance, None)
    scaled = found.scaled[:, values > 0]
    if scaled.shape[1]:

        def squares(rows):
            white = (rows - mean) @ scaled
            return white.T @ white

        covariance = summed(blocks, size, count, squares).reshape(scaled.shape[1], -1) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return found


def exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Per row the sum of ``(n * x - sums) ** 2``, exactly; null beyond 38 digits."""
    most = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    if len(sums) * most**2 < 1 << 63:
        return pa.array(np.square(n * x - np.array(sums)).sum(axis=1)).cast(pa.decimal128(38))
    whole = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([v if v < 10**38 else None for v in whole], pa.decimal128(38))


def apply(x: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: each vector's exact squared distance from the mean, times ``n * n``, and its components."""
    n, sums, scaled = model.n, model.sums, model.scaled
    mean = np.array([s / n for s in sums])

    def project(parts):
        for part in parts:
            if part.num_rows:
                rows = rows_of(part["x"])
                white = (rows - mean) @ scaled
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
                lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([part["vec_id"], exact_deviations(rows, n, sums), lists], ["vec_id", "deviation", "whitened"])

    return x.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1: ``vec_id, component, n, exact_deviation, whitened, explained, identity_error``.

    Vectors that are null or hold null or non-finite entries are left out. Repeated vectors count once in
    the fit and each get their rows. Vectors of different lengths cannot be compared: each length is
    fitted on its own, and an empty vector has no components. A component without variance (beyond rounding) explains 0
    and has a null in ``whitened``; if no component has any, ``identity_error`` is null.
    """
    x = stored(usable(vectors), "whole-vectors")
    schema = "vec_id long, component int, n long, exact_deviation decimal(38,0), whitened double, explained double, identity_error double"
    found = vectors.sparkSession.createDataFrame([], schema)
    for size in sorted(r.size for r in x.where("size(x) > 0").select(F.size("x").alias("size")).distinct().collect()):
        own = x.where(F.size("x") == size)
        model = fit(own, size, components)
        shares = F.array(*[F.lit(float(v / model.variance) if v else 0.0) for v in model.values])
        rows = apply(own, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        found = found.union(
            rows.select(
                "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(shares, "place").alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
            )
        )
    return found


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of every vector in the folder ``root``.

    ``deviation`` is null where the exact number needs more than 64 bits; ``exact_deviation`` has it.
    """
    found = whiten(tables.read(spark, root, "embeddings", "vec_id", "embedding"))
    deviation = F.col("exact_deviation").try_cast("long").alias("deviation")
    return found.select("vec_id", "component", "n", deviation, "whitened", "explained", "identity_error", "exact_deviation")
