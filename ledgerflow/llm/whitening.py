"""Embedding whitening: uncorrelated components of equal variance.

Vectors are first put on a grid of whole numbers, so that sums over the table
are exact in any order. Tasks add up means and then covariances, whose size
depends on the dimensions only; the eigenvectors come from spectral divide and
conquer (``spectral``) and go to every task, which projects its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.spectral import EPS, eigenvectors
from ledgerflow.sources.saved import saved

COMPONENTS = 8
# A vector's entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
PROJECTED = "vec_id {id_type}, deviation decimal(38,0), whitened array<double>"


def grid_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors in whole numbers, one per row.

    Null and empty vectors, and those with a null or non-finite entry, are not usable.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    entries = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    rows = np.repeat(np.arange(len(column)), lengths)
    usable = lengths > 0
    usable[rows[~np.isfinite(entries)]] = False
    found = np.unique(lengths[usable])
    if len(found) > 1:
        raise ValueError(f"vectors of different lengths: {found.tolist()}")
    grid = np.floor(STEPS * entries[usable[rows]]).astype(np.int64) + OFFSET
    return usable, grid.reshape(usable.sum(), found[0] if len(found) else 0)


def covariance(rows: DataFrame, mean: np.ndarray, rest: np.ndarray, n: int, on_grid: bool = True) -> np.ndarray:
    """Covariance (divisor ``n``) of the first column's vectors around ``mean + rest``."""
    size = len(mean)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = grid_vectors(batch.column(0))[1] if on_grid else batch.column(0).flatten().to_numpy().reshape(-1, size)
            centred = vectors.reshape(-1, size) - mean - rest
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size), "total": total.ravel()})

    cells = rows.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    return cells.toArrow().sort_by("cell")["total"].to_numpy().reshape(size, size) / n


def whitened_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component: its whitened value and the fit's figures.

    Columns: vec_id, ``component`` (from 1, by falling variance), ``n``
    vectors, ``deviation`` (squared distance from the mean, times n squared,
    exact), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from
    the identity).

    Rows without a usable vector are left out and the rest all count, repeated
    ones as often as they come. Components without variance can't be scaled
    and are left out: a single vector, or equal ones, give no rows, as does an
    empty table. Vectors of different lengths are an error. Other columns are
    ignored.
    """
    vectors = rows.select(F.col(vector).alias("vector"))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = grid_vectors(batch.column(0))[1]
            if len(grid):
                yield pa.RecordBatch.from_pydict({
                    "place": np.arange(grid.shape[1]), "total": grid.sum(axis=0), "n": np.full(grid.shape[1], len(grid))})

    # One row per dimension.
    sums = (vectors.mapInArrow(add_up, "place long, total long, n long").groupBy("place")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect())
    if len({row.n for row in sums}) > 1:
        raise ValueError("vectors of different lengths")
    n = sums[0].n if sums else 1
    # The mean is a whole part and a rest of less than one.
    whole, left = np.array([divmod(row.total, n) for row in sums], np.int64).reshape(-1, 2).T
    if sums:
        spread = covariance(vectors, whole, left / n, n)
        values, axes = eigenvectors(spread)
        kept = min(components, int((values > len(values) * EPS * max(values[0], 1)).sum()))
        shares, scaled = values[:kept] / np.trace(spread), axes[:, :kept] / np.sqrt(values[:kept])
    else:
        shares, scaled = np.zeros(0), np.zeros((0, 0))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, grid = grid_vectors(batch.column(1))
            if not len(grid):
                continue
            centred = grid - whole
            values = (centred - left / n) @ scaled
            largest = int(np.abs(centred).max()) + 1
            if len(whole) * largest * max(largest, n) >= 1 << 62:
                centred = centred.astype(object)
            squares, crossed = (centred * centred).sum(axis=1).tolist(), (centred @ left).tolist()
            constant = sum(int(x) ** 2 for x in left)
            deviations = [Decimal(n * n * square - 2 * n * cross + constant) for square, cross in zip(squares, crossed)]
            lists = pa.ListArray.from_arrays(np.arange(len(grid) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array(deviations, pa.decimal128(38, 0)), lists],
                ["vec_id", "deviation", "whitened"])

    id_type = rows.schema[vec_id].dataType.simpleString()
    projected = saved(rows.select(vec_id, vector).mapInArrow(project, PROJECTED.format(id_type=id_type)), "whitened")
    nothing = np.zeros(len(shares))
    error = 0.0
    if len(shares):
        # The whitened values of a centred table are centred themselves.
        error = float(np.abs(covariance(projected.select("whitened"), nothing, nothing, n, False) - np.eye(len(shares))).max())
    explained = F.array(*map(F.lit, shares.tolist())).cast("array<double>")
    return (projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
