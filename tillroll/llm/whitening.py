"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries are read in fixed point, so sums are exact and the mean can be taken off
before anything is multiplied. Each task reduces its centred rows, block by
block, to one triangular factor (QR); factors of several tasks are reduced
together until one is left. It has the same singular values and directions as
all rows, so :mod:`tillroll.llm.singular_values` finishes the work on one matrix as
wide as a vector. The covariance itself, which would square the errors, is never
formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.singular_values import largest_directions
from tillroll.llm.store import read_table, stored

SCALE = 64  # fixed-point steps in one unit
SHIFT = 1_000_000
LARGEST = float(1 << 30)  # entries from here on do not fit the fixed-point form and count as not finite
COMPONENTS = 32
BLOCK = 4096  # rows that are reduced at once
TOGETHER = 16  # factors that are reduced in one task

_NUMBERS = "values array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _fixed(vectors: pa.Array, width: int) -> np.ndarray:
    return np.floor(_matrix(vectors, width) * SCALE).astype(np.int64) + SHIFT


def _numbers(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.ravel()], pa.list_(pa.float64()))], ["values"])


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is of the usual length and holds only finite numbers, with it as ``vector`` of doubles.

    The usual length is the most frequent one, or the greatest of those.
    """
    entries = F.col(vector).cast("array<double>")
    fine = F.forall(entries, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    kept = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & fine).withColumn("vector", entries)
    usual = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return kept.filter(F.size("vector") == (usual["width"] if usual else 0))


class Whitening(NamedTuple):
    """What turns a vector into its components."""

    n: int  # vectors that it was fitted on
    sums: np.ndarray  # of each dimension, in fixed point
    directions: np.ndarray  # unit vectors as columns
    variances: np.ndarray  # along each of them
    total: float  # variance over all dimensions


def _scaled_deviations(fixed: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exactly, without large numbers in between."""
    whole, rest = np.divmod(sums, n)
    return n * (fixed - whole) - rest


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square factor R of ``rows = Q R``."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _task_sums(width: int) -> Callable:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            fixed = _fixed(batch.column(0), width)
            total += np.append(fixed.sum(axis=0), len(fixed))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["values"])

    return sums


def _task_factors(n: int, sums: np.ndarray) -> Callable:
    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(sums)
        r = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                fixed = _fixed(batch.column(0).slice(start, BLOCK), width)
                r = _triangle(np.vstack([r, _scaled_deviations(fixed, n, sums) / n]))
        task = pa.array([TaskContext.get().partitionId()], pa.int64())
        yield pa.RecordBatch.from_arrays([task, *_numbers(r).columns], ["task", "values"])

    return factor


def _joined_factor(group: pd.DataFrame) -> pd.DataFrame:
    width = int(len(group["values"].iloc[0]) ** 0.5)
    r = _triangle(np.concatenate(group["values"].to_numpy()).reshape(-1, width))
    return pd.DataFrame({"task": [int(group["task"].min()) // TOGETHER], "values": [r.ravel()]})


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of column ``vector``, as :func:`usable` gives it; None without rows.

    Directions without variance are left out.
    """
    vectors = vectors.select("vector")
    first = vectors.first()
    if first is None:
        return None
    width = len(first["vector"])
    per_task = vectors.mapInArrow(_task_sums(width), "values array<bigint>")
    # one row for each dimension
    sums = per_task.select(F.posexplode("values")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    *sums, n = (row["sum"] for row in sums)
    sums = np.array(sums, np.int64)
    factors = stored(vectors.mapInArrow(_task_factors(n, sums), f"task bigint, {_NUMBERS}"), "whitening-factors")
    while factors.agg(F.count(F.lit(1))).first()[0] > 1:
        nearby = factors.groupBy(F.expr(f"task div {TOGETHER}"))
        factors = stored(nearby.applyInPandas(_joined_factor, factors.schema), "whitening-factors")
    r = np.array(factors.first()["values"]).reshape(width, width)
    squares, directions = largest_directions(r, components)
    return Whitening(n, sums, directions, squares / n, float((r**2).sum() / n))


def _whitened_rows(fit: Whitening) -> Callable:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, directions, variances, _ = fit
        for batch in batches:
            deviations = _scaled_deviations(_fixed(batch.column("vector"), len(sums)), n, sums)
            spread = np.abs(deviations).max(initial=0)
            if float(spread) ** 2 * len(sums) < 2.0**62:
                squared = (deviations**2).sum(axis=1).tolist()
            else:
                squared = [sum(x * x for x in row) for row in deviations.tolist()]
            whitened = deviations / n @ directions / np.sqrt(variances)
            columns = [
                *(batch.column(name) for name in batch.schema.names if name != "vector"),
                pa.array([x if x < 1 << 63 else None for x in squared], pa.int64()),
                pa.array(list(whitened), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*(c for c in batch.schema.names if c != "vector"), "deviation", "whitened"])

    return whiten


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Replace column ``vector`` by ``deviation`` and ``whitened``, the components of each row.

    ``deviation`` is the squared distance from the mean in fixed point, times n
    squared: exact, and null where a long can't hold it. Other columns stay, but may
    not have these two names.
    """
    schema = vectors.drop("vector").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    return vectors.mapInArrow(_whitened_rows(fit), schema)


def _task_products(count: int) -> Callable:
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            rows = _matrix(batch.column(0), count)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield _numbers(total)

    return products


def identity_error(whitened: DataFrame, count: int) -> float:
    """How far the covariance of column ``whitened``, over all rows, is from the identity at most."""
    per_task = whitened.select("whitened").mapInArrow(_task_products(count), _NUMBERS)
    # one row for each pair of components
    sums = per_task.select(F.posexplode("values")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    products = np.array([row["sum"] for row in sums]).reshape(count + 1, count + 1)
    # The rows were centred exactly, so their mean is zero but for rounding.
    n, mean = products[-1, -1], products[-1, :-1] / products[-1, -1]
    return float(np.abs(products[:-1, :-1] / n - np.outer(mean, mean) - np.eye(count)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every stored embedding, with the quality of the fit.

    One row for each embedding and component. Embeddings that are null or empty,
    of an unusual length, or hold null or non-finite entries have no rows; repeated
    ones count and appear as often as they are stored. Where vectors vary in fewer
    directions than ``components``, only those have rows; equal vectors have none.
    """
    vectors = usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "vector")
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    rows = stored(whiten(vectors, fit), "whitened")
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    error = identity_error(rows, len(fit.variances))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
