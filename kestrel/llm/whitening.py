"""Embeddings whitened along their leading components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kestrel.llm.store import stored
from kestrel.llm.symmetric import leading_eigenpairs

#: Steps in which an entry of a vector is counted: 1/256.
STEPS = 256.0

LARGEST_LONG = 2.0**63


def usable(embedding: str) -> str:
    """SQL condition: the vector is there, and all its entries are finite numbers."""
    return f"{embedding} is not null and forall({embedding}, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of them, a vector whose length does not depend on the rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + part(batch)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "value"])

    found = vectors.mapInArrow(parts, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


def products(rows: np.ndarray) -> np.ndarray:
    """The sums of the columns, then of the products of each two columns."""
    return np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel()])


def covariance(sums: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor n) from what ``products`` gives for rows that are nearly centred."""
    size = int((len(sums) + 0.25) ** 0.5 - 0.5 + 1e-9)
    mean = sums[:size] / n
    return sums[size:].reshape(size, size) / n - np.outer(mean, mean)


def whitened(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each usable vector along the leading components of all of them, scaled to variance one.

    Returns vec_id, component (from 1, by falling variance), n, deviation,
    whitened, explained (the component's share of the variance) and
    identity_error.  Entries are counted in whole steps of 1/256.  The
    components are fitted to each distinct vector once, n in all.  deviation
    is the exact squared distance from the mean, n times as long on each axis;
    null if no long can hold it.  identity_error tells how far the covariance
    of the fitted and whitened vectors is from the identity.

    Vectors that are null or hold a null, NaN or infinite entry are left out,
    as are empty ones and those whose length is not the most common one (the
    greatest on a tie).  Components without variance have no rows, so equal
    vectors alone give none.  vec_id may be null or repeat.
    """
    counted = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    vectors = embeddings.where(usable("embedding")).where("size(embedding) > 0").select(embeddings["vec_id"].cast("long"), counted.alias("x"))
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    result = pa.schema({"vec_id": pa.int64(), "component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(),
                        "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64()})
    nothing = embeddings.sparkSession.createDataFrame([], from_arrow_schema(result))
    if sizes is None:
        return nothing
    vectors = vectors.where(F.size("x") == sizes["size"])
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    # Sums of whole numbers are exact up to 2**53, whatever the order of tasks.
    sums = summed(distinct, lambda batch: matrix(batch.column(0), np.float64).sum(axis=0))
    middle = np.round(sums / n)
    spread = covariance(summed(distinct, lambda batch: products(matrix(batch.column(0), np.float64) - middle)), n)
    values, axes = leading_eigenpairs(spread, components)
    share = values / np.trace(spread) if len(values) else values
    if not len(values):
        return nothing
    scaled = axes / np.sqrt(values)
    mean = sums / n

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scaled

    flat = covariance(summed(distinct, lambda batch: products(project(matrix(batch.column(0), np.float64)))), n)
    error = float(np.abs(flat - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = matrix(batch.column(1), np.int64), len(values)
            # whole numbers wrap around, so the sum is exact if it fits
            gap = x * n - sums.astype(np.int64)
            fits = ((x.astype(float) * n - sums) ** 2).sum(axis=1) < LARGEST_LONG * (1 - 1e-9)
            deviation = pa.array(np.repeat((gap * gap).sum(axis=1), k), mask=np.repeat(~fits, k))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k)))
            columns = [ids, np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(x) * k, n), deviation,
                       project(x.astype(float)).ravel(), np.tile(share, len(x)), np.full(len(x) * k, error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=result)

    return vectors.mapInArrow(rows, from_arrow_schema(result))
