"""Exact centroid clustering of integer vectors by progressive Walsh-Hadamard search.

The transform keeps distances, but for a factor, and every coefficient it adds
can only make one larger. So differences are summed from coarse coefficients to
fine ones, and a centroid whose sum already exceeds the whole distance of
another is left out. All arithmetic is on integers: results do not depend on
how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.llm.tables import batch_of, columns, stored

SIZE, SCALE = 64, 64
#: Coefficients after which centroids are left out.
STEPS = (4, 16)
#: Larger components would overflow a squared distance of 64 bits.
LARGEST = 1 << 24
CHUNK = 4096


def transform_matrix(size: int) -> np.ndarray:
    """Rows of the Walsh-Hadamard transform, those with fewer changes of sign first."""
    matrix = np.ones((1, 1), dtype=np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance, both sides given as transform coefficients.

    Of centroids at the same distance the first one counts.
    """
    n, size = points.shape
    rows = np.arange(n)
    total = np.zeros((n, len(centroids)), dtype=np.int64)
    alive = np.ones(total.shape, dtype=bool)
    begin = 0
    for end in (*(s for s in STEPS if s < size), size):
        row, centroid = np.nonzero(alive)
        gap = points[row, begin:end] - centroids[centroid, begin:end]
        total[row, centroid] += np.einsum("ij,ij->i", gap, gap)
        total[~alive] = np.iinfo(np.int64).max
        best = total.argmin(axis=1)
        if end < size:
            gap = points[:, end:] - centroids[best, end:]
            bound = total[rows, best] + np.einsum("ij,ij->i", gap, gap)
            alive &= total <= bound[:, None]
        begin = end
    return best, total[rows, best] // size


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and these vectors as whole numbers ``floor(scale * x)``."""
    at = np.flatnonzero(pc.equal(pc.list_value_length(column), size).fill_null(False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
        usable = (np.abs(values) <= LARGEST).all(axis=1)
    return at[usable], values[usable].astype(np.int64)


def cluster_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3,
                    size: int = SIZE, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of refinement.

    Components count as ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:key``; a round moves each to the
    rounded-down mean of its vectors, and one without vectors stays. Ties go to
    the centroid with the smaller number.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``. Left out are vectors that are null, have another number
    of components than ``size`` (a power of two), a null or non-finite
    component, or one beyond ``LARGEST / scale``. Repeated rows count each; an
    empty table, or one without usable vectors, gives no rows.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    vectors = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    matrix = transform_matrix(size)
    kept = columns("place binary, vector binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = whole_vectors(batch.column("vector"), size, scale)
            names = batch.column("name").take(pa.array(at)).to_pylist()
            yield batch_of([(hashlib.sha256(f"{seed}:{n}".encode()).digest(), v.tobytes())
                            for n, v in zip(names, values)], kept)

    named = vectors.select(F.col("key").cast("string").alias("name"), "vector")
    first = named.mapInArrow(pack, kept).orderBy("place", "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r["vector"], dtype=np.int64) for r in first]).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(vectors, centroids, matrix, scale)

    result = T.StructType([*vectors.select("key").schema, *columns("cluster int, distance long")])
    coefficients = centroids @ matrix.T

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = whole_vectors(batch.column("vector"), size, scale)
            for begin in range(0, len(at), CHUNK):
                cluster, distance = nearest(values[begin:begin + CHUNK] @ matrix.T, coefficients)
                keys = batch.column("key").take(pa.array(at[begin:begin + CHUNK]))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(cluster, pa.int32()), pa.array(distance)], result.names)

    assigned = stored(vectors.mapInArrow(assign, result), "clusters")
    sums = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = [(c, d, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, d in sorted(sums.items())]
    told = df.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(told), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(vectors: DataFrame, centroids: np.ndarray, matrix: np.ndarray, scale: int) -> np.ndarray:
    """Centroids moved to the mean of their vectors. Each task sends one sum for each centroid."""
    size = len(matrix)
    coefficients = centroids @ matrix.T
    partial = columns("cluster int, n long, sums longs")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            _, values = whole_vectors(batch.column("vector"), size, scale)
            for begin in range(0, len(values), CHUNK):
                part = values[begin:begin + CHUNK]
                cluster, _ = nearest(part @ matrix.T, coefficients)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(sums, cluster, part)
        yield batch_of([(c, int(count[c]), sums[c].tolist()) for c in np.flatnonzero(count).tolist()], partial)

    summed = vectors.select("vector").mapInArrow(add, partial).select("cluster", "n", F.posexplode("sums").alias("i", "x"))
    moved = centroids.copy()
    # One row for each centroid and component. Sums are decimals, since those over all vectors may pass 64 bits.
    for r in summed.groupBy("cluster", "i").agg(
            F.sum(F.col("x").cast("decimal(20,0)")).alias("x"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["i"]] = int(r["x"]) // r["n"]
    return moved
