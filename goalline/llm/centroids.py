"""k-means over vectors split by columns: every task holds a slice of the dimensions.

Vectors are written once as matrices of some thousand rows by a few columns.  In a
round, every matrix adds up exact squared distances to its own slice of the
centroids; the partial distances of equal rows meet in a shuffle, are added, and the
nearest centroid wins.  The choices go back to the matrices, and every column slice
of the centroids is updated from its own matrices alone.  So no task and no message
grows with the number of vectors or with all dimensions at once, and only the
centroids (``k`` times the dimensions) pass through the driver.

All arithmetic is in whole numbers: components are scaled and rounded down, so that
results don't depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import written

SCALE = 64
# Columns of a slice and rows of a matrix.
SLICE_COLUMNS = 16
CHUNK_ROWS = 4096
# Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 2**27

_SLICES = "chunk long, slice int, n int, ids binary, cells binary"
_CELLS = pa.schema([("chunk", pa.int64()), ("slice", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("cells", pa.binary())])


@dataclass(frozen=True)
class Clusters:
    """Assigned vectors and the centroids they were assigned to.

    ``vectors`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids``
    is a matrix with one row per cluster.
    """

    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``cells`` of vectors that have exactly ``dimensions`` finite components.

    Components are multiplied by the scale and rounded down.
    """
    x = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("cells"))


def _sliced(dimensions: int):
    """Cut vectors into matrices of a few columns; the first slice carries the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                matrix = part.column("cells").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype("<i4")
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                rows = [
                    {"chunk": chunk, "slice": k, "n": len(part), "ids": None if k else ids, "cells": own.tobytes()}
                    for k, own in enumerate(np.split(matrix, range(SLICE_COLUMNS, dimensions, SLICE_COLUMNS), axis=1))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=_CELLS)
                chunk += 1

    return run


def _matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["cells"], "<i4").reshape(row["n"], -1).astype(np.int64)


def _own_columns(centroids: np.ndarray, number: int) -> np.ndarray:
    return centroids[:, number * SLICE_COLUMNS : (number + 1) * SLICE_COLUMNS]


def _partial_distances(centroids: np.ndarray):
    """Squared distances of every row to every centroid, over the columns of one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = _matrix(row)
                own = _own_columns(centroids, row["slice"])
                found = np.stack([((matrix - c) ** 2).sum(axis=1) for c in own], axis=1)
                yield pa.RecordBatch.from_pylist([row | {"cells": found.astype("<i8").tobytes()}], schema=_CELLS)

    return run


_NEAREST = "chunk long, n int, ids binary, clusters binary, distances binary"


def _nearest(slices: pa.Table) -> pa.Table:
    """Add the partial distances of one chunk and choose the nearest centroid, the first among equals."""
    rows = slices.to_pylist()
    total = sum(np.frombuffer(row["cells"], "<i8").reshape(row["n"], -1) for row in rows)
    nearest = total.argmin(axis=1)
    return pa.table(
        {
            "chunk": pa.array([rows[0]["chunk"]], pa.int64()),
            "n": pa.array([rows[0]["n"]], pa.int32()),
            "ids": pa.array([next(r["ids"] for r in rows if r["slice"] == 0)], pa.binary()),
            "clusters": pa.array([nearest.astype("<i4").tobytes()], pa.binary()),
            "distances": pa.array([total.min(axis=1).astype("<i8").tobytes()], pa.binary()),
        }
    )


def _assigned(slices: DataFrame, centroids: np.ndarray) -> DataFrame:
    partial = slices.mapInArrow(_partial_distances(centroids), _SLICES)
    return partial.groupBy("chunk").applyInArrow(_nearest, _NEAREST)


def _slice_sums(k: int):
    """Per cluster, the number of its rows and the sums of their columns in one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                clusters, matrix = np.frombuffer(row["clusters"], "<i4"), _matrix(row)
                sums = np.zeros((k, matrix.shape[1]), dtype=np.int64)
                np.add.at(sums, clusters, matrix)
                counts = np.bincount(clusters, minlength=k)
                cells = [(c, j) for c in np.flatnonzero(counts).tolist() for j in range(matrix.shape[1])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "cluster": pa.array([c for c, _ in cells], pa.int32()),
                        "column": pa.array([row["slice"] * SLICE_COLUMNS + j for _, j in cells], pa.int32()),
                        "total": pa.array([int(sums[cell]) for cell in cells], pa.int64()),
                        "n": pa.array([int(counts[c]) for c, _ in cells], pa.int64()),
                    }
                )

    return run


def _updated(slices: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean of their vectors, rounded down; those without vectors stay."""
    choices = _assigned(slices, centroids).select("chunk", "clusters")
    sums = slices.drop("ids").join(choices, "chunk").mapInArrow(_slice_sums(len(centroids)), "cluster int, column int, total long, n long")
    # Decimals, as the sum over all chunks may exceed 64 bits.
    means = sums.groupBy("cluster", "column").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in means.collect():  # k times the dimensions
        moved[row.cluster, row.column] = int(row.total) // row.n
    return moved


_VECTORS = "vec_id long, cluster int, distance long"


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            columns = (np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["clusters"], "<i4"), np.frombuffer(row["distances"], "<i8"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["vec_id", "cluster", "distance"])


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest with the seed; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "cells").limit(k).collect()
    return np.array([row.cells for row in rows], dtype=np.int64)


def clustered(vectors: DataFrame, k: int = 16, dimensions: int = 64, rounds: int = 3, seed: int = 1) -> Clusters:
    """Assign every sound vector to the nearest of ``k`` centroids after ``rounds`` updates.

    Vectors without an id, of another length or with a missing or infinite component are
    left out.
    Repeated rows count as often as they occur.  Without any vector there are no
    centroids and no rows.
    """
    sound = whole_vectors(vectors, dimensions)
    centroids = first_centroids(sound, k, seed)
    if not len(centroids):
        return Clusters(sound.sparkSession.createDataFrame([], _VECTORS), centroids)
    slices = written(sound.mapInArrow(_sliced(dimensions), _SLICES), "vector-slices")
    for _ in range(rounds):
        centroids = _updated(slices, centroids)
    return Clusters(written(_assigned(slices, centroids).mapInArrow(_unpacked, _VECTORS), "clusters"), centroids)


def described(clusters: Clusters) -> DataFrame:
    """The vectors with the inertia of their cluster and of all, and a digest of their centroid."""
    vectors = clusters.vectors
    inertia = {row.cluster: row.inertia for row in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, clusters.centroids[c].tolist())).encode()).hexdigest())
        for c in sorted(inertia)
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    facts = vectors.sparkSession.createDataFrame(rows, columns)  # one row per cluster
    return vectors.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
