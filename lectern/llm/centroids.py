"""Clustering embeddings exactly, in whole numbers, with a progressive search for the nearest centroid.

The Walsh-Hadamard transform of a vector lists its sums and differences from coarse (its
halves) to fine (neighbouring components), and keeps distances up to the factor of its
length. Differences of coefficients are added up from the coarse end; a centroid whose part
sum already exceeds a known whole distance can't be the nearest and is left out of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.common import stored

SCALE = 1024
LARGEST = 1 << 27  # squared distances of vectors up to here fit 64 bits
SAFE = 1 << 21  # and those of their transforms up to here
ROWS = 4096


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row (a power of two long), coarse ones first."""
    rows, size = vectors.shape
    out = vectors.reshape(rows, 1, size)
    while out.shape[2] > 1:
        even, odd = out[:, :, 0::2], out[:, :, 1::2]
        out = np.stack([even + odd, even - odd], axis=2).reshape(rows, -1, even.shape[2])
    return out.reshape(rows, size)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid (ties: the smallest) and its squared distance, per vector."""
    exact = np.int64 if max(np.abs(vectors).max(initial=0), np.abs(centroids).max()) < SAFE else object
    own, others = transform(vectors.astype(exact)), transform(centroids.astype(exact))
    size = own.shape[1]
    seen = min(4, size)
    part = ((own[:, None, :seen] - others[None, :, :seen]) ** 2).sum(axis=2)
    bound = ((own - others[part.argmin(axis=1)]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(part <= bound[:, None])
    total = part[row, centroid]
    while seen < size:
        total = total + ((own[row, seen:2 * seen] - others[centroid, seen:2 * seen]) ** 2).sum(axis=1)
        seen *= 2
        alive = total <= bound[row]
        row, centroid, total = row[alive], centroid[alive], total[alive]
    order = np.lexsort((centroid, total, row))
    first = order[np.searchsorted(row[order], np.arange(len(own)))]
    return centroid[first], (total[first] // size).astype(np.int64)


def _components(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(-1, size).astype(np.int64)


def whole_vectors(vectors: DataFrame, key: str, column: str, size: int) -> DataFrame:
    """(key, components): floor(1024 x) of each component as 32-bit integers, of the vectors
    with exactly ``size`` components, none null, NaN or infinite. Components of 131072 or more in
    magnitude count as that, so that squared distances fit 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            good = np.isfinite(values).all(axis=1)
            whole = np.floor(np.clip(values[good] * SCALE, -LARGEST, LARGEST)).astype(np.int32)
            yield pa.record_batch({"key": batch.column(0).filter(pa.array(good)),
                                   "components": pa.array([row.tobytes() for row in whole], pa.binary())})

    full = vectors.where((F.size(column) == size) & ~F.exists(column, lambda x: x.isNull()))
    return full.select(F.col(key).cast("long").alias("key"), F.col(column).cast("array<double>")).mapInArrow(run, "key long, components binary")


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = centroids.shape[1]
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                vectors = _components(batch.column("components").slice(at, ROWS), size)
                cluster, _ = nearest(vectors, centroids)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=len(centroids))
        found = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": pa.array(np.repeat(found, size), pa.int32()), "place": pa.array(np.tile(np.arange(size), len(found)), pa.int32()),
                               "total": pa.array(sums[found].ravel()), "n": pa.array(np.repeat(counts[found], size))})
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                cluster, distance = nearest(_components(part.column("components"), centroids.shape[1]), centroids)
                yield pa.record_batch({"key": part.column("key"), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})
    return run


def first_centroids(whole: DataFrame, clusters: int, salt: str, size: int) -> np.ndarray:
    """The vectors whose salted keys have the smallest SHA-256 (ties: by components)."""
    code = F.sha2(F.concat(F.lit(salt), F.col("key").cast("string")), 256)
    chosen = whole.where("key IS NOT NULL").orderBy(code, "components").limit(clusters).select("components").collect()
    return np.array([np.frombuffer(row.components, np.int32) for row in chosen], dtype=np.int64).reshape(-1, size)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", clusters: int = 8,
                    rounds: int = 10, salt: str = "3:", size: int = 64) -> DataFrame:
    """K-means in whole numbers: (key, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Vectors with nulls, NaN, infinite values or another length are left out; repeated rows count
    each, and rows without a key can't start a centroid. With fewer vectors than ``clusters``
    there are as many centroids as vectors with a key; without any, the result is empty. Only
    the centroids' sums (``clusters`` x ``size`` a round) pass through the driver.
    """
    whole = stored(whole_vectors(vectors, key, column, size), "whole-vectors")
    centroids = first_centroids(whole, clusters, salt, size)
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], f"{key} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        sums = whole.mapInArrow(_sums(centroids), "cluster int, place int, total long, n long")
        means = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for mean in means:
            centroids[mean.cluster, mean.place] = mean.total // mean.n
    found = stored(whole.mapInArrow(_assign(centroids), "key long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    told = [(i, own, sum(inertia.values()), sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, own in inertia.items()]
    totals = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(totals, "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
