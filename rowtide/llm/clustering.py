"""Centroid clustering in exact integers, with most centroids ruled out in a few rotated coordinates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import materialize

#: Rotated coordinates kept for each vector; the rest counts by its norm alone.
LEADING = 8
#: Components beyond this have squared distances that 64 bits may not hold.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id, vector``: components as ``floor(scale * x)``, of vectors with so many components, all finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector) == dimensions) & finite).select(F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def principal_axes(vectors: DataFrame, dimensions: int, leading: int) -> np.ndarray:
    """The directions in which all vectors vary most, one in each column."""
    if len(vectors.take(2)) < 2:
        return np.eye(dimensions)[:, :leading]
    as_vector = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    axes = PCA(k=leading, inputCol="v", outputCol="rotated").fit(as_vector).pc.toArray()
    return axes if np.isfinite(axes).all() else np.eye(dimensions)[:, :leading]


def rotated(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates of each vector, then the norm of what they leave out."""
    lead = vectors @ axes
    rest = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64) - np.einsum("ij,ij->i", lead, lead)
    return np.column_stack([lead, np.sqrt(np.maximum(rest, 0))])


def nearest_centroids(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and squared distance, exact; ties go to the smaller number.

    ``short`` holds the vectors as ``rotated`` gives them.  Distances between
    such rows never exceed the true ones, so a centroid whose short distance is
    larger than the best true one so far is out.
    """
    own = rotated(centroids.astype(float), axes)
    bound = np.maximum(((short**2).sum(axis=1)[:, None] - 2 * short @ own.T) + (own**2).sum(axis=1), 0)
    bound -= 1 + 1e-9 * ((short**2).sum(axis=1)[:, None] + (own**2).sum(axis=1))  # rounding never rules one out
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int64)
    ranked = np.argsort(bound, axis=1)
    for turn in range(len(centroids)):
        number = ranked[:, turn]
        open_ = np.flatnonzero(bound[np.arange(len(vectors)), number] <= best)
        if not len(open_):
            break
        number = number[open_]
        apart = vectors[open_] - centroids[number]
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (number < cluster[open_]))
        best[open_[nearer]], cluster[open_[nearer]] = distance[nearer], number[nearer]
    return cluster, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


def _moved(points: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids after one round: floors of the exact means of what is nearest; empty ones stay."""

    def summed(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0), np.int64)
                cluster, _ = nearest_centroids(vectors, _matrix(batch.column(1), float), centroids, axes)
                count += np.bincount(cluster, minlength=len(count))
                for k in np.unique(cluster):
                    total[k] += vectors[cluster == k].sum(axis=0)
        yield pa.record_batch({"cluster": pa.array(np.arange(len(count))), "sums": list(np.column_stack([count, total]))})

    parts = points.select("vector", "short").mapInArrow(summed, "cluster long, sums array<long>")
    sums = parts.select("cluster", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(F.sum(F.col("sum").cast("decimal(28,0)")).alias("sum"))
    table = {(r["cluster"], r["at"]): int(r["sum"]) for r in sums.collect()}
    size = [table.get((k, 0), 0) for k in range(len(centroids))]
    return np.array([[table[k, d + 1] // size[k] if size[k] else x for d, x in enumerate(c)] for k, c in enumerate(centroids.tolist())], np.int64)


def cluster(rows: DataFrame, id_col: str = "id", vector_col: str = "vector", clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, after so many rounds of moving these to their means.

    Returns ``id_col, cluster, distance, cluster_inertia, inertia, centroid``.
    Components become the integers ``floor(scale * x)``, and all distances
    (squared, Euclidean) and means are exact.  Vectors of another length, or
    with null or non-finite components, take no part; other columns are ignored.
    The first centroids are the vectors whose ids, hashed with ``seed``, come
    first; with fewer vectors, there are as many centroids.  Repeated rows all
    count.  Ties go to the smaller number.  Distances beyond 64 bits are an
    error.

    Only centroids and sums for each of them travel; each vector is stored once
    with its leading coordinates along the principal axes of all.
    """
    whole = materialize(whole_vectors(rows, id_col, vector_col, dimensions, scale), "whole-vectors")
    axes = principal_axes(whole, dimensions, min(LEADING, dimensions))

    @F.arrow_udf("array<double>")
    def shortened(column: pa.Array) -> pa.Array:
        vectors = _matrix(column, float) if len(column) else np.zeros((0, dimensions))
        if np.abs(vectors).max(initial=0) > LARGEST:
            raise ValueError(f"a component times {scale} is beyond {LARGEST}")
        return pa.array(list(rotated(vectors, axes)), pa.list_(pa.float64()))

    points = materialize(whole.select("id", "vector", shortened("vector").alias("short")), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.select(order.alias("h"), "id", "vector").orderBy(F.asc_nulls_last("h"), "id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(points, centroids, axes)
        if (before == centroids).all():
            break

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assigned(vector: pa.Array, short: pa.Array) -> pa.Array:
        if not len(vector):
            return pa.array([], pa.struct([("cluster", pa.int32()), ("distance", pa.int64())]))
        number, distance = nearest_centroids(_matrix(vector, np.int64), _matrix(short, float), centroids, axes)
        return pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    found = materialize(points.select("id", assigned("vector", "short").alias("a")).select("id", "a.*"), "assigned")
    sizes = {r["cluster"]: int(r["sum"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("sum")).collect()}
    inertia = F.element_at(F.array(*[F.lit(sizes.get(k, 0)).cast("long") for k in range(max(len(centroids), 1))]), F.col("cluster") + 1)
    centroid = F.element_at(F.array(*[F.array(*[F.lit(x).cast("long") for x in c]) for c in (centroids.tolist() or [[]])]), F.col("cluster") + 1)
    return found.select(F.col("id").alias(id_col), "cluster", "distance", inertia.alias("cluster_inertia"), F.lit(sum(sizes.values())).cast("long").alias("inertia"), centroid.alias("centroid"))


def centroid_digest(centroid: Column) -> Column:
    """The SHA-256 of a centroid's components in decimal, joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
