"""K-means clusters in exact integers, by Walsh-Hadamard progressive search.

The Walsh-Hadamard transform keeps distances (times the number of dimensions) and
works on integers without rounding.  It is applied once to each vector and to the
centroids of a round.  The squared differences of coefficients are then added from
coarse to fine: a partial sum never falls, so a centroid whose sum already exceeds
the complete distance of another one is out.  What is left is summed to the end.

A round sends one row of sums for each centroid and task through the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.llm.vector_search import scaled
from kiln.workspace import read_table

CENTROIDS, ROUNDS, DIMENSIONS = 40, 5, 64
#: Coefficients that are added before centroids are ruled out; each further step doubles them.
COARSE = 8
#: Scaled components from here on would give squared distances beyond a long.
TOO_LARGE = 2**27
#: Up to this size of component all sums fit 64 bits; larger ones are summed as Python integers.
_NARROW = 2**20


def walsh(size: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows ordered by sign changes: coarse first."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the nearest centroid, the first of equals, and
    the squared distance of the coefficients."""
    size = vectors.shape[1]
    partial = ((vectors[:, None, :COARSE] - centroids[None, :, :COARSE])**2).sum(axis=2)
    likely = partial.argmin(axis=1)
    bound = ((vectors - centroids[likely])**2).sum(axis=1)
    row, centroid = np.nonzero(partial <= bound[:, None])
    partial, done = partial[row, centroid], COARSE
    while done < size:
        step = slice(done, 2 * done)
        partial = partial + ((vectors[row, step] - centroids[centroid, step])**2).sum(axis=1)
        left = (partial <= bound[row]).astype(bool)
        row, centroid, partial, done = row[left], centroid[left], partial[left], 2 * done
    total = np.full((len(vectors), len(centroids)), bound.max(initial=0) + 1, dtype=vectors.dtype)
    total[row, centroid] = partial
    best = total.argmin(axis=1)
    return best, total[np.arange(len(vectors)), best]


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _exact(vectors: np.ndarray, centroids: np.ndarray, narrow: int) -> tuple[np.ndarray, np.ndarray]:
    """Both in a type that holds their distances."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.int64 if peak <= narrow else object
    return vectors.astype(kind), centroids.astype(kind)


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        size = int(sizes[0]) if len(sizes) else 1
        coefficients = _numbers(batch.column(1), size) @ walsh(size).T
        lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * size, coefficients.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["vec_id", "coefficients"])


def _sums(data: DataFrame, centroids: np.ndarray) -> list:
    """cluster, n and the sum of each coefficient over the vectors nearest to each centroid."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            vectors = _numbers(batch.column(0), size)
            cluster, _ = nearest(*_exact(vectors, centroids, _NARROW * size))
            np.add.at(sums, cluster, vectors)
            members += np.bincount(cluster, minlength=count)
        lists = pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * size, sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(members), lists], names=["cluster", "n", "sums"])

    partial = data.select("coefficients").mapInArrow(add, "cluster long, n long, sums array<long>").where("n > 0")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"sum_{i}") for i in range(size)]
    return partial.groupBy("cluster").agg(F.sum("n"), *exact).collect()


def _assigned(data: DataFrame, centroids: np.ndarray) -> DataFrame:
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(*_exact(_numbers(batch.column(1), size), centroids, _NARROW * size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array((distance // size).astype(np.int64))],
                names=["vec_id", "cluster", "distance"])

    return data.mapInArrow(assign, f"vec_id {data.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = DIMENSIONS, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """K-means over the vectors of ``size`` components (a power of two, 8 at least).

    Result, one row for each vector that takes part: vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distance summed over the cluster and over
    all), centroid_sha256 (of the final centroid's components, joined by commas).

    A component x counts as floor(256 x).  The first centroids are the ``k`` vectors with the
    smallest SHA-256 of ``seed:id``; of equal distances the smaller cluster
    wins; a round moves each centroid to the floor of its vectors' mean, and an empty
    one stays.  Fewer than ``k`` vectors give as many centroids.  A vector takes no part if
    it is null, has another size, a component that is null, not finite or 524,288 or more
    in size, or no id.  Repeated rows count each; other columns are ignored; an
    empty table gives an empty result.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == size)).select(
        F.col(id_col).alias("vec_id"), scaled(F.col(vector_col)).alias("vector"))
    usable = usable.where(F.forall("vector", lambda x: F.abs(x) < TOO_LARGE))
    data = stored(usable.mapInArrow(_transformed, f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, coefficients array<long>"), "coefficients")

    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    transform = walsh(size)
    first = [r.coefficients for r in data.orderBy(order, "coefficients").limit(k).collect()]
    centroids = np.array(first, dtype=np.int64).reshape(-1, size) @ transform // size
    for _ in range(rounds if len(centroids) else 0):
        for cluster, n, *sums in _sums(data, centroids @ transform.T):
            # the transform of the sums gives the vectors' own sums, times the size
            own = transform.T.astype(object) @ np.array([int(s) for s in sums], dtype=object) // size
            centroids[cluster] = own // n
    if not len(centroids):
        return data.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")

    found = stored(_assigned(data, centroids @ transform.T), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    clusters = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                for c, n in inertia.items()]
    summary = vectors.sparkSession.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
