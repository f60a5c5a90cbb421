"""Exact top-k search by inner product: a Voronoi join of queries and data.

Vectors belong to the cell of their nearest pivot.  A cell's summary (size,
radius, distances of its members nearest to the pivot) bounds every score in
it: a vector x at distance d from pivot p scores between q.p - |q|d and q.p +
|q|d.  The summaries alone give each query a score that ``k`` vectors are sure to
reach, and so the cells that can still hold a better one.  Queries are grouped
by their own cells too: a cell's vectors are copied only to groups in which some
query can need them, and there meet only such queries.  Large cells and groups are
split into blocks of bounded size; each block answers its queries exactly, and the
best answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.workspace import read_table

#: Fewest and most pivots; between them their number grows with the square root of the rows.
PIVOTS = 64, 1024
#: Most vectors, and most queries, that meet in one block, give or take the hash.
BLOCK_ROWS = 20_000
#: Queries that are scored together inside a block.
SCORED_TOGETHER = 256

_NO_SCORE = np.iinfo(np.int64).min
_MATCHES = "query long, query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component x; null if the vector or a component
    is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    at = np.repeat(np.arange(len(column)), sizes)
    rows[at, np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows of two matrices of whole numbers."""
    largest = [np.abs(x).max(initial=0) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)  # exact in doubles
    return a.astype(np.int64) @ b.astype(np.int64).T


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign(batches):
        for batch in batches:
            rows = _matrix(batch.column(2), pivots.shape[1])
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            distance = np.sqrt(np.maximum(squares[np.arange(len(rows)), cell], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64()), pa.array(distance)],
                                             names=[*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(assign, "row long, vec_id long, vector array<long>, asks boolean, cell long, distance double")


def _reachable(queries: DataFrame, pivots: np.ndarray, k: int, sizes: np.ndarray, radii: np.ndarray,
               nearest: list[tuple[int, int, float]]) -> DataFrame:
    """Add to each query the cells that may hold one of its ``k`` best."""
    near_cell = np.array([c for c, _, _ in nearest])
    near_id = np.array([i for _, i, _ in nearest])
    near_distance = np.array([d for _, _, d in nearest])

    def route(batches):
        for batch in batches:
            rows = _matrix(batch.column(2), pivots.shape[1])
            length = np.sqrt((rows**2).sum(axis=1))[:, None]
            centre = rows @ pivots.T
            sure = centre[:, near_cell] - length * near_distance
            # rows with the query's own id are no candidates; with fewer than k others every cell stays open
            sure[batch.column(1).to_numpy()[:, None] == near_id] = -np.inf
            floor = np.sort(sure, axis=1)[:, -k] if sure.shape[1] >= k else np.full(len(rows), -np.inf)
            slack = 1 + 1e-9 * length * (np.sqrt((pivots**2).sum(axis=1)) + radii)
            open_ = (centre + length * radii + slack >= floor[:, None]) & (sizes > 0)
            cells = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(open_.sum(axis=1))]).astype(np.int32),
                                             np.nonzero(open_)[1].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    return queries.mapInArrow(route, "row long, vec_id long, vector array<long>, home long, cells array<long>")


def query_groups(pivots: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The group of each cell's queries: neighbouring cells share one until it
    holds ``BLOCK_ROWS`` queries, as each group may need a copy of the data."""
    order, left = [0], np.ones(len(pivots), dtype=bool)
    left[0] = False
    while left.any():
        distance = ((pivots - pivots[order[-1]]) ** 2).sum(axis=1)
        order.append(int(np.where(left, distance, np.inf).argmin()))
        left[order[-1]] = False
    groups = np.zeros(len(pivots), dtype=np.int64)
    groups[order] = (np.cumsum(asked[order]) - asked[order]) // BLOCK_ROWS
    return np.unique(groups, return_inverse=True)[1]


def _share(cell: Column, counts: np.ndarray) -> Column:
    """One of the bounded blocks that the rows of a cell are dealt to."""
    return F.pmod(F.xxhash64("row"), _blocks(cell, counts)).cast("int")


def _blocks(cell: Column, counts: np.ndarray) -> Column:
    return F.element_at(F.lit([int(1 + n // BLOCK_ROWS) for n in counts]), (cell + 1).cast("int"))


def meeting_blocks(queries: DataFrame, data: DataFrame, asked: np.ndarray, sizes: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Queries (row, vec_id, vector, home, cells) and data (row, vec_id, vector,
    cell), each with the units (cell, block, home, share) in which they meet.
    ``asked`` counts the queries of each group ``home``, ``sizes`` the data of each cell."""
    asking = queries.withColumn("share", _share(F.col("home"), asked)).withColumn("cell", F.explode("cells")).drop("cells")
    # which groups of queries need a cell: at most one row for each two cells and share
    needed = asking.select(*[F.col(c).alias(c) for c in ("cell", "home", "share")]).distinct()
    held = data.withColumn("block", _share(F.col("cell"), sizes)).join(needed, "cell")
    return asking.withColumn("block", F.explode(F.sequence(F.lit(0), _blocks(F.col("cell"), sizes) - 1))), held


def top_matches(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``vectors``
    where ``is_query`` holds: query_id, rank (from 1), vec_id, score.

    Components count as floor(256 x).  Ties go to the smaller id.  Rows with the
    query's own id are no candidates; fewer than ``k`` candidates are all
    returned.  A vector that is null, or holds a null, NaN or infinite component,
    takes no part; neither does a row without id.  A shorter vector counts as
    ending in zeros.  Repeated rows are separate queries and candidates.  Scores are
    exact as long as they fit 64 bits.  An empty table gives no rows.
    """
    rows = stored(vectors.where(F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"),
        scaled(F.col(vector_col)).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("vector IS NOT NULL"), "vectors")
    spark = vectors.sparkSession
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    count = max(PIVOTS[0], min(PIVOTS[1], math.isqrt(rows.count()) // 4))
    sample = rows.select("row", "vector").orderBy(F.xxhash64("row"), "row").limit(count).collect()
    pivots = np.zeros((max(1, len(sample)), width))
    for i, r in enumerate(sample):
        pivots[i, :len(r.vector)] = r.vector

    data = stored(_with_cells(rows, pivots), "cells")
    sizes, asked, radii = np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots))
    for r in data.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked"), F.max("distance").alias("radius")).collect():
        sizes[r.cell], asked[r.cell], radii[r.cell] = r.n, r.asked, r.radius
    closest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = [(r.cell, r.vec_id, r.distance) for r in data.select("cell", "vec_id", "distance", closest.alias("place")).where(F.col("place") <= k + 1).collect()]

    groups = query_groups(pivots, asked)
    home = F.element_at(F.lit(groups.tolist()), (F.col("cell") + 1).cast("int")).cast("long")
    queries = data.where("asks").select("row", "vec_id", "vector", home.alias("home"))
    queries, data = meeting_blocks(stored(_reachable(queries, pivots, k, sizes, radii, nearest), "queries"),
                                   data.select("row", "vec_id", "vector", "cell"), np.bincount(groups, asked), sizes)

    def answer(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.int64)] * 4, []
        if len(asking) and len(held):
            held = held.sort_by("vec_id")
            ids, own = held["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            vectors_, asked_ = _matrix(held["vector"], width), _matrix(asking["vector"], width)
            for a in range(0, len(own), SCORED_TOGETHER):
                scores = _products(asked_[a:a + SCORED_TOGETHER], vectors_)
                other = own[a:a + SCORED_TOGETHER, None] != ids
                scores[~other] = _NO_SCORE
                # what exceeds the k-th score, and of those that tie with it the smallest ids
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(scores), 1), _NO_SCORE)
                ties = scores == least
                q, v = np.nonzero(((scores > least) | ties & (np.cumsum(ties & other, axis=1) <= k)) & other)
                order = np.lexsort((v, -scores[q, v], q))
                q, v = q[order], v[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                q, v = q[place < k], v[place < k]
                found[1].append((asking["row"].to_numpy()[a + q], own[a + q], ids[v], scores[q, v]))
        columns = [np.concatenate(c) for c in zip(*found[1])] if found[1] else found[0]
        return pa.table(columns, names=["query", "query_id", "vec_id", "score"])

    unit = ["cell", "block", "home", "share"]
    matches = queries.groupBy(*unit).cogroup(data.groupBy(*unit)).applyInArrow(answer, _MATCHES)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in the whole ``embeddings`` table for every vector
    whose id is divisible by 50."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


#: The same result as a statement over the table ``embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
