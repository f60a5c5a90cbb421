from __future__ import annotations

import math

import numpy as np
import pytest
from oracle import assert_same_rows, duckdb_over
from pyspark.sql import functions as F

from kiln.llm import vector_search


def slow_matches(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, a in usable:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [vector_search.BLOCK_ROWS, 20])
def test_equals_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 6))
    rows = [(i, (centres[i % 9] + 0.1 * rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(i, centres[0].tolist()) for i in range(300, 420)]  # ties
    rows += [(500, None), (505, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (510, [math.nan] * 6), (515, [math.inf] * 6), (520, [0.5]), (525, []),
             (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, score int, cell int")
    got = vector_search.top_matches(table.repartition(4), F.col("vec_id") % 5 == 0, 5).collect()
    assert sorted(map(tuple, got)) == slow_matches(rows, 5)


def test_copies_of_the_query_rule_no_cell_out(spark):
    rng = np.random.default_rng(6)
    rows = [(0, [10.0, 0.0, 0.0])] * 30 + [(i, rng.normal(size=3).tolist()) for i in range(1, 200) if i % 5]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_matches(table.repartition(4), F.col("vec_id") == 0, 5).collect()
    assert sorted(map(tuple, got)) == slow_matches(rows, 5)


def test_vectors_go_only_to_queries_that_can_need_them(spark, monkeypatch):
    """Far clusters never meet: the copies of the data follow the queries near them."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    sizes, asked = np.array([40, 40, 5]), np.array([20, 1, 0])
    data = spark.createDataFrame([(i, i, [1], 0 if i < 40 else 1 if i < 80 else 2) for i in range(85)], "row long, vec_id long, vector array<long>, cell long")
    queries = spark.createDataFrame([(i, i, [1], 0, [0]) for i in range(20)] + [(50, 50, [1], 1, [1, 0])],
                                    "row long, vec_id long, vector array<long>, home long, cells array<long>")
    asking, held = vector_search.meeting_blocks(queries, data, asked, sizes)
    copies = {r.cell: r["count"] for r in held.groupBy("cell").count().collect()}
    assert copies == {0: 40 * 4, 1: 40}  # three shares of the first group and the lone query; nobody needs the third cell
    unit = ["cell", "block", "home", "share"]
    met = {tuple(r) for r in asking.select(F.col("row").alias("q"), *unit).join(held, unit).select("q", "row").collect()}
    assert met == {(q, v) for q in range(20) for v in range(40)} | {(50, v) for v in range(80)}


def test_neighbouring_cells_share_a_group_of_queries(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    pivots = np.array([[0.0], [9.0], [1.0], [8.0]])
    assert vector_search.query_groups(pivots, np.array([1, 2, 3, 1])).tolist() == [0, 0, 0, 0]
    assert vector_search.query_groups(pivots, np.array([5, 20, 5, 5])).tolist() == [0, 1, 0, 1]


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [2.0**20 + 1, 3.0]), (1, [2.0**20, 5.0]), (2, [2.0**20, 4.0]), (3, [2.0**20, 5.0 + 2**-8])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_matches(table, F.col("vec_id") == 0, 5).collect()
    assert sorted(map(tuple, got)) == slow_matches(rows, 5)


def test_few_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_matches(none, F.col("vec_id") == 0, 5).collect() == []
    one = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_matches(one, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 256 * 512)]


def test_sample_table_equals_sql(spark, sf001):
    assert_same_rows(vector_search.nearest_embeddings(spark, sf001), duckdb_over(sf001), vector_search.NEAREST_EMBEDDINGS_SQL)
