from __future__ import annotations

from oracle import assert_same_rows, duckdb_over

from kiln.llm.exact_dedup import EXACT_DUPLICATES_SQL, duplicate_groups, exact_duplicates


def test_ties_nulls_and_repeated_rows(spark):
    docs = [(3, "a b"), (2, "ab"), (1, "a\tb"), (None, "a  b"), (4, None), (5, ""), (6, " "), (7, "A b"), (8, "ab\u00a0"), (2, "ab")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, digest int")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(table).collect()}
    assert got == {(None, None, 5, True), (1, None, 5, False), (2, None, 5, False), (3, None, 5, False),
                   (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True), (7, 7, 1, True), (8, 8, 1, True)}


def test_one_of_equal_rows_stays_in_a_frequent_group(spark):
    table = spark.createDataFrame([(i % 40, "same text") for i in range(3000)] + [(9000 + i, f"other {i}") for i in range(50)],
                                  "doc_id long, text string").repartition(6)
    got = duplicate_groups(table).collect()
    assert len(got) == 3050
    assert sum(r.kept for r in got) == 51 and {r.keep_id for r in got if r.group_size == 3000} == {0}


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sample_table_equals_sql(spark, sf001):
    assert_same_rows(exact_duplicates(spark, sf001), duckdb_over(sf001), EXACT_DUPLICATES_SQL)
