from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duckdb_over

from kiln.plans import faces as FA
from kiln.plans import faces_sql as FS
from kiln.plans import food_prices as FP
from kiln.plans import food_prices_sql as PS
from kiln.sinks.store import TableStore

ORACLE_CASES = [
    (FP.food_prices_keyed_import, PS.FOOD_PRICES_KEYED_IMPORT_SQL),
    (FP.food_prices_export_parquet, PS.FOOD_PRICES_EXPORT_PARQUET_SQL),
    (FP.food_price_key_conflicts, PS.FOOD_PRICE_KEY_CONFLICTS_SQL),
    (FA.face_csv_to_parquet_copy, FS.FACE_CSV_TO_PARQUET_COPY_SQL),
    (FP.food_price_monthly_series, PS.FOOD_PRICE_MONTHLY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), duckdb_over(d), sql)


def test_age_rule(spark):
    ages = ["31", "31.5", "100", "031", " 45", "+31", "4", "30", "30.5", "abc", "40d", "Infinity", "",
            None, "1e2", "-31", "9" * 40, "-" + "9" * 40]
    df = spark.createDataFrame([(a, "0", "1", f"{i}.jpg", "1 2") for i, a in enumerate(ages)], FA.CSV_SCHEMA)
    kept = sorted(r.age for r in FA.adults(df).collect())
    assert kept == sorted(["31", "31.5", "100", "031", " 45", "+31", "9" * 40])


def test_adult_filter_reads_csv_as_text(spark, scratch):
    csv = os.path.join(scratch, "faces.csv")
    with open(csv, "w") as fh:
        fh.write("age,gender,ethnicity,img_name,pixels\n031,0,1,a.jpg,1 2 3\n30.5,1,2,b.jpg,4 5\n"
                 '" 45",1,2,c.jpg,""\n')
    out = FA.filter_csv_to_parquet(spark, csv, os.path.join(scratch, "out"))
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(" 45", "1", "2", "c.jpg", ""), ("031", "0", "1", "a.jpg", "1 2 3")]
    assert all(t.dataType.simpleString() == "string" for t in out.schema.fields)


def test_keyed_import_from_csv_files_is_idempotent(spark, scratch):
    header = ",".join(FP.COLUMNS) + "\n"
    tags = "#country+code,#date,#adm1,#adm2,#loc,#code,#lat,#lon,#type,#name,#item,#unit,#flag,#ptype,#cur,#v,#usd\n"

    def row(market, market_id, price):
        return f'ZQA,2021-01-15,A,,"{market}",{market_id},1.0,2.0,cereals,Maize,51,KG,actual,Retail,ZZZ,{price},1.0\n'

    for name, body in [("prices_2021.csv", row("Market, North", "007", "10") + row("South", "008", "")),
                       ("prices_2021_revised.csv", row("Market, North", "007", "12"))]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(header + tags + body)
    store = TableStore(spark, os.path.join(scratch, "store"))
    files = [os.path.join(scratch, n) for n in ("prices_2021.csv", "prices_2021_revised.csv")]
    rows = FP.read_price_files(spark, files)
    first = [tuple(r) for r in FP.import_keyed(store, rows).collect()]
    again = [tuple(r) for r in FP.import_keyed(store, FP.read_price_files(spark, files[:1])).collect()]
    assert first == again and len(first) == 1
    got = first[0]
    assert (got[4], got[5], got[15]) == ("Market, North", "007", "12")
    out = FP.export_parquet(store, os.path.join(scratch, "export")).collect()
    assert [tuple(r) for r in out] == first


def test_copy_gives_the_same_rows_from_csv_or_parquet(spark, sf0001, scratch):
    faces = spark.read.parquet(f"{sf0001}/face_rows.parquet")
    # made-up odd rows for the test: spaces, a quote, an empty string and a null
    odd = spark.createDataFrame([(" 45", "0", "", 'x"y.jpg', None)], FA.CSV_SCHEMA)
    rows = faces.unionByName(odd)
    parquet_in, csv_in = os.path.join(scratch, "in_parquet"), os.path.join(scratch, "in_csv")
    rows.write.parquet(parquet_in)
    (rows.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(csv_in))
    from_parquet = FA.copy_to_parquet(spark, parquet_in, os.path.join(scratch, "out1"))
    from_csv = FA.copy_to_parquet(spark, csv_in, os.path.join(scratch, "out2"), fmt="csv")
    assert from_parquet.exceptAll(from_csv).isEmpty() and from_csv.exceptAll(from_parquet).isEmpty()
    assert from_csv.count() == faces.count() + 1


def test_files_without_line_breaks_are_split(spark, scratch):
    row = ("31", "1", "2", "a.jpg", "0 " * 2000)
    table = spark.createDataFrame([row] * 500, FA.CSV_SCHEMA).coalesce(1)
    table.write.option("header", "true").csv(scratch + "/faces")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        whole, parts = (FA.read_face_csv(spark, scratch + "/faces", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and parts.rdd.getNumPartitions() > 1
        assert whole.count() == parts.count() == 500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
