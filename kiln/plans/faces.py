"""Face image metadata: keep adults and store the rows as Parquet, all text.

Every column stays text, ``pixels`` included.  ``age`` counts as a number
when, without surrounding whitespace, it is digits with an optional sign and
an optional ``.digits`` fraction (``031`` and ``31.5`` are; ``1e2``, ``40d``,
``Infinity`` and blanks are not); a row passes when the integer part of that
number, truncated toward zero, exceeds the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sinks.files import write_parquet
from kiln.sources.files import exact_text, read_csv
from kiln.workspace import new_run_dir

COLUMNS = ("age", "gender", "ethnicity", "img_name", "pixels")
CSV_SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)
AGE_LIMIT = 30
NUMBER = r"^([+-]?)([0-9]+)(\.[0-9]+)?$"


def integer_part_over(text: Column, limit: int) -> Column:
    """True when ``text`` is a plain decimal number whose integer part,
    truncated toward zero, exceeds ``limit``; false otherwise (never null)."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    sign = F.regexp_extract(t, NUMBER, 1)
    digits = F.regexp_replace(F.regexp_extract(t, NUMBER, 2), "^0+(?=[0-9])", "")
    short = F.when(F.length(digits) <= 30, digits).cast("decimal(38,0)")
    value = F.when(sign == "-", -short).otherwise(short)
    over = F.when(F.length(digits) > 30, sign != "-").otherwise(value > F.lit(limit))
    return F.coalesce(t.rlike(NUMBER) & over, F.lit(False))


def adults(rows: DataFrame, limit: int = AGE_LIMIT) -> DataFrame:
    return rows.where(integer_part_over(F.col("age"), limit)).select(*COLUMNS)


def read_face_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headed CSV, every column text exactly as written; see ``exact_text`` for ``line_breaks``."""
    return read_csv(spark, path, CSV_SCHEMA, options=exact_text(line_breaks))


def filter_csv_to_parquet(spark: SparkSession, csv_path: str, out: str, limit: int = AGE_LIMIT,
                          line_breaks: bool = True) -> DataFrame:
    """The whole job: CSV as text, keep ages over the limit, overwrite Parquet."""
    write_parquet(adults(read_face_csv(spark, csv_path, line_breaks), limit), out)
    return spark.read.parquet(out)


def copy_to_parquet(spark: SparkSession, path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Copy face rows unfiltered from CSV or Parquet input to a Parquet folder."""
    src = read_face_csv(spark, path) if fmt == "csv" else spark.read.parquet(path).select(*COLUMNS)
    write_parquet(src, out)
    return spark.read.parquet(out)


def face_csv_to_parquet_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the face table to a fresh Parquet folder, every row and column."""
    out = new_run_dir(spark, "faces-copy")
    return copy_to_parquet(spark, f"{tables_dir.rstrip('/')}/face_rows.parquet", out)
