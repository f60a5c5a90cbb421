"""Import yearly food-price CSV files into a keyed text table and export it.

The table keeps all 17 columns as text and is keyed by country, date and
commodity.  Several rows can share a key (markets, price types, revised
files); exactly one survives: the row from the greatest source file name,
then the greatest remaining columns in table order, nulls lowest.  The store
keeps each import's survivors, and reading the table takes the maximum again:
an import only appends, and importing a file twice changes nothing.

Each file starts with a tag row (``#country+code`` ...) that is not data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.documents import strip_all
from kiln.sinks.files import write_parquet
from kiln.sinks.store import TableStore
from kiln.sources.files import exact_text, read_csv
from kiln.workspace import new_run_dir, read_table

COLUMNS = ("countryiso3", "date", "admin1", "admin2", "market", "market_id", "latitude", "longitude",
           "category", "commodity", "commodity_id", "unit", "priceflag", "pricetype", "currency",
           "price", "usdprice")
KEY = ("countryiso3", "date", "commodity_id")
NON_KEY = tuple(c for c in COLUMNS if c not in KEY)
SOURCE = "source_file"
TABLE = "food_prices"
TABLE_SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + f", _{SOURCE} string"
CSV_SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def read_price_files(spark: SparkSession, paths: list[str] | str, line_breaks: bool = True) -> DataFrame:
    """Read headed price CSV files as text exactly as written, with the file
    name each row came from; see ``exact_text`` for ``line_breaks``."""
    return read_csv(spark, paths, CSV_SCHEMA, options=exact_text(line_breaks)).withColumn(SOURCE, F.col("_metadata.file_name"))


def is_tag_row(countryiso3: Column) -> Column:
    return F.coalesce(countryiso3.startswith("#"), F.lit(False))


def data_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~is_tag_row(F.col("countryiso3")))


def _survivors(rows: DataFrame, source_col: str) -> DataFrame:
    """One row per key: the maximum of (source file, remaining columns)."""
    best = F.max(F.struct(F.col(source_col).alias(f"_{SOURCE}"), *[F.col(c) for c in NON_KEY]))
    return rows.groupBy(*KEY).agg(best.alias("w")).select(*KEY, "w.*")


def keyed(rows: DataFrame) -> DataFrame:
    """The keyed table built from raw rows (with their source file)."""
    return _survivors(data_rows(rows), SOURCE).select(*COLUMNS, f"_{SOURCE}")


def read_keyed(store: TableStore) -> DataFrame:
    """The keyed table: one row per key over all imports."""
    return _survivors(store.read(TABLE, TABLE_SCHEMA), f"_{SOURCE}").select(*COLUMNS)


def import_keyed(store: TableStore, rows: DataFrame) -> DataFrame:
    """Create the table if absent and upsert ``rows`` by the composite key."""
    store.create_if_absent({TABLE: TABLE_SCHEMA})
    store.append({TABLE: keyed(rows)})
    return read_keyed(store)


def export_parquet(store: TableStore, out: str) -> DataFrame:
    """Snapshot the keyed table to Parquet files; returns what was written."""
    write_parquet(read_keyed(store), out)
    return store.spark.read.parquet(out)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "food_price_rows")


def food_prices_keyed_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every price row into the keyed table (twice: the second import
    is a no-op); returns the table."""
    store = TableStore(spark, new_run_dir(spark, "food-prices"))
    rows = _rows(spark, tables_dir)
    import_keyed(store, rows)
    return import_keyed(store, rows)


def food_prices_export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import, then export the keyed table to a Parquet folder and read it back."""
    run = new_run_dir(spark, "food-prices")
    store = TableStore(spark, f"{run}/store")
    import_keyed(store, _rows(spark, tables_dir))
    return export_parquet(store, f"{run}/export")


def food_price_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by two or more data rows, with their markets and files."""
    return (data_rows(_rows(spark, tables_dir))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("market_id").alias("markets"),
                 F.count_distinct(SOURCE).alias("files"))
            .where(F.col("rows") >= 2))


SERIES = ("countryiso3", "commodity", "unit", "pricetype", "currency")


def plain_price(text: Column) -> Column:
    """A plain decimal number, outer white space removed; any other text is no price."""
    bare = strip_all(text)
    return F.when(bare.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), bare.try_cast("double"))


def real_date(text: Column) -> Column:
    """A calendar date written yyyy-MM-dd, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def monthly_series(keyed_rows: DataFrame) -> DataFrame:
    """Per series (country, commodity, unit, price type and currency) and month of the keyed
    table: rows, rows with a plain price, and the mean, lowest and highest price.  The
    stored text stays untouched; prices are parsed only here."""
    price = plain_price(F.col("price"))
    return (keyed_rows.withColumn("month", F.substring("date", 1, 7))
            .groupBy("countryiso3", "commodity_id", *SERIES[1:], "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(price).alias("priced_rows"),
                 F.avg(price).alias("mean_price"), F.min(price).alias("min_price"),
                 F.max(price).alias("max_price")))


def food_price_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the price rows into the keyed table, then chart-ready monthly
    price figures of each series."""
    store = TableStore(spark, new_run_dir(spark, "food-prices"))
    return monthly_series(import_keyed(store, _rows(spark, tables_dir)))


def yearly_change(keyed_rows: DataFrame) -> DataFrame:
    """Mean price of each series (country, commodity, unit, price type and
    currency) per year, and its ratio to the series' preceding year, however far
    back.  Rows count if their date is a real yyyy-MM-dd date and their price,
    outer white space removed, is a plain decimal number."""
    series = SERIES
    day, price = real_date(F.col("date")), plain_price(F.col("price"))
    years = (keyed_rows.select(*series, F.year(day).alias("year"), price.alias("price"))
             .where("year IS NOT NULL AND price IS NOT NULL")
             .groupBy(*series, "year").agg(F.count(F.lit(1)).alias("prices"), F.avg("price").alias("mean_price")))
    before = Window.partitionBy(*series).orderBy("year")
    previous = F.lag("mean_price").over(before)
    return years.select(*series, "year", "prices", "mean_price", F.lag("year").over(before).alias("previous_year"),
                        F.when(previous != 0, F.col("mean_price") / previous).alias("ratio"))


def food_price_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the price rows into the keyed table, then food inflation per
    country, commodity and year."""
    store = TableStore(spark, new_run_dir(spark, "food-prices"))
    return yearly_change(import_keyed(store, _rows(spark, tables_dir)))


def market_gaps(rows: DataFrame) -> DataFrame:
    """Per series and date with two markets or more: how many, the cheapest and the dearest
    with their prices, and how far apart these are.

    A market's price is the mean of its rows from the latest file, so a revision replaces
    what it revises.  Equal prices go to the smaller market id."""
    series = [*SERIES, "date"]
    valid = rows.withColumn("price", plain_price(F.col("price"))).where(
        F.col("price").isNotNull() & real_date(F.col("date")).isNotNull() & F.col("market_id").isNotNull())
    files = valid.groupBy(*series, "market_id", SOURCE).agg(F.avg("price").alias("price"))
    markets = files.groupBy(*series, "market_id").agg(F.max_by("price", SOURCE).alias("price"))
    ends = markets.groupBy(*series).agg(
        F.count(F.lit(1)).alias("markets"), F.min(F.struct("price", "market_id")).alias("low"),
        F.min(F.struct((-F.col("price")).alias("less"), "market_id")).alias("high")).where("markets >= 2")
    lowest, highest = F.col("low.price"), -F.col("high.less")
    return ends.select(*series, "markets", F.col("low.market_id").alias("cheapest_market"), lowest.alias("lowest_price"),
                       F.col("high.market_id").alias("dearest_market"), highest.alias("highest_price"),
                       F.when(lowest != 0, highest / lowest).alias("ratio"))


def food_price_market_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where food is dear: price gaps between the markets of a country."""
    return market_gaps(data_rows(_rows(spark, tables_dir)))
