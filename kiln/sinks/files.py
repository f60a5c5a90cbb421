"""File writers: headed CSV, Parquet folders and date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV options that keep text exactly as it is: minimal quoting with doubled
# quotes, no trimming, and both null and empty text written as a blank field.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# The same, but null is a bare blank field and empty text a quoted one, so that
# ``kiln.sources.files.EXACT_TEXT`` reads back every value as it was.
CSV_LOSSLESS_OPTIONS = {k: v for k, v in CSV_EXACT_OPTIONS.items() if k != "emptyValue"} | {"emptyValue": '""'}


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              line_sep: str = "\n", mode: str = "overwrite",
              order_by: list[str] | None = None, columns: list[str] | None = None) -> str:
    """Write ``df`` as headed CSV under ``path``.

    ``single_file`` gathers the rows into one part file; only the write runs
    in a single task, the work upstream keeps its parallelism.  ``order_by``
    sorts the rows inside each written file; ``columns`` picks what is
    written after that sort.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    if columns:
        out = out.select(*columns)
    out.write.mode(mode).options(**CSV_EXACT_OPTIONS).option("lineSep", line_sep).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet folder, replacing what was there."""
    df.write.mode(mode).parquet(path)
    return path


def write_date_partitions(df: DataFrame, path: str, date_col: str, mode: str,
                          replace_partitions_only: bool = False) -> str:
    """Write a table partitioned by a date column.

    ``mode="overwrite"`` truncates the table, ``mode="append"`` adds files, and
    ``replace_partitions_only`` overwrites just the dates present in ``df``.
    The rebalance hint spreads each date over tasks, splitting hot dates and
    merging small ones, so the write neither skews nor makes tiny files.
    """
    writer = df.hint("rebalance", date_col).write.mode(mode).partitionBy(date_col)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


# JSON timestamps with all six fractional digits (the default keeps three).
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_collection(docs: DataFrame, path: str, fmt: str = "json",
                     options: dict[str, str] | None = None) -> str:
    """Replace a collection with ``docs`` (JSON lines by default), nested
    arrays and objects kept as they are."""
    opts = dict(JSON_TIME_OPTIONS) if fmt == "json" else {}
    opts.update(options or {})
    docs.write.mode("overwrite").format(fmt).options(**opts).save(path)
    return path


def write_table(df: DataFrame, table: str, mode: str = "append", url: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) rows to a catalog table, or with ``url`` a JDBC
    table written in batches from every partition."""
    if url is None:
        df.write.mode(mode).saveAsTable(table)
    else:
        df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
