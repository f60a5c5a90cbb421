"""Writing the steps of a job where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiln.workspace import new_run_dir, share_package

#: While a step is written: shuffle files go once it is done, and Python workers
#: get texts in batches that stay small even if the texts are long.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither
    repeat its work nor depend on a lost executor."""
    spark = df.sparkSession
    share_package(spark)
    path = new_run_dir(spark, label)
    before = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
