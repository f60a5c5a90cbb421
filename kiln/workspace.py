"""Where jobs put the files they write.

Every job that writes (tables, CSV exports, stream checkpoints) writes below a
shared folder that the cluster names in ``spark.checkpoint.dir``.  A local
session that has no such setting gets a fresh temporary folder, which is then
registered as its checkpoint folder so that later jobs agree on it.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    # a local session: register a fresh folder; later calls find it through
    # the context's checkpoint folder (spark.checkpoint.dir itself is fixed
    # once the context runs)
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run used, below the shared root."""
    return f"{shared_root(spark)}/kiln-runs/{label}-{uuid.uuid4().hex[:12]}"


_SHARED_WITH: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each application, so that
    executors need no copy of their own."""
    application = spark.sparkContext.applicationId
    if application not in _SHARED_WITH:
        _SHARED_WITH.add(application)
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="kiln-code-"), "kiln_code")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    share_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def spread(df: DataFrame, together: int = 1) -> DataFrame:
    """Give CPU-heavy per-row work (document parsing) at least one task per
    core.  A scan of a few large files can yield fewer partitions than the
    cluster has cores; only then are the rows redistributed round-robin.
    Wide scans are left as they are, so no shuffle is added at scale.

    Spark puts only a few dozen small files into a partition.  One task takes up to
    ``together`` such partitions, while each core still has several tasks."""
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if parts < cores:
        return df.repartition(cores)
    tasks = max(4 * cores, -(-parts // together))
    return df.coalesce(tasks) if tasks < parts else df
