"""Related Parquet tables that are published together.

A load that touches several tables must show all of them or none.  So every
write goes to a fresh folder, and a numbered commit file then names the current
folders of each table.  Readers follow the newest commit.  A crash before the
commit leaves the previous state; rerunning the idempotent load repairs it.

All file access goes through Hadoop's FileSystem API, so the store works on
any file system the cluster can reach.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class TableStore:
    """Tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    def version(self) -> int:
        """Number of the newest commit, 0 when nothing was published."""
        folder = self._Path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(folder):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=0)

    def tables(self, version: int | None = None) -> dict[str, list[str]]:
        """Folders of each table as of ``version`` (default: newest)."""
        v = self.version() if version is None else version
        if v == 0:
            return {}
        stream = self._fs.open(self._Path(f"{self.root}/{COMMITS}/{v:020d}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, staged: dict[str, str], appended: dict[str, str] | None = None) -> int:
        """In one commit, let ``staged`` folders replace their tables and add
        ``appended`` folders to theirs."""
        version = self.version()
        tables = self.tables(version) | {name: [folder] for name, folder in staged.items()}
        for name, folder in (appended or {}).items():
            tables[name] = tables.get(name, []) + [folder]
        # written aside and renamed, so that readers never meet half a commit
        draft = self._Path(f"{self.root}/{COMMITS}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(tables, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(draft, self._Path(f"{self.root}/{COMMITS}/{version + 1:020d}.json")):
            raise RuntimeError(f"another load published version {version + 1} first")
        return version + 1

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def stage(self, name: str, df: DataFrame, cluster_by: str | None = None) -> str:
        """Write ``df`` to a fresh folder for table ``name``; not yet visible.
        ``cluster_by`` sorts each written file by that column, so filters on
        it skip row groups by their min/max statistics."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if cluster_by:
            df = df.sortWithinPartitions(cluster_by)
        df.write.mode("errorifexists").parquet(folder)
        self._written.add(folder)
        return folder

    def stage_parts(self, name: str, df: DataFrame, by: str) -> dict[str, str]:
        """Write ``df`` once, parted by the few values of its column ``by``; returns
        the folder of each value that has rows."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(by).parquet(folder)
        self._written.add(folder)
        parts = [s.getPath().getName() for s in self._fs.listStatus(self._Path(folder)) if s.isDirectory()]
        return {part.removeprefix(f"{by}="): f"{folder}/{part}" for part in parts if part.startswith(f"{by}=")}

    def read(self, name: str, schema: str | None = None, version: int | None = None) -> DataFrame:
        """Current contents of ``name``; an empty frame of ``schema`` if absent."""
        folders = self.tables(version).get(name)
        if not folders:
            if schema is None:
                raise KeyError(name)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders)

    def create_if_absent(self, schemas: dict[str, str]) -> None:
        """Publish an empty table for every name in ``schemas`` not yet present."""
        missing = set(schemas) - set(self.tables())
        if missing:
            self.publish({name: self.stage(name, self.spark.createDataFrame([], schemas[name])) for name in sorted(missing)})

    def append(self, rows: dict[str, DataFrame], cluster_by: dict[str, str] | None = None) -> int:
        """Add rows to tables without rewriting them, in one commit."""
        keys = cluster_by or {}
        return self.publish({}, {name: self.stage(name, df, keys.get(name)) for name, df in rows.items()})

    def discard(self, folder: str) -> None:
        """Delete a folder that this object wrote and the newest commit does not name.
        Folders of earlier runs stay."""
        named = {f for folders in self.tables().values() for f in folders}
        written = any(folder == own or folder.startswith(own + "/") for own in self._written)
        if written and not any(f.startswith(folder) for f in named):
            self._fs.delete(self._Path(folder), True)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage and publish ``df`` as the whole new content of ``name``."""
        self.publish({name: self.stage(name, df)})
        return self.read(name)
