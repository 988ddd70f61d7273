"""Tables that are replaced or extended as a whole, in any storage Spark reaches.

A table is a folder of numbered versions, each written by one Spark job. A version counts once its job has
finished, which the ``_SUCCESS`` file in it shows; what an interrupted job leaves is never read. Readers
that started with an older version can finish with it.

One process writes a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The table in the folder ``path``, which needn't exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written: list[tuple[int, str]] = []  # by this object, the oldest first

    def _storage(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder, folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def versions(self) -> list[tuple[int, str]]:
        """(number, folder) of each finished version, the latest last."""
        folder, files = self._storage()
        found = []
        for status in files.listStatus(folder) if files.exists(folder) else []:
            name = status.getPath().getName()
            if name.startswith("version=") and files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[8:].split("-")[0]), f"{self.path}/{name}"))
        return sorted(found)

    def write(self, rows: DataFrame, number: int, partition_by: list[str] | None = None) -> str:
        """Write ``rows`` as version ``number``; a repeated number stands for the same rows again."""
        target = f"{self.path}/version={number:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by or []).parquet(target)
        self.written.append((number, target))
        return target

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The rows of the latest version (with a number below ``before``), if there is one."""
        found = [folder for number, folder in self.versions() if before is None or number < before]
        return self.spark.read.parquet(found[-1]) if found else None

    def everything(self, schema: str) -> DataFrame | None:
        """The rows of all versions together, for a table whose versions each add to it."""
        found = [folder for _, folder in self.versions()]
        if not found:
            return None
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*found)
        return rows.drop("version")  # which the folders' names add

    def drop_replaced(self, keep: int = 2) -> None:
        """Remove versions that this object wrote, but for the last ``keep``."""
        _, files = self._storage()
        while len(self.written) > keep:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(0)[1]), True)
