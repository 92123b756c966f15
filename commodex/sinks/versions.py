"""A published table that keeps its last few loads readable.

Every load is written to a folder of its own and becomes current with one small record in
the table's log. A load that fails before that leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "load long, label string, folder string, removed boolean"


class VersionedTable:
    """The newest ``keep`` loads of a table under ``root``, each with a label such as its day.

    One writer at a time. A load whose label is already there replaces that version.
    Superseded and surplus versions leave the log at once. Their files are deleted if this
    object wrote them; ``leftovers`` names the folders of earlier runs, for the deployment's
    own clean-up.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self.spark, self.root, self.keep, self.written = spark, root.rstrip("/"), keep, set()

    def _log(self) -> list:
        """One row per load and removal, oldest first."""
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_loads").collect())
        except AnalysisException:
            return []

    def _record(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")

    def versions(self) -> dict[str, str]:
        """Label and folder of the readable versions, the current one last."""
        log = self._log()
        gone = {row.folder for row in log if row.removed}
        newest = {row.label: row for row in log if row.folder not in gone}
        return {row.label: row.folder for row in sorted(newest.values())[-self.keep:]}

    def load(self, df: DataFrame, label: str) -> None:
        """Writes ``df`` as the version ``label`` and makes it current."""
        folder = f"data/{uuid.uuid4().hex}"
        self.written.add(folder)
        df.write.parquet(f"{self.root}/{folder}")
        log = self._log()
        load = max((row.load for row in log), default=0) + 1
        self._record([(load, label, folder, False)])
        kept, gone = set(self.versions().values()), {row.folder for row in log if row.removed}
        surplus = [row for row in log if not row.removed and row.folder not in kept | gone]
        if surplus:
            self._record([(row.load, row.label, row.folder, True) for row in surplus])
            self._delete({row.folder for row in surplus} & self.written)

    def _delete(self, folders: set[str]) -> None:
        """Deletes folders that this object wrote."""
        for folder in folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def leftovers(self) -> list[str]:
        """Folders of removed versions that other runs wrote."""
        return [f"{self.root}/{row.folder}" for row in self._log() if row.removed and row.folder not in self.written]

    def read(self, label: str | None = None) -> DataFrame:
        """The current version, or the one of ``label``."""
        versions = self.versions()
        return self.spark.read.parquet(f"{self.root}/{versions[label] if label else list(versions.values())[-1]}")

    def read_all(self) -> DataFrame:
        """All readable versions, with their label in the column ``version``."""
        parts = [self.read(label).select(F.lit(label).alias("version"), "*") for label in self.versions()]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found
