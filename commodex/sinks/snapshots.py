"""Keyed tables kept as numbered, committed versions in a shared folder.

Plain Parquet has no in-place merge, so an upserted table is kept as
versions. Rows are grouped into buckets (for example the calendar year of a
daily price, or one indicator series); a version rewrites only the buckets it
changes, under ``<root>/data/v<version>/bucket=<b>``, and ``<root>/_commits``
records which buckets each version wrote, once its files are complete. A
reader takes every bucket from the newest committed version that wrote it, so
a half-written version is never seen, and an upsert costs the buckets it
touches rather than the whole table. Writing the same version again (a
replayed batch) overwrites it with the same content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS_SCHEMA = "version long, bucket string"
WHOLE_TABLE = "all"


def whole_table(spark: SparkSession) -> DataFrame:
    """The bucket list of a table that is kept in one bucket."""
    return spark.createDataFrame([(WHOLE_TABLE,)], "_bucket string")


@dataclass(frozen=True)
class SnapshotTable:
    """A keyed table of ``schema``; ``bucket`` maps a row to its bucket (one bucket when None)."""

    root: str
    schema: StructType
    bucket: Column | None = None

    def _base(self) -> str:
        return self.root.rstrip("/")

    def _data(self, version: int) -> str:
        return f"{self._base()}/data/v{version:012d}"

    def _commits(self) -> str:
        return f"{self._base()}/_commits"

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", (self.bucket if self.bucket is not None else F.lit(WHOLE_TABLE)).cast("string"))

    def _log(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        try:
            log = spark.read.schema(COMMITS_SCHEMA).parquet(self._commits())
        except AnalysisException:
            return None
        return log.where(F.col("version") < before) if before is not None else log

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest committed version, or the newest below ``before``."""
        log = self._log(spark, before)
        return None if log is None else log.agg(F.max("version").alias("v")).first()["v"]

    def current_buckets(self, spark: SparkSession, before: int | None = None) -> list[tuple[str, int]]:
        """``(bucket, version)`` of the copy a reader uses for each bucket.

        The commit log has one row per bucket written, so it is small next to
        the table; only this bucket list reaches the Spark driver.
        """
        log = self._log(spark, before)
        if log is None:
            return []
        latest = log.groupBy("bucket").agg(F.max("version").alias("version"))
        return [(r["bucket"], r["version"]) for r in latest.collect()]

    def read(self, spark: SparkSession, before: int | None = None, buckets: DataFrame | None = None) -> DataFrame:
        """The table as of the newest committed versions (below ``before`` if given).

        ``buckets`` (a frame with a ``_bucket`` column) limits the read to those buckets.
        """
        current = self.current_buckets(spark, before)
        if buckets is not None and current:
            wanted = {r["_bucket"] for r in buckets.select("_bucket").distinct().collect()}
            current = [(b, v) for b, v in current if b in wanted]
        if not current:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self._data(v)}/bucket={b}" for b, v in current]
        return spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, version: int, buckets: DataFrame | None = None) -> None:
        """Write ``df`` as ``version`` and record the buckets it covers.

        ``buckets`` (a frame with a ``_bucket`` column) names buckets that this
        version replaces even where ``df`` has no row left for them. Rows are
        written from the partitions they are in, sorted by bucket: each task
        writes one file per bucket it holds, and a large bucket is never
        gathered into a single task. The buckets recorded are read back from
        the files just written, so ``df`` is computed once.
        """
        spark = df.sparkSession
        path = self._data(version)
        rows = self.bucket_of(df.select(*self.schema.names)).withColumnRenamed("_bucket", "bucket")
        rows.sortWithinPartitions("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        stored = StructType(self.schema.fields + [StructField("bucket", StringType())])
        written = {r["bucket"] for r in spark.read.schema(stored).parquet(path).select("bucket").distinct().collect()}
        wanted = set(written)
        if buckets is not None:
            wanted |= {r["_bucket"] for r in buckets.select("_bucket").distinct().collect()}
        for bucket in sorted(wanted - written):
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{path}/bucket={bucket}")
        if wanted:
            log = spark.createDataFrame([(version, b) for b in sorted(wanted)], COMMITS_SCHEMA)
            log.write.mode("append").parquet(self._commits())
