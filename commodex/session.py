"""Session-level helpers: shared work folders and spreading of few large rows.

Jobs that write intermediate or published tables for their own use put them
under the shared folder the cluster names in ``spark.checkpoint.dir``; a
machine-local temporary folder would vanish with an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a folder "
            "that every executor and the Spark driver can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/commodex/{name}/{uuid.uuid4().hex}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` over the cluster when it has fewer partitions than cores.

    Landed documents are few and large next to price rows, and a small landing
    can arrive as a single Parquet row group; parsing them in one task would
    leave the cluster idle. A landing already split finer is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def empty_like(spark: SparkSession, schema) -> DataFrame:
    """A typed empty frame."""
    return spark.createDataFrame([], schema)
