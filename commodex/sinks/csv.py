"""CSV export with a header line, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into ``path``, replacing its content.

    Nulls are written as empty fields and NaN as ``NaN``, which the reader
    turns back into null and NaN.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV folder back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
