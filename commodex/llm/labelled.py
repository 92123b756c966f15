"""Bounded samples of labelled documents that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of doc_id: the same ones on every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def labelled_rows(labels: DataFrame, label: str, learnable: Column) -> DataFrame:
    """doc_id and label (0 or 1) of the rows to learn from.

    Rows without id or label are left out; of several rows of a document the highest counts.
    """
    return (labels.where(learnable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
