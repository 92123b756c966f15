"""Readers of the landing area.

The landing area is one folder holding a Parquet dataset per table
(``futures_bars.parquet``, ``fetch_runs.parquet`` and so on); a dataset may be a
single file or a folder of files. Every read declares its schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commodex import schemas
from commodex.session import spread


def _stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources list a folder; a glob lets the same reader follow a
    landed dataset that is a single file or a folder of files.
    """
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class Landing:
    """The landed tables under ``root``, read with declared schemas."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED[table]).parquet(self.path(table))

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.LANDED[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(_stream_glob(self.path(table)))

    def bars(self) -> DataFrame:
        return self.read("futures_bars")

    def dim(self) -> DataFrame:
        return self.read("commodity_dim")

    def runs(self) -> DataFrame:
        return self.read("fetch_runs")

    def quotes(self) -> DataFrame:
        return self.read("fx_quotes")

    def catalog(self) -> DataFrame:
        return self.read("indicator_catalog")

    def indicator_docs(self) -> DataFrame:
        """Coded-statistics documents, spread over the cores for parsing (see :func:`spread`)."""
        return spread(self.read("indicator_payloads"), "doc_id")

    def table_docs(self) -> DataFrame:
        """Static-table documents, spread over the cores for parsing (see :func:`spread`)."""
        return spread(self.read("table_payloads"), "doc_id")
