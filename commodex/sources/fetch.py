"""Fetching provider and statistics-service responses in parallel.

``payload_fetch`` takes a DataFrame of locations (URLs) and returns one row per
location with the response status and body. Requests run on executors, in
parallel across partitions and, within a partition, across a small thread
pool, so a list of thousands of tickers or indicator series is fetched by the
cluster rather than one request at a time. The fetcher is pluggable; the
default speaks any scheme ``urllib`` knows (``https``, ``http``, ``file``).
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from commodex.session import work_dir

FETCH_SCHEMA = "location string, status int, body string"

Fetcher = Callable[[str, float], tuple[int, str]]


def urllib_fetcher(location: str, timeout: float) -> tuple[int, str]:
    """``(status, body)`` of one GET; status 0 with the error text when no response came."""
    try:
        with urllib.request.urlopen(location, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError) as err:
        return 0, str(getattr(err, "reason", err))


def responses(locations: DataFrame, fetcher: Fetcher = urllib_fetcher, timeout: float = 30.0, threads: int = 8) -> DataFrame:
    """``locations`` with status, body and requested_at (UTC) of one request each.

    A fetcher that raises counts as status 0 with the error's text, so no location stops the others.
    """
    schema = StructType(locations.schema.fields + StructType.fromDDL("status int, body string, requested_at timestamp_ntz").fields)

    def ask(location: str) -> tuple[int, str, datetime]:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            return *fetcher(location, timeout), now
        except Exception as err:
            return 0, str(err), now

    def fetch_batches(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, 8 * threads):  # so many locations and bodies are Python objects at once
                    part = batch.slice(start, 8 * threads)
                    status, body, asked_at = zip(*pool.map(ask, part.column("location").to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(status, pa.int32()), pa.array(body, pa.string()), pa.array(asked_at, pa.timestamp("us"))],
                        names=schema.names)

    return locations.mapInArrow(fetch_batches, schema)


def payload_fetch(locations: DataFrame, fetcher: Fetcher = urllib_fetcher, timeout: float = 30.0,
                  threads: int = 8, partitions: int | None = None) -> DataFrame:
    """One ``location, status, body`` row per input location, fetched on executors."""
    asked = locations.select("location")
    return responses(asked.repartition(partitions) if partitions else asked, fetcher, timeout, threads).select(
        "location", "status", "body")


def fetch_and_land(locations: DataFrame, table: str, fetcher: Fetcher = urllib_fetcher, timeout: float = 30.0,
                   threads: int = 8) -> None:
    """Requests every location once and appends the responses to the landed table at ``table``.

    A landed row has a new ``doc_id``, the columns of ``locations`` but ``location``, and
    requested_at, status and body; errors land like other responses. Responses are first
    written to the session's shared folder: a repeated task asks again, but only one of its
    answers lands. Ids go on from the table's largest; one run at a time may append to a table.
    """
    spark, staged = locations.sparkSession, work_dir(locations.sparkSession, "responses")
    answered = responses(locations, fetcher, timeout, threads).drop("location")
    answered.write.parquet(staged)
    rows = spark.read.schema(answered.schema).parquet(staged).select("*", F.col("_metadata.file_path").alias("_file"),
                                                                      F.col("_metadata.row_index").alias("_row"))
    try:
        last = spark.read.schema("doc_id long").parquet(table).agg(F.max("doc_id")).first()[0] or 0
    except AnalysisException:  # the first responses of this table
        last = 0
    # One row per file.
    files = rows.groupBy("_file").agg(F.count("*").alias("rows")).withColumn(
        "before", F.sum("rows").over(Window.orderBy("_file")) - F.col("rows"))
    carried = [c for c in answered.columns if c not in ("requested_at", "status", "body")]
    (rows.join(files, "_file").select((F.col("before") + F.col("_row") + last + 1).alias("doc_id"), *carried,
                                      "requested_at", "status", "body").write.mode("append").parquet(table))


class PayloadDataSource(DataSource):
    """``spark.read.format("payloads")``: fetch a fixed list of locations.

    Options: ``locations`` (a JSON list of URLs), ``timeout`` (seconds) and
    ``per_partition`` (locations fetched by one task, default 1). Each input
    partition is fetched by one task, so the list is fetched in parallel.
    Register once per session with ``spark.dataSource.register(PayloadDataSource)``.
    """

    @classmethod
    def name(cls) -> str:
        return "payloads"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> "PayloadReader":
        return PayloadReader(self.options)


class LocationBatch(InputPartition):
    """The locations one task fetches."""

    def __init__(self, locations: list[str]):
        super().__init__(locations)
        self.locations = locations


class PayloadReader(DataSourceReader):
    """Splits the location list into batches and fetches each batch in its task."""

    def __init__(self, options: dict):
        self.locations = json.loads(options.get("locations", "[]"))
        self.timeout = float(options.get("timeout", 30))
        self.per_partition = max(1, int(options.get("per_partition", 1)))

    def partitions(self) -> list[LocationBatch]:
        step = self.per_partition
        return [LocationBatch(self.locations[i:i + step]) for i in range(0, len(self.locations), step)]

    def read(self, partition: LocationBatch):
        for location in partition.locations:
            status, body = urllib_fetcher(location, self.timeout)
            yield location, status, body
