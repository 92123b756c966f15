"""Structured Streaming jobs that keep published tables current.

Each job reads a landed table as a file stream with its declared schema and
handles every micro-batch in ``foreachBatch``: it merges the batch into keyed
tables kept as committed versions (:class:`SnapshotTable`), numbered by batch.
Progress lives in the stream's checkpoint. A batch replayed after a failure
reads only versions older than its own and rewrites its own version, so
replays change nothing, and the merge rules (the newest version of a bar, the
newest accepted document of a series) make the final tables independent of
arrival order and batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from commodex import schemas
from commodex.operators import bars as B
from commodex.operators import indicators as I
from commodex.operators.timeseries import demand_price_ytd
from commodex.plans.indicators import policy_rate_docs
from commodex.plans.publishing import MERGED_STORED, merged_table, upsert_bars
from commodex.session import spread, work_dir
from commodex.sinks.snapshots import SnapshotTable, whole_table
from commodex.sources.landed import Landing
from commodex.sources.payloads import indicator_json_scan

YTD_VOLUME = StructType([
    StructField("commodity_id", LongType()),
    StructField("month", DateType()),
    StructField("ytd_volume", LongType()),
])

SERIES_HEADS = StructType([
    StructField("var_id", LongType()),
    StructField("domain", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("doc_id", LongType()),
])

QUARANTINE = StructType([
    StructField("doc_id", LongType()),
    StructField("var_id", LongType()),
    StructField("domain", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status", schemas.INDICATOR_PAYLOADS["status"].dataType),
    StructField("reason", StringType()),
])


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def waiting_bars(target: str) -> SnapshotTable:
    """Bars whose fetch run or instrument has not landed yet, in a bucket per month of landing.

    A batch rewrites only the months from which bars are taken up or to which it adds some.
    """
    return SnapshotTable(f"{target}/waiting", schemas.FUTURES_BARS, F.date_format("fetched_at", "yyyy-MM"))


def _marked(bars: DataFrame, land: Landing) -> DataFrame:
    """``bars`` with ``ready``: whether both their fetch run and their instrument have landed."""
    runs = land.runs().select(F.col("run_id").alias("fetch_id"), F.lit(True).alias("run")).distinct()
    tickers = land.dim().select("ticker", F.lit(True).alias("instrument")).distinct()
    return (bars.join(runs, "fetch_id", "left").join(tickers, "ticker", "left")
            .select(*schemas.FUTURES_BARS.names, F.expr("run is not null and instrument is not null").alias("ready")))


def _with_waiting(batch: DataFrame, land: Landing, waiting: SnapshotTable, version: int) -> DataFrame:
    """The bars of a batch, and of earlier ones, whose run and instrument have landed; the others wait on."""
    spark = batch.sparkSession
    new = _marked(batch.select(*schemas.FUTURES_BARS.names), land)
    held = _marked(waiting.read(spark, before=version), land)
    touched = waiting.bucket_of(new.where("not ready").union(held.where("ready"))).select("_bucket").distinct()
    rest = _marked(waiting.read(spark, before=version, buckets=touched), land).union(new).where("not ready")
    waiting.commit(rest, version, buckets=touched)
    return held.union(new).where("ready").drop("ready")


def _stream_bars(land: Landing, waiting: SnapshotTable, handle, checkpoint: str, max_files: int | None,
                 available_now: bool):
    """Runs ``handle(bars, version)`` on every batch, and first on bars that can be taken up since the last one.

    Batches take odd versions. The even one after a batch is for bars that waited; doing it
    again starts from the same waiting bars, so it can be repeated.
    """
    spark, latest = land.spark, waiting.latest_version(land.spark)
    if latest is not None:
        version = latest + latest % 2
        if not _marked(waiting.read(spark, before=version), land).where("ready").isEmpty():
            handle(spark.createDataFrame([], schemas.FUTURES_BARS), version)
    return _run(land.stream("futures_bars", max_files), lambda batch, i: handle(batch, 2 * i + 1), checkpoint, available_now)


def _batch_winners(batch: DataFrame, land: Landing) -> DataFrame:
    prepared = B.known_bars_with_runs(batch, land.dim(), land.runs(), "inner")
    return B.latest_versions(prepared, ["commodity_id", "date"]).select(*MERGED_STORED.names)


def streaming_bar_upsert(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the merged daily price table at ``target`` current from streamed landed bars."""
    land = Landing(spark, landing)
    table, waiting = merged_table(target), waiting_bars(target)

    def handle(batch: DataFrame, version: int) -> None:
        upsert_bars(table, _batch_winners(_with_waiting(batch, land, waiting, version), land), version)

    return _stream_bars(land, waiting, handle, checkpoint, max_files_per_trigger, available_now)


def streaming_ytd_volume(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep year-to-date volume per commodity and month current from streamed landed bars.

    The merged daily table is kept as state beside the result; each batch
    recomputes only the commodity-years its bars touch, so a revised bar
    replaces its earlier volume instead of adding to it.
    """
    land = Landing(spark, landing)
    daily = merged_table(f"{target}/daily")
    ytd = SnapshotTable(f"{target}/ytd", YTD_VOLUME, F.year("month"))
    waiting = waiting_bars(target)

    def handle(batch: DataFrame, version: int) -> None:
        incoming = _batch_winners(_with_waiting(batch, land, waiting, version), land).persist()
        upsert_bars(daily, incoming, version)
        touched = incoming.select("commodity_id", F.year("date").alias("_year")).distinct()
        months = touched.select(F.explode(F.sequence(F.make_date("_year", F.lit(1), F.lit(1)),
                                                     F.make_date("_year", F.lit(12), F.lit(1)),
                                                     F.expr("interval 1 month"))).alias("date")).distinct()
        fresh = daily.read(spark, buckets=daily.bucket_of(months))
        affected = fresh.join(touched, (fresh["commodity_id"] == touched["commodity_id"])
                              & (F.year(fresh["date"]) == touched["_year"]), "left_semi")
        recomputed = demand_price_ytd(affected).select(*YTD_VOLUME.names)
        years = touched.select(F.col("_year").cast("string").alias("_bucket")).distinct()
        previous = ytd.read(spark, before=version, buckets=years)
        kept = previous.join(touched, (previous["commodity_id"] == touched["commodity_id"])
                             & (F.year(previous["month"]) == touched["_year"]), "left_anti")
        ytd.commit(kept.unionByName(recomputed), version, buckets=years)
        incoming.unpersist()

    return _stream_bars(land, waiting, handle, checkpoint, max_files_per_trigger, available_now)


def _newest_per_series(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("var_id", "domain").agg(
        F.max(F.struct("requested_at", "doc_id")).alias("h")).select(
        "var_id", "domain", F.col("h.requested_at").alias("requested_at"), F.col("h.doc_id").alias("doc_id"))


def streaming_indicator_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the long indicator observation table current from streamed landed documents.

    Rejected documents are written with their reason to ``<target>/quarantine``.
    A series is replaced only by a document newer than the one it came from.
    """
    land = Landing(spark, landing)
    variable = F.col("var_id")
    obs = SnapshotTable(f"{target}/observations", schemas.INDICATOR_OBSERVATIONS, variable)
    heads = SnapshotTable(f"{target}/heads", SERIES_HEADS, variable)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        gated = I.gated_indicator_docs(spread(batch, "doc_id")).persist()
        (gated.where(F.col("reason").isNotNull()).select(*QUARANTINE.names)
         .write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}"))
        accepted = gated.where(F.col("reason").isNull()).drop("reason")
        candidates = _newest_per_series(accepted)
        touched = heads.bucket_of(candidates).select("_bucket").distinct()
        previous_heads = heads.read(spark, before=version, buckets=touched)
        both = previous_heads.withColumn("_old", F.lit(True)).unionByName(
            candidates.withColumn("_old", F.lit(False)))
        newest = both.groupBy("var_id", "domain").agg(
            F.max(F.struct("requested_at", "doc_id", "_old")).alias("h")).select(
            "var_id", "domain", F.col("h.requested_at").alias("requested_at"),
            F.col("h.doc_id").alias("doc_id"), F.col("h._old").alias("_old"))
        changed = newest.where(~F.col("_old")).select("var_id", "domain", "doc_id")
        decoded = I.decode_observations(accepted.join(changed.select("doc_id"), "doc_id", "left_semi"))
        # A variable's bucket is rewritten whole: its unchanged regions are kept.
        kept = obs.read(spark, before=version, buckets=touched).join(
            changed.select("var_id", "domain"), ["var_id", "domain"], "left_anti")
        obs.commit(kept.unionByName(decoded), version, buckets=touched)
        heads.commit(newest.drop("_old"), version, buckets=touched)
        gated.unpersist()

    return _run(land.stream("indicator_payloads", max_files_per_trigger), handle, checkpoint, available_now)


def latest_snapshot_refresh(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the published policy-rate table equal to the newest accepted document.

    A batch whose newest accepted policy-rate document is not newer than the
    published one leaves the table as it is.
    """
    land = Landing(spark, landing)
    table = SnapshotTable(f"{target}/bi_rate", schemas.POLICY_RATE_TABLE)
    head = SnapshotTable(f"{target}/head", SERIES_HEADS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        accepted = (I.gated_indicator_docs(spread(policy_rate_docs(batch), "doc_id"))
                    .where(F.col("reason").isNull()).drop("reason"))
        candidate = _newest_per_series(accepted).first()
        if candidate is None:
            return
        current = head.read(spark, before=version).first()
        if current is not None and (current["requested_at"], current["doc_id"]) >= \
                (candidate["requested_at"], candidate["doc_id"]):
            return
        doc = accepted.where(F.col("doc_id") == candidate["doc_id"])
        table.commit(I.policy_rate_rows(indicator_json_scan(doc)), version, buckets=whole_table(spark))
        head.commit(spark.createDataFrame([tuple(candidate)], SERIES_HEADS), version)

    return _run(land.stream("indicator_payloads", max_files_per_trigger), handle, checkpoint, available_now)


def run_streaming_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed bars into a fresh merged daily table; returns the table."""
    work = work_dir(spark, "streaming_bar_upsert")
    streaming_bar_upsert(spark, root, f"{work}/table", f"{work}/checkpoint")
    return merged_table(f"{work}/table").read(spark).select(*schemas.MERGED_BARS.names)


def run_streaming_ytd_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed bars into year-to-date volumes; returns them."""
    work = work_dir(spark, "streaming_ytd_volume")
    streaming_ytd_volume(spark, root, f"{work}/state", f"{work}/checkpoint")
    return SnapshotTable(f"{work}/state/ytd", YTD_VOLUME).read(spark)


def run_streaming_indicator_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed documents into the observation table; returns it."""
    work = work_dir(spark, "streaming_indicator_ingest")
    streaming_indicator_ingest(spark, root, f"{work}/state", f"{work}/checkpoint")
    return SnapshotTable(f"{work}/state/observations", schemas.INDICATOR_OBSERVATIONS).read(spark)


def run_latest_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed documents into the published policy-rate table; returns it."""
    work = work_dir(spark, "latest_snapshot_refresh")
    latest_snapshot_refresh(spark, root, f"{work}/state", f"{work}/checkpoint")
    return SnapshotTable(f"{work}/state/bi_rate", schemas.POLICY_RATE_TABLE).read(spark)

