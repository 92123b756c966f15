"""Jobs that write: the three published tables, the merged price table, the
warehouses, the quality split, exports and the daily refresh.

Every job here writes into the folder it is given, or, when run from a
landing folder alone, into a fresh folder under the session's shared
checkpoint root, and returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from commodex import schemas
from commodex.operators import bars as B
from commodex.operators import html_tables as T
from commodex.operators import indicators as I
from commodex.plans.indicators import policy_rate_docs, policy_rate_series
from commodex.plans.prices import commodity_prices
from commodex.session import work_dir
from commodex.sinks.csv import csv_sink, read_csv
from commodex.sinks.snapshots import SnapshotTable
from commodex.sinks.tables import ParquetTarget, TableTarget, table_replace_sink, typed
from commodex.sinks.versions import VersionedTable
from commodex.sources.landed import Landing

PRICE_TABLE = "yf_rate"
POLICY_RATE_TABLE = "bi_rate"
INFLATION_TABLE = "inflasi_rate"

# The merged table as stored: the published columns plus the run start that
# decides which landed version wins.
MERGED_STORED = StructType(schemas.MERGED_BARS.fields + [StructField("started_at", TimestampNTZType())])
MERGED_RUNS = StructType([StructField("run_id", LongType()), StructField("landed", LongType())])


class ExtractFailed(Exception):
    """The source of a published table yielded nothing to publish."""


class PublishFailed(Exception):
    """At least one table failed to publish; ``report`` holds every table's outcome."""

    def __init__(self, report: list[tuple[str, int, str]], errors: dict[str, BaseException]):
        super().__init__(f"tables failed: {', '.join(errors)}")
        self.report = report
        self.errors = errors


def extracted(docs: DataFrame, what: str) -> None:
    """Raises :class:`ExtractFailed` when no document was accepted."""
    if docs.limit(1).count() == 0:
        raise ExtractFailed(f"{what}: no accepted document")


def publish_tables(spark: SparkSession, tables: list[tuple[str, Callable[[], DataFrame]]],
                   target: TableTarget) -> DataFrame:
    """Build and replace each table in order; report ``table, rows, status``.

    Each table is built once and staged with ``checkpoint()`` in the session's
    shared checkpoint folder; only a complete build replaces the target. A build
    without rows is a valid, empty table; a failed extract raises in its build and
    never touches the published table. A table whose build or write fails is
    reported as failed and the next one is still tried; after all of them
    :class:`PublishFailed` is raised if any failed.
    """
    report: list[tuple[str, int, str]] = []
    errors: dict[str, BaseException] = {}
    for name, build in tables:
        try:
            staged = build().checkpoint()
            rows = staged.count()
            target.replace(staged, name)
            report.append((name, rows, "ok"))
        except Exception as exc:
            report.append((name, 0, "failed"))
            errors[name] = exc
    if errors:
        raise PublishFailed(report, errors)
    return spark.createDataFrame(report, schemas.PUBLISH_REPORT)


def published_builders(land: Landing, as_of=None) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The three published tables, in publishing order, as deferred builds."""
    def policy_rate() -> DataFrame:
        docs = policy_rate_docs(land.indicator_docs())
        extracted(I.gated_indicator_docs(docs).where(F.col("reason").isNull()), POLICY_RATE_TABLE)
        return policy_rate_series(land.indicator_docs())

    def inflation() -> DataFrame:
        extracted(T.newest_accepted_tables(land.table_docs(), 1), INFLATION_TABLE)
        return T.inflation_series(land.table_docs())

    return [
        (PRICE_TABLE, lambda: commodity_prices(land.bars(), land.dim(), land.runs(), as_of=as_of)),
        (POLICY_RATE_TABLE, policy_rate),
        (INFLATION_TABLE, inflation),
    ]


def full_refresh(spark: SparkSession, landing: str, target: TableTarget, as_of=None) -> DataFrame:
    """The daily entry point: build and publish the price, policy-rate and inflation tables.

    Every run replaces all three, so running it again on the same landing
    leaves every table unchanged. A table whose extract yields nothing is not
    replaced.
    """
    return publish_tables(spark, published_builders(Landing(spark, landing), as_of), target)


def merge_bars(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` merged rows into ``current`` by commodity and day.

    Both sides carry ``started_at``; the newest version wins, so the result is
    the same whatever order batches are merged in, and merging a batch again
    changes nothing.
    """
    both = current.select(*MERGED_STORED.names).unionByName(incoming.select(*MERGED_STORED.names))
    return B.latest_versions(both, ["commodity_id", "date"]).select(*MERGED_STORED.names)


def merged_table(root: str) -> SnapshotTable:
    """The long-lived merged daily table, bucketed by calendar year.

    Fetch runs re-fetch trailing windows of about a year, so a run touches one
    or two year buckets; a finer bucket would multiply small files without
    saving rewrites.
    """
    return SnapshotTable(root, MERGED_STORED, F.year("date"))


def upsert_bars(table: SnapshotTable, incoming: DataFrame, version: int) -> None:
    """Merge ``incoming`` into ``table`` as ``version``, rewriting only the buckets it touches."""
    spark = incoming.sparkSession
    if table.latest_version(spark, before=version) is None:
        # A first load has nothing to merge with; incoming is one row per key.
        table.commit(incoming, version)
        return
    held = incoming.storageLevel.useMemory  # by the caller, who lets go of it
    incoming = incoming if held else incoming.persist()
    try:
        touched = table.bucket_of(incoming).select("_bucket").distinct()
        current = table.read(spark, before=version, buckets=touched)
        table.commit(merge_bars(current, incoming), version)
    finally:
        if not held:
            incoming.unpersist()


def commit_size(backlog: int) -> int:
    """Runs merged by one commit, for three commits of any long backlog."""
    return max(1_000, -(-backlog // 3))


def bars_merge_upsert(spark: SparkSession, landing: str, target_root: str, runs_per_commit: int | None = None) -> DataFrame:
    """Merge every landed run not merged yet into the long-lived daily table.

    Beside the table stands how many rows of known instruments each run had when it was
    merged: a run with more of them is merged again, which changes nothing for its earlier
    rows. Runs are committed in groups, oldest first, so a restart repeats one group at most.
    A group has ``runs_per_commit`` runs, or else a third of the backlog and at least 1,000:
    each commit rewrites the years it touches, so their number must not grow with the backlog.
    Rows wait in the landing until their run and their instrument are known. Returns the
    table as it now is.
    """
    land = Landing(spark, landing)
    table = merged_table(f"{target_root}/table")
    merged_runs = SnapshotTable(f"{target_root}/runs", MERGED_RUNS)
    landed = B.known_ticker_semi_join(land.bars(), land.dim()).groupBy(F.col("fetch_id").alias("run_id")).agg(F.count("*").alias("landed"))
    runs = land.runs().groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    done = merged_runs.read(spark)
    pending = (landed.join(runs, "run_id").join(done.withColumnRenamed("landed", "merged"), "run_id", "left")
               .where("merged is null or merged != landed"))
    # One row per fetch run, so the list is short.
    backlog = [(r["run_id"], r["landed"]) for r in pending.orderBy("started_at", "run_id").collect()]
    runs_per_commit = runs_per_commit or commit_size(len(backlog))
    for start in range(0, len(backlog), runs_per_commit):
        group = spark.createDataFrame(backlog[start:start + runs_per_commit], MERGED_RUNS)
        ids = [run_id for run_id, _ in backlog[start:start + runs_per_commit]]
        bars = land.bars().where(F.col("fetch_id").between(min(ids), max(ids))).join(group.select(F.col("run_id").alias("fetch_id")), "fetch_id", "left_semi")
        incoming = B.latest_versions(B.known_bars_with_runs(bars, land.dim(), land.runs(), "inner"),
                                     ["commodity_id", "date"])
        version = (table.latest_version(spark) or 0) + 1
        upsert_bars(table, incoming, version)
        ledger = merged_runs.read(spark).join(group, "run_id", "left_anti").unionByName(group)
        merged_runs.commit(ledger, (merged_runs.latest_version(spark) or 0) + 1)
    return table.read(spark).select(*schemas.MERGED_BARS.names)


def quality_split(bars: DataFrame, dim: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with reason) in one pass.

    Both tables come from one scan: rows are written partitioned by outcome,
    ``<root>/outcome=clean`` and ``<root>/outcome=quarantine``.
    """
    spark = bars.sparkSession
    checked = B.with_quality_reason(bars, dim)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    stored = StructType(schemas.FUTURES_BARS.fields + [StructField("reason", schemas.FUTURES_BARS["ticker"].dataType)])

    def part(outcome_name: str) -> DataFrame:
        try:
            return spark.read.schema(stored).parquet(f"{root}/outcome={outcome_name}")
        except AnalysisException:
            return spark.createDataFrame([], stored)

    return part("clean").drop("reason"), part("quarantine")


def write_indicator_warehouse(docs: DataFrame, path: str) -> DataFrame:
    """Write the indicator observation table partitioned by variable; read it back.

    A variable's rows are brought together first: otherwise every task would write a file for
    each variable it holds a region of.
    """
    spark = docs.sparkSession
    I.indicator_warehouse(docs).hint("rebalance", "var_id").write.mode("overwrite").partitionBy("var_id").parquet(path)
    return typed(spark.read.parquet(path), schemas.INDICATOR_OBSERVATIONS)


def write_inflation_warehouse(docs: DataFrame, path: str) -> DataFrame:
    """Write the long inflation table; read it back."""
    spark = docs.sparkSession
    T.inflation_warehouse(docs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_commodity_prices(spark: SparkSession, root: str) -> DataFrame:
    """Build the price table and replace the published ``yf_rate``; returns it read back."""
    land = Landing(spark, root)
    target = ParquetTarget(work_dir(spark, "published"))
    return table_replace_sink(commodity_prices(land.bars(), land.dim(), land.runs()), PRICE_TABLE, target)


def run_price_table_versions(spark: SparkSession, root: str, loads: int = 5, keep: int = 3) -> DataFrame:
    """Replays the price table's loads of the last trading days; the versions that remain, by ``as_of``."""
    land = Landing(spark, root)
    table = VersionedTable(spark, work_dir(spark, "price_versions"), keep)
    days = (B.known_ticker_semi_join(land.bars(), land.dim()).select(B.trading_day(F.col("Date")).alias("day")).distinct()
            .orderBy(F.desc("day")).limit(loads).collect())
    for day in sorted(row.day for row in days):
        table.load(commodity_prices(land.bars(), land.dim(), land.runs(), as_of=day), day.isoformat())
    if not days:
        return spark.createDataFrame([], StructType([StructField("as_of", DateType()), *schemas.PRICE_TABLE.fields]))
    return table.read_all().withColumn("version", F.to_date("version")).withColumnRenamed("version", "as_of")


def run_policy_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Build the policy-rate table and replace the published ``bi_rate``; returns it read back."""
    target = ParquetTarget(work_dir(spark, "published"))
    return table_replace_sink(policy_rate_series(Landing(spark, root).indicator_docs()), POLICY_RATE_TABLE, target)


def run_inflation_series(spark: SparkSession, root: str) -> DataFrame:
    """Build the inflation table and replace the published ``inflasi_rate``; returns it read back."""
    target = ParquetTarget(work_dir(spark, "published"))
    return table_replace_sink(T.inflation_series(Landing(spark, root).table_docs()), INFLATION_TABLE, target)


def run_table_replace_sink(spark: SparkSession, root: str) -> DataFrame:
    """Replace the bi_rate table with the policy-rate series; returns it read back."""
    target = ParquetTarget(work_dir(spark, "table_replace_sink"))
    return table_replace_sink(policy_rate_series(Landing(spark, root).indicator_docs()), POLICY_RATE_TABLE, target)


def run_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Export the price table as CSV with a header; returns the export read back."""
    land = Landing(spark, root)
    path = work_dir(spark, "csv_sink")
    csv_sink(commodity_prices(land.bars(), land.dim(), land.runs()), path)
    return read_csv(spark, path, schemas.PRICE_TABLE)


def run_publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three tables in order; returns each table's row count and status."""
    target = ParquetTarget(work_dir(spark, "publish_tables"))
    return publish_tables(spark, published_builders(Landing(spark, root)), target)


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh of yf_rate, bi_rate and inflasi_rate; returns the report."""
    return full_refresh(spark, root, ParquetTarget(work_dir(spark, "full_refresh")))


def run_bars_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landed run into a fresh long-lived daily table; returns the table."""
    return bars_merge_upsert(spark, root, work_dir(spark, "bars_merge_upsert"))


def run_bar_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split landed bars into clean and quarantined tables; returns the quarantine."""
    land = Landing(spark, root)
    _, quarantine = quality_split(land.bars(), land.dim(), work_dir(spark, "bar_quality"))
    return quarantine


def run_indicator_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Observations of the newest accepted document of every variable and region."""
    return write_indicator_warehouse(Landing(spark, root).indicator_docs(), work_dir(spark, "indicator_warehouse"))


def run_inflation_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Newest accepted inflation table of every region as one long monthly table."""
    return write_inflation_warehouse(Landing(spark, root).table_docs(), work_dir(spark, "inflation_warehouse"))
