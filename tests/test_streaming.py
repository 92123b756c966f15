"""Streaming jobs end equal to their batch counterparts, whatever the arrival order.

The landing copy lands the newest runs and documents first and older ones
later, one file per append, and each job reads one file per micro-batch; part
of the files arrive only after a stop, so every job is also restarted.
"""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from commodex import schemas
from commodex.operators import bars as B
from commodex.operators import indicators as I
from commodex.operators.timeseries import demand_price_ytd
from commodex.plans.indicators import policy_rate_series
from commodex.plans.publishing import merged_table
from commodex.sinks.snapshots import SnapshotTable
from commodex.sources.landed import Landing
from commodex.streaming import jobs as S
from conftest import spark_rows

STATIC = ["commodity_dim", "fetch_runs", "fx_quotes", "indicator_catalog", "table_payloads"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_newest_first(df, key: str, parts: int):
    """Groups of rows by ``key`` value, the highest values first."""
    keys = sorted((r[0] for r in df.select(key).distinct().collect()), reverse=True)
    size = max(1, math.ceil(len(keys) / parts))
    return [keys[i:i + size] for i in range(0, len(keys), size)]


def append_group(df, key, group, path):
    df.where(F.col(key).isin(group)).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def late_landing(spark, sf01):
    """A landing copy and the groups of bars and documents still to arrive."""
    dst = scratch()
    for table in STATIC:
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{dst}/{table}.parquet")
    bars = spark.read.schema(schemas.FUTURES_BARS).parquet(f"{sf01}/futures_bars.parquet")
    docs = spark.read.schema(schemas.INDICATOR_PAYLOADS).parquet(f"{sf01}/indicator_payloads.parquet")
    bar_groups = split_newest_first(bars, "fetch_id", 4)
    doc_groups = split_newest_first(docs, "doc_id", 4)
    # The first two groups land before the first start; the rest after a stop.
    for g in bar_groups[:2]:
        append_group(bars, "fetch_id", g, f"{dst}/futures_bars.parquet")
    for g in doc_groups[:2]:
        append_group(docs, "doc_id", g, f"{dst}/indicator_payloads.parquet")

    def land_rest():
        for g in bar_groups[2:]:
            append_group(bars, "fetch_id", g, f"{dst}/futures_bars.parquet")
        for g in doc_groups[2:]:
            append_group(docs, "doc_id", g, f"{dst}/indicator_payloads.parquet")

    return dst, land_rest


@pytest.fixture(scope="module")
def streamed(spark, late_landing):
    """Runs every streaming job twice: before and after the late groups land."""
    dst, land_rest = late_landing
    work = scratch()
    jobs = {
        "bars": S.streaming_bar_upsert, "ytd": S.streaming_ytd_volume,
        "indicators": S.streaming_indicator_ingest, "policy": S.latest_snapshot_refresh,
    }
    for name, job in jobs.items():
        job(spark, dst, f"{work}/{name}/target", f"{work}/{name}/checkpoint", max_files_per_trigger=1)
    land_rest()
    for name, job in jobs.items():
        job(spark, dst, f"{work}/{name}/target", f"{work}/{name}/checkpoint", max_files_per_trigger=1)
    return work


def rows_equal(a, b):
    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return sorted(map(norm, a)) == sorted(map(norm, b))


def test_bar_upsert_equals_batch_merge(spark, sf01, streamed):
    land = Landing(spark, sf01)
    batch = B.daily_bars(land.bars(), land.dim(), land.runs())
    stream = merged_table(f"{streamed}/bars/target").read(spark).select(*schemas.MERGED_BARS.names)
    assert rows_equal(spark_rows(stream), spark_rows(batch))
    assert merged_table(f"{streamed}/bars/target").latest_version(spark) >= 3


def test_bars_wait_for_their_run_and_instrument(spark, sf01):
    land, folder, work = Landing(spark, sf01), scratch(), scratch()
    early = {"commodity_dim": F.col("commodity_id") % 2 == 0, "fetch_runs": F.col("run_id") % 3 > 0}
    land.bars().write.parquet(f"{folder}/futures_bars.parquet")
    for table, rule in early.items():
        land.read(table).where(rule).write.parquet(f"{folder}/{table}.parquet")
    for table in [None, *early]:
        if table:
            land.read(table).where(~early[table]).write.mode("append").parquet(f"{folder}/{table}.parquet")
        S.streaming_bar_upsert(spark, folder, f"{work}/target", f"{work}/checkpoint")
    merged = merged_table(f"{work}/target").read(spark).select(*schemas.MERGED_BARS.names)
    assert rows_equal(spark_rows(merged), spark_rows(B.daily_bars(land.bars(), land.dim(), land.runs())))
    left = S.waiting_bars(f"{work}/target").read(spark)
    assert left.count() == land.bars().join(land.dim(), "ticker", "left_anti").count()


def test_ytd_volume_equals_batch(spark, sf01, streamed):
    land = Landing(spark, sf01)
    batch = demand_price_ytd(B.daily_bars(land.bars(), land.dim(), land.runs())) \
        .select("commodity_id", "month", "ytd_volume")
    stream = SnapshotTable(f"{streamed}/ytd/target/ytd", S.YTD_VOLUME).read(spark)
    assert rows_equal(spark_rows(stream), spark_rows(batch))


def test_indicator_ingest_equals_warehouse(spark, sf01, streamed):
    batch = I.indicator_warehouse(Landing(spark, sf01).indicator_docs())
    stream = SnapshotTable(f"{streamed}/indicators/target/observations",
                           schemas.INDICATOR_OBSERVATIONS).read(spark)
    assert rows_equal(spark_rows(stream), spark_rows(batch))
    quarantined = spark.read.parquet(f"{streamed}/indicators/target/quarantine")
    gated = I.gated_indicator_docs(Landing(spark, sf01).indicator_docs())
    assert quarantined.count() == gated.where(F.col("reason").isNotNull()).count()


def test_snapshot_refresh_keeps_newest_document(spark, sf01, streamed):
    batch = policy_rate_series(Landing(spark, sf01).indicator_docs())
    stream = SnapshotTable(f"{streamed}/policy/target/bi_rate", schemas.POLICY_RATE_TABLE).read(spark)
    assert rows_equal(spark_rows(stream), spark_rows(batch))


def test_registered_ytd_stream_matches_sql(spark, sf01):
    from commodex.plans.analytics import YEAR_TO_DATE_VOLUME_SQL
    from conftest import duck, sql_rows

    got = spark_rows(S.run_streaming_ytd_volume(spark, sf01))
    assert rows_equal(got, sql_rows(duck(sf01), YEAR_TO_DATE_VOLUME_SQL))
