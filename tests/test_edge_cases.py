"""Edge cases on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import tempfile

from commodex import schemas
from commodex.operators import bars as B
from commodex.operators import timeseries as TS
from commodex.plans.prices import commodity_prices, union_histories
from commodex.sinks.snapshots import SnapshotTable
from commodex.streaming import jobs as S
from conftest import spark_rows

T0 = dt.datetime(2021, 12, 30, 5, 0)
# Made-up instrument and run for the tests below.
DIM = [(1, "AA=F", "a", "metals", None, "USD", dt.date(2020, 1, 1), None)]
RUNS = [(1, dt.datetime(2022, 1, 10), None, "success", "1y", ["AA=F"])]


def bars_frame(spark, rows):
    full = [(t, T0 + dt.timedelta(days=d), o, h, lo, c, v, 1, dt.datetime(2022, 1, 10, 1)) for t, d, o, h, lo, c, v in rows]
    return spark.createDataFrame(full, schemas.FUTURES_BARS)


def test_only_unknown_tickers_give_a_typed_empty_price_table(spark):
    bars = bars_frame(spark, [("XX=F", 0, 1.0, 1.0, 1.0, 1.0, 5), ("aa=f", 1, 1.0, 1.0, 1.0, 1.0, 5)])
    out = commodity_prices(bars, spark.createDataFrame(DIM, schemas.COMMODITY_DIM),
                           spark.createDataFrame(RUNS, schemas.FETCH_RUNS))
    assert out.collect() == []
    assert out.schema == schemas.PRICE_TABLE


def test_union_of_the_same_history_keeps_every_row_twice(spark):
    bars = bars_frame(spark, [("AA=F", 0, 1.0, 2.0, 0.5, 1.5, 5), ("AA=F", 0, 1.0, 2.0, 0.5, 1.5, 5)])
    assert union_histories(bars, bars).count() == 4


def daily_frame(spark, rows):
    return spark.createDataFrame(
        [(1, d, None, c, None, None, v, 1, None) for d, c, v in rows], schemas.MERGED_BARS)


def test_year_to_date_totals_reset_in_january(spark):
    daily = daily_frame(spark, [(dt.date(2021, 12, 30), 10.0, 5), (dt.date(2021, 12, 31), 20.0, 7),
                                (dt.date(2022, 1, 3), 40.0, 1), (dt.date(2022, 1, 4), None, None)])
    got = sorted(spark_rows(TS.demand_price_ytd(daily)))
    assert got == [(1, dt.date(2021, 12, 1), 12, 15.0), (1, dt.date(2022, 1, 1), 1, 40.0)]


def test_first_bar_and_zero_previous_close_give_null_returns(spark):
    daily = daily_frame(spark, [(dt.date(2022, 1, 3), 0.0, 1), (dt.date(2022, 1, 4), 5.0, 1),
                                (dt.date(2022, 1, 5), float("nan"), 1), (dt.date(2022, 1, 6), 6.0, 1)])
    got = {r[1]: r[2] for r in spark_rows(TS.price_fluctuation(daily))}
    assert got == {dt.date(2022, 1, 3): None, dt.date(2022, 1, 4): None,
                   dt.date(2022, 1, 5): None, dt.date(2022, 1, 6): None}


def test_streaming_rerun_without_new_files_changes_nothing(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.latest_snapshot_refresh(spark, sf01, f"{work}/t", f"{work}/c")
    table = SnapshotTable(f"{work}/t/bi_rate", schemas.POLICY_RATE_TABLE)
    before = (table.latest_version(spark), sorted(spark_rows(table.read(spark))))
    S.latest_snapshot_refresh(spark, sf01, f"{work}/t", f"{work}/c")
    assert (table.latest_version(spark), sorted(spark_rows(table.read(spark)))) == before


def test_clean_daily_treats_nan_as_missing(spark):
    daily = daily_frame(spark, [(dt.date(2022, 1, 3), float("nan"), 1)])
    assert spark_rows(B.clean_daily(daily).select("close")) == [(None,)]


def test_bars_landed_in_ticker_folders_read_the_same(spark, sf01):
    from pyspark.sql import functions as F

    from commodex.plans import prices

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("commodity_dim", "fetch_runs"):
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{landing}/{table}.parquet")
    bars = spark.read.parquet(f"{sf01}/futures_bars.parquet")
    bars.write.partitionBy("ticker").parquet(f"{landing}/futures_bars.parquet")
    for job in (prices.run_commodity_prices, prices.run_known_ticker_semi_join):
        assert sorted(map(str, spark_rows(job(spark, landing)))) == sorted(map(str, spark_rows(job(spark, sf01))))
    listed = prices.price_history_scan(spark.read.schema(schemas.FUTURES_BARS).parquet(f"{landing}/futures_bars.parquet"),
                                       spark.read.parquet(f"{landing}/commodity_dim.parquet"), tickers=["QAU=F"])
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan and "QAU=F" in plan
    assert listed.where(F.col("ticker") != "QAU=F").count() == 0
