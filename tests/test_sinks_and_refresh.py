"""Sinks and the daily refresh: round trips, replace semantics, failure handling, reruns."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from commodex import schemas
from commodex.operators.bars import daily_bars
from commodex.plans import publishing as PUB
from commodex.plans.prices import commodity_prices
from commodex.sinks.csv import csv_sink, read_csv
from commodex.sinks.snapshots import SnapshotTable
from commodex.sinks.tables import JdbcTarget, ParquetTarget, table_replace_sink
from commodex.sinks.versions import VersionedTable
from commodex.sources.landed import Landing
from conftest import spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def prices(spark, n):
    rows = [(i, dt.date(2024, 1, i + 1), 1.0 * i, float("nan") if i == 2 else 2.0 * i, None if i == 1 else 3.0,
             0.5, None if i == 3 else 10 * i) for i in range(n)]
    return spark.createDataFrame(rows, schemas.PRICE_TABLE)


def same(a, b):
    def norm(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)
    return sorted(map(norm, a)) == sorted(map(norm, b))


def test_csv_round_trip_and_replace(spark):
    path = scratch() + "/prices_csv"
    first = prices(spark, 5)
    csv_sink(first, path)
    assert same(spark_rows(read_csv(spark, path, schemas.PRICE_TABLE)), spark_rows(first))
    second = prices(spark, 3)
    csv_sink(second, path)
    assert same(spark_rows(read_csv(spark, path, schemas.PRICE_TABLE)), spark_rows(second))
    header = spark.read.text(path).where(F.col("value").startswith("commodity_id")).count()
    assert header >= 1


def test_parquet_table_replace(spark):
    target = ParquetTarget(scratch())
    table_replace_sink(prices(spark, 5), "yf_rate", target)
    back = table_replace_sink(prices(spark, 3), "yf_rate", target)
    assert back.count() == 3
    assert same(spark_rows(back), spark_rows(prices(spark, 3)))


def test_jdbc_table_replace_on_embedded_database(spark):
    url = f"jdbc:derby:memory:commodex_{uuid.uuid4().hex[:8]};create=true"
    target = JdbcTarget(url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    rows = [("000011091", 6.5, "2009 Januari", dt.date(2009, 1, 1)),
            ("000011092", None, "2009 Februari", dt.date(2009, 2, 1)),
            ("000011093", 6.25, "2009 Maret", dt.date(2009, 3, 1))]
    df = spark.createDataFrame(rows, schemas.POLICY_RATE_TABLE)
    table_replace_sink(df.union(df), "bi_rate", target)
    back = table_replace_sink(df, "bi_rate", target)
    assert same(spark_rows(back), rows)


def test_failed_database_loads_leave_the_old_rows(spark):
    url = f"jdbc:derby:memory:commodex_{uuid.uuid4().hex[:8]};create=true"
    target = JdbcTarget(url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    rows = prices(spark, 5).withColumn("open", F.lit(2.0)).withColumn("close", F.lit(2.0))  # this database has no NaN
    target.replace(rows.limit(4), "yf_rate")
    failing = rows.withColumn("close", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        target.replace(failing, "yf_rate")
    assert target.read(spark, "yf_rate").count() == 4
    with pytest.raises(Exception):
        with target._transaction(spark) as connection:
            connection.createStatement().execute("DROP TABLE yf_rate")
            raise RuntimeError("made up for the test")
    assert target.read(spark, "yf_rate").count() == 4
    target.replace(rows.limit(2), "yf_rate")
    assert target.read(spark, "yf_rate").count() == 2


def test_versions_of_a_table(spark):
    root = scratch()
    table = VersionedTable(spark, root, keep=2)
    for rows, label in [(1, "mon"), (2, "tue"), (3, "tue"), (4, "wed")]:
        table.load(prices(spark, rows), label)
    failing = prices(spark, 5).withColumn("close", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        table.load(failing, "thu")
    assert list(table.versions()) == ["tue", "wed"]
    assert (table.read().count(), table.read("tue").count(), table.read_all().count()) == (4, 3, 7)
    folders = {f for f in os.listdir(f"{root}/data") if os.path.exists(f"{root}/data/{f}/_SUCCESS")}
    assert folders == {f.split("/")[1] for f in table.versions().values()} and table.leftovers() == []
    later = VersionedTable(spark, root, keep=2)
    later.load(prices(spark, 6), "fri")
    assert list(later.versions()) == ["wed", "fri"] and later.read().count() == 6
    assert len(later.leftovers()) == 3 and os.path.exists(later.leftovers()[-1])  # another run wrote them


def test_price_table_versions_equal_their_loads(spark, odd):
    land = Landing(spark, odd)
    rows = PUB.run_price_table_versions(spark, odd)
    days = sorted(r.as_of for r in rows.select("as_of").distinct().collect())
    assert 0 < len(days) <= 3
    for day in days:
        expected = commodity_prices(land.bars(), land.dim(), land.runs(), as_of=day)
        assert same(spark_rows(rows.where(F.col("as_of") == day).drop("as_of")), spark_rows(expected))


def test_bars_of_instruments_that_are_added_late(spark, sf01):
    land, folder, root = Landing(spark, sf01), scratch(), scratch()
    for table in ("fetch_runs", "futures_bars"):
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    early = F.col("commodity_id") % 2 == 0
    land.dim().where(early).write.parquet(f"{folder}/commodity_dim.parquet")
    PUB.bars_merge_upsert(spark, folder, root)
    land.dim().where(~early).write.mode("append").parquet(f"{folder}/commodity_dim.parquet")
    merged = PUB.bars_merge_upsert(spark, folder, root)
    assert same(spark_rows(merged), spark_rows(daily_bars(land.bars(), land.dim(), land.runs())))


def test_a_merge_that_stopped_midway(spark, sf01, monkeypatch):
    root, commit, groups = scratch(), PUB.upsert_bars, []

    def stops(table, incoming, version):
        groups.append(version)
        if len(groups) == 3:
            raise OSError("made up for the test")
        commit(table, incoming, version)

    land = Landing(spark, sf01)
    step = land.runs().count() // 4 + 1
    monkeypatch.setattr(PUB, "upsert_bars", stops)
    with pytest.raises(OSError):
        PUB.bars_merge_upsert(spark, sf01, root, runs_per_commit=step)
    merged = PUB.bars_merge_upsert(spark, sf01, root, runs_per_commit=step)
    assert 4 <= len(groups) <= 5  # two groups were not merged again
    assert same(spark_rows(merged), spark_rows(daily_bars(land.bars(), land.dim(), land.runs())))


def test_publish_tables_continues_after_a_failure_then_raises(spark):
    target = ParquetTarget(scratch())

    def broken():
        raise RuntimeError("made-up failure for the test")

    builders = [("a", lambda: prices(spark, 5)), ("b", broken), ("c", lambda: prices(spark, 2))]
    with pytest.raises(PUB.PublishFailed) as info:
        PUB.publish_tables(spark, builders, target)
    assert info.value.report == [("a", 5, "ok"), ("b", 0, "failed"), ("c", 2, "ok")]
    assert target.read(spark, "c").count() == 2


def test_failures_leave_the_old_rows_and_an_empty_table_is_valid(spark):
    target = ParquetTarget(scratch())
    PUB.publish_tables(spark, [("yf_rate", lambda: prices(spark, 4))], target)

    def without_documents():
        PUB.extracted(spark.createDataFrame([], "doc_id long"), "yf_rate")

    with pytest.raises(PUB.PublishFailed) as info:
        PUB.publish_tables(spark, [("yf_rate", without_documents)], target)
    assert isinstance(info.value.errors["yf_rate"], PUB.ExtractFailed)
    assert target.read(spark, "yf_rate").count() == 4
    failing = prices(spark, 5).withColumn("close", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        target.replace(failing, "yf_rate")
    assert target.read(spark, "yf_rate").count() == 4
    empty = spark.createDataFrame([], schemas.PRICE_TABLE)
    assert spark_rows(PUB.publish_tables(spark, [("yf_rate", lambda: empty)], target)) == [("yf_rate", 0, "ok")]
    assert target.read(spark, "yf_rate").count() == 0


def test_bars_that_land_after_their_run_was_merged(spark, sf01):
    land, folder, root = Landing(spark, sf01), scratch(), scratch()
    for table in ("commodity_dim", "fetch_runs"):
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    early = F.pmod(F.xxhash64("ticker", "Date", "fetch_id"), F.lit(3)) > 0
    land.bars().where(early).write.parquet(f"{folder}/futures_bars.parquet")
    PUB.bars_merge_upsert(spark, folder, root, runs_per_commit=200)
    land.bars().where(~early).write.mode("append").parquet(f"{folder}/futures_bars.parquet")
    merged = PUB.bars_merge_upsert(spark, folder, root, runs_per_commit=1_000)
    assert same(sorted(spark_rows(merged)), sorted(spark_rows(PUB.bars_merge_upsert(spark, sf01, scratch()))))


def test_full_refresh_is_idempotent(spark, sf01):
    target = ParquetTarget(scratch())
    first = spark_rows(PUB.full_refresh(spark, sf01, target))
    tables = {t: sorted(spark_rows(target.read(spark, t))) for t, _, _ in first}
    second = spark_rows(PUB.full_refresh(spark, sf01, target))
    assert first == second
    assert [t for t, _, _ in first] == ["yf_rate", "bi_rate", "inflasi_rate"]
    assert all(status == "ok" for _, _, status in first)
    for table, rows, _ in first:
        again = sorted(spark_rows(target.read(spark, table)))
        assert len(again) == rows
        assert same(again, tables[table])


def test_bars_merge_upsert_rerun_changes_nothing(spark, sf01):
    root = scratch()
    first = spark_rows(PUB.bars_merge_upsert(spark, sf01, root))
    second = spark_rows(PUB.bars_merge_upsert(spark, sf01, root))
    assert same(first, second)
    assert PUB.merged_table(f"{root}/table").latest_version(spark) == 1


def test_snapshot_reads_ignore_uncommitted_versions(spark):
    table = SnapshotTable(scratch(), schemas.PRICE_TABLE)
    assert table.read(spark).count() == 0
    table.commit(prices(spark, 2), 1)
    prices(spark, 5).write.parquet(f"{table._data(2)}/bucket=all")
    assert table.read(spark).count() == 2
    table.commit(prices(spark, 5), 2)
    assert table.read(spark).count() == 5
    assert table.read(spark, before=2).count() == 2


def test_bucketed_snapshot_rewrites_only_touched_buckets(spark):
    table = SnapshotTable(scratch(), schemas.PRICE_TABLE, F.date_format("date", "yyyy-MM"))
    jan = prices(spark, 5)
    feb = jan.withColumn("date", F.add_months("date", 1))
    table.commit(jan.unionByName(feb), 1)
    table.commit(feb.limit(2), 2)
    assert sorted(table.current_buckets(spark)) == [("2024-01", 1), ("2024-02", 2)]
    assert table.read(spark).count() == 7
    emptied = spark.createDataFrame([("2024-01",)], "_bucket string")
    table.commit(spark.createDataFrame([], schemas.PRICE_TABLE), 3, buckets=emptied)
    assert table.read(spark).count() == 2
    assert table.read(spark, before=3).count() == 7


def test_analytics_read_the_maintained_merged_table(spark, sf01):
    from commodex.operators import timeseries
    from commodex.plans import analytics

    root = scratch()
    PUB.bars_merge_upsert(spark, sf01, root)
    from_table = timeseries.demand_price_ytd(PUB.merged_table(f"{root}/table").read(spark))
    assert same(spark_rows(from_table), spark_rows(analytics.run_demand_price_ytd(spark, sf01)))
