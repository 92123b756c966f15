"""Work that must not pile up in one task, one file or one commit as tables grow."""

import datetime as dt
import json

from commodex.operators import backfill
from commodex.plans import publishing as PUB
from commodex.sources.fetch import responses


def test_commits_do_not_grow_with_the_backlog():
    assert all(-(-runs // PUB.commit_size(runs)) <= 3 for runs in (1, 900, 9_000, 54_000))
    assert PUB.commit_size(900) == 1_000


def test_days_of_more_tickers_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(backfill, "TICKERS", 2)
    day = dt.date(2024, 1, 1)
    dim = spark.createDataFrame([(i, f"T{i}", day, None) for i in range(200)],
                                "commodity_id long, ticker string, listed_on date, delisted_on date")
    bars = spark.createDataFrame([("T1", dt.datetime(2024, 1, 2, 5))], "ticker string, Date timestamp_ntz")
    windows = spark.createDataFrame([("T1", None, dt.date(2024, 1, 3))], "ticker string, from_day date, to_day date")
    plan = backfill.backfill_plan(dim, bars, windows)
    assert plan.rdd.getNumPartitions() == 100
    assert plan.count() == 201 and plan.where("cause = 'not_returned'").count() == 2


def test_a_variable_is_written_as_one_file(spark, tmp_path):
    body = json.dumps({"datacontent": {"000001241": 5.5}, "tahun": [{"val": "124", "label": "2024"}],
                       "turtahun": [{"val": "1", "label": "Januari"}]})  # made up for this test
    docs = spark.createDataFrame([(20 * var + area, var, f"{area:04}", dt.datetime(2024, 2, 1), 200, body) for var in (1, 2) for area in range(20)],
                                 "doc_id long, var_id long, domain string, requested_at timestamp_ntz, status int, body string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # it would hide the files of small tables
    spark.conf.set(merging, "false")
    try:
        PUB.write_indicator_warehouse(docs, str(tmp_path / "warehouse"))
    finally:
        spark.conf.unset(merging)
    assert [len(list((tmp_path / "warehouse" / f"var_id={var}").glob("*.parquet"))) for var in (1, 2)] == [1, 1]


def test_columns_beside_a_location_stay_as_they_are(spark):
    asked = spark.createDataFrame([("a", 2 ** 60 + 1), ("b", None)], "location string, series long").coalesce(1)
    found = responses(asked, lambda location, timeout: (200, location * 2)).collect()
    assert sorted((r.location, r.series, r.status, r.body) for r in found) == [("a", 2 ** 60 + 1, 200, "aa"), ("b", None, 200, "bb")]
