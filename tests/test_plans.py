"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

from commodex.plans import analytics as A
from commodex.plans import indicators as PI
from commodex.plans import prices as P

PYTHON_STAGES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_table_is_native_broadcast_and_pruned(spark, sf01):
    text = plan(P.run_commodity_prices(spark, sf01))
    assert not any(stage in text for stage in PYTHON_STAGES)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    scan = next(line for line in text.splitlines() if "futures_bars" in line and "FileScan" in line)
    assert "Date" in scan.split("DataFilters")[1].split("]")[0]
    assert text.count("Exchange hashpartitioning(commodity_id") == 1


def test_policy_rate_decoding_has_no_python_stage(spark, sf01):
    text = plan(PI.run_policy_rate_series(spark, sf01))
    assert not any(stage in text for stage in PYTHON_STAGES)
    assert "SortMergeJoin" not in text


def test_repeated_quotes_go_before_the_first_shuffle(spark, sf01):
    for job in (A.run_fx_daily_mid, A.run_fx_monthly):
        text = plan(job(spark, sf01))
        assert "REPARTITION" not in text
        first = text.rindex("Exchange hashpartitioning(pair")
        assert "venue" in text[first:first + 200] and "HashAggregate" in text[first:]


def test_gaps_are_filled_in_one_pass(spark, sf01):
    for job in (A.run_trading_day_gaps, A.run_price_forecast, A.run_forecast_backtest):
        scans = [line for line in plan(job(spark, sf01)).splitlines() if "FileScan" in line and "futures_bars" in line]
        assert len(scans) == 1


def test_revisions_shuffle_once(spark, sf01):
    assert plan(P.run_bar_revisions(spark, sf01)).count("Exchange") == 1


def test_scans_read_only_needed_columns(spark, sf01):
    text = plan(A.run_fx_daily_mid(spark, sf01))
    scan = next(line for line in text.splitlines() if "fx_quotes" in line and "FileScan" in line)
    read_schema = scan.split("ReadSchema:")[1]
    assert "quote_id" not in read_schema and "received_at" not in read_schema


def test_version_choice_aggregates_before_the_shuffle(spark, sf01):
    text = plan(P.run_daily_bars(spark, sf01))
    partial = text.index("partial_max(struct")
    exchange = text.index("Exchange hashpartitioning(commodity_id")
    # The partial aggregate sits below the exchange in the printed tree.
    assert partial > exchange
    assert not any(stage in text for stage in PYTHON_STAGES)
