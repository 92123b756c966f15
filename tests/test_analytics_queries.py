"""Analytics and exchange-rate queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from commodex.plans import analytics as A
from commodex.plans import prices as P
from commodex.plans.dashboard import commodity_dashboard
from commodex.sinks.tables import ParquetTarget
from conftest import assert_same_rows, duck, spark_rows, sql_rows

CASES = [
    ("monthly_bars", A.run_monthly_bars, A.MONTHLY_BARS_SQL),
    ("demand_price_ytd", A.run_demand_price_ytd, A.YEAR_TO_DATE_DEMAND_SQL),
    ("price_fluctuation", A.run_price_fluctuation, A.PRICE_FLUCTUATION_SQL),
    ("risk_features", A.run_risk_features, A.RISK_FEATURES_SQL),
    ("trading_day_gaps", A.run_trading_day_gaps, A.TRADING_DAY_GAPS_SQL),
    ("max_drawdown", A.run_max_drawdown, A.MAX_DRAWDOWN_SQL),
    ("top_movers_daily", A.run_top_movers_daily, A.TOP_MOVERS_SQL),
    ("seasonal_profile", A.run_seasonal_profile, A.SEASONAL_PROFILE_SQL),
    ("benchmark_correlation", A.run_benchmark_correlation, A.BENCHMARK_CORRELATION_SQL),
    ("sector_index", A.run_sector_index, A.SECTOR_INDEX_SQL),
    ("price_spike_flags", A.run_price_spike_flags, A.PRICE_SPIKES_SQL),
    ("fx_daily_mid", A.run_fx_daily_mid, A.FX_DAILY_MID_SQL),
    ("fx_monthly", A.run_fx_monthly, A.FX_MONTHLY_SQL),
    ("fx_cross_rates", A.run_fx_cross_rates, A.FX_CROSS_RATES_SQL),
    ("continuous_prices", A.run_continuous_prices, A.CONTINUOUS_PRICES_SQL),
    ("prices_as_known", P.run_prices_as_known, P.PRICES_AS_KNOWN_SQL),
    ("fetch_backfill_plan", P.run_fetch_backfill_plan, P.FETCH_BACKFILL_SQL),
    ("prices_in_idr", A.run_prices_in_idr, A.PRICES_IN_IDR_SQL),
    ("price_history_coverage", A.run_price_history_coverage, A.HISTORY_COVERAGE_SQL),
    ("commodity_lifecycle_check", A.run_commodity_lifecycle_check, A.LIFECYCLE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_analytics_query_matches_sql(spark, request, landing, name, job, sql):
    root = request.getfixturevalue(landing)
    df = job(spark, root)
    assert_same_rows(spark_rows(df), sql_rows(duck(root), sql), df.columns)


def test_dashboard_holds_history_and_forecast(spark, odd, tmp_path):
    target = ParquetTarget(str(tmp_path))
    first = spark_rows(commodity_dashboard(spark, odd, target))
    again = commodity_dashboard(spark, odd, target)
    assert_same_rows(spark_rows(again), first, again.columns)
    rows = again.collect()
    history = {(r.commodity_id, r.month): r.close for r in A.run_monthly_bars(spark, odd).collect()}
    ahead = {(r.commodity_id, r.month) for r in A.run_price_forecast(spark, odd).collect()}
    assert {(r.commodity_id, r.month): r.close for r in rows if r.kind == "actual"} == history
    assert {(r.commodity_id, r.month) for r in rows if r.kind == "forecast"} == ahead
    assert len(rows) == len(history) + len(ahead)
    assert all(r.ytd_volume is None and r.bi_rate is None for r in rows if r.kind == "forecast")
