"""Price queries against their expected-result SQL on the landing tables."""

from __future__ import annotations

import pytest

from commodex.plans import prices as P
from commodex.plans import publishing as PUB
from conftest import assert_same_rows, duck, spark_rows, sql_rows

CASES = [
    ("ohlcv_project", P.run_ohlcv_project, P.OHLCV_PROJECT_SQL),
    ("known_ticker_semi_join", P.run_known_ticker_semi_join, P.KNOWN_TICKER_ROWS_SQL),
    ("union_ticker_histories", P.run_union_ticker_histories, P.KNOWN_TICKER_ROWS_SQL),
    ("commodity_id_lookup", P.run_commodity_id_lookup, P.COMMODITY_ID_LOOKUP_SQL),
    ("bar_output_columns", P.run_bar_output_columns, P.BAR_OUTPUT_COLUMNS_SQL),
    ("price_history_scan", P.run_price_history_scan, P.TRAILING_YEAR_HISTORY_SQL),
    ("commodity_prices", P.run_commodity_prices, P.TRAILING_YEAR_PRICES_SQL),
    ("bar_dedup_latest", P.run_bar_dedup_latest, P.LATEST_LANDED_BARS_SQL),
    ("bar_revisions", P.run_bar_revisions, P.REVISED_BARS_SQL),
    ("late_bar_arrivals", P.run_late_bar_arrivals, P.LATE_BARS_SQL),
    ("fetch_run_audit", P.run_fetch_run_audit, P.FETCH_RUN_AUDIT_SQL),
    ("daily_bars", P.run_daily_bars, P.MERGED_DAILY_SQL),
    ("bars_merge_upsert", PUB.run_bars_merge_upsert, P.MERGED_DAILY_SQL),
    ("bar_quality_quarantine", PUB.run_bar_quality_quarantine, P.QUARANTINED_BARS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_price_query_matches_sql(spark, request, landing, name, job, sql):
    root = request.getfixturevalue(landing)
    df = job(spark, root)
    assert_same_rows(spark_rows(df), sql_rows(duck(root), sql), df.columns)
