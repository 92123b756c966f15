"""Analytics jobs over the merged daily prices, the macro panel and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.operators import bars as B
from commodex.operators import forecast as FC
from commodex.operators import fx as FX
from commodex.operators import macro as MA
from commodex.operators import risk as R
from commodex.operators import timeseries as TS
from commodex.operators.contracts import continuous_prices
from commodex.operators.html_tables import inflation_series
from commodex.operators.levels import price_levels
from commodex.operators.model_search import forecast_model_search
from commodex.operators.risk_history import monthly_summaries, risk_history
from commodex.plans.indicators import policy_rate_series
from commodex.plans.prices import MERGED_DAILY_SQL
from commodex.session import work_dir
from commodex.sources.landed import Landing

# The rupiah-dollar pair of the macro panel.
USD_IDR = "USD/IDR"
# Table id of the national inflation table.
NATIONAL_TABLE_ID = 1


def daily(spark: SparkSession, root: str) -> DataFrame:
    """The merged daily table computed from the landing folder."""
    land = Landing(spark, root)
    return B.daily_bars(land.bars(), land.dim(), land.runs())


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The monthly macro panel: policy rate, national inflation (blanks null) and USD/IDR."""
    land = Landing(spark, root)
    rates = policy_rate_series(land.indicator_docs())
    infl = inflation_series(land.table_docs(), NATIONAL_TABLE_ID, blank="null")
    fx = FX.fx_monthly(land.quotes()).where(F.col("pair") == USD_IDR)
    return MA.macro_panel(rates, infl, fx)


def run_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars rolled up from the merged daily table."""
    return TS.monthly_bars(daily(spark, root))


def run_demand_price_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date traded volume and average close per commodity and month."""
    return TS.demand_price_ytd(daily(spark, root))


def run_price_fluctuation(spark: SparkSession, root: str) -> DataFrame:
    """Daily return, range, and trailing 20-bar average and volatility."""
    return TS.price_fluctuation(daily(spark, root))


def run_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Return volatility and mean absolute return of every commodity."""
    return TS.risk_features(TS.price_fluctuation(daily(spark, root)))


def run_risk_clusters(spark: SparkSession, root: str) -> DataFrame:
    """High and low risk classes from two-means on the risk features."""
    return R.risk_clusters(run_risk_features(spark, root))


def run_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month seasonal forecast of every commodity's month-end close."""
    return FC.price_forecast(FC.filled_monthly_series(run_monthly_bars(spark, root)))


def run_forecast_model_search(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month forecast of every commodity by the model that forecast its past years best."""
    return forecast_model_search(FC.filled_monthly_series(run_monthly_bars(spark, root)))


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the seasonal and seasonal-naive forecasts on the last year held out."""
    return FC.forecast_backtest(FC.filled_monthly_series(run_monthly_bars(spark, root)))


def run_price_forecast_with_macro(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month forecast of month-end closes with the policy rate and USD/IDR as regressors."""
    regressors = ["bi_rate", "idr_per_usd"]
    aligned = MA.price_macro_align(run_monthly_bars(spark, root), panel(spark, root))
    return FC.price_forecast_with_regressors(FC.regressor_series(aligned, regressors), regressors)


def run_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """When each commodity's price moved to a new level, and by how much."""
    return price_levels(daily(spark, root))


def run_risk_history(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Risk and demand over the trailing year at every month, from stored monthly summaries."""
    path = work_dir(spark, "monthly_summaries")
    monthly_summaries(daily(spark, root)).write.parquet(path)
    return risk_history(spark.read.parquet(path), months)


def run_fx_daily_mid(spark: SparkSession, root: str) -> DataFrame:
    """Daily mid rate per currency pair from distinct valid quotes."""
    return FX.fx_daily_mid(Landing(spark, root).quotes())


def run_fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily rates between all currencies quoted against the rupiah."""
    return FX.fx_cross_rates(FX.fx_daily_mid(Landing(spark, root).quotes()))


def run_continuous_prices(spark: SparkSession, root: str) -> DataFrame:
    """Delivery contracts joined into one roll-adjusted daily series per commodity."""
    land = Landing(spark, root)
    return continuous_prices(land.read("contract_calendar"), land.read("contract_bars"))


def run_fx_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean mid, month-end mid and change per currency pair."""
    return FX.fx_monthly(Landing(spark, root).quotes())


def run_macro_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly panel of policy rate, national inflation and the rupiah-dollar rate."""
    return panel(spark, root)


def run_price_macro_align(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars with the latest macro values at least a month old."""
    return MA.price_macro_align(run_monthly_bars(spark, root), panel(spark, root))


def run_real_policy_rate(spark: SparkSession, root: str) -> DataFrame:
    """Policy rate minus trailing twelve-month compounded inflation."""
    return MA.real_policy_rate(panel(spark, root))


def run_trading_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays missing inside every commodity's daily history."""
    return TS.trading_day_gaps(daily(spark, root))


def run_prices_in_idr(spark: SparkSession, root: str) -> DataFrame:
    """Dollar closes converted to rupiah at the latest daily USD/IDR mid."""
    land = Landing(spark, root)
    fx = FX.fx_daily_mid(land.quotes()).where(F.col("pair") == USD_IDR)
    return MA.prices_in_idr(B.daily_bars(land.bars(), land.dim(), land.runs()), land.dim(), fx)


def run_benchmark_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and beta of monthly returns against the benchmark instrument."""
    return TS.benchmark_correlation(TS.monthly_returns(run_monthly_bars(spark, root)))


def run_price_inflation_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of monthly returns with monthly inflation."""
    return TS.inflation_correlation(TS.monthly_returns(run_monthly_bars(spark, root)), panel(spark, root))


def run_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of every commodity's close."""
    return TS.max_drawdown(daily(spark, root))


def run_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """One-day 95% historical value at risk of every commodity."""
    return TS.value_at_risk(TS.price_fluctuation(daily(spark, root)))


def run_volume_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per commodity."""
    return TS.volume_quantiles(daily(spark, root))


def run_top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five largest absolute daily returns of every trading day."""
    return TS.top_movers(TS.price_fluctuation(daily(spark, root)))


def run_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly return per commodity and calendar month."""
    return TS.seasonal_profile(TS.monthly_returns(run_monthly_bars(spark, root)))


def run_sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight daily sector return and cumulative index level."""
    land = Landing(spark, root)
    fluct = TS.price_fluctuation(B.daily_bars(land.bars(), land.dim(), land.runs()))
    return TS.sector_index(fluct, land.dim())


def run_price_spike_flags(spark: SparkSession, root: str) -> DataFrame:
    """Daily moves beyond four times the trailing volatility."""
    return TS.price_spike_flags(TS.price_fluctuation(daily(spark, root)))


def run_price_history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How completely each commodity's weekdays are covered by daily bars."""
    return TS.history_coverage(daily(spark, root))


def run_commodity_lifecycle_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars dated outside their instrument's listing span."""
    land = Landing(spark, root)
    return B.lifecycle_violations(land.bars(), land.dim())


# Expected-result SQL (DuckDB, landed tables as views under their names) stating what
# the analytics return; the tests compare the Spark jobs with it. Each builds
# on the merged daily table, NaN prices read as missing.

CLEAN_DAILY_CTE = f"""
merged AS ({MERGED_DAILY_SQL}),
clean AS (
    SELECT commodity_id, date,
           CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low, volume
    FROM merged)"""

RETURNS_CTE = f"""{CLEAN_DAILY_CTE},
prev AS (SELECT *, lag(close) OVER (PARTITION BY commodity_id ORDER BY date) AS p FROM clean),
rets AS (SELECT *, CASE WHEN p <> 0 THEN close / p - 1 END AS ret FROM prev)"""

MONTHLY_BARS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT commodity_id, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       max(high) AS high, min(low) AS low, sum(volume)::BIGINT AS volume, count(*) AS days
FROM clean GROUP BY ALL
"""

YEAR_TO_DATE_DEMAND_SQL = f"""
WITH {CLEAN_DAILY_CTE},
months AS (SELECT DISTINCT commodity_id, CAST(date_trunc('month', date) AS DATE) AS month FROM clean)
SELECT m.commodity_id, m.month, coalesce(sum(c.volume), 0)::BIGINT AS ytd_volume, avg(c.close) AS ytd_avg_close
FROM months m JOIN clean c ON c.commodity_id = m.commodity_id AND year(c.date) = year(m.month)
     AND c.date < m.month + INTERVAL 1 MONTH
GROUP BY ALL
"""

YEAR_TO_DATE_VOLUME_SQL = f"""
SELECT commodity_id, month, ytd_volume FROM ({YEAR_TO_DATE_DEMAND_SQL})
"""

PRICE_FLUCTUATION_SQL = f"""
WITH {RETURNS_CTE}
SELECT commodity_id, date, ret, CASE WHEN close <> 0 THEN (high - low) / close END AS range_pct,
       avg(close) OVER w AS moving_avg, stddev_samp(ret) OVER w AS volatility
FROM rets
WINDOW w AS (PARTITION BY commodity_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

RISK_FEATURES_SQL = f"""
WITH {RETURNS_CTE}
SELECT commodity_id, count(ret) AS returns, stddev_samp(ret) AS volatility, avg(abs(ret)) AS mean_abs_return
FROM rets WHERE ret IS NOT NULL GROUP BY commodity_id
"""

TRADING_DAY_GAPS_SQL = f"""
WITH merged AS ({MERGED_DAILY_SQL}),
bounds AS (SELECT commodity_id, min(date) AS lo, max(date) AS hi FROM merged GROUP BY 1),
days AS (SELECT commodity_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS date
         FROM bounds WHERE hi - lo >= 2)
SELECT d.commodity_id, d.date FROM days d
WHERE dayofweek(d.date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM merged x WHERE x.commodity_id = d.commodity_id AND x.date = d.date)
"""

MAX_DRAWDOWN_SQL = f"""
WITH {CLEAN_DAILY_CTE},
p AS (SELECT commodity_id, date, close,
             max(close) OVER (PARTITION BY commodity_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
      FROM clean WHERE close > 0),
d AS (SELECT *, 1 - close / peak AS dd FROM p),
m AS (SELECT commodity_id, max(dd) AS mdd FROM d GROUP BY 1),
t AS (SELECT d.commodity_id, min(d.date) AS trough_date FROM d JOIN m USING (commodity_id)
      WHERE d.dd = m.mdd GROUP BY 1),
tp AS (SELECT t.commodity_id, t.trough_date, d.peak FROM t JOIN d
       ON d.commodity_id = t.commodity_id AND d.date = t.trough_date)
SELECT m.commodity_id, m.mdd AS max_drawdown,
       (SELECT min(x.date) FROM d x WHERE x.commodity_id = tp.commodity_id AND x.date <= tp.trough_date
          AND x.close = tp.peak) AS peak_date,
       tp.trough_date
FROM m JOIN tp USING (commodity_id)
"""

TOP_MOVERS_SQL = f"""
WITH {RETURNS_CTE},
ranked AS (SELECT date, commodity_id, ret,
                  row_number() OVER (PARTITION BY date ORDER BY abs(ret) DESC, commodity_id) AS rank
           FROM rets WHERE ret IS NOT NULL)
SELECT date, CAST(rank AS INTEGER) AS rank, commodity_id, ret FROM ranked WHERE rank <= 5
"""

MONTHLY_RETURNS_CTE = f"""{CLEAN_DAILY_CTE},
mb AS (SELECT commodity_id, CAST(date_trunc('month', date) AS DATE) AS month,
              arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close
       FROM clean GROUP BY ALL),
mr AS (SELECT cur.commodity_id, cur.month, cur.close / pre.close - 1 AS ret
       FROM mb cur JOIN mb pre ON pre.commodity_id = cur.commodity_id
            AND pre.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
       WHERE cur.close IS NOT NULL AND pre.close IS NOT NULL AND pre.close <> 0)"""

SEASONAL_PROFILE_SQL = f"""
WITH {MONTHLY_RETURNS_CTE}
SELECT commodity_id, CAST(month(month) AS INTEGER) AS calendar_month, count(*) AS years, avg(ret) AS mean_return
FROM mr GROUP BY ALL
"""

BENCHMARK_CORRELATION_SQL = f"""
WITH {MONTHLY_RETURNS_CTE},
pairs AS (SELECT x.commodity_id, x.ret AS r, b.ret AS b FROM mr x JOIN mr b
          ON b.month = x.month AND b.commodity_id = 1 WHERE x.commodity_id <> 1)
SELECT commodity_id, count(*) AS months,
       CASE WHEN var_samp(r) > 0 AND var_samp(b) > 0 THEN corr(r, b) END AS correlation,
       CASE WHEN var_samp(b) > 0 THEN covar_samp(r, b) / var_samp(b) END AS beta
FROM pairs GROUP BY commodity_id HAVING count(*) >= 12
"""

SECTOR_INDEX_SQL = f"""
WITH {RETURNS_CTE},
daily AS (SELECT d.sector, r.date, count(*) AS members, avg(r.ret) AS mean_return
          FROM rets r JOIN commodity_dim d USING (commodity_id) WHERE r.ret IS NOT NULL GROUP BY ALL)
SELECT sector, date, members, mean_return,
       100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date ROWS UNBOUNDED PRECEDING)
       AS index_level
FROM daily
"""

PRICE_SPIKES_SQL = f"""
WITH {RETURNS_CTE},
scored AS (SELECT commodity_id, date, ret,
                  stddev_samp(ret) OVER w AS s, count(ret) OVER w AS n
           FROM rets WINDOW w AS (PARTITION BY commodity_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT commodity_id, date, ret, ret / s AS zscore FROM scored
WHERE ret IS NOT NULL AND n >= 10 AND s > 0 AND abs(ret) > 4 * s
"""

DISTINCT_QUOTES_CTE = """
q AS (SELECT DISTINCT pair, venue, quoted_at, bid, ask FROM fx_quotes
      WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > 0 AND bid <= ask)"""

FX_DAILY_MID_SQL = f"""
WITH {DISTINCT_QUOTES_CTE}
SELECT pair, CAST(quoted_at AS DATE) AS date, avg((bid + ask) / 2) AS mid, count(*) AS quotes,
       count(DISTINCT venue) AS venues
FROM q GROUP BY ALL
"""

FX_CROSS_RATES_SQL = f"""
WITH mids AS ({FX_DAILY_MID_SQL}),
c AS (SELECT left(pair, length(pair) - 4) AS cur, date, mid FROM mids WHERE regexp_full_match(pair, '[^/]+/IDR')),
others AS (SELECT x.cur AS a, y.cur AS b, x.date FROM c x JOIN (SELECT DISTINCT cur FROM c) y ON x.cur <> y.cur),
asked AS (SELECT a, b, date FROM others UNION SELECT b, a, date FROM others),
dated AS (SELECT a, b, date, (SELECT max(c.date) FROM c WHERE c.cur = asked.a AND c.date <= asked.date) AS base_date,
                 (SELECT max(c.date) FROM c WHERE c.cur = asked.b AND c.date <= asked.date) AS quote_date FROM asked)
SELECT d.a || '/' || d.b AS pair, d.date, x.mid / y.mid AS rate, d.base_date, d.quote_date
FROM dated d JOIN c x ON x.cur = d.a AND x.date = d.base_date JOIN c y ON y.cur = d.b AND y.date = d.quote_date
"""

CONTINUOUS_PRICES_SQL = """
WITH p AS (SELECT contract_id, date, settle, volume FROM contract_bars
           WHERE settle > 0 AND isfinite(settle) AND contract_id IN (SELECT contract_id FROM contract_calendar)
           QUALIFY row_number() OVER (PARTITION BY contract_id, date
                                      ORDER BY landed_at DESC, settle DESC, volume DESC NULLS LAST) = 1),
c AS (SELECT contract_id, commodity_id, rolls_on,
             row_number() OVER (PARTITION BY commodity_id ORDER BY rolls_on, contract_id) AS place
      FROM contract_calendar WHERE contract_id IN (SELECT contract_id FROM p)),
f AS (SELECT c.contract_id, c.commodity_id, c.place,
             coalesce(arg_max(n.settle / o.settle, o.date) FILTER (WHERE n.settle IS NOT NULL), 1) AS factor
      FROM c LEFT JOIN c nc ON nc.commodity_id = c.commodity_id AND nc.place = c.place + 1
      LEFT JOIN p o ON o.contract_id = c.contract_id AND o.date <= c.rolls_on
      LEFT JOIN p n ON n.contract_id = nc.contract_id AND n.date = o.date GROUP BY ALL),
s AS (SELECT contract_id, product(factor) OVER (PARTITION BY commodity_id ORDER BY place DESC) AS scale FROM f),
front AS (SELECT c.commodity_id, p.*, c.place FROM p JOIN c USING (contract_id) WHERE p.date <= c.rolls_on
          AND c.place = (SELECT min(e.place) FROM c e WHERE e.commodity_id = c.commodity_id AND e.rolls_on >= p.date))
SELECT commodity_id, date, contract_id, settle, volume, settle * scale AS adjusted FROM front JOIN s USING (contract_id)
"""

FX_MONTHLY_SQL = f"""
WITH {DISTINCT_QUOTES_CTE},
qm AS (SELECT pair, CAST(date_trunc('month', quoted_at) AS DATE) AS month, quoted_at, (bid + ask) / 2 AS mid FROM q),
m AS (SELECT pair, month, avg(mid) AS mean_mid, max(quoted_at) AS last_at FROM qm GROUP BY ALL),
e AS (SELECT qm.pair, qm.month, avg(qm.mid) AS month_end FROM qm JOIN m
      ON qm.pair = m.pair AND qm.month = m.month AND qm.quoted_at = m.last_at GROUP BY ALL)
SELECT m.pair, m.month, m.mean_mid, e.month_end, m.mean_mid / p.mean_mid - 1 AS change
FROM m JOIN e USING (pair, month)
LEFT JOIN m p ON p.pair = m.pair AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

PRICES_IN_IDR_SQL = f"""
WITH {CLEAN_DAILY_CTE}, {DISTINCT_QUOTES_CTE},
fx AS (SELECT CAST(quoted_at AS DATE) AS day, avg((bid + ask) / 2) AS mid FROM q WHERE pair = 'USD/IDR' GROUP BY 1),
bars AS (SELECT c.commodity_id, c.date, c.close FROM clean c JOIN commodity_dim d USING (commodity_id)
         WHERE d.currency = 'USD' AND c.close IS NOT NULL)
SELECT b.commodity_id, b.date, b.close AS close_usd, f.day AS fx_date, f.mid AS idr_per_usd,
       b.close * f.mid AS close_idr
FROM bars b LEFT JOIN fx f ON f.day = (SELECT max(day) FROM fx WHERE day <= b.date)
"""

HISTORY_COVERAGE_SQL = f"""
WITH merged AS ({MERGED_DAILY_SQL}),
per AS (SELECT commodity_id, min(date) AS first_date, max(date) AS last_date, count(*) AS bars
        FROM merged GROUP BY 1),
days AS (SELECT commodity_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS d
         FROM per)
SELECT p.commodity_id, p.first_date, p.last_date, p.bars, count(*) AS weekdays, p.bars / count(*) AS coverage
FROM per p JOIN days USING (commodity_id) WHERE dayofweek(days.d) NOT IN (0, 6)
GROUP BY p.commodity_id, p.first_date, p.last_date, p.bars
"""

LIFECYCLE_VIOLATIONS_SQL = """
SELECT d.commodity_id, b.fetch_id, count(*) AS bars, min(CAST(b."Date" AS DATE)) AS first_date,
       max(CAST(b."Date" AS DATE)) AS last_date
FROM futures_bars b JOIN commodity_dim d ON b.ticker = d.ticker
WHERE CAST(b."Date" AS DATE) < d.listed_on
   OR (d.delisted_on IS NOT NULL AND CAST(b."Date" AS DATE) > d.delisted_on)
GROUP BY ALL
"""
