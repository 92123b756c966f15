"""Declared schemas of the landed tables and of the published tables.

Every read declares its schema: no inference, so a malformed or partial landing
fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMMODITY_DIM = StructType([
    StructField("commodity_id", LongType()),
    StructField("ticker", StringType()),
    StructField("name", StringType()),
    StructField("sector", StringType()),
    StructField("unit", StringType()),
    StructField("currency", StringType()),
    StructField("listed_on", DateType()),
    StructField("delisted_on", DateType()),
])

FETCH_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("state", StringType()),
    StructField("period", StringType()),
    StructField("tickers", ArrayType(StringType())),
])

FUTURES_BARS = StructType([
    StructField("ticker", StringType()),
    StructField("Date", TimestampNTZType()),
    StructField("Open", DoubleType()),
    StructField("High", DoubleType()),
    StructField("Low", DoubleType()),
    StructField("Close", DoubleType()),
    StructField("Volume", LongType()),
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
])

FETCH_WINDOWS = StructType([
    StructField("request_id", LongType()),
    StructField("run_id", LongType()),
    StructField("ticker", StringType()),
    StructField("from_day", DateType()),
    StructField("to_day", DateType()),
])

CONTRACT_CALENDAR = StructType([
    StructField("contract_id", LongType()),
    StructField("commodity_id", LongType()),
    StructField("delivery_month", DateType()),
    StructField("rolls_on", DateType()),
])

CONTRACT_BARS = StructType([
    StructField("contract_id", LongType()),
    StructField("date", DateType()),
    StructField("settle", DoubleType()),
    StructField("volume", LongType()),
    StructField("landed_at", TimestampNTZType()),
])

FX_QUOTES = StructType([
    StructField("quote_id", LongType()),
    StructField("pair", StringType()),
    StructField("venue", StringType()),
    StructField("quoted_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("bid", DoubleType()),
    StructField("ask", DoubleType()),
])

INDICATOR_CATALOG = StructType([
    StructField("var_id", LongType()),
    StructField("title", StringType()),
    StructField("unit", StringType()),
    StructField("subject", StringType()),
    StructField("frequency", StringType()),
    StructField("first_year", IntegerType()),
])

INDICATOR_PAYLOADS = StructType([
    StructField("doc_id", LongType()),
    StructField("var_id", LongType()),
    StructField("domain", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

TABLE_PAYLOADS = StructType([
    StructField("doc_id", LongType()),
    StructField("table_id", LongType()),
    StructField("region", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

LANDED = {
    "commodity_dim": COMMODITY_DIM,
    "contract_bars": CONTRACT_BARS,
    "contract_calendar": CONTRACT_CALENDAR,
    "fetch_windows": FETCH_WINDOWS,
    "fetch_runs": FETCH_RUNS,
    "futures_bars": FUTURES_BARS,
    "fx_quotes": FX_QUOTES,
    "indicator_catalog": INDICATOR_CATALOG,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "table_payloads": TABLE_PAYLOADS,
}

# One code list element of a coded-statistics document.
CODE_ENTRY = StructType([StructField("val", StringType()), StructField("label", StringType())])

# The parts of a coded-statistics body that the decoder uses.
INDICATOR_BODY = StructType([
    StructField("datacontent", MapType(StringType(), StringType())),
    StructField("tahun", ArrayType(CODE_ENTRY)),
    StructField("turtahun", ArrayType(CODE_ENTRY)),
])

# Published price table (yf_rate): open and close come before high and low.
PRICE_TABLE = StructType([
    StructField("commodity_id", LongType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("volume", LongType()),
])

# Published policy-rate table (bi_rate).
POLICY_RATE_TABLE = StructType([
    StructField("time_period", StringType()),
    StructField("bi_rate", DoubleType()),
    StructField("period_label", StringType()),
    StructField("month", DateType()),
])

# Published inflation table (inflasi_rate).
INFLATION_TABLE = StructType([
    StructField("bulan", StringType()),
    StructField("year", StringType()),
    StructField("month", DateType()),
    StructField("year_month", StringType()),
    StructField("value", DoubleType()),
])

# Long-lived merged daily bar table, keyed by commodity and day.
MERGED_BARS = StructType([
    StructField("commodity_id", LongType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("volume", LongType()),
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
])

PUBLISH_REPORT = StructType([
    StructField("table", StringType()),
    StructField("rows", LongType()),
    StructField("status", StringType()),
])

HTML_ROW = StructType([
    StructField("doc_id", LongType()),
    StructField("row_idx", IntegerType()),
    StructField("classes", ArrayType(StringType())),
    StructField("cells", ArrayType(StringType())),
])

HTML_CELL = StructType([
    StructField("doc_id", LongType()),
    StructField("row_idx", IntegerType()),
    StructField("cell_idx", IntegerType()),
    StructField("text", StringType()),
])

INDICATOR_OBSERVATIONS = StructType([
    StructField("var_id", LongType()),
    StructField("domain", StringType()),
    StructField("month", DateType()),
    StructField("value", DoubleType()),
    StructField("doc_id", LongType()),
])

