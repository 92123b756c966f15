"""The dashboard's table: price history, forecast, demand, risk and macro values together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.operators import forecast as FC
from commodex.operators import timeseries as TS
from commodex.operators.risk import risk_clusters
from commodex.plans.analytics import daily, panel
from commodex.session import work_dir
from commodex.sinks.tables import ParquetTarget, TableTarget, table_replace_sink
from commodex.sources.landed import Landing

DASHBOARD_TABLE = "commodity_dashboard"


def commodity_dashboard(spark: SparkSession, landing: str, target: TableTarget) -> DataFrame:
    """Replaces the dashboard table and returns it read back.

    Each commodity has a row per month of its history (``actual``) and per forecast month
    (``forecast``). Demand and macro values exist for the history only; the risk class stands
    on all rows of a commodity.
    """
    merged = daily(spark, landing).checkpoint()  # five series are built from it
    monthly = TS.monthly_bars(merged)
    actual = (monthly.select("commodity_id", "month", F.lit("actual").alias("kind"), "close")
              .join(TS.demand_price_ytd(merged), ["commodity_id", "month"], "left")
              .join(panel(spark, landing), "month", "left"))
    forecast = FC.price_forecast(FC.filled_monthly_series(monthly)).select(
        "commodity_id", "month", F.lit("forecast").alias("kind"), F.col("forecast").alias("close"))
    risk = risk_clusters(TS.risk_features(TS.price_fluctuation(merged)))
    names = Landing(spark, landing).dim().select("commodity_id", "name", "sector").dropDuplicates(["commodity_id"])
    table = (actual.unionByName(forecast, allowMissingColumns=True)
             .join(names, "commodity_id", "left").join(risk, "commodity_id", "left"))
    return table_replace_sink(table.select("commodity_id", "month", "kind", "name", "sector", "close", "ytd_volume",
                                           "ytd_avg_close", "risk", "bi_rate", "inflation", "idr_per_usd"),
                              DASHBOARD_TABLE, target)


def run_commodity_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard table of a landing folder, published to a folder of its own."""
    return commodity_dashboard(spark, root, ParquetTarget(work_dir(spark, "dashboard")))
