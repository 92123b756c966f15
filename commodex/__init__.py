"""Commodity-price and macro-indicator analytics on Apache Spark.

The package turns landed provider data (daily futures bars, fetch-run records,
exchange-rate quotes, coded-statistics JSON documents and HTML inflation tables)
into typed time series, publishes them, and computes analytics on top of them.

Layout:

* ``functions`` - ``Column -> Column`` helpers (month names, numbers, periods, HTML).
* ``sources``   - readers of the landing area with declared schemas, payload scans.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs that read a landing folder and return a result.
* ``sinks``     - CSV, table and snapshot writers.
* ``streaming`` - Structured Streaming jobs that keep published tables current.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python stages (HTML parsing, per-series forecasts) run this package's
# functions on executors. Pickling the package by value ships that code with
# each task, so executors need no installed copy and no shared files.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
