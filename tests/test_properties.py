"""Property tests: random small inputs against brute-force Python, any partitioning."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commodex import schemas
from commodex.functions.numbers import numeric_cast
from commodex.operators import bars as B

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

T0 = dt.datetime(2020, 1, 6, 5, 0)
# Made-up instruments and runs; run 3 starts together with run 2, run 99 is unknown.
DIM = [(1, "AA=F", "a", "metals", None, "USD", dt.date(2019, 1, 1), None),
       (2, "BB=F", "b", "grains", "t", "USD", dt.date(2019, 1, 1), None)]
RUNS = [(1, T0, None, "success", "max", ["AA=F"]),
        (2, T0 + dt.timedelta(days=1), None, "success", "1y", ["AA=F", "BB=F"]),
        (3, T0 + dt.timedelta(days=1), None, "partial", "1y", ["BB=F"])]
STARTS = {r[0]: r[1] for r in RUNS}

prices = st.sampled_from([None, float("nan"), -1.0, 0.0, 1.0, 2.5])
landed = st.tuples(
    st.sampled_from(["AA=F", "BB=F", " AA=F", "bb=f"]),
    st.integers(0, 3),
    prices, prices, prices, prices,
    st.sampled_from([None, 0, 5, 10]),
    st.sampled_from([1, 2, 3, 99]),
    st.integers(0, 2),
)


def as_rows(samples):
    return [(t, T0 + dt.timedelta(days=d), o, h, lo, c, v, f, T0 + dt.timedelta(days=10, minutes=m))
            for t, d, o, h, lo, c, v, f, m in samples]


def order_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def brute_force_daily(rows):
    ids = {r[1]: r[0] for r in DIM}
    best = {}
    for t, ts, o, h, lo, c, v, f, fa in rows:
        if t not in ids or f not in STARTS:
            continue
        key = (ids[t], ts.date())
        rank = tuple(order_key(x) for x in (STARTS[f], fa, c, v, o, h, lo, f))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (ids[t], ts.date(), o, c, h, lo, v, f, fa))
    return [row for _, row in best.values()]


def norm(rows):
    return sorted(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


@SETTINGS
@given(st.lists(landed, min_size=1, max_size=30), st.integers(1, 4))
def test_daily_bars_match_brute_force_under_any_partitioning(spark, samples, parts):
    rows = as_rows(samples)
    bars = spark.createDataFrame(rows, schemas.FUTURES_BARS).repartition(parts)
    dim = spark.createDataFrame(DIM, schemas.COMMODITY_DIM)
    runs = spark.createDataFrame(RUNS, schemas.FETCH_RUNS)
    got = [tuple(r) for r in B.daily_bars(bars, dim, runs).collect()]
    assert norm(got) == norm(brute_force_daily(rows))


PLAIN = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*")


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.,-+eE NaI", max_size=8), min_size=1, max_size=40))
def test_numeric_cast_matches_plain_decimal_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(numeric_cast(F.col("x"))).collect()]
    want = [float(t) if PLAIN.fullmatch(t) else None for t in texts]
    assert got == want


@SETTINGS
@given(st.lists(landed, min_size=1, max_size=24), st.randoms(use_true_random=False))
def test_merge_is_order_free_and_idempotent(spark, samples, rnd):
    from commodex.plans.publishing import MERGED_STORED, merge_bars

    dim = spark.createDataFrame(DIM, schemas.COMMODITY_DIM)
    runs = spark.createDataFrame(RUNS, schemas.FETCH_RUNS)

    def winners(rows):
        bars = spark.createDataFrame(as_rows(rows), schemas.FUTURES_BARS)
        prepared = B.known_bars_with_runs(bars, dim, runs, "inner")
        return B.latest_versions(prepared, ["commodity_id", "date"]).select(*MERGED_STORED.names)

    cut = rnd.randint(0, len(samples))
    batches = [samples[:cut], samples[cut:], samples[:cut]]
    rnd.shuffle(batches)
    table = spark.createDataFrame([], MERGED_STORED)
    for batch in batches:
        table = merge_bars(table, winners(batch))
    once = winners(samples)
    assert norm([tuple(r) for r in table.collect()]) == norm([tuple(r) for r in once.collect()])
