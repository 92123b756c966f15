"""Macro queries against brute-force versions built from the plain-Python decoders."""

from __future__ import annotations

import datetime as dt
import math

import pytest

import plain_decoders as plain
from commodex.plans import analytics as A
from commodex.plans import indicators as PI
from commodex.plans import tables as PT
from conftest import assert_same_rows, duck, spark_rows, sql_rows

LANDINGS = ["sf01", "odd"]


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def expected_panel(root: str) -> dict[dt.date, list]:
    panel: dict[dt.date, list] = {}

    def put(month, idx, value):
        row = panel.setdefault(month, [None, None, None])
        if value is not None and (row[idx] is None or value > row[idx]):
            row[idx] = value

    for _, rate, _, month in plain.policy_rate_rows(root):
        if month is not None:
            panel.setdefault(month, [None, None, None])
            put(month, 0, rate)
    for _, _, month, _, value in plain.inflation_rows(root, 1, "null"):
        if month is not None:
            panel.setdefault(month, [None, None, None])
            put(month, 1, value)
    fx = sql_rows(duck(root), A.FX_MONTHLY_SQL)
    for pair, month, mean_mid, _, _ in fx:
        if pair == "USD/IDR":
            panel.setdefault(month, [None, None, None])
            put(month, 2, mean_mid)
    return panel


@pytest.mark.parametrize("landing", LANDINGS)
def test_macro_panel(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = [(m, *v) for m, v in expected_panel(root).items()]
    df = A.run_macro_panel(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_price_macro_align_uses_only_old_enough_months(spark, request, landing):
    root = request.getfixturevalue(landing)
    panel = expected_panel(root)
    months = sorted(panel)
    want = []
    for cid, month, _, close, *_ in sql_rows(duck(root), A.MONTHLY_BARS_SQL):
        limit = add_months(month, -1)
        vals = []
        for i in range(3):
            found = [m for m in months if m <= limit and panel[m][i] is not None]
            vals.append(panel[max(found)][i] if found else None)
        want.append((cid, month, close, *vals))
    df = A.run_price_macro_align(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_real_policy_rate(spark, request, landing):
    root = request.getfixturevalue(landing)
    panel = expected_panel(root)
    want = []
    for month, (rate, _, _) in panel.items():
        if rate is None:
            continue
        window = [add_months(month, -k) for k in range(12)]
        if all(m in panel and panel[m][1] is not None for m in window):
            prod = 1.0
            for m in sorted(window):
                prod *= 1 + panel[m][1] / 100
            infl = (prod - 1) * 100
            want.append((month, rate, infl, rate - infl))
        else:
            want.append((month, rate, None, None))
    df = A.run_real_policy_rate(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_inflation_ytd(spark, request, landing):
    root = request.getfixturevalue(landing)
    rows = spark_rows(PT.run_inflation_warehouse(spark, root))
    values = {(t, m): v for t, _, m, v in rows}
    want = []
    for (t, m), _ in values.items():
        months = [dt.date(m.year, k, 1) for k in range(1, m.month + 1)]
        if all(values.get((t, x)) is not None for x in months):
            prod = 1.0
            for x in months:
                prod *= 1 + values[(t, x)] / 100
            want.append((t, m, (prod - 1) * 100))
        else:
            want.append((t, m, None))
    df = PT.run_inflation_ytd(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_policy_rate_changes(spark, request, landing):
    root = request.getfixturevalue(landing)
    series = sorted((m, tp, r) for tp, r, _, m in plain.policy_rate_rows(root) if m is not None and r is not None)
    want = []
    for (m0, _, r0), (m1, _, r1) in zip(series, series[1:]):
        if r1 != r0:
            want.append((m1, r1, r0, r1 - r0))
    df = PI.run_policy_rate_changes(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_month_key_of_published_labels(spark, request, landing):
    root = request.getfixturevalue(landing)
    texts = {label for _, _, label, _ in plain.policy_rate_rows(root) if label is not None}
    texts |= {ym for _, _, _, ym, _ in plain.inflation_rows(root) if ym is not None}

    def key(text):
        parts = text.split(" ")
        if len(parts) == 2 and len(parts[0]) == 4 and parts[0].isdigit() and parts[1] in plain.MONTHS_ID:
            return dt.date(int(parts[0]), plain.MONTHS_ID.index(parts[1]) + 1, 1)
        if len(text) == 7 and text[4] == "-" and text[:4].isdigit() and text[5:].isdigit() and 1 <= int(text[5:]) <= 12:
            return dt.date(int(text[:4]), int(text[5:]), 1)
        return None

    df = PI.run_month_key(spark, root)
    assert_same_rows(spark_rows(df), [(t, key(t)) for t in texts], df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_price_inflation_correlation(spark, request, landing):
    root = request.getfixturevalue(landing)
    panel = expected_panel(root)
    rets = {}
    bars = {(c, m): close for c, m, _, close, *_ in sql_rows(duck(root), A.MONTHLY_BARS_SQL)}
    for (c, m), close in bars.items():
        prev = bars.get((c, add_months(m, -1)))
        if close is not None and prev is not None and prev != 0 and m in panel and panel[m][1] is not None:
            rets.setdefault(c, []).append((close / prev - 1, panel[m][1]))
    want = []
    for c, pairs in rets.items():
        if len(pairs) < 12:
            continue
        xs, ys = zip(*pairs)
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        sxx = sum((x - mx) ** 2 for x in xs)
        syy = sum((y - my) ** 2 for y in ys)
        sxy = sum((x - mx) * (y - my) for x, y in pairs)
        corr = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
        want.append((c, len(pairs), corr))
    df = A.run_price_inflation_correlation(spark, root)
    got = spark_rows(df)
    assert len(got) == len(want)
    wanted = {c: (n, r) for c, n, r in want}
    for c, n, r in got:
        assert wanted[c][0] == n
        assert (r is None and wanted[c][1] is None) or math.isclose(r, wanted[c][1], rel_tol=1e-6, abs_tol=1e-9)
