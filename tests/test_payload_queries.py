"""Statistics-payload queries against a plain-Python decoding of the same tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import plain_decoders as plain
from commodex.operators import html_tables as T
from commodex.operators import indicators as I
from commodex.plans import indicators as PI
from commodex.plans import publishing as PUB
from commodex.plans import tables as PT
from commodex.sources.landed import Landing
from conftest import assert_same_rows, spark_rows

LANDINGS = ["sf01", "odd"]


@pytest.mark.parametrize("landing", LANDINGS)
def test_indicator_json_scan(spark, request, landing):
    root = request.getfixturevalue(landing)
    got = {r["doc_id"]: r for r in PI.run_indicator_json_scan(spark, root).collect()}
    want = {s["doc_id"]: s for s in map(plain.scan, plain.docs(root, "indicator_payloads")) if s}
    assert set(got) == set(want)
    for doc_id, s in want.items():
        assert dict(got[doc_id]["datacontent"]) == s["datacontent"], doc_id
        assert [(e["val"], e["label"]) for e in got[doc_id]["tahun"]] == s["tahun"]
        assert [(e["val"], e["label"]) for e in got[doc_id]["turtahun"]] == s["turtahun"]


@pytest.mark.parametrize("landing", LANDINGS)
def test_code_list_table_keeps_last_label(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = set()
    for s in filter(None, map(plain.scan, plain.docs(root, "indicator_payloads"))):
        for member in ("tahun", "turtahun"):
            for code in {v for v, _ in s[member]}:
                want.add((s["doc_id"], member, code, plain.last_label(s[member], code)))
    got = set(spark_rows(PI.run_code_list_table(spark, root)))
    assert got == want


@pytest.mark.parametrize("landing", LANDINGS)
def test_period_lookup_and_label(spark, request, landing):
    root = request.getfixturevalue(landing)
    want_lookup, want_label = [], []
    for s in filter(None, map(plain.scan, plain.docs(root, "indicator_payloads"))):
        for key, _, y, m in plain.observations(s):
            want_lookup.append((s["doc_id"], key, y, m))
            want_label.append((s["doc_id"], key, None if y is None or m is None else f"{y} {m}"))
    assert_same_rows(spark_rows(PI.run_period_code_lookup(spark, root)), want_lookup,
                     ["doc_id", "time_period", "year_label", "month_label"])
    assert_same_rows(spark_rows(PI.run_period_label(spark, root)), want_label, ["doc_id", "time_period", "label"])


@pytest.mark.parametrize("landing", LANDINGS)
@pytest.mark.parametrize("legacy", [False, True])
def test_policy_rate_series(spark, request, landing, legacy):
    root = request.getfixturevalue(landing)
    df = PI.policy_rate_series(Landing(spark, root).indicator_docs(), legacy_suffix=legacy)
    assert_same_rows(spark_rows(df), plain.policy_rate_rows(root, legacy), df.columns)


def test_published_policy_rate_reads_back(spark, sf01):
    df = PUB.run_policy_rate_series(spark, sf01)
    assert_same_rows(spark_rows(df), plain.policy_rate_rows(sf01), df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_indicator_warehouse(spark, request, landing):
    root = request.getfixturevalue(landing)
    df = PUB.run_indicator_warehouse(spark, root)
    assert_same_rows(spark_rows(df), plain.indicator_warehouse(root), df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_indicator_revisions(spark, request, landing):
    root = request.getfixturevalue(landing)
    groups = collections.defaultdict(list)
    for d in plain.docs(root, "indicator_payloads"):
        if plain.indicator_reason(d) is None:
            for var_id, domain, month, value, _ in plain.warehouse_rows(d):
                if value is not None:
                    groups[(var_id, domain, month)].append(value)
    want = [(*k, len(v), len(set(v)), min(v), max(v)) for k, v in groups.items() if len(set(v)) >= 2]
    df = PI.run_indicator_revisions(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_payload_gate_and_summary(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = [("indicator", d["doc_id"], plain.indicator_reason(d) is None, plain.indicator_reason(d))
            for d in plain.docs(root, "indicator_payloads")]
    want += [("table", d["doc_id"], plain.table_reason(d) is None, plain.table_reason(d))
             for d in plain.docs(root, "table_payloads")]
    gate = PI.run_payload_gate(spark, root)
    assert_same_rows(spark_rows(gate), want, gate.columns)
    counts = collections.Counter((s, r) for s, _, ok, r in want if not ok)
    summary = PI.run_payload_error_summary(spark, root)
    assert_same_rows(spark_rows(summary), [(s, r, n) for (s, r), n in counts.items()], summary.columns)


def test_payload_gate_fail_mode_raises(spark, sf01):
    land = Landing(spark, sf01)
    with pytest.raises(PI.RejectedDocument):
        PI.payload_gate(land.indicator_docs(), land.table_docs(), on_error="fail")


@pytest.mark.parametrize("landing", LANDINGS)
def test_html_table_rows(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = []
    for d in plain.docs(root, "table_payloads"):
        markup = plain.embedded_html(d)
        if markup:
            for i, (classes, cells) in enumerate(plain.table_rows(plain.html.unescape(markup))):
                want.append((d["doc_id"], i, tuple(classes), tuple(cells)))
    got = [(r[0], r[1], tuple(r[2]), tuple(r[3])) for r in spark_rows(PT.run_html_table_rows(spark, root))]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("landing", LANDINGS)
@pytest.mark.parametrize("blank", ["zero", "null"])
def test_inflation_series(spark, request, landing, blank):
    root = request.getfixturevalue(landing)
    df = T.inflation_series(Landing(spark, root).table_docs(), 1, blank)
    assert_same_rows(spark_rows(df), plain.inflation_rows(root, 1, blank), df.columns)


def test_published_inflation_reads_back(spark, sf01):
    df = PUB.run_inflation_series(spark, sf01)
    assert_same_rows(spark_rows(df), plain.inflation_rows(sf01), df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_inflation_warehouse_one_row_per_table_month(spark, request, landing):
    root = request.getfixturevalue(landing)
    df = PUB.run_inflation_warehouse(spark, root)
    dup = df.groupBy("table_id", "month").count().where(F.col("count") > 1).count()
    assert dup == 0
    national = {r["month"]: r["value"] for r in df.where(F.col("table_id") == 1).collect()}
    expected = {m: v for _, _, m, _, v in plain.inflation_rows(root, 1, "null") if m is not None}
    assert national.keys() == expected.keys()
    for m, v in expected.items():
        assert national[m] == v or (national[m] is None and v is None)


def test_unpivot_keeps_every_cell(spark, sf01):
    grid = T.document_grid(PT.run_static_table_scan(spark, sf01))
    per_doc = {r["doc_id"]: (len(r["header"]), len(r["grid"])) for r in grid.collect()}
    counts = {r["doc_id"]: r["count"] for r in T.unpivot_grid(grid).groupBy("doc_id").count().collect()}
    for doc_id, (h, rows) in per_doc.items():
        assert counts.get(doc_id, 0) == rows * (h - 1)


def test_gap_fill_carries_values_forward(spark):
    import datetime as dt

    rows = [(1, "0000", dt.date(2020, 2, 1), 5.0), (1, "0000", dt.date(2020, 4, 1), 6.0),
            (1, "0000", dt.date(2020, 5, 1), None), (1, "0000", dt.date(2020, 7, 1), 7.0)]
    series = spark.createDataFrame(rows, "var_id long, domain string, month date, value double")
    got = sorted(spark_rows(I.month_gap_fill(series, ["var_id", "domain"])), key=lambda r: r[2])
    assert [(r[2].month, r[3], r[4]) for r in got] == [
        (2, 5.0, False), (3, 5.0, True), (4, 6.0, False), (5, None, False), (6, 6.0, True), (7, 7.0, False)]


def expected_grids(root):
    """Per accepted-or-not document with a header: (doc_id, header, kept rows)."""
    out = []
    for d in plain.docs(root, "table_payloads"):
        markup = plain.embedded_html(d)
        if markup:
            header, kept = plain.grid(markup)
            if header is not None:
                out.append((d["doc_id"], header, kept))
    return out


@pytest.mark.parametrize("landing", LANDINGS)
def test_static_scan_and_unescape(spark, request, landing):
    root = request.getfixturevalue(landing)
    scans = [(d["doc_id"], plain.embedded_html(d)) for d in plain.docs(root, "table_payloads")
             if plain.embedded_html(d) is not None]
    assert sorted(spark_rows(PT.run_static_table_scan(spark, root))) == sorted(scans)
    unescaped = [(i, plain.html.unescape(h)) for i, h in scans]
    assert sorted(spark_rows(PT.run_html_unescape(spark, root))) == sorted(unescaped)


@pytest.mark.parametrize("landing", LANDINGS)
def test_cell_text(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = []
    for d in plain.docs(root, "table_payloads"):
        markup = plain.embedded_html(d)
        if markup:
            for r, (_, cells) in enumerate(plain.table_rows(plain.html.unescape(markup))):
                want += [(d["doc_id"], r, c, text) for c, text in enumerate(cells)]
    assert sorted(spark_rows(PT.run_cell_text(spark, root))) == sorted(want)


@pytest.mark.parametrize("landing", LANDINGS)
def test_grid_steps(spark, request, landing):
    root = request.getfixturevalue(landing)
    grids = expected_grids(root)
    headers = sorted((i, tuple(h)) for i, h, _ in grids)
    got = sorted((r[0], tuple(r[1])) for r in spark_rows(PT.run_header_row_select(spark, root)))
    assert got == headers
    kept = sorted((i, r, tuple(cells)) for i, _, rows in grids for r, cells in rows)
    got = sorted((r[0], r[1], tuple(r[2])) for r in spark_rows(PT.run_row_arity_filter(spark, root)))
    assert got == kept
    skipped = []
    for d in plain.docs(root, "table_payloads"):
        markup = plain.embedded_html(d)
        if markup:
            rows = plain.table_rows(plain.html.unescape(markup))
            skipped += [(d["doc_id"], i, tuple(cells)) for i, (_, cells) in enumerate(rows) if i >= 3]
    got = sorted((r[0], r[1], tuple(r[2])) for r in spark_rows(PT.run_skip_leading_rows(spark, root)))
    assert got == sorted(skipped)


@pytest.mark.parametrize("landing", LANDINGS)
def test_wide_and_unpivoted_cells(spark, request, landing):
    root = request.getfixturevalue(landing)
    wide, cells, translated = [], [], []
    for i, header, rows in expected_grids(root):
        for r, row in rows:
            fields = {}
            for name, value in zip(header[1:], row[1:]):
                fields[name] = value
            wide.append((i, r, row[0], tuple(sorted(fields.items()))))
            en = plain.MONTHS_EN[plain.MONTHS_ID.index(row[0])] if row[0] in plain.MONTHS_ID else None
            translated.append((i, r, row[0], en))
            for year, value in zip(header[1:], row[1:]):
                cells.append((i, r, row[0], year, value, en))
    got = sorted((r[0], r[1], r[2], tuple(sorted(r[3].items()))) for r in spark_rows(PT.run_rows_to_wide(spark, root)))
    assert got == sorted(wide)
    assert sorted(spark_rows(PT.run_month_name_translate(spark, root))) == sorted(translated)
    assert sorted(spark_rows(PT.run_unpivot_years(spark, root))) == sorted(c[:5] for c in cells)

    def concat(year, en):
        return year if en is None else f"{year}-{en}"

    def parse(text):
        parts = text.split("-")
        if len(parts) == 2 and len(parts[0]) == 4 and parts[0].isdigit() and parts[1] in plain.MONTHS_EN:
            return plain.dt.date(int(parts[0]), plain.MONTHS_EN.index(parts[1]) + 1, 1)
        return None

    texts = [(i, r, y, concat(y, en)) for i, r, _, y, _, en in cells]
    assert sorted(spark_rows(PT.run_year_month_concat(spark, root))) == sorted(texts)
    months = [(i, r, y, parse(t)) for i, r, y, t in texts]
    assert sorted(spark_rows(PT.run_month_start_parse(spark, root)), key=str) == sorted(months, key=str)
    formatted = [(i, r, y, m.strftime("%Y-%m") if m else None) for i, r, y, m in months]
    assert sorted(spark_rows(PT.run_year_month_format(spark, root)), key=str) == sorted(formatted, key=str)
    filled = [(i, r, y, "0" if v == "" else v) for i, r, _, y, v, _ in cells]
    assert sorted(spark_rows(PT.run_blank_fill(spark, root)), key=str) == sorted(filled, key=str)


@pytest.mark.parametrize("landing", LANDINGS)
def test_numeric_cast_of_both_services(spark, request, landing):
    root = request.getfixturevalue(landing)
    want = []
    for i, header, rows in expected_grids(root):
        for r, row in rows:
            for year, value in zip(header[1:], row[1:]):
                want.append(("table", i, r, year, plain.number("0" if value == "" else value)))
    for s in filter(None, map(plain.scan, plain.docs(root, "indicator_payloads"))):
        want += [("indicator", s["doc_id"], 0, k, plain.number(v)) for k, v in s["datacontent"].items()]
    df = PT.run_numeric_cast(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_observation_steps(spark, request, landing):
    root = request.getfixturevalue(landing)
    obs = [(s["doc_id"], k, v) for s in filter(None, map(plain.scan, plain.docs(root, "indicator_payloads")))
           for k, v in s["datacontent"].items()]
    assert sorted(spark_rows(PI.run_observations_explode(spark, root)), key=str) == sorted(obs, key=str)
    split = [(i, k, k[5:8], k[8:]) for i, k, _ in obs]
    assert sorted(spark_rows(PI.run_period_key_split(spark, root))) == sorted(split)
    kept = [(i, k, v) for i, k, v in obs if k[8:] != "13"]
    assert sorted(spark_rows(PI.run_annual_row_filter(spark, root)), key=str) == sorted(kept, key=str)


@pytest.mark.parametrize("landing", LANDINGS)
def test_indicator_coverage(spark, request, landing):
    root = request.getfixturevalue(landing)
    catalog = {r["var_id"]: r for r in plain.docs(root, "indicator_catalog")}
    months = collections.defaultdict(set)
    for var_id, domain, month, value, _ in plain.indicator_warehouse(root):
        if value is not None:
            months[(var_id, domain)].add(month)
    want = []
    for (var_id, domain), seen in months.items():
        first, last = min(seen), max(seen)
        span = (last.year - first.year) * 12 + last.month - first.month + 1
        cat = catalog.get(var_id)
        want.append((var_id, domain, cat["title"] if cat else None, first, last, len(seen), span - len(seen),
                     (first.year > cat["first_year"]) if cat else None))
    df = PI.run_indicator_coverage(spark, root)
    assert_same_rows(spark_rows(df), want, df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_policy_rate_series_matches_sql(spark, request, landing):
    from conftest import duck, sql_rows

    root = request.getfixturevalue(landing)
    df = PI.run_policy_rate_series(spark, root)
    assert_same_rows(spark_rows(df), sql_rows(duck(root), PI.POLICY_RATE_TABLE_SQL), df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_indicator_queries_match_sql(spark, request, landing):
    from conftest import duck, sql_rows

    root = request.getfixturevalue(landing)
    con = duck(root)
    for job, sql in ((PI.run_indicator_warehouse, PI.INDICATOR_WAREHOUSE_SQL),
                     (PI.run_indicator_revisions, PI.INDICATOR_REVISIONS_SQL)):
        df = job(spark, root)
        assert_same_rows(spark_rows(df), sql_rows(con, sql), df.columns)


@pytest.mark.parametrize("landing", LANDINGS)
def test_rate_changes_and_gap_fill_match_sql(spark, request, landing):
    from conftest import duck, sql_rows

    root = request.getfixturevalue(landing)
    con = duck(root)
    for job, sql in ((PI.run_policy_rate_changes, PI.POLICY_RATE_CHANGES_SQL),
                     (PI.run_month_gap_fill, PI.MONTH_GAP_FILL_SQL)):
        df = job(spark, root)
        assert_same_rows(spark_rows(df), sql_rows(con, sql), df.columns)
