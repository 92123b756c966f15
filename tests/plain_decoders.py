"""Plain-Python decoders for the statistics payloads.

They read the landed tables with DuckDB and decode every document with the
standard ``json`` module and regular expressions, independently of the Spark
jobs, so the tests can compare the two on whole tables.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import re

import duckdb

MONTHS_ID = ["Januari", "Februari", "Maret", "April", "Mei", "Juni",
             "Juli", "Agustus", "September", "Oktober", "November", "Desember"]
MONTHS_EN = ["January", "February", "March", "April", "May", "June",
             "July", "August", "September", "October", "November", "December"]
NUMBER = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*")


def docs(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, row)) for row in rel.fetchall()]


def as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def parse_object(body: str):
    try:
        obj = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def number(text) -> float | None:
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text)


def scan(doc) -> dict | None:
    if doc["status"] != 200:
        return None
    obj = parse_object(doc["body"])
    if obj is None:
        return None
    content = obj.get("datacontent")
    content = {k: as_text(v) for k, v in content.items()} if isinstance(content, dict) else {}

    def codes(member):
        lst = obj.get(member)
        if not isinstance(lst, list):
            return []
        return [(as_text(e.get("val")), as_text(e.get("label"))) for e in lst if isinstance(e, dict)]

    return {"doc_id": doc["doc_id"], "datacontent": content, "tahun": codes("tahun"), "turtahun": codes("turtahun")}


def last_label(codes, code):
    found = None
    for val, label in codes:
        if val == code:
            found = label
    return found


def indicator_reason(doc) -> str | None:
    if doc["status"] != 200:
        return "status"
    obj = parse_object(doc["body"])
    if obj is None:
        return "not_json"
    content = obj.get("datacontent")
    if not isinstance(content, dict) or not content:
        return "no_content"
    return None


def observations(scanned):
    for key, value in scanned["datacontent"].items():
        year_label = last_label(scanned["tahun"], key[5:8])
        month_label = last_label(scanned["turtahun"], key[8:])
        yield key, value, year_label, month_label


def month_of(year_label, month_label):
    if year_label is None or month_label is None:
        return None
    if not re.fullmatch(r"[0-9]{4}", year_label) or month_label not in MONTHS_ID:
        return None
    return dt.date(int(year_label), MONTHS_ID.index(month_label) + 1, 1)


def newest(candidates: list[dict], series) -> dict[tuple, dict]:
    best: dict[tuple, dict] = {}
    for d in candidates:
        key = series(d)
        if key not in best or (d["requested_at"], d["doc_id"]) > (best[key]["requested_at"], best[key]["doc_id"]):
            best[key] = d
    return best


def policy_rate_rows(root: str, legacy_suffix: bool = False):
    accepted = [d for d in docs(root, "indicator_payloads")
                if d["var_id"] == 1 and d["domain"] == "0000" and indicator_reason(d) is None]
    if not accepted:
        return []
    doc = newest(accepted, lambda d: 0)[0]
    rows = []
    for key, value, year_label, month_label in observations(scan(doc)):
        annual = key.endswith("13") if legacy_suffix else key[8:] == "13"
        if annual:
            continue
        label = None if year_label is None or month_label is None else f"{year_label} {month_label}"
        rows.append((key, number(value), label, month_of(year_label, month_label)))
    return rows


def warehouse_rows(doc) -> list[tuple]:
    out = []
    for key, value, year_label, month_label in observations(scan(doc)):
        if key[8:] == "13":
            continue
        month = month_of(year_label, month_label)
        if month is not None:
            out.append((doc["var_id"], doc["domain"], month, number(value), doc["doc_id"]))
    return out


def indicator_warehouse(root: str):
    accepted = [d for d in docs(root, "indicator_payloads") if indicator_reason(d) is None]
    rows = []
    for doc in newest(accepted, lambda d: (d["var_id"], d["domain"])).values():
        rows += warehouse_rows(doc)
    return rows


# --- static tables -----------------------------------------------------------

ROW = re.compile(r"<tr\b([^>]*)>(.*?)</tr>", re.S | re.I)
CELL = re.compile(r"<td\b[^>]*>(.*?)</td>", re.S | re.I)
CLASS = re.compile(r"""class\s*=\s*["']([^"']*)["']""", re.I)
TAG = re.compile(r"<[^>]*>")


def cell_text(fragment: str) -> str:
    pieces = [html.unescape(p).strip() for p in TAG.split(fragment)]
    return "".join(p for p in pieces if p)


def table_rows(markup: str):
    """``(classes, cells)`` per ``<tr>``: a regular-expression reading of well-formed tables."""
    rows = []
    for attrs, inner in ROW.findall(markup):
        m = CLASS.search(attrs)
        classes = m.group(1).split() if m else []
        rows.append((classes, [cell_text(c) for c in CELL.findall(inner)]))
    return rows


def embedded_html(doc) -> str | None:
    if doc["status"] != 200:
        return None
    try:
        obj = json.loads(doc["body"])
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    data = obj.get("data")
    table = data.get("table") if isinstance(data, dict) else None
    return table if isinstance(table, str) else ""


def grid(markup: str):
    rows = table_rows(html.unescape(markup))
    header = next((cells for classes, cells in rows if "xl6311696" in classes), None)
    if header is None:
        return None, []
    kept = [(i, cells) for i, (_, cells) in enumerate(rows) if i >= 3 and len(cells) == len(header)]
    return header, kept


def table_reason(doc) -> str | None:
    if doc["status"] != 200:
        return "status"
    markup = embedded_html(doc)
    if markup is None:
        return "not_json"
    if markup == "":
        return "no_content"
    header, _ = grid(markup)
    return "no_header" if header is None else None


def inflation_rows(root: str, table_id: int = 1, blank: str = "zero"):
    accepted = [d for d in docs(root, "table_payloads") if d["table_id"] == table_id and table_reason(d) is None]
    if not accepted:
        return []
    doc = newest(accepted, lambda d: 0)[0]
    header, kept = grid(embedded_html(doc))
    out = []
    for _, cells in kept:
        bulan = cells[0]
        for year, value in zip(header[1:], cells[1:]):
            month = None
            if re.fullmatch(r"[0-9]{4}", year) and bulan in MONTHS_ID:
                month = dt.date(int(year), MONTHS_ID.index(bulan) + 1, 1)
            text = ("0" if blank == "zero" else None) if value == "" else value
            out.append((bulan, year, month, month.strftime("%Y-%m") if month else None, number(text)))
    return out
