"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commodex.functions import html as H
from commodex.functions import months as M
from commodex.functions import numbers as N
from commodex.functions import periods as P


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_month_name_translate_is_exact(spark):
    df = one_column(spark, ["Mei", "mei", "Mei ", None, "Desember"])
    got = [r[0] for r in df.select(M.month_name_translate(F.col("x"))).collect()]
    assert got == ["May", None, None, None, "December"]


def test_year_month_concat_and_parse(spark):
    df = spark.createDataFrame([("2006", "January"), ("2006", None), ("20061", "May"), ("2024", "Mei")],
                               "y string, m string")
    out = df.select(M.year_month_concat(F.col("y"), F.col("m")).alias("t"))
    texts = [r[0] for r in out.collect()]
    assert texts == ["2006-January", "2006", "20061-May", "2024-Mei"]
    months = [r[0] for r in out.select(M.month_start_parse(F.col("t"))).collect()]
    assert months == [dt.date(2006, 1, 1), None, None, None]


def test_year_month_format(spark):
    df = spark.createDataFrame([(dt.date(2006, 1, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(M.year_month_format(F.col("d"))).collect()] == ["2006-01", None]


def test_month_key_forms(spark):
    df = one_column(spark, ["2009 Januari", "2006-01", "2006-01-17", "2009 januari", "2006-13",
                            "2020-02-30", "2006-1", "x", None])
    got = [r[0] for r in df.select(M.month_key(F.col("x"))).collect()]
    assert got == [dt.date(2009, 1, 1), dt.date(2006, 1, 1), dt.date(2006, 1, 1), None, None,
                   None, None, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_cast_never_raises(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = one_column(spark, ["1.25", "1,25", "-", "NaN", "", None, " 0.42 ", "-3", "1e3", ".5", "7."])
        got = [r[0] for r in df.select(N.numeric_cast(F.col("x"))).collect()]
        assert got == [1.25, None, None, None, None, None, 0.42, -3.0, 1000.0, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_blank_fill_modes(spark):
    df = one_column(spark, ["", "1.25", None, " "])
    zero = [r[0] for r in df.select(N.blank_fill(F.col("x"))).collect()]
    null = [r[0] for r in df.select(N.blank_fill(F.col("x"), "null")).collect()]
    assert zero == ["0", "1.25", None, " "]
    assert null == [None, "1.25", None, " "]
    with pytest.raises(ValueError):
        N.blank_fill(F.col("x"), "other")


def test_period_key_split_and_annual_rules(spark):
    df = one_column(spark, ["137901113", "1379011113", "13790", "", "1379011"])
    got = df.select(P.year_code(F.col("x")), P.month_code(F.col("x")),
                    P.is_annual(F.col("x")), P.is_annual(F.col("x"), legacy_suffix=True)).collect()
    assert [tuple(r) for r in got] == [
        ("111", "3", False, True), ("111", "13", True, True), ("", "", False, False),
        ("", "", False, False), ("11", "", False, False)]


def test_period_label_propagates_null(spark):
    df = spark.createDataFrame([("2009", "Januari"), (None, "Maret"), ("2010", None)], "y string, m string")
    got = [r[0] for r in df.select(P.period_label(F.col("y"), F.col("m"))).collect()]
    assert got == ["2009 Januari", None, None]


def test_code_label_last_repeat_wins(spark):
    df = spark.createDataFrame(
        [([("111", "2010"), ("111", "2011"), ("112", "2012")],)],
        "codes array<struct<val:string,label:string>>")
    got = df.select(P.code_label(F.col("codes"), F.lit("111")), P.code_label(F.col("codes"), F.lit("999"))).first()
    assert tuple(got) == ("2011", None)


def test_cell_text_and_unescape():
    assert H.unescape_once("&amp;nbsp;") == "&nbsp;"
    assert H.unescape_once("&lt;td&gt;") == "<td>"
    assert H.unescape_once("&unknownentity;") == "&unknownentity;"
    rows = H.table_rows("<table><tr class='a b'><td>&nbsp;</td><td><b>1</b> .5</td><th>x</th></tr>"
                        "<tr><th>2006</th></tr><tr><td> 0.42 </td></tr></table>")
    assert rows == [(["a", "b"], ["", "1.5"]), ([], []), ([], ["0.42"])]


def test_table_rows_empty():
    assert H.table_rows("") == []
    assert H.table_rows(None) == []
