"""Merged cells of HTML tables, on made-up tables and on the landed ones."""

from commodex.functions.html_grid import table_grid
from commodex.plans import tables
from conftest import spark_rows


def test_cells_reach_over_rows_and_columns():
    assert table_grid("""<table><tr><th rowspan=2>a</th><td colspan="2"> <b>b</b> 1</td></tr>
        <tr><td>c</td><td rowspan='9'>d</td><td>e</td></tr><tr><td>f</td></tr></table>
        <table><tr><td>g</td></tr></table>""") == [
        ["a", "b1", "b1", None], ["a", "c", "d", "e"], ["f", None, "d", None], ["g"]]


def test_sections_end_merged_cells_and_overlaps_keep_the_first_text():
    assert table_grid("<table><thead><tr><td rowspan=3>a<td></tr></thead><tbody><tr><td>b</td></tr></tbody></table>")[1][0] == "b"
    assert table_grid("<table><tr><td>a</td><td rowspan=2>b</td></tr><tr><td colspan=3 rowspan=2>c</td></tr><tr><td>d</td></tr>"
                      "</table>") == [["a", "b", None, None], ["c", "b", "c", None], ["c", "c", "c", "d"]]


def test_spans_that_are_no_numbers_count_as_one():
    for value in ("0", "-2", "x", "", "1.5", "²"):
        assert table_grid(f"<table><tr><td colspan='{value}' rowspan='{value}'>a</td></tr><tr></tr></table>") == [["a"], [None]]
    assert len(table_grid(f"<table><tr><td colspan={'9' * 5000}>a</td></tr></table>")[0]) == 1000
    assert table_grid(None) == table_grid("") == table_grid("text") == []


def test_tables_without_merged_cells_keep_their_cells(spark, sf01):
    plain = {(r[0], r[1]): r[3] for r in spark_rows(tables.run_html_table_rows(spark, sf01))}
    rows = spark_rows(tables.run_merged_cell_tables(spark, sf01))
    assert {(r[0], r[1]) for r in rows} == set(plain) and len(rows) == len(plain)
    texts = spark_rows(tables.run_html_unescape(spark, sf01))
    unmerged = {doc_id for doc_id, text in texts if "span=" not in text and "<th" not in text}
    checked = [(plain[doc_id, row], cells) for doc_id, row, cells in rows if doc_id in unmerged]
    assert all(cells == kept + [None] * (len(cells) - len(kept)) for kept, cells in checked)
