"""Numbers keep their digits, and only a single JSON object is a document."""

import json

from pyspark.sql import functions as F

from commodex.sources.payloads import indicator_json_scan

# Made up for the test: literals, text after the object, two objects, and a colon inside a text.
BODIES = [
    '{"datacontent": {"a": 8.50, "b": 1e3, "c": 12345678901234567890, "d": "x\\":7,"}}',
    '{"datacontent": {"a": 1}} trailing',
    '{"datacontent": {"a": 1}}{"datacontent": {"a": 2}}',
    '[1]', None,
]


def test_values_as_written_and_single_objects_only(spark):
    docs = spark.createDataFrame(list(enumerate(BODIES)), "doc_id long, body string").withColumn("status", F.lit(200))
    rows = indicator_json_scan(docs).collect()
    assert [r.doc_id for r in rows] == [0]
    assert rows[0].datacontent == {"a": "8.50", "b": "1e3", "c": "12345678901234567890", "d": 'x":7,'}


def test_texts_that_look_like_members(spark):
    # Made up for the test: labels that begin like a value, hold escapes and quotes, or are long.
    label, long = ': 5, "x": -7}', "1,2 " * 20_000
    body = json.dumps({"datacontent": {"k1": -1.5, "k2": label, "k3": long, '": 3': "4"},
                       "tahun": [{"val": 109, "label": label + "\\"}], "turtahun": [{"val": 1, "label": "Januari"}]})
    docs = spark.createDataFrame([(1, 200, body)], "doc_id long, status int, body string")
    row = indicator_json_scan(docs).first()
    assert row.datacontent == {"k1": "-1.5", "k2": label, "k3": long, '": 3': "4"}
    assert [tuple(c) for c in row.tahun] == [("109", label + "\\")] and row.turtahun[0].val == "1"
