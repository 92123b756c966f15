"""Fetching locations in parallel, through a DataFrame of locations or a data source."""

from __future__ import annotations

import json
import os
import tempfile

from commodex.sources.fetch import PayloadDataSource, fetch_and_land, payload_fetch
from commodex.sources.landed import Landing


def made_up_files(n: int) -> list[str]:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    locations = []
    for i in range(n):
        path = os.path.join(folder, f"doc-{i}.json")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(json.dumps({"status": "OK", "n": i}))  # made-up response body for the test
        locations.append("file://" + path)
    return locations + ["file://" + os.path.join(folder, "absent.json")]


def check(rows, locations):
    got = {r["location"]: (r["status"], r["body"]) for r in rows}
    assert set(got) == set(locations)
    for i, loc in enumerate(locations[:-1]):
        assert got[loc] == (200, json.dumps({"status": "OK", "n": i}))
    assert got[locations[-1]][0] == 0


def test_payload_fetch_over_a_frame(spark):
    locations = made_up_files(7)
    frame = spark.createDataFrame([(loc,) for loc in locations], "location string")
    check(payload_fetch(frame, partitions=3).collect(), locations)


def test_payload_data_source(spark):
    locations = made_up_files(5)
    spark.dataSource.register(PayloadDataSource)
    df = spark.read.format("payloads").option("locations", json.dumps(locations)).option("per_partition", 2).load()
    assert df.rdd.getNumPartitions() == 3
    check(df.collect(), locations)


def test_responses_land_under_new_ids_and_earlier_rows_stay(spark):
    def service(location, timeout):  # made-up answers for the test
        if location == "broken":
            raise RuntimeError("no route")
        return (404, "missing") if location == "c" else (200, f"<{location}>\n é")

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    asked = [("a", 1, "0000"), ("b", 1, "1100"), ("c", 2, None), ("broken", 3, "0000"), ("a", 1, "0000")]
    frame = spark.createDataFrame(asked, "location string, var_id long, domain string").repartition(3)
    fetch_and_land(frame, f"{root}/indicator_payloads.parquet", service)
    first = Landing(spark, root).read("indicator_payloads").collect()
    bodies = {"a": (200, "<a>\n é"), "b": (200, "<b>\n é"), "c": (404, "missing"), "broken": (0, "no route")}
    assert sorted(map(str, ((r.var_id, r.domain, r.status, r.body) for r in first))) == \
        sorted(str((var_id, domain, *bodies[location])) for location, var_id, domain in asked)
    assert {r.doc_id for r in first} == set(range(1, 6)) and all(r.requested_at for r in first)
    fetch_and_land(frame, f"{root}/indicator_payloads.parquet", service)
    both = Landing(spark, root).read("indicator_payloads").collect()
    assert len({r.doc_id for r in both}) == len(both) == 10 and set(first) < set(both)
